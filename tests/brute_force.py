"""Brute-force reference implementations for verifying results on small inputs."""

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def table_rows(data_dir: Path, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def as_vectors(rows) -> dict[int, np.ndarray]:
    return {key: np.array(features, dtype=np.float64) for key, features in rows}


def rank_top_k(
    key,
    scores: dict,
    k: int | None = None,
    threshold: float = -math.inf,
    decimals: int = 6,
) -> list[tuple]:
    """Return the top ``k`` ``(key, rank, mid, score)`` rows by rounded score, breaking ties by lowest ID."""
    ranked = sorted(
        (-round(score, decimals), mid)
        for mid, score in scores.items()
        if round(score, decimals) > threshold
    )
    return [
        (key, rank, mid, float(scores[mid]))
        for rank, (_, mid) in enumerate(ranked[:k], start=1)
    ]


def best_dot_products(
    user_factors, movie_factors, k: int | None, hidden=frozenset(), decimals: int = 6
) -> list[tuple]:
    recommendations = []
    for uid, user_vector in user_factors.items():
        scores = {
            mid: user_vector @ movie_vector
            for mid, movie_vector in movie_factors.items()
            if (uid, mid) not in hidden
        }
        recommendations += rank_top_k(uid, scores, k, 0, decimals)
    return recommendations


def cosine_similarities(movie_vectors) -> dict[int, dict[int, float]]:
    normalized = {
        mid: vector / np.linalg.norm(vector)
        for mid, vector in movie_vectors.items()
        if vector.any()
    }
    return {
        mid: {
            other: float(normalized[mid] @ normalized[other])
            for other in normalized
            if other != mid
        }
        for mid in normalized
    }


def neighbours(
    movie_vectors, k: int | None = None, threshold: float = 0.6
) -> list[tuple]:
    return [
        row
        for mid, scores in cosine_similarities(movie_vectors).items()
        for row in rank_top_k(mid, scores, k, threshold)
    ]


def least_squares(ratings, fixed_factors, reg: float) -> dict[int, np.ndarray]:
    """Solve regularized least squares for each entity's factors, given ``(entity_id, fixed_id, score)`` rows."""
    grouped = defaultdict(list)
    for entity_id, fixed_id, score in ratings:
        grouped[entity_id].append((fixed_factors[fixed_id], score))
    factors = {}
    for entity_id, rows in grouped.items():
        design, target = map(np.array, zip(*rows))
        factors[entity_id] = np.linalg.solve(
            design.T @ design + reg * len(rows) * np.eye(design.shape[1]),
            design.T @ target,
        )
    return factors


def alternating_least_squares(ratings, movie_factors, reg: float, iterations: int):
    for _ in range(iterations):
        user_factors = least_squares(ratings, movie_factors, reg)
        movie_factors = least_squares(
            [(mid, uid, score) for uid, mid, score in ratings], user_factors, reg
        )
    return user_factors, movie_factors


def murmur3(data: bytes, seed: int = 42) -> int:
    """Return the signed 32-bit MurmurHash3 (x86 variant) of ``data``."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> 32 - bits) % 2**32

    state = seed
    for offset in range(0, len(data), 4):
        block = data[offset : offset + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def hashed_genre_weights(movies, n_features: int = 50) -> dict[int, np.ndarray]:
    """Compute hashed TF-IDF vectors for ``(mid, genres)`` rows."""
    term_freqs = {}
    for mid, genres in movies:
        tokens = re.findall(r"[^|\s]+", (genres or "").lower(), re.ASCII)
        bucket_counts = Counter(
            murmur3(token.encode()) % n_features for token in tokens
        )
        term_freqs[mid] = np.array(
            [bucket_counts[bucket] for bucket in range(n_features)], dtype=float
        )
    doc_freqs = sum(vector > 0 for vector in term_freqs.values())
    return {
        mid: vector * np.log((len(term_freqs) + 1) / (doc_freqs + 1))
        for mid, vector in term_freqs.items()
    }


def score_sequentially(events, rated_pairs, movie_vectors) -> list[tuple]:
    """Process ``(seq, uid, mid, score)`` events in order and return ``(seq, rank, mid, score)`` recommendations."""
    similarities, rated_pairs, recent_ratings, recommendations = (
        cosine_similarities(movie_vectors),
        set(rated_pairs),
        defaultdict(list),
        [],
    )
    for seq, uid, mid, score in sorted(events):
        rated_pairs.add((uid, mid))
        recent_ratings[uid] = [*recent_ratings[uid], (mid, score)][-21:]
        unrated = {
            other: sim
            for other, sim in similarities.get(mid, {}).items()
            if (uid, other) not in rated_pairs
        }
        scores = {}
        for _, _, candidate, _ in rank_top_k(seq, unrated, 20, 0.6):
            sim_rating_pairs = [
                (similarities[candidate].get(rated_mid, 0), rating)
                for rated_mid, rating in recent_ratings[uid]
            ]
            if similar_ratings := [
                (sim, rating) for sim, rating in sim_rating_pairs if round(sim, 6) > 0.7
            ]:
                n_positive = sum(rating > 3 for _, rating in similar_ratings)
                mean = sum(sim * rating for sim, rating in similar_ratings) / len(
                    similar_ratings
                )
                scores[candidate] = (
                    mean
                    + math.log10(max(1, n_positive))
                    - math.log10(max(1, len(similar_ratings) - n_positive))
                )
        recommendations += rank_top_k(seq, scores)
    return recommendations


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]
