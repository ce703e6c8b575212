"""Shard screening finds every match while checking few non-matching scores individually."""

import numpy as np
import pytest

from reelrank.operators import vector_shards
from reelrank.operators.vector_shards import QueryBatch, Shard


def find_shard_matches(users, movies, top_k, threshold):
    n_users, empty = len(users), np.empty(0, int)
    batch = QueryBatch(
        users,
        np.full(n_users, top_k),
        np.full(n_users, threshold),
        np.ones((n_users, 1), bool),
        (empty, empty),
    )
    rows, columns, _ = Shard(
        movies, np.zeros(len(movies), int), users, unit=True
    ).winners(batch, threshold, 6)
    return sorted(zip(rows, columns))


def random_unit_vectors(count, dim):
    vectors = np.random.default_rng(count).normal(size=(count, dim))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_screening_skips_most_comparisons_when_matches_are_sparse(monkeypatch):
    comparison_counts = []
    original_reach = vector_shards._reach
    monkeypatch.setattr(
        vector_shards,
        "_reach",
        lambda approx_scores, thresholds: comparison_counts.append(approx_scores.size)
        or original_reach(approx_scores, thresholds),
    )
    users = random_unit_vectors(50, 20)
    movies = random_unit_vectors(20_000, 20)
    assert find_shard_matches(users, movies, 200, 0.6) == list(
        zip(*np.nonzero((users @ movies.T).round(6) > 0.6))
    )
    assert sum(comparison_counts) < len(users) * len(movies) / 5


@pytest.mark.parametrize("n_movies", [1, 63, 64, 65, 1024, 1025])
def test_screening_matches_brute_force_for_any_shard_size(n_movies):
    users = random_unit_vectors(9, 5)
    movies = random_unit_vectors(n_movies, 5)
    assert find_shard_matches(users, movies, n_movies, 0.0) == list(
        zip(*np.nonzero((users @ movies.T).round(6) > 0))
    )
