"""Tests for random walks, fingerprint similarity and edit-distance clustering."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from reelrank.llm import edit_fingerprints
from reelrank.llm.arrays import get_code_points
from reelrank.llm.edit_fingerprints import (
    cluster_by_edit_distance,
    fingerprint,
    fingerprint_similarity,
    is_within_edit_distance,
)
from tests.llm.brute_force import edit_distance
from tests.llm.corpus import documents, random_text, with_conflicting_columns, words
from tests.support import create_df, collect_sorted


def with_typos(text: str, n_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", "é"]) + text[pos + rng.randint(0, 1) :]
    return text


def test_vectorized_walks_match_sequential_reference():
    chars, offsets = get_code_points(
        pa.array(
            ["", "a", random_text(1, 2000), "", "日本語😀" * 1024, random_text(2, 30)]
        )
    )
    char_classes = edit_fingerprints.classify_characters(chars)
    transition_table = edit_fingerprints.get_transition_table()
    expected = np.zeros((len(chars), len(transition_table)), int)
    for walk, transitions in enumerate(transition_table):
        for pos, end in zip(offsets, offsets[1:]):
            step = 0
            while pos < end:
                expected[pos, walk] += 1
                pos = pos + transitions[step % len(transitions), char_classes[pos]]
                step = step + 1
    assert (
        edit_fingerprints.compute_dwell_times(char_classes, offsets) == expected
    ).all()


def test_similarity_reflects_full_text_edit_distance(spark):
    text = random_text(1, 20_000)
    other = random_text(2, 20_000)
    half = len(text) // 2
    pairs = [
        (text, text),
        ("", ""),
        (text, "x" + text),
        (text, text[:half] + other[:half]),
        (text, other),
        (text, ""),
    ]
    pairs_df = create_df(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    similarity_df = pairs_df.select(
        "n", fingerprint_similarity(fingerprint(col("a")), fingerprint(col("b")))
    )
    scores = [score for _, score in collect_sorted(similarity_df)]
    assert scores[:2] == [1, 1]
    assert scores[2] > 0.9 and 0.3 < scores[3] < 0.7 and max(scores[4:]) < 0.05


def test_verification_never_accepts_more_edits_than_allowed():
    for seed in range(150):
        text = random_text(seed % 5, seed % 25) * (1 + seed % 2)
        edited = with_typos(text, seed % 7, seed)
        distance = edit_distance(text, edited)
        assert not is_within_edit_distance(text, edited, distance - 1)
        assert is_within_edit_distance(
            text, edited, max(len(text), len(edited)) + len(edited)
        )


def test_clusters_only_near_duplicates(spark):
    originals = [random_text(seed, 100 + 20 * seed) for seed in range(60)]
    near_duplicates = [
        (100 + n, with_typos(text, 1 + n % 4, n)) for n, text in enumerate(originals)
    ]
    rewritten = [
        (200 + n, text[: -len(text) // 5] + text[::-1][: len(text) // 5])
        for n, text in enumerate(originals)
    ]
    edge_cases = [
        (300, None),
        (301, ""),
        (301, ""),
        (None, originals[7]),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*enumerate(originals), *near_duplicates, *rewritten, *edge_cases]
        )
    )
    clusters = collect_sorted(cluster_by_edit_distance(docs), "doc_id", "class_id")
    assert clusters[:2] == [(None, None), (None, 7)] and clusters[-3:] == [
        (300, 300),
        (301, 300),
        (301, 300),
    ]
    assert all(
        class_id == doc_id or doc_id == 100 + class_id < 200
        for doc_id, class_id in clusters[2:-3]
    )
    assert sum(class_id != doc_id for doc_id, class_id in clusters[2:-3]) >= 0.95 * len(
        near_duplicates
    )


def test_clusters_long_documents_with_few_word_substitutions(spark):
    rows = []
    for n, n_words in enumerate([600, 1500, 5000, 20_000] * 4):
        tokens, n_changed = words(n, n_words), n_words // (50 if n < 8 else 100)
        changes = dict(
            zip(
                random.Random(n).sample(range(n_words), n_changed),
                words(100 + n, n_changed),
            )
        )
        rows += [
            (n, " ".join(tokens)),
            (100 + n, " ".join(changes.get(i, word) for i, word in enumerate(tokens))),
        ]
    clusters = collect_sorted(
        cluster_by_edit_distance(documents(spark, rows)), "doc_id", "class_id"
    )
    assert clusters == sorted((doc_id, doc_id % 100) for doc_id, _ in rows)


def test_verification_handles_repeated_phrases():
    phrase = random_text(0, 8)
    lines = [f"{phrase} {random_text(seed, 100)}" for seed in range(1, 101)]
    edited = [
        line if n % 3 else f"{line[:20]}é{line[21:]}" for n, line in enumerate(lines)
    ]
    text = "\n".join(lines)
    assert is_within_edit_distance(text, "\n".join(edited), len(text) // 10)


def test_verification_computes_cost_only_for_differing_segments(monkeypatch):
    calls = []
    cost_fn = edit_fingerprints._rewrite_cost
    monkeypatch.setattr(
        edit_fingerprints,
        "_rewrite_cost",
        lambda a, b: calls.append((a, b)) or cost_fn(a, b),
    )
    text = random_text(1, 2000)
    assert (
        not is_within_edit_distance(text, text[: len(text) // 2], len(text) // 10)
        and not calls
    )
    assert (
        is_within_edit_distance(text, with_typos(text, 3, seed=1), len(text) // 10)
        and len(calls) <= 4
    )
