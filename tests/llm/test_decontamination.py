"""Tests for winnowing-based decontamination against a brute-force sliding-window search."""

import random

import pyarrow as pa
import pytest

from reelrank.llm import decontamination
from reelrank.llm.decontamination import (
    BenchmarkIndex,
    WinnowedTexts,
    drop_contaminated,
    find_contamination,
)
from tests.llm.brute_force import benchmark_hits
from tests.llm.corpus import (
    SCHEMAS,
    documents,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import create_df, executed_plan, collect_sorted


@pytest.fixture(params=["indexed", "joined"])
def either_search(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(decontamination, "MAX_INDEXED_BYTES", -1)
        monkeypatch.setattr(decontamination, "_ITEMS_PER_ROW", 3)


def test_finds_all_matching_windows_for_any_item_length(spark, either_search):
    rng = random.Random(0)
    passages = (
        [words(n, n) for n in range(30)]
        + [rng.choices("ab", k=n) for n in (7, 12, 13, 40)]
        + [["a"] * 60]
    )
    items = [
        (item_id, " ".join(passage)) for item_id, passage in enumerate(passages)
    ] + [(None, "É"), (5, None)]
    texts = [None, "", "a " * 500, "é É"]
    for seed in range(150):
        parts = [words(100 + seed, seed % 5), rng.choices("ab", k=seed % 40)]
        parts += [
            passage[rng.randint(0, 2) : rng.randint(10, 30)]
            for passage in rng.sample(passages, 3)
        ]
        texts.append(
            rng.choice([" ", ",\n", "_"]).join(sum(rng.sample(parts, 5), [])).title()
        )
    actual_df = find_contamination(
        documents(spark, enumerate(texts)),
        create_df(spark, SCHEMAS["benchmark"], items),
    )
    expected = [
        (doc_id, *benchmark_hits(text, items)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted(actual_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark, either_search):
    excerpt = random_text(1, 13)
    clean_rows = [
        (1, f"{excerpt} {random_text(2, 248)}"),
        (None, random_text(1, 12)),
        (2, None),
        (2, None),
    ]
    contaminated_rows = [
        (1, f"{excerpt} {random_text(2, 247)}"),
        (None, excerpt),
        (None, excerpt),
    ]
    benchmark = with_conflicting_columns(
        create_df(spark, SCHEMAS["benchmark"], [(1, random_text(1, 40))])
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(documents(spark, clean_rows + contaminated_rows)),
        benchmark,
    )
    assert collect_sorted(clean_df) == collect_sorted(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_small_benchmark_avoids_shuffle(spark, sample_dir):
    docs, benchmark = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    assert "Exchange" not in executed_plan(drop_contaminated(docs, benchmark))


def test_winnowing_selects_quarter_of_ngrams_and_few_for_repetitive_items():
    positions, _ = WinnowedTexts(pa.array([random_text(1, 20_000)])).fingerprints([13])
    assert len(positions) == pytest.approx(5000, rel=0.05)
    assert len(BenchmarkIndex(pa.array(["1"]), pa.array(["a " * 5000]), 13).values) < 30
