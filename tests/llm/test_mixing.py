"""Tests for source mixing: target sizes, sampling rates and the mixed output."""

from collections import Counter

import pytest

from reelrank.llm.mixing import MixConfig, build_mix_report, mix_sources
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import executed_plan, collect_sorted


def test_redistributes_excess_from_capped_sources(spark):
    # Splitting 150 words 5:2:1:5 caps the first and the null source; splitting the remaining 120 by 2:1 caps the second.
    rows = [
        (1, "w " * 10, None, "Z"),
        (2, "w " * 30, None, "a"),
        (3, "w " * 55, None, "é"),
        (4, "w " * 5, None, None),
    ]
    report_df = build_mix_report(
        documents(spark, rows), MixConfig((5, 2, 1), volume=1.5, max_repeats=2)
    )
    assert collect_sorted(report_df, "doc_id", "source_size", "target") == [
        (1, 10, 20),
        (2, 30, 60),
        (3, 55, 60),
        (4, 5, 10),
    ]


def test_mix_approximates_targets_without_modifying_rows(spark, either_join):
    sources = ["web"] * 6 + ["books", "books", None, "spam"]
    docs = with_conflicting_columns(
        documents(spark, [(n, "two words", None, sources[n % 10]) for n in range(5000)])
    )
    config = MixConfig({"web": 3, "books": 5, None: 2}, max_repeats=3)
    mixed_df = mix_sources(docs.repartition(3), config)
    assert "Python" not in executed_plan(mixed_df) and "Arrow" not in executed_plan(
        mixed_df
    )
    rows = collect_sorted(mixed_df)
    assert set(rows) <= set(collect_sorted(docs))
    assert Counter(row[3] for row in rows) == pytest.approx(
        {"web": 1500, "books": 2500, None: 1000}, rel=0.06
    )
    assert Counter(row[0] for row in rows) == Counter(
        dict(collect_sorted(build_mix_report(docs, config), "doc_id", "copies"))
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"weights": ()},
        {"weights": {"web": 0}},
        {"weights": (2, -1)},
        {"volume": -1},
        {"max_repeats": float("inf")},
    ],
)
def test_rejects_invalid_mix_config(settings):
    with pytest.raises(ValueError, match="recipe needs"):
        MixConfig(**settings)
