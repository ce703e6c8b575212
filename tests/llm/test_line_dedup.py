"""Tests for Bloom filters and line-level deduplication."""

import pytest
from pyspark.sql.functions import lit, xxhash64

from reelrank.llm import bloom
from reelrank.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_sorted

FOOTER = "exactly twenty chärs"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "BLOCKS_PER_SHARD", 1000)
    monkeypatch.setattr(bloom, "_BLOCKS_IN_MEMORY", 5000)
    hashes_df = spark.range(100_000, numPartitions=7).select(
        "id", xxhash64("id").alias("hash")
    )
    hot_key_df = spark.range(50_000).select(
        xxhash64(lit(0).cast("bigint")).alias("hash")
    )
    bloom_filter = bloom.DuplicateBloomFilter(100_000)
    duplicate_bits = bloom_filter.fill(
        hashes_df.union(hashes_df.filter("id BETWEEN 1 AND 999"))
        .select("hash")
        .union(hot_key_df)
    )
    candidate_ids = {
        row_id
        for (row_id,) in collect_sorted(
            bloom_filter.suspects(hashes_df, duplicate_bits), "id"
        )
    }
    assert set(range(1000)) <= candidate_ids
    assert len(candidate_ids) < 2000


def test_lines_in_three_documents_are_kept_only_in_first(spark, either_join):
    short_line = "nineteen characters"
    shared_line = "only two documents hold this line"
    rows = [
        (5, f"{FOOTER}\n{short_line}\n{FOOTER}\n{shared_line}\n{shared_line}"),
        (7, f"own\n \tEXACTLY twenty chärs\r\n{short_line}\n{shared_line}\n"),
        (7, shared_line),
        (9, f"{short_line}\n{FOOTER.upper()}"),
        (None, FOOTER),
        (1, None),
    ]
    assert collect_sorted(
        drop_repeated_lines(with_conflicting_columns(documents(spark, rows)))
    ) == [
        (None, 1, 1, ""),
        (1, 1, 0, ""),
        (5, 5, 0, rows[0][1]),
        (7, 1, 0, shared_line),
        (7, 5, 1, f"own\n{short_line}\n{shared_line}\n"),
        (9, 2, 0, rows[3][1]),
    ]


def test_rejects_min_documents_below_two(spark):
    with pytest.raises(ValueError, match="two documents"):
        drop_repeated_lines(documents(spark, []), min_documents=1)
