"""Tests for the correctness and skew handling of ranking and join operators."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number, spark_partition_id

from reelrank.operators import joins
from reelrank.operators.joins import (
    adjust_totals,
    build_id_filter,
    lookup_join,
    semi_join,
    salted_join,
    anti_join,
)
from reelrank.operators.ranking import (
    nest_in_pages,
    number_rows,
    top_overall,
    top_per_group,
    unnest,
)
from reelrank.runtime import materialise
from tests.support import configured, create_df, executed_plan, collect_sorted

# Lower the thresholds so that Spark plans small test tables as it would large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 30,000 rows, a third of which have key 0."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key",
        "id AS mid",
        "pmod(hash(id), 50) / 10 AS score",
    )


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def top_k_by_window(df, k):
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("score"), "mid"))
    return collect_sorted(df.withColumn("rank", rank).filter(col("rank") <= k))


def test_score_ties_at_six_decimals_are_broken_by_lowest_id(spark):
    df = create_df(
        spark,
        "key int, mid bigint, score double",
        [(1, 3, 0.5000004), (1, 2, 0.4999996), (1, 9, 0.5000006)],
    )
    assert collect_sorted(top_per_group(df, ["key"], 2), "rank", "mid") == [
        (1, 9),
        (2, 2),
    ]


@pytest.mark.parametrize("k", [3, 5000])
def test_top_per_group_matches_window_function(skewed, k):
    assert collect_sorted(top_per_group(skewed, ["key"], k)) == top_k_by_window(
        skewed, k
    )


def test_top_k_limit_is_applied_before_shuffle(skewed):
    assert ", Partial" in executed_plan(top_per_group(skewed, ["key"], 3))
    assert "TakeOrderedAndProject" in executed_plan(
        top_overall(skewed, 3, [asc("mid")])
    )


def test_top_overall_assigns_consecutive_ranks_for_large_k(skewed):
    assert collect_sorted(top_overall(skewed, 2000, [asc("mid")]), "rank", "mid") == [
        (n + 1, n) for n in range(2000)
    ]


def test_number_rows_splits_hot_key_across_partitions(spark, skewed):
    with configured(spark, LARGE_TABLE_CONF):
        numbered_df = number_rows(skewed, ["key"], [desc("score"), asc("mid")])
        assert largest_task_share(numbered_df) < 0.2
        assert collect_sorted(numbered_df) == top_k_by_window(skewed, 30_000)


def test_lookup_join_splits_skewed_partitions_between_aggregations(spark, skewed):
    with configured(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").agg(
                F.sum(col("score") * col("mid") / col("count"))
            )
        )
        assert joined_df.count() == 30_000


def test_join_keys_match_across_integer_types_but_not_on_null(spark):
    df = create_df(spark, "key bigint", [(-1,), (2,), (None,)])
    keys_df = create_df(spark, "key int", [(-1,), (-1,), (None,)])
    assert collect_sorted(semi_join(df, keys_df, ["key"])) == [(-1,)]
    assert collect_sorted(anti_join(df, keys_df, ["key"])) == [(None,), (2,)]


def test_pagination_respects_page_size_and_round_trips(spark):
    ranked = [(1, rank, 100 - rank, 1 / rank) for rank in range(1, 12)]
    pages_df = nest_in_pages(
        create_df(spark, "key int, rank int, mid bigint, score double", ranked),
        "key",
        4,
    )
    assert collect_sorted(pages_df.select("first_rank", F.size("recs"))) == [
        (1, 4),
        (5, 4),
        (9, 3),
    ]
    assert collect_sorted(unnest(pages_df)) == ranked
    assert collect_sorted(unnest(pages_df, 6)) == ranked[:6]


def test_adjust_totals_applies_deltas(spark):
    totals_df, added_df, removed_df = (
        create_df(spark, "key int, n bigint", rows)
        for rows in ([(1, 5), (2, 5), (3, 5)], [(1, 2), (4, 1)], [(2, 5)])
    )
    assert collect_sorted(adjust_totals(totals_df, ["key"], added_df, removed_df)) == [
        (1, 7),
        (2, 0),
        (3, 5),
        (4, 1),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 100)
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    with configured(
        spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        salted_df = salted_join(skewed, lookup_df, "key", how)
        assert (
            largest_task_share(salted_df)
            < 0.15
            < largest_task_share(skewed.join(lookup_df, "key", how))
        )
        assert collect_sorted(salted_df) == collect_sorted(
            skewed.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize("n_ids", [0, 3, 2000])
def test_id_filter_uses_predicate_pushdown_only_for_small_id_sets(spark, skewed, n_ids):
    filtered_df = build_id_filter(skewed.filter(col("mid") < n_ids), "mid")(
        materialise(skewed)
    )
    assert collect_sorted(filtered_df, "mid") == [(mid,) for mid in range(n_ids)]
    assert ("PushedFilters: [In(mid" in executed_plan(filtered_df)) == (n_ids == 3)
