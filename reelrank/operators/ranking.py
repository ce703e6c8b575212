"""Top-k selection, full rankings and nested recommendation lists.

Rankings come in two forms. *Ranked* rows have a key, a 1-based ``rank``, ``mid`` and
``score``. *Lists* have a key and ``recs``, an array of ``(mid, score)`` in rank order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from reelrank.functions.scores import DECIMALS, quantise_score
from reelrank.operators.joins import lookup_join
from reelrank.runtime import materialise

# Up to this k, Spark limits each group to k rows per task before the ranking window's shuffle.
MAP_SIDE_LIMIT = 1000
# Maximum number of list entries per row.
PAGE_SIZE = 32_768


def best_first(score_col: str = "score", decimals: int = DECIMALS) -> list[Column]:
    """Return the sort order for all recommendation lists: rounded score descending, then movie id ascending."""
    return [quantise_score(col(score_col), decimals).desc(), asc("mid")]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    k: int,
    order_by: Sequence[Column] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. No single task processes an entire large group."""
    order_by = order_by or best_first()
    if k < MAP_SIDE_LIMIT:
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = number_rows(df, keys, order_by, rank_col)
    return ranked.filter(col(rank_col) <= k).withColumn(
        rank_col, col(rank_col).cast("int")
    )


def get_max_depth(df: DataFrame, depth_col: str = "depth") -> int:
    """Return the maximum requested depth, defaulting to 1 if it is null or zero."""
    return df.agg(F.max(depth_col)).first()[0] or 1


def get_max_depth_per_key(
    requests: DataFrame, key: str, depth_col: str = "num"
) -> DataFrame:
    """Return the maximum requested list length per key as ``depth``."""
    return requests.groupBy(key).agg(F.max(depth_col).alias("depth"))


def top_per_group_to_depth(
    df: DataFrame,
    keys: Sequence[str],
    max_depth: int,
    order_by: Sequence[Column] | None = None,
    depth_col: str = "depth",
) -> DataFrame:
    """Apply :func:`top_per_group` with a per-group limit in ``depth_col``. Only large limits need a full ranking."""
    if max_depth < MAP_SIDE_LIMIT:
        ranked = top_per_group(df, keys, max_depth, order_by)
    else:
        df = materialise(df)
        needs_full_ranking = col(depth_col) >= MAP_SIDE_LIMIT
        window_ranked = top_per_group(
            df.filter(~needs_full_ranking), keys, MAP_SIDE_LIMIT - 1, order_by
        )
        ranked = window_ranked.unionByName(
            top_per_group(df.filter(needs_full_ranking), keys, max_depth, order_by)
        )
    return ranked.filter(col("rank") <= col(depth_col))


def top_overall(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the global top ``n`` rows with a 1-based ``rank``."""
    if n < MAP_SIDE_LIMIT:
        df = df.orderBy(*order_by).limit(n)
    return top_per_group(df, [], n, order_by)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Assign 1-based row numbers within groups of any size. ``order_by`` must not produce ties.

    A window would sort each group in a single task. Range partitioning instead spreads a
    large group over many partitions. Each row number is the row's position within its group
    in that partition plus the group's row count in preceding partitions.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = materialise(
        partitioned.withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("_part", *keys).agg(
        F.max("_row").alias("_last"), count("*").alias("_size")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_part"))
    offsets = partition_stats.select(
        "_part", *keys, (running_count - col("_last")).alias("_offset")
    )
    with_offsets = lookup_join(indexed, offsets, ["_part", *keys])
    return with_offsets.select(
        *df.columns, (col("_row") + col("_offset")).alias(rank_col)
    )


def forward_fill(
    df: DataFrame, key: str, order_by: Sequence[Column], column: str
) -> DataFrame:
    """Forward-fill nulls in ``column`` within groups of any size.

    As in :func:`number_rows`, a large group spans many partitions, so the last non-null value is carried across them.
    """
    partitioned = df.repartitionByRange(key, *order_by).sortWithinPartitions(
        key, *order_by
    )
    indexed = materialise(
        partitioned.withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    last_values = indexed.groupBy("_part", key).agg(
        max_by(column, when(isnotnull(column), col("_row"))).alias("_last")
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = last_values.select(
        "_part",
        key,
        last("_last", ignorenulls=True).over(preceding_window).alias("_handed"),
    )
    local_fill = last(column, ignorenulls=True).over(
        Window.partitionBy("_part", key).orderBy("_row")
    )
    return (
        indexed.join(carry_over, ["_part", key])
        .withColumn(column, coalesce(local_fill, "_handed"))
        .select(*df.columns)
    )


def collect_in_rank_order(value: Column, rank: str = "rank") -> Column:
    """Aggregate a group's values into an array ordered by rank. The group must be of bounded size."""
    return sort_array(collect_list(struct(col(rank), value.alias("value"))))["value"]


def nest(ranked: DataFrame, key: str) -> DataFrame:
    """Aggregate top-k rows into one list per key."""
    return ranked.groupBy(key).agg(
        collect_in_rank_order(struct("mid", "score")).alias("recs")
    )


def nest_in_pages(ranked: DataFrame, key: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate rankings of any length into lists of at most ``page_size`` entries, each with its ``first_rank``."""
    first_rank = (
        (col("rank") - (col("rank") - 1) % page_size).cast("int").alias("first_rank")
    )
    return ranked.groupBy(key, first_rank).agg(
        collect_in_rank_order(struct("mid", "score")).alias("recs")
    )


def head(lists: DataFrame, limit: Column | int) -> DataFrame:
    """Truncate lists, paginated or not, after rank ``limit``."""
    return lists.withColumn(
        "recs",
        F.slice("recs", 1, greatest(lit(limit) - _first_rank(lists) + 1, lit(0))),
    )


def unnest(lists: DataFrame, limit: Column | int | None = None) -> DataFrame:
    """Explode lists, paginated or not, into ranked rows up to rank ``limit``, preserving other columns."""
    other_cols = [name for name in lists.columns if name not in ("first_rank", "recs")]
    lists = lists if limit is None else head(lists, limit)
    exploded = lists.select(
        *other_cols,
        _first_rank(lists).alias("first_rank"),
        posexplode("recs").alias("place", "entry"),
    )
    return exploded.select(
        *other_cols,
        (col("first_rank") + col("place")).alias("rank"),
        "entry.mid",
        "entry.score",
    )


def drop_self_matches(lists: DataFrame, k: int) -> DataFrame:
    """Remove ``src_mid`` from its own list, keep the top ``k`` entries, and drop empty lists."""
    filtered_recs = F.slice(
        F.filter("recs", lambda entry: entry["mid"] != col("src_mid")), 1, k
    )
    return lists.select("src_mid", filtered_recs.alias("recs")).filter(size("recs") > 0)


def _first_rank(lists: DataFrame) -> Column:
    return col("first_rank") if "first_rank" in lists.columns else lit(1)
