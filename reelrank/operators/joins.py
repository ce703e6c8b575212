"""Joins and running totals that tolerate key skew."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelrank.runtime import core_count, fits_broadcast, materialise

# A key with fewer rows than this is never worth salting.
MIN_HOT_ROWS = 10_000
# Approximate sample size for hot key detection. The join itself always uses every row.
_CENSUS_ROWS = 1_000_000
MAX_LISTED_IDS = 1000


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to ``table``.

    Spark broadcasts a table that is small enough. Otherwise adaptive query execution (AQE)
    splits a hot key over many tasks, but only if the join has its own shuffles: it skips the
    optimisation when an aggregation before or after the join shares them. Joining on an extra
    column derived from the key prevents that sharing and matches the same rows.
    """
    key_hash = expr(f"hash(CAST(`{keys[0]}` AS string))")
    joined = df.withColumn("_route", key_hash).join(
        table.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    census: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`lookup_join` on an integer key, salting hot keys for expensive per-row work downstream.

    AQE detects skew from a task's input bytes, and cannot see that every row will be
    multiplied by a vector or exploded into a list. So unless the table is small enough to
    broadcast, hot keys are detected first, using ``census`` if that is cheaper to scan than
    ``df``. Each is spread over a number of tasks proportional to its share of the rows.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), key, how)
    salt_counts = _find_hot_keys(df if census is None else census, key)
    if not salt_counts:
        return lookup_join(df, table, [key], how)
    salt_count_map = map_from_arrays(
        lit(list(salt_counts)).cast("array<bigint>"), lit(list(salt_counts.values()))
    )
    n_salts = when(col(key).isin(*salt_counts), salt_count_map[col(key)]).otherwise(1)
    salted = df.withColumn(
        "_salt", pmod(F.hash(*df.columns, spark_partition_id()), n_salts)
    )
    replicated = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    # Force a sort-merge join: broadcasting the salted side would put a hot key back in the one task with its table row.
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``. Null keys never match."""
    return lookup_join(df, keys_df.select(*keys).distinct(), keys, "left_semi")


def hash_bucket(column: str, n_buckets: int) -> Column:
    """Return the hash bucket of a key, independent of the width of its type."""
    return pmod(xxhash64(col(column).cast("string")), lit(n_buckets))


@dataclass(frozen=True)
class KeyFilter:
    """A reusable filter that applies :func:`semi_join`, or an equivalent ``condition`` if one is set."""

    wanted: DataFrame
    keys: Sequence[str]
    condition: Column | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        return (
            semi_join(df, self.wanted, self.keys)
            if self.condition is None
            else df.filter(self.condition)
        )

    def buckets(self, column: str, n_buckets: int) -> list[int]:
        """Return the hash buckets that can contain a matching value of the given key column."""
        return [
            bucket
            for (bucket,) in self.wanted.select(hash_bucket(column, n_buckets))
            .distinct()
            .collect()
        ]


def build_key_filter(keys_df: DataFrame, keys: Sequence[str]) -> KeyFilter:
    """Build a filter that keeps the rows whose key occurs in ``keys_df``."""
    return KeyFilter(keys_df, keys)


def build_id_filter(keys_df: DataFrame, key: str) -> KeyFilter:
    """Build a filter like :func:`build_key_filter` for one integer key, using a plain ``IN`` list for a small batch.

    The list needs no join and is pushed down to the file reader, which skips pages of a sorted table that lack the ids.
    """
    ids = keys_df.select(key).dropna().distinct().take(MAX_LISTED_IDS + 1)
    if not 0 < len(ids) <= MAX_LISTED_IDS:
        return build_key_filter(keys_df, [key])
    return KeyFilter(
        keys_df, [key], expr(f"{key} IN ({', '.join(f'{value}L' for (value,) in ids)})")
    )


def anti_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``keys_df``. Null keys never match."""
    return lookup_join(df, keys_df.select(*keys).distinct(), keys, "left_anti")


def dictionary_encode(
    df: DataFrame, column: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Assign an id to each distinct value of a column, so that duplicate values are processed only once.

    Returns the rows with ``column`` replaced by the id column ``name``, and the value-to-id dictionary.
    """
    dictionary = materialise(
        df.select(column).distinct().withColumn(name, monotonically_increasing_id())
    )
    return lookup_join(df, dictionary, [column]).drop(column), dictionary


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def adjust_totals(
    totals: DataFrame,
    keys: Sequence[str],
    added: DataFrame,
    removed: DataFrame | None = None,
) -> DataFrame:
    """Return ``totals`` plus ``added`` minus ``removed``, per key. Every non-key column of ``added`` is a measure."""
    measures = [name for name in added.columns if name not in keys]
    dfs = [totals.select(*keys, *measures), added]
    if removed is not None:
        dfs.append(
            removed.select(*keys, *((-col(name)).alias(name) for name in measures))
        )
    return (
        union_by_name(*dfs)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def _find_hot_keys(df: DataFrame, key: str) -> dict[int, int]:
    """Estimate how many evenly sized partitions each key would fill, for the hot keys that fill more than one."""
    n_partitions = 16 * core_count(df)
    keys_df = df.select(key)
    n_rows = keys_df.count()
    if n_rows < MIN_HOT_ROWS:
        return {}
    fraction = min(1.0, _CENSUS_ROWS / n_rows)
    key_counts = (
        keys_df.dropna()
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg((count("*") / fraction).alias("size"))
    )
    # Fewer than n_partitions keys can each fill more than one partition, which bounds the collect to the driver.
    hot_keys = key_counts.filter(col("size") > max(n_rows / n_partitions, MIN_HOT_ROWS))
    return dict(
        hot_keys.select(key, ceil(col("size") * n_partitions / n_rows)).collect()
    )
