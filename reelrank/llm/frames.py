"""Shared DataFrame helpers for the corpus operators: keys, intermediate tables, joins and prefix sums."""

import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from reelrank.llm.arrays import SLICE_BYTES, iter_text_slices
from reelrank.operators.joins import lookup_join
from reelrank.runtime import scratch_folder, scratch_path, shuffles_released

# A table is broadcast only if the uncompressed size of its values is within this limit.
MAX_BROADCAST_BYTES = 32 << 20

Stage = Callable[[DataFrame], DataFrame]


def normalised_text(column: str = "text") -> Column:
    """Return a text column as non-null, valid UTF-8, as the kernels require."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Return a document key that tolerates null or duplicate ids. Rows with the same id and text share a key."""
    return struct(document_id(), xxhash64(normalised_text()).alias("text_hash")).alias(
        "row_key"
    )


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return struct("*").alias("row")


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of whole texts to bound its memory usage."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, slice_bytes):
                yield kernel(texts[row_slice])
        # The Python worker is reused, so release this task's memory for the executor's later tasks.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic, or Spark may push a filter on the result below the projection and run the kernel twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class, so that executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def checkpoint_table(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to ``path`` or the shared checkpoint folder, release its shuffle files, and read it back."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "stage")
    with shuffles_released(spark):
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a :func:`checkpoint_table` wrapper whose tables are deleted when the context exits."""
    table_ids = count()
    with scratch_folder(spark, "temporary") as folder:
        yield lambda df: checkpoint_table(df, f"{folder}/{next(table_ids)}")


def is_broadcastable(table: DataFrame) -> bool:
    """Scan a checkpointed table and return whether its estimated size is within :data:`MAX_BROADCAST_BYTES`."""
    return (
        table.agg(F.sum(_estimate_bytes(struct("*"), table.schema))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def join_by_size(
    df: DataFrame, table: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a checkpointed table: broadcast it if small, else use a shuffle join that splits hot keys."""
    return (
        df.join(broadcast(table), key, how)
        if is_broadcastable(table)
        else lookup_join(df, table, [key], how)
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column], measures: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each named measure, holding its sum over all preceding rows.

    Rows are range-partitioned, so this scales to any table size. Only the per-partition totals
    pass through a single task and are broadcast.
    """
    partitioned_df = checkpoint_table(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("_range").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = totals_df.select(
        "_range",
        *(
            zeroifnull(F.sum(name).over(preceding_ranges)).alias(name)
            for name in measures
        ),
    )
    prefix_sums = {
        name: col(name) + zeroifnull(F.sum(measure).over(preceding_rows))
        for name, measure in measures.items()
    }
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    word_size = lit(8).cast("bigint")
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            word_size,
        )
    if isinstance(kind, ArrayType):
        return coalesce(
            aggregate(
                value,
                word_size,
                lambda acc, item: acc + _estimate_bytes(item, kind.elementType),
            ),
            word_size,
        )
    if isinstance(kind, StringType | BinaryType):
        return word_size + zeroifnull(octet_length(value))
    return word_size
