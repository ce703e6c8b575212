"""Build a global capture index, ordered by URL key and time, with an external merge sort.

Each task that reads archives sorts its own captures into a *run*. The runs are then
range-partitioned into ranges of bounded size, and one task per range merges its slices of all
runs with a loser tree. Concatenating the ranges gives the full index. A heavily skewed URL
simply spans several ranges.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    unix_micros,
    when,
)

from reelrank.llm.frames import checkpoint_table, temporary_tables, with_prefix_sums
from reelrank.operators.joins import lookup_join
from reelrank.runtime import core_count

ENTRIES_PER_RANGE = 200_000
# The archive file and offset are the final tie-breakers, making the sort key unique.
_ORDER = ("url_key", "time_key", "id_key", "record_id", "file", "offset")
_URL = (
    r"^(?:[a-z][a-z0-9+.-]*+://)?(?:[^/?#@]*+@)?(?:www\.)?(?<host>[^/?#:]*+)"
    r"(?::(?:80|443)\b)?(?<port>[^/?#]*+)(?<path>[^?#]*+)\??(?<query>[^#]*+)"
)


def url_key(url: Column) -> Column:
    """A key that sorts a site's pages together: ``HTTP://www.Example.org:80/a/?y&x#z`` gives ``org,example)/a?x&y``.

    Scheme, credentials, ``www.``, default port, final slash, fragment, case and the order of parameters
    make no difference. A null url has the empty key.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL, group) for group in range(1, 5)
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    sorted_query = when(
        query != "", concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
    )
    key = concat(reversed_host, port, lit(")/"), regexp_replace(path, r"\A/|/\z", ""))
    return concat_ws("", key, sorted_query)


def build_capture_index(records: DataFrame) -> DataFrame:
    """Index the records from :func:`reelrank.llm.warc.read_archives`, read without payloads.

    Adds ``url_key``, a 0-based global ``position`` ordered by key, time and page id, a 1-based
    ``capture_number`` within the key, and the key's total ``n_captures``. A revisit also gets
    the ``payload_bytes`` of the response it references, and that response's page id as ``refers_to``.
    Null page ids sort last among ties; duplicate records get adjacent positions.
    """
    with temporary_tables(records.sparkSession) as stage:
        runs = stage(_build_sorted_runs(records))
        merged = checkpoint_table(
            _merge_runs(
                runs, max(core_count(runs), runs.count() // ENTRIES_PER_RANGE + 1)
            )
        )
    range_sizes = merged.groupBy("range").agg(count("*").alias("size"))
    range_offsets = with_prefix_sums(
        range_sizes, [col("range")], {"start": col("size")}
    )
    index = merged.join(range_offsets, "range").select(
        *records.columns, "url_key", expr("start + place AS position")
    )
    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("n_captures")
    )
    numbered = lookup_join(index, url_stats, ["url_key"]).withColumn(
        "capture_number", expr("position - first + 1")
    )
    return _resolve_revisits(numbered.drop("first"), merged)


def merge_sorted(runs: Sequence[Iterable]) -> Iterator:
    """Perform a k-way merge of sorted runs with a loser tree, using one comparison per item per level.

    Each internal node stores the run that lost its comparison. After the winning run yields an
    item, only the comparisons on the path from its leaf to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    k = len(runs)
    heads = [next(iterator, None) for iterator in iterators]

    def sorts_before(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or heads[a] < heads[b])

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + k) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _build_sorted_runs(records: DataFrame) -> DataFrame:
    sort_keys = {
        "url_key": url_key(col("url")),
        "time_key": unix_micros("captured_at"),
        "id_key": coalesce("page_id", lit(2**63 - 1)),
    }
    sorted_records = records.withColumns(sort_keys).sortWithinPartitions(*_ORDER)
    return sorted_records.withColumns(
        {"run": spark_partition_id(), "place": monotonically_increasing_id()}
    )


def _merge_runs(runs: DataFrame, n_ranges: int) -> DataFrame:
    """Range-partition and merge the runs, giving each entry a ``range`` id and its position in it as ``place``."""
    slices = runs.repartitionByRange(n_ranges, *_ORDER).sortWithinPartitions(
        "run", "place"
    )
    slices = slices.withColumn("range", spark_partition_id())
    return slices.mapInArrow(_merge_slices, slices.schema)


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batches := list(batches)):
        return
    entries = pa.Table.from_batches(batches)
    sort_keys = list(
        zip(*(entries[name].to_pylist() for name in _ORDER), range(len(entries)))
    )
    run_offsets = [
        0,
        *(np.flatnonzero(np.diff(entries["run"].to_numpy())) + 1),
        len(entries),
    ]
    order = [
        key[-1]
        for key in merge_sorted(
            [sort_keys[start:end] for start, end in pairwise(run_offsets)]
        )
    ]
    place_idx = entries.schema.get_field_index("place")
    yield from entries.take(order).set_column(
        place_idx, entries.field(place_idx), [np.arange(len(order))]
    ).to_batches()


def _resolve_revisits(index: DataFrame, records: DataFrame) -> DataFrame:
    responses = records.filter(col("record_type") == "response").select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
    )
    revisits = index.filter(col("record_type") == "revisit").drop("payload_bytes")
    resolved = lookup_join(revisits, responses.distinct(), ["refers_to_record"], "left")
    return index.filter(col("record_type") == "response").unionByName(
        resolved, allowMissingColumns=True
    )
