"""Line-level deduplication: keep boilerplate lines that occur in many documents in only one of them.

A pair of Bloom filters identifies candidate lines that may occur in more than one document. Only
the candidates are shuffled, to get exact counts by text and choose the document that keeps them.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    length,
    lit,
    lower,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from reelrank.llm.bloom import DuplicateBloomFilter
from reelrank.llm.frames import (
    Stage,
    is_broadcastable,
    join_by_size,
    row_key,
    checkpoint_table,
    temporary_tables,
    normalised_text,
)
from reelrank.operators.joins import lookup_join


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    descending: bool = False,
) -> DataFrame:
    """Drop repeated lines and return each document's ``doc_id``, ``n_lines``, ``n_dropped`` and remaining ``text``.

    Text is split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased. If a key has at least ``min_chars`` characters and occurs in at
    least ``min_documents`` documents, its lines are kept only in the document with the lowest
    id, or the highest if ``descending`` is set.

    A null or empty text counts as one empty line. Rows with the same id count as one document,
    as do all rows with a null id, which always sort last. Other columns are ignored.
    """
    if min_documents < 2:
        raise ValueError("A line repeats only if at least two documents hold it.")
    split_docs = docs.select(row_key(), split(normalised_text(), "\n").alias("lines"))
    with temporary_tables(docs.sparkSession) as stage:
        candidates = stage(_find_candidate_lines(split_docs, min_chars, stage))
        duplicates = _find_duplicate_lines(candidates, min_documents, descending)
        dropped_by_row = checkpoint_table(
            duplicates.groupBy("row_key").agg(collect_set("place").alias("dropped"))
        )
    dropped_positions = coalesce("dropped", array().cast("array<int>"))
    kept_positions = array_except(
        sequence(lit(0), size("lines") - 1), dropped_positions
    )
    return join_by_size(split_docs, dropped_by_row, "row_key", "left").select(
        "row_key.doc_id",
        size("lines").cast("bigint").alias("n_lines"),
        size(dropped_positions).cast("bigint").alias("n_dropped"),
        array_join(
            transform(kept_positions, lambda pos: col("lines")[pos]), "\n"
        ).alias("text"),
    )


def _find_candidate_lines(
    split_docs: DataFrame, min_chars: int, stage: Stage
) -> DataFrame:
    """Return the ``row_key``, position (``place``) and ``key`` of every line that may also occur in another row."""
    hashed = stage(
        split_docs.select(
            "row_key",
            transform("lines", lambda line: _hash_line(line, min_chars)).alias(
                "hashes"
            ),
        )
    )
    distinct_row_hashes = hashed.select(
        explode(array_distinct("hashes")).alias("hash")
    ).dropna()
    bloom_filter = DuplicateBloomFilter(distinct_row_hashes.count())
    filter_blocks = stage(bloom_filter.fill(distinct_row_hashes))
    if is_broadcastable(filter_blocks):
        lines = split_docs.select("row_key", posexplode("lines").alias("place", "line"))
        candidates = bloom_filter.suspects(
            lines.withColumn("hash", _hash_line(col("line"), min_chars)),
            broadcast(filter_blocks),
        )
    else:
        # Too large to broadcast: shuffle the hashes to the filter blocks, then join matching positions back to their documents.
        probes = hashed.select("row_key", posexplode("hashes").alias("place", "hash"))
        matches = (
            bloom_filter.suspects(probes, filter_blocks)
            .groupBy("row_key")
            .agg(collect_set("place").alias("places"))
        )
        matched_lines = transform(
            "places",
            lambda pos: struct(pos.alias("place"), col("lines")[pos].alias("line")),
        )
        candidates = lookup_join(split_docs, matches, ["row_key"]).select(
            "row_key", inline(matched_lines)
        )
    key = translate(
        _trim_line(col("line")), string.ascii_uppercase, string.ascii_lowercase
    )
    return candidates.select("row_key", "place", key.alias("key"))


def _find_duplicate_lines(
    candidates: DataFrame, min_documents: int, descending: bool
) -> DataFrame:
    """Return the candidates that occur in at least ``min_documents`` documents, excluding the document that keeps them."""
    key_docs = candidates.select("key", "row_key.doc_id").distinct()
    first_id_agg = F.max if descending else F.min
    key_stats = key_docs.groupBy("key").agg(
        count("*").alias("n_documents"), first_id_agg("doc_id").alias("keeper")
    )
    confirmed = lookup_join(
        candidates, key_stats.filter(col("n_documents") >= min_documents), ["key"]
    )
    return confirmed.filter(~col("row_key.doc_id").eqNullSafe(col("keeper")))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(string.whitespace))


def _hash_line(line: Column, min_chars: int) -> Column:
    """Hash a line so that equal keys have equal hashes, or return null if its key is shorter than ``min_chars``.

    Lowercasing all letters is faster than lowercasing only A-Z, and can only add false positives.
    """
    return when(
        length(_trim_line(line)) >= min_chars, xxhash64(lower(_trim_line(line)))
    )
