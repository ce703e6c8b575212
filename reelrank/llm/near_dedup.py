"""Detect near duplicates by the Jaccard similarity of word shingles, using bottom-k MinHash sketches.

A text's sketch is the ``k`` lowest hashes of its shingles under a single hash function. Similar
texts share most of these hashes, so they appear in the same posting lists. Indexing each text
under only its rarest hashes (prefix filtering) is sufficient and excludes boilerplate. The ``k``
lowest hashes of two merged sketches are a random sample of the union and estimate the similarity.
Candidates that pass this estimate are verified exactly against their full shingle sets.
"""

import math
import string
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    isnull,
    least,
    lit,
    size,
    to_json,
    when,
    xxhash64,
)

from reelrank.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_ngrams,
    hash_strings,
    sizes_to_offsets,
    sorted_distinct,
    split_words,
)
from reelrank.llm.frames import (
    document_id,
    join_by_size,
    checkpoint_table,
    temporary_tables,
    make_text_udf,
    row_struct,
)
from reelrank.llm.linking import (
    build_text_nodes,
    filter_shared_postings,
    text_digest,
    assign_clusters,
)
from reelrank.operators.joins import lookup_join

_WHITESPACE_BYTES = string.whitespace.encode()


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that link two texts if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words has
    one shingle, and a text with no words has none. ``risk`` bounds the false negative probability for
    a pair exactly at the threshold; it falls steeply for more similar pairs, and is zero for small sets.
    """

    width: int = 5
    percent: int = 80
    sketch_size: int = 96
    risk: float = 1e-6

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.percent <= 100
            or self.max_unshared >= self.sketch_size
        ):
            raise ValueError(f"Sketches cannot find the pairs of {self}.")

    @property
    def max_unshared(self) -> int:
        """The limit on unshared hashes in a linked pair's union sketch, exceeded with probability at most ``risk``."""
        k = self.sketch_size
        max_distance = 1 - self.percent / 100
        binomial_probs = (
            math.comb(k, n) * max_distance**n * (1 - max_distance) ** (k - n)
            for n in range(k, 0, -1)
        )
        return sum(tail_prob > self.risk for tail_prob in accumulate(binomial_probs))


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    A text with no words is never linked, even to an identical text. Each row is matched on its own
    text, even if ids are duplicated. Rows with a null id are included, but ``component_id`` is null
    only if the component consists entirely of such rows. Other columns are ignored.
    """
    rows = lookup_join(
        docs.select(document_id(), text_digest()),
        _cluster_texts(docs, config),
        ["digest"],
    )
    component_id = when(col("n_shingles") > 0, col("class_id")).otherwise(col("doc_id"))
    return rows.select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each component of :func:`find_near_duplicates`.

    The row with the lowest id is kept, nulls last; ties and duplicate rows are resolved by row
    content. All rows with no words are kept.
    """
    duplicate_texts = _cluster_texts(docs, config).filter(
        (col("n_shingles") > 0) & ((col("n_rows") > 1) | ~col("is_head"))
    )
    duplicate_lookup = duplicate_texts.select("digest", "first_id", "is_head")
    rows = join_by_size(
        docs.select(row_struct(), document_id(), text_digest()),
        duplicate_lookup,
        "digest",
        "left",
    )
    tied_rows = rows.filter(col("is_head") & col("doc_id").eqNullSafe(col("first_id")))
    row_number = F.row_number().over(
        Window.partitionBy("digest").orderBy(xxhash64(to_json("row")))
    )
    representatives = tied_rows.select("row", row_number.alias("place")).filter(
        col("place") == 1
    )
    return (
        rows.filter(isnull("is_head"))
        .select("row")
        .union(representatives.select("row"))
        .select("row.*")
    )


def _cluster_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Cluster the distinct texts and checkpoint each digest with its cluster assignment."""
    max_unshared = config.max_unshared
    sketch_udf = make_text_udf(
        lambda texts: _compute_sketches(texts, config),
        "struct<n_shingles: bigint, lowest: array<bigint>>",
    )
    with temporary_tables(docs.sparkSession) as stage:
        nodes = build_text_nodes(docs, sketch_udf, stage)
        clusters = assign_clusters(
            docs,
            nodes,
            filter_shared_postings(stage(_build_prefix_postings(nodes, config))),
            lambda sketches: _make_sketch_matcher(sketches, config, max_unshared),
            lambda texts: _make_jaccard_matcher(texts, config),
            stage,
        )
        return checkpoint_table(
            clusters.select(
                "digest",
                "summary.n_shingles",
                "n_rows",
                "first_id",
                "class_id",
                "is_head",
            )
        )


def _build_prefix_postings(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build the prefix-filtered postings.

    A text shares at least ``min_overlap`` hashes with any match, so its ``min_overlap - 1`` most frequent can be skipped.
    """
    max_difference = expr(
        f"summary.n_shingles * {100 - config.percent} DIV {config.percent}"
    )
    min_overlap = size("summary.lowest") - least(
        max_difference, lit(config.max_unshared)
    )
    postings = filter_shared_postings(
        nodes.select("node", explode("summary.lowest").alias("list"))
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("list_size"), "list")
    )
    ranked = postings.select("node", "list", frequency_rank.alias("commonness"))
    ranked = ranked.join(
        nodes.select("node", "weight", min_overlap.alias("needed")), "node"
    )
    return ranked.filter(col("commonness") >= col("needed")).select(
        "list", "node", "weight"
    )


def _compute_sketches(texts: pa.Array, config: SimilarityConfig) -> pa.StructArray:
    words, offsets = split_words(texts, _WHITESPACE_BYTES)
    word_hashes = hash_strings(words)
    ngram_hashes = hash_ngrams(word_hashes, config.width)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        is_short = end - start < config.width
        shingles = (
            hash_ngrams(word_hashes[start:end], end - start)
            if is_short
            else ngram_hashes[start : end - config.width + 1]
        )
        shingle_sets.append(sorted_distinct(shingles.view(np.int64)))
    set_sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    min_hashes = np.concatenate(
        [shingles[: config.sketch_size] for shingles in shingle_sets]
    )
    return to_struct_array(
        n_shingles=set_sizes,
        lowest=to_list_array(
            sizes_to_offsets(np.minimum(set_sizes, config.sketch_size)), min_hashes
        ),
    )


def _make_sketch_matcher(
    sketches: pa.StructArray, config: SimilarityConfig, max_unshared: int
):
    """Return a predicate that uses the union sketch of two texts to check whether they could meet the threshold."""
    k = config.sketch_size
    set_sizes = sketches.field("n_shingles").to_numpy()
    min_hashes = sketches.field("lowest")
    unique_hashes, hash_ids = np.unique(
        min_hashes.flatten().to_numpy(), return_inverse=True
    )
    sketch_sizes = np.minimum(set_sizes, k)
    positions = np.arange(k)
    sketch_matrix = np.full((len(set_sizes), k), len(unique_hashes))
    sketch_matrix[positions < sketch_sizes[:, None]] = hash_ids

    def is_candidate(node: int, others: np.ndarray) -> np.ndarray:
        node_mask = np.zeros(len(unique_hashes) + 1, bool)
        node_mask[sketch_matrix[node, : sketch_sizes[node]]] = True
        other_sketches = sketch_matrix[others]
        is_shared = node_mask[other_sketches]
        cumulative_shared = np.cumsum(is_shared, axis=1)
        union_rank = (
            positions + np.cumsum(node_mask)[other_sketches] - cumulative_shared
        )
        n_union = np.minimum(
            sketch_sizes[node] + sketch_sizes[others] - cumulative_shared[:, -1], k
        )
        n_unshared = n_union - np.count_nonzero(is_shared & (union_rank < k), axis=1)
        max_difference = (
            (set_sizes[node] + set_sizes[others])
            * (100 - config.percent)
            // (100 + config.percent)
        )
        return (n_unshared <= np.minimum(max_difference, max_unshared)) & (
            abs(set_sizes[node] - set_sizes[others]) <= max_difference
        )

    return is_candidate


def _make_jaccard_matcher(texts: pa.Array, config: SimilarityConfig):
    """Return a predicate that checks whether the exact Jaccard similarity of two texts meets the threshold."""
    shingle_sets, n_shingles = _encode_shingles(texts, config.width)
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])

    def meets_threshold(node: int, others: np.ndarray) -> np.ndarray:
        node_mask = np.zeros(n_shingles, bool)
        node_mask[shingle_sets[node]] = True
        is_shared = node_mask[np.concatenate([shingle_sets[other] for other in others])]
        n_shared = np.add.reduceat(
            is_shared, sizes_to_offsets(set_sizes[others])[:-1], dtype=np.int64
        )
        return 100 * n_shared >= config.percent * (
            set_sizes[node] + set_sizes[others] - n_shared
        )

    return meets_threshold


def _encode_shingles(texts: pa.Array, width: int) -> tuple[list[np.ndarray], int]:
    """Return each text's set of shingle ids and the total number of ids. Ids are dictionary-encoded, not hashed."""
    words, offsets = split_words(texts, _WHITESPACE_BYTES)
    encoded = words.dictionary_encode()
    base = len(encoded.dictionary) + 1
    # Zero-pad each text so that one shorter than the shingle width still yields a single shingle.
    padded = np.insert(
        encoded.indices.to_numpy().astype(np.int64) + 1,
        np.repeat(offsets[1:], width - 1),
        0,
    )
    starts = offsets[:-1] + (width - 1) * np.arange(len(texts))
    shingle_ids = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        if (int(shingle_ids.max()) + 1) * base >= 2**63:
            shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
        shingle_ids = shingle_ids * base + padded[shift : shift + len(shingle_ids)]
    unique_ids, shingle_ids = np.unique(shingle_ids, return_inverse=True)
    shingle_counts = np.maximum(np.diff(offsets) - width + 1, 1)
    return [
        sorted_distinct(shingle_ids[start : start + n])
        for start, n in zip(starts, shingle_counts)
    ], len(unique_ids)
