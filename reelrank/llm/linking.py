"""Cluster verified near duplicates from posting lists of similar texts, without materialising candidate pairs.

Each distinct text is one *node*. Two nodes are linked if they share a posting list, their summaries
pass a cheap *prefilter*, and their full texts pass *verification*. Clusters are the connected components.

Nodes are compared in *tiles* of bounded size, each of which returns only a spanning forest.
A fast pass assigns every node to at most two tiles, which is enough to connect a group of near
duplicates of any size. A posting list is resolved once all its nodes are in one cluster. A final
exhaustive pass gives a common tile to every pair of nodes that share a posting list but not a
cluster, so no link is missed.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from reelrank.llm.components import connected_components, relabel
from reelrank.llm.frames import Stage, document_id, join_by_size, normalised_text
from reelrank.operators.joins import lookup_join

# A tile has at most four blocks. A block holds about BLOCK_NODES nodes, or fewer if their texts reach BLOCK_BYTES.
BLOCK_NODES, BLOCK_BYTES = 256, 2 << 20
# Fast passes repeat, as long as they halve its cost, until the exhaustive pass needs at most this many assignments per node.
_TILE_ASSIGNMENTS_PER_NODE = 8

# Takes a tile's values and returns a predicate that maps a node's index and other nodes' indices to a mask of matches.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256, used as its key."""
    return unhex(substring(sha2(normalised_text(), 256), 1, 32)).alias("digest")


def build_text_nodes(
    docs: DataFrame, summarise: Callable[[Column], Column], stage: Stage
) -> DataFrame:
    """Stage one ``node`` per distinct text, with ``digest``, ``summary``, ``weight``, ``n_rows`` and ``first_id``."""
    weight = least(
        greatest(octet_length(normalised_text()) / BLOCK_BYTES, lit(1 / BLOCK_NODES)),
        lit(1.0),
    )
    rows = docs.select(
        document_id(),
        text_digest(),
        weight.alias("weight"),
        summarise(normalised_text()).alias("summary"),
    )
    distinct_texts = rows.groupBy("digest", "weight").agg(
        first("summary").alias("summary"),
        count("*").alias("n_rows"),
        F.min("doc_id").alias("first_id"),
    )
    return stage(distinct_texts.withColumn("node", monotonically_increasing_id()))


def filter_shared_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings whose ``list`` has more than one entry, and add its ``list_size``."""
    list_sizes = postings.groupBy("list").agg(count("*").alias("list_size"))
    return lookup_join(postings, list_sizes.filter(col("list_size") > 1), ["list"])


def assign_clusters(
    docs: DataFrame,
    nodes: DataFrame,
    postings: DataFrame,
    prefilter: Matcher,
    verify: Matcher,
    stage: Stage,
) -> DataFrame:
    """Add each node's ``class_id``, the lowest document id in its cluster, and flag the representative with ``is_head``.

    ``postings`` holds the ``list``, ``node`` and ``weight`` of every entry in a shared posting list.
    """
    labelled_postings = stage(
        postings.select("list", "node", "weight", col("node").alias("label"))
    )
    candidates = _get_candidates(docs, nodes, labelled_postings, stage)
    labels = candidates.select("node", col("node").alias("label"))
    budget = _TILE_ASSIGNMENTS_PER_NODE * candidates.count()
    assignments = _assign_initial_tiles(labelled_postings)
    is_final_pass = False
    cost = math.inf
    while cost:
        components = connected_components(
            _find_verified_edges(assignments, candidates, prefilter, verify, stage),
            stage,
        )
        labels = relabel(labels, "label", components)
        if is_final_pass:
            break
        labelled_postings = stage(
            _get_unresolved_postings(
                relabel(
                    labelled_postings.drop("circle", "is_outsider"), "label", components
                )
            )
        )
        blocks = stage(_assign_blocks(labelled_postings))
        previous_cost = cost
        cost = blocks.agg(F.sum("n_partners")).first()[0]
        is_final_pass = not cost or cost <= budget or cost > previous_cost / 2
        assignments = (
            _assign_exhaustive_tiles(blocks)
            if is_final_pass
            else _assign_initial_tiles(labelled_postings)
        )
    return _assign_cluster_ids(
        nodes,
        stage(candidates.select("node", "digest", "first_id").join(labels, "node")),
    )


def _get_candidates(
    docs: DataFrame, nodes: DataFrame, postings: DataFrame, stage: Stage
) -> DataFrame:
    """Return the nodes that appear in any posting list, joined with their texts."""
    candidate_nodes = stage(
        join_by_size(
            nodes, stage(postings.select("node").distinct()), "node", "left_semi"
        )
    )
    texts = docs.select(text_digest(), normalised_text().alias("text"))
    candidate_texts = join_by_size(
        texts, candidate_nodes.select("digest"), "digest", "left_semi"
    ).dropDuplicates(["digest"])
    return stage(candidate_nodes.join(candidate_texts, "digest"))


def _assign_initial_tiles(postings: DataFrame) -> DataFrame:
    """Assign tiles for a fast pass, grouping nodes by the lowest label in their posting lists.

    A large group (``circle``) is hash-partitioned with two different salts, so that its tiles overlap.
    """
    min_labels = postings.groupBy("list").agg(F.min("label").alias("head"))
    node_groups = (
        lookup_join(postings, min_labels, ["list"])
        .groupBy("node", "label", "weight")
        .agg(F.min("head").alias("circle"))
    )
    tile_counts = node_groups.groupBy("circle").agg(
        ceil(F.sum("weight") / 2).alias("n_tiles")
    )
    buckets = [pmod(xxhash64("node", lit(salt)), col("n_tiles")) for salt in range(2)]
    tiles = array_distinct(array(*(xxhash64("circle", bucket) for bucket in buckets)))
    return lookup_join(node_groups, tile_counts, ["circle"]).select(
        explode(tiles).alias("tile"), "node", "label"
    )


def _get_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of lists that still span multiple clusters.

    ``is_outsider`` flags the postings outside their list's largest cluster. Lists with mostly
    the same nodes form one group (``circle``), within which each node is assigned only once.
    """
    clusters = postings.groupBy("list", "label").agg(
        F.sum("weight").alias("weight"), F.min("node").alias("head")
    )
    largest_cluster = F.max(struct("weight", "label", "head")).alias("largest")
    unresolved_lists = (
        clusters.groupBy("list")
        .agg(largest_cluster, count("*").alias("n_classes"))
        .filter(col("n_classes") > 1)
    )
    group_key = when(col("largest.weight") > 1, col("largest.label")).otherwise(
        col("largest.head")
    )
    is_outsider = col("label") != col("largest.label")
    return lookup_join(postings, unresolved_lists, ["list"]).select(
        *postings.columns, group_key.alias("circle"), is_outsider.alias("is_outsider")
    )


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks, numbering the blocks of ``is_outsider`` nodes first.

    Those blocks must be compared with every other block; the rest need no comparison with each other.
    """
    nodes = postings.groupBy("circle", "node", "label", "weight").agg(
        F.max("is_outsider").alias("is_outsider")
    )
    is_outsider = col("is_outsider")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    node_hash = xxhash64("node")
    block_counts = nodes.groupBy("circle").agg(
        ceil(F.sum(when(is_outsider, col("weight")))).alias("n_outer"),
        ceil(F.sum(when(~is_outsider, col("weight")))).alias("n_inner"),
    )
    return lookup_join(nodes, block_counts, ["circle"]).select(
        "circle",
        "node",
        "label",
        when(is_outsider, pmod(node_hash, n_outer))
        .otherwise(n_outer + pmod(node_hash, n_inner))
        .alias("block"),
        when(is_outsider, n_outer + n_inner - 1).otherwise(n_outer).alias("n_partners"),
    )


def _assign_exhaustive_tiles(blocks: DataFrame) -> DataFrame:
    replicated = blocks.withColumn(
        "turn", explode(sequence(lit(0), col("n_partners") - 1))
    )
    other_block = col("turn") + (col("turn") >= col("block")).cast("int")
    tile = xxhash64(
        "circle", least("block", other_block), greatest("block", other_block)
    )
    return replicated.select(tile.alias("tile"), "node", "label")


def _find_verified_edges(
    assignments: DataFrame,
    candidates: DataFrame,
    prefilter: Matcher,
    verify: Matcher,
    stage: Stage,
) -> DataFrame:
    """Stage the edges between labels verified within each tile. Texts are joined only for nodes that pass the prefilter."""

    def prefilter_tile(tile: pa.Table) -> pa.Table:
        has_match = _has_candidate_match(
            tile["label"].to_numpy(), prefilter(tile["summary"].combine_chunks())
        )
        return tile.select(["tile", "node", "label"]).filter(has_match)

    def verify_tile(tile: pa.Table) -> pa.Table:
        old_labels = tile["label"].to_numpy()
        new_labels = _merge_linked_labels(
            old_labels,
            prefilter(tile["summary"].combine_chunks()),
            verify(tile["text"].combine_chunks()),
        )
        return (
            pa.table({"a": old_labels, "b": new_labels})
            .filter(old_labels != new_labels)
            .group_by(["a", "b"])
            .aggregate([])
        )

    with_summaries = lookup_join(
        assignments, candidates.select("node", "summary"), ["node"]
    )
    prefiltered = with_summaries.groupBy("tile").applyInArrow(
        prefilter_tile, "tile bigint, node bigint, label bigint"
    )
    with_texts = lookup_join(
        prefiltered, candidates.select("node", "summary", "text"), ["node"]
    )
    return stage(
        with_texts.groupBy("tile").applyInArrow(verify_tile, "a bigint, b bigint")
    )


def _has_candidate_match(labels: np.ndarray, prefilter: Callable) -> np.ndarray:
    """Return a mask of the nodes that pass the prefilter with at least one node from another cluster."""
    has_match = np.zeros(len(labels), bool)
    is_active = np.ones(len(labels), bool)
    for node in range(len(labels)):
        others = (
            np.flatnonzero(is_active & (labels != labels[node]))
            if not has_match[node]
            else []
        )
        if len(others):
            matches = others[prefilter(node, others)]
            has_match[matches] = True
            has_match[node] = is_active[node] = len(matches) > 0
    return has_match


def _merge_linked_labels(
    labels: np.ndarray, prefilter: Callable, verify: Callable
) -> np.ndarray:
    """Return the labels after merging the clusters of linked nodes. Nodes already in the same cluster are not compared."""
    labels = labels.copy()
    for node in range(len(labels) - 1):
        others = node + 1 + np.flatnonzero(labels[node + 1 :] != labels[node])
        for predicate in (prefilter, verify):
            others = others[predicate(node, others)] if len(others) else others
        if len(others):
            labels[np.isin(labels, labels[others])] = labels[node]
    return labels


def _assign_cluster_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    representative = F.min(struct(isnull("first_id"), "first_id", "digest")).alias(
        "head"
    )
    node_representatives = lookup_join(
        labels, labels.groupBy("label").agg(representative), ["label"]
    ).select("node", "head")
    return nodes.join(node_representatives, "node", "left").select(
        *nodes.columns,
        coalesce("head.first_id", "first_id").alias("class_id"),
        (coalesce("head.digest", "digest") == col("digest")).alias("is_head"),
    )
