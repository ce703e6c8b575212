"""Distributed connected components by recursive graph contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from reelrank.llm.arrays import hash_integers
from reelrank.llm.frames import Stage
from reelrank.operators.joins import lookup_join

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame, stage: Stage, depth: int = 0) -> DataFrame:
    """Map each ``node`` of the materialised edges ``(a, b)`` to a ``label``, its component's representative node.

    Each task finds the components of a bounded partition of the edges and labels each with its node
    of lowest pseudorandom priority. A node takes the label with the lowest priority across partitions;
    the edges between labels form a much smaller graph, which is solved recursively. Partitioning is
    by edge, so a high-degree node is spread across all tasks.
    """
    n_partitions = edges.count() // EDGES_PER_TASK + 1

    def label_partition(partition: pa.Table) -> pa.Table:
        return _label_local_components(
            partition["a"].to_numpy(), partition["b"].to_numpy(), depth
        )

    partitions = edges.groupBy(pmod(xxhash64("a", "b"), lit(n_partitions)))
    local_labels = partitions.applyInArrow(
        label_partition, "node bigint, label bigint, draw bigint"
    )
    if n_partitions == 1:
        return stage(local_labels.drop("draw"))
    labels = stage(
        local_labels.groupBy("node").agg(min_by("label", "draw").alias("label"))
    )
    cross_edges = relabel(relabel(edges, "a", labels), "b", labels).filter(
        col("a") != col("b")
    )
    contracted = stage(
        cross_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )
    return stage(
        relabel(labels, "label", connected_components(contracted, stage, depth + 1))
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in a column with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        col("node").alias(column), col("label").alias("_label")
    )
    joined = lookup_join(df, label_lookup, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _label_local_components(src: np.ndarray, dst: np.ndarray, seed: int) -> pa.Table:
    """Label each component with its node of lowest pseudorandom priority, using hooking and pointer jumping."""
    endpoints = np.concatenate([src, dst])
    hashes = hash_integers(hash_integers(endpoints) + np.uint64(seed)).view(np.int64)
    priorities, first_idx, node_idx = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    left = node_idx[: len(src)]
    right = node_idx[len(src) :]
    parent = np.arange(len(priorities))
    while (left != right).any():
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        left, right = parent[left], parent[right]
    return pa.table(
        {
            "node": endpoints[first_idx],
            "label": endpoints[first_idx][parent],
            "draw": priorities[parent],
        }
    )
