"""Cluster movie vectors into cells so that a search can prune most candidates.

The vectors stay in a DataFrame. Only each cell's centroid, bounds and size are collected and
sent to the tasks, and there are never more than ``MAX_CELLS`` cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, posexplode, xxhash64

from reelrank.functions.scores import TIE_TOLERANCE
from reelrank.functions.vectors import from_matrix, to_matrix
from reelrank.runtime import materialise

MAX_CELLS = 4096
_KMEANS_ITERATIONS = 3
# Number of vectors scored against all centroids at once; a 512 x MAX_CELLS float64 matrix takes 16 MiB.
_CHUNK_ROWS = 512


@dataclass(frozen=True)
class CellBounds:
    """Bounding cylinders around the cell centroids, extending ``reaches`` along ``axis`` and ``radii`` orthogonal to it.

    User vectors share a dominant direction. Using it as the axis gives a much tighter bound
    on a cell's scores than a bounding sphere. A zero axis reduces the cylinders to spheres.
    """

    centres: np.ndarray
    axis: np.ndarray
    reaches: np.ndarray
    radii: np.ndarray

    def slack(self, vectors: np.ndarray) -> np.ndarray:
        """Return an upper bound, per query and cell, on how far a member's score can exceed the centroid's."""
        axial, radial = _axial_components(vectors, self.axis)
        return np.outer(axial, self.reaches) + np.outer(radial, self.radii)


@dataclass(frozen=True)
class Cells:
    """Cell assignments. ``members`` maps each ``(mid, features)`` to a ``cell``; sizes and bounds are indexed by cell id."""

    members: DataFrame
    sizes: np.ndarray
    shapes: CellBounds | None = None


def points(features: pa.Array | pa.ChunkedArray, normalise: bool) -> np.ndarray:
    """Convert non-zero vectors to a float64 matrix, scaled to unit L2 norm if ``normalise`` is set."""
    matrix = to_matrix(features).astype(np.float64)
    return (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True) if normalise else matrix
    )


def collect_sample(vectors: DataFrame, id_col: str, size: int, seed: int) -> pa.Table:
    """Collect a deterministic sample of at most ``size`` rows, independent of partitioning."""
    return vectors.orderBy(xxhash64(id_col, lit(seed)), id_col).limit(size).toArrow()


def assign_single_cell(movies: DataFrame, n_movies: int) -> Cells:
    """Assign all movies to cell 0."""
    return Cells(movies.withColumn("cell", lit(0)), np.array([n_movies]))


def assign_hash_cells(movies: DataFrame, n_cells: int) -> Cells:
    """Hash movies by id into cells of roughly equal size, without computing bounds."""
    members = movies.withColumn("cell", pmod(F.hash("mid"), lit(n_cells)))
    sizes = dict(members.groupBy("cell").count().collect())
    return Cells(members, np.array([sizes.get(cell, 0) for cell in range(n_cells)]))


def assign_kmeans_cells(
    movies: DataFrame, n_cells: int, queries: np.ndarray, normalise: bool, seed: int
) -> Cells:
    """Cluster ``(mid, features)`` rows with a few iterations of k-means.

    Two movies are considered close when a sample of ``queries`` gives them similar scores, which
    suits dot products far better than Euclidean distance does (Guo et al., "Quantization based
    fast inner product search", 2016).
    """
    metric = queries.T @ queries / len(queries)
    axis = (
        np.zeros(len(metric))
        if normalise
        else np.linalg.eigh(metric).eigenvectors[:, -1]
    )
    initial_sample = collect_sample(movies, "mid", min(n_cells, MAX_CELLS), seed)
    centroids = np.unique(points(initial_sample["features"], normalise), axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _update_centroids(movies, centroids, metric, normalise)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _iter_chunks(batches, normalise):
            cell_ids = _nearest_centroids(vectors, centroids, metric)
            new_cols = map(
                pa.array,
                (cell_ids, *_axial_components(vectors - centroids[cell_ids], axis)),
            )
            yield pa.record_batch(
                [*batch.columns, *new_cols],
                names=[*batch.column_names, "cell", "along", "across"],
            )

    members = materialise(
        movies.mapInArrow(
            assign_cells,
            f"{movies.schema.toDDL()}, cell int, along double, across double",
        )
    )
    sizes, (half_lengths, radii) = np.zeros(len(centroids), dtype=np.int64), np.zeros(
        (2, len(centroids))
    )
    for cell, *stats in (
        members.groupBy("cell")
        .agg(count("*"), F.max("along"), F.max("across"))
        .collect()
    ):
        sizes[cell], half_lengths[cell], radii[cell] = stats
    return Cells(
        members.drop("along", "across"),
        sizes,
        CellBounds(centroids, axis, half_lengths, radii),
    )


def rank_cells(
    vectors: np.ndarray,
    centroids: np.ndarray,
    query_indices: np.ndarray,
    cell_ids: np.ndarray,
) -> np.ndarray:
    """Return the cell's 0-based rank by centroid score for each (query index, cell id) pair."""
    ranks = np.zeros_like(query_indices)
    for start in range(0, len(vectors), _CHUNK_ROWS):
        order = np.argsort(
            -vectors[start : start + _CHUNK_ROWS] @ centroids.T, axis=1, kind="stable"
        )
        in_chunk = (query_indices >= start) & (query_indices < start + _CHUNK_ROWS)
        ranks[in_chunk] = np.argsort(order, axis=1)[
            query_indices[in_chunk] - start, cell_ids[in_chunk]
        ]
    return ranks


def route_queries(
    queries: DataFrame, bounds: CellBounds, normalise: bool, probes: int | None
) -> DataFrame:
    """Add to each ``(qid, features, floor)`` query the ``cells`` whose score upper bound is at least ``floor``.

    Pruning the other cells does not reduce recall. ``probes`` further restricts a query to that
    many cells with the highest centroid scores.
    """

    def select_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _iter_chunks(batches, normalise):
            centroid_scores = vectors @ bounds.centres.T
            is_candidate = (
                centroid_scores + bounds.slack(vectors)
                >= batch["floor"].to_numpy()[:, None] - TIE_TOLERANCE
            )
            if probes is not None:
                is_candidate &= (
                    centroid_scores
                    >= np.partition(centroid_scores, -probes, axis=1)[:, [-probes]]
                )
            offsets = np.concatenate([[0], np.cumsum(is_candidate.sum(axis=1))]).astype(
                np.int32
            )
            candidate_cells = pa.ListArray.from_arrays(
                offsets, np.nonzero(is_candidate)[1].astype(np.int32)
            )
            yield batch.append_column("cells", candidate_cells)

    return queries.mapInArrow(
        select_cells, f"{queries.schema.toDDL()}, cells array<int>"
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], normalise: bool
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            chunk = batch.slice(start, _CHUNK_ROWS)
            yield chunk, points(chunk["features"], normalise)


def _axial_components(
    vectors: np.ndarray, axis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the magnitudes of each vector's components parallel and orthogonal to ``axis``."""
    projections = vectors @ axis
    return np.abs(projections), np.linalg.norm(
        vectors - np.outer(projections, axis), axis=1
    )


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, metric: np.ndarray
) -> np.ndarray:
    weighted = centroids @ metric
    return np.argmax(
        vectors @ weighted.T - (weighted * centroids).sum(axis=1) / 2, axis=1
    ).astype(np.int32)


def _update_centroids(
    movies: DataFrame, centroids: np.ndarray, metric: np.ndarray, normalise: bool
) -> np.ndarray:
    """Recompute each centroid as the mean of its members, dropping empty cells."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids), dtype=np.int64)
        for _, vectors in _iter_chunks(batches, normalise):
            cell_ids = _nearest_centroids(vectors, centroids, metric)
            np.add.at(sums, cell_ids, vectors)
            np.add.at(counts, cell_ids, 1)
        non_empty = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": non_empty,
                "n": counts[non_empty],
                "sums": from_matrix(sums[non_empty]),
            }
        )

    means = (
        movies.select("features")
        .mapInArrow(compute_partial_sums, "cell bigint, n bigint, sums array<double>")
        .select("cell", "n", posexplode("sums").alias("axis", "total"))
        .groupBy("cell", "axis")
        # Casting to float masks rounding differences from summation order, so cells do not depend on partitioning.
        .agg((F.sum("total") / F.sum("n")).cast("float").alias("mean"))
        .toArrow()
        .sort_by([("cell", "ascending"), ("axis", "ascending")])
    )
    return means["mean"].to_numpy().astype(np.float64).reshape(-1, centroids.shape[1])
