"""Task-level vector search: score a batch of queries against one shard of movies.

The shard is split into *strips* of similar movies. Each query prunes the strips whose upper bound
is below its current k-th score, and scores the rest in single precision. This only selects
candidates: any pair that could be in the top k, allowing for rounding, is rescored in double precision.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from reelrank.functions.scores import FULL_DECIMALS, TIE_TOLERANCE

STRIP_MOVIES = 1024
# Maximum matches buffered per task, unless a single query has more.
HELD_MATCHES = 2**20
# Number of scores or vector elements processed per chunk.
_CHUNK_VALUES = 2**18
# If more than one in this many pairs is a candidate, a full matrix product is cheaper than gathering them.
_DENSE = 8
# Up to this many multiplications, BLAS computes a product without first copying its operands.
_SMALL_PRODUCT = 10**6
# Strips are multiplied in panels of this many movies, so that each panel stays in the L1 cache.
_PANEL_MOVIES, _FEW_ROWS = 64, 64


@dataclass(frozen=True)
class QueryBatch:
    """Queries, one per row. ``visits`` is a query-by-cell mask; ``barred`` has the rows and columns of excluded pairs."""

    vectors: np.ndarray
    depths: np.ndarray
    floors: np.ndarray
    visits: np.ndarray
    barred: tuple[np.ndarray, np.ndarray]


class Shard:
    """An index of finite, non-zero movie vectors, tuned to the ``sample`` queries. Movie i is score column i."""

    def __init__(
        self, vectors: np.ndarray, cells: np.ndarray, sample: np.ndarray, unit: bool
    ) -> None:
        self.vectors = vectors
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
        self.divisors, self.longest = (
            (norms, 1.0) if unit else (np.ones(len(vectors)), norms.max())
        )
        scale = 1 / (self.divisors * self.longest)
        sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        mean = sample.mean(axis=0)
        self.axis = mean / (np.linalg.norm(mean) or 1.0)
        projections = np.einsum("ij,j->i", vectors, self.axis, dtype=np.float64) * scale
        ortho_norms = _orthogonal_norms(norms * scale, projections)
        self.strips = list(_split_into_strips(cells, projections, ortho_norms))
        self.cells = [cells[strip[0]] for strip in self.strips]
        self.extents = [
            (
                projections[strip].min(),
                projections[strip].max(),
                ortho_norms[strip].max(),
            )
            for strip in self.strips
        ]
        self.screens = [
            _pack_panels(vectors[strip] * scale[strip, None]) for strip in self.strips
        ]
        self.best_first = np.argsort(
            [
                -_score_upper_bounds(sample @ self.axis, *extent).mean()
                for extent in self.extents
            ]
        )
        self.strip_of, self.place_of = np.empty((2, len(vectors)), np.intp)
        for strip_idx, strip in enumerate(self.strips):
            self.strip_of[strip], self.place_of[strip] = strip_idx, np.arange(
                len(strip)
            )

    def winners(
        self, queries: QueryBatch, score_threshold: float, decimals: int
    ) -> list[np.ndarray] | None:
        """Return the rows, columns and scores of each query's matches, best first, or None on buffer overflow."""
        norms = np.linalg.norm(queries.vectors, axis=1)
        unit_queries = queries.vectors / norms[:, None]
        scale = norms * self.longest
        # Scaled vectors have a norm of at most 1, which bounds the rounding error of a dot product.
        tolerance = TIE_TOLERANCE / scale + 2 * (unit_queries.shape[1] + 4) * float(
            np.finfo(np.float32).eps
        )
        thresholds = np.minimum(queries.floors / scale, 1.0) - tolerance
        buffer = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
        n_retained = 0
        n_new = 0
        for candidates in self._screen(unit_queries, queries, thresholds, tolerance):
            buffer.append(candidates)
            n_new += len(candidates[0])
            if n_new > n_retained + len(unit_queries):
                rows, columns, approx_scores = _raise_thresholds(
                    *map(np.concatenate, zip(*buffer)),
                    queries.depths,
                    thresholds,
                    tolerance,
                )
                if len(rows) > HELD_MATCHES:
                    rows, columns, scores = self._ranked(
                        queries, rows, columns, score_threshold, decimals
                    )
                    approx_scores = scores / scale[rows]
                if len(rows) > HELD_MATCHES and len(unit_queries) > 1:
                    return None
                buffer = [(rows, columns, approx_scores)]
                n_retained = len(rows)
                n_new = 0
        rows, columns, _ = _raise_thresholds(
            *map(np.concatenate, zip(*buffer)), queries.depths, thresholds, tolerance
        )
        return self._ranked(queries, rows, columns, score_threshold, decimals)

    def _screen(
        self,
        unit_queries: np.ndarray,
        queries: QueryBatch,
        bars: np.ndarray,
        tolerance: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the rows, columns and approximate scores of pairs that meet their row's threshold.

        ``bars`` holds the thresholds, which may be raised in place during iteration.
        """
        projections = unit_queries @ self.axis
        unit_queries = unit_queries.astype(np.float32)
        excluded_rows, excluded_columns = queries.barred
        excluded_strips = self.strip_of[excluded_columns]
        score_buffer = np.empty(_CHUNK_VALUES, np.float32)
        max_rows = max(
            _FEW_ROWS, _SMALL_PRODUCT // (_PANEL_MOVIES * unit_queries.shape[1])
        )
        for strip_idx in self.best_first:
            strip = self.strips[strip_idx]
            panels = self.screens[strip_idx]
            excluded = np.flatnonzero(excluded_strips == strip_idx)
            can_match = (
                _score_upper_bounds(projections, *self.extents[strip_idx]) >= bars
            )
            active_rows = np.flatnonzero(
                queries.visits[:, self.cells[strip_idx]] & can_match
            )
            chunk_size = min(max_rows, _CHUNK_VALUES // (len(panels) * _PANEL_MOVIES))
            for start in range(0, len(active_rows), chunk_size):
                rows = active_rows[start : start + chunk_size]
                approx_scores = score_buffer[
                    : len(panels) * len(rows) * _PANEL_MOVIES
                ].reshape(len(panels), len(rows), -1)
                np.matmul(unit_queries[rows], panels, out=approx_scores)
                approx_scores[-1, :, (len(strip) - 1) % _PANEL_MOVIES + 1 :] = -np.inf
                if len(excluded):
                    positions = rows.searchsorted(excluded_rows[excluded])
                    in_chunk = (
                        rows.take(positions, mode="clip") == excluded_rows[excluded]
                    )
                    panel, lane = np.divmod(
                        self.place_of[excluded_columns[excluded[in_chunk]]],
                        _PANEL_MOVIES,
                    )
                    approx_scores[panel, positions[in_chunk], lane] = -np.inf
                # A lane is the same offset in every panel. Most have no match and can be pruned by their maximum score.
                lane_max = approx_scores.max(axis=0)
                depth = int(queries.depths[rows].max())
                candidate_lanes = np.flatnonzero(_reach(lane_max, bars[rows]))
                if 2 * depth < len(strip) and len(candidate_lanes) > min(
                    2 * depth, _PANEL_MOVIES - 1
                ) * len(rows):
                    kth_scores = np.partition(np.hstack(approx_scores), -depth, axis=1)[
                        :, -depth
                    ]
                    bars[rows] = np.maximum(bars[rows], kth_scores - tolerance[rows])
                    candidate_lanes = np.flatnonzero(_reach(lane_max, bars[rows]))
                row, lane = np.divmod(candidate_lanes, _PANEL_MOVIES)
                lane_scores = (
                    approx_scores.reshape(len(panels), -1)
                    .take(candidate_lanes, axis=1)
                    .T
                )
                hit, panel = np.nonzero(_reach(lane_scores, bars[rows[row]]))
                yield rows[row[hit]], strip[
                    panel * _PANEL_MOVIES + lane[hit]
                ], lane_scores[hit, panel]

    def _ranked(
        self,
        queries: QueryBatch,
        rows: np.ndarray,
        columns: np.ndarray,
        score_threshold: float,
        decimals: int,
    ) -> list[np.ndarray]:
        """Rescore candidates in double precision and return each row's top k, breaking ties by column."""
        if len(rows) * _DENSE > len(queries.vectors) * len(self.vectors):
            scores = (queries.vectors @ self._doubles.T)[rows, columns]
        else:
            scores = np.empty(len(rows))
            chunk_size = _CHUNK_VALUES // self.vectors.shape[1] + 1
            for start in range(0, len(rows), chunk_size):
                chunk = slice(start, start + chunk_size)
                scores[chunk] = np.vecdot(
                    queries.vectors[rows[chunk]], self.vectors[columns[chunk]]
                )
        # Round off the low-order bits, which depend on how the product was computed.
        scores = (scores / self.divisors[columns]).round(FULL_DECIMALS)
        sort_keys = np.rint(scores * 10.0**decimals)
        by_column = np.argsort(rows * len(self.vectors) + columns)
        order = by_column[np.lexsort((-sort_keys[by_column], rows[by_column]))]
        order = order[sort_keys[order] > round(score_threshold * 10.0**decimals)]
        counts = np.bincount(rows[order])
        order = order[
            np.arange(len(order)) - (np.cumsum(counts) - counts)[rows[order]]
            < queries.depths[rows[order]]
        ]
        return [rows[order], columns[order], scores[order]]

    @cached_property
    def _doubles(self) -> np.ndarray:
        return self.vectors.astype(np.float64, copy=False)


def _split_into_strips(
    cells: np.ndarray, projections: np.ndarray, ortho_norms: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield groups of columns in the same cell with similar axis projections and orthogonal norms."""
    by_cell = np.lexsort((ortho_norms, cells))
    for cell in np.split(by_cell, np.flatnonzero(np.diff(cells[by_cell])) + 1):
        for norm_bucket in np.array_split(
            cell, math.isqrt(len(cell) // STRIP_MOVIES + 1)
        ):
            yield from np.array_split(
                norm_bucket[np.argsort(projections[norm_bucket])],
                -(-len(norm_bucket) // STRIP_MOVIES),
            )


def _orthogonal_norms(norms: np.ndarray | float, projections: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(norms**2 - projections**2, 0))


def _score_upper_bounds(
    projections: np.ndarray, lowest: float, highest: float, radius: float
) -> np.ndarray:
    """Return an upper bound on each unit-norm query's score within a strip."""
    return (
        np.maximum(projections * lowest, projections * highest)
        + _orthogonal_norms(1.0, projections) * radius
    )


def _pack_panels(vectors: np.ndarray) -> np.ndarray:
    """Pack vectors as the columns of stacked single-precision panels, zero-padding the last panel."""
    padded = np.pad(vectors, [(0, -len(vectors) % _PANEL_MOVIES), (0, 0)])
    return (
        padded.reshape(-1, _PANEL_MOVIES, vectors.shape[1])
        .transpose(0, 2, 1)
        .astype(np.float32, "C")
    )


def _reach(rough: np.ndarray, bars: np.ndarray) -> np.ndarray:
    return rough >= np.maximum(bars, -1).astype(np.float32)[:, None]


def _raise_thresholds(
    rows: np.ndarray,
    columns: np.ndarray,
    rough: np.ndarray,
    depths: np.ndarray,
    bars: np.ndarray,
    tolerance: np.ndarray,
) -> list[np.ndarray]:
    """Raise the thresholds in ``bars`` in place and drop the candidates that fall below them.

    Each row with at least k candidates is raised to just below its k-th approximate score in ``rough``.
    """
    counts = np.bincount(rows, minlength=len(depths))
    if len(full_rows := np.flatnonzero(counts >= depths)):
        # Approximate scores lie within (-2, 2), so a single sort key orders by row, then by descending score.
        kth_scores = (
            4.0 * full_rows
            - np.sort(4.0 * rows - rough)[
                (np.cumsum(counts) - counts)[full_rows] + depths[full_rows] - 1
            ]
        )
        bars[full_rows] = np.maximum(bars[full_rows], kth_scores - tolerance[full_rows])
    retained_idx = np.flatnonzero(rough >= bars[rows])
    return [rows[retained_idx], columns[retained_idx], rough[retained_idx]]
