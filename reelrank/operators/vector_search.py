"""Top-k search over movie vectors for many query vectors, without a cross join.

The work is split into *tiles*: a bounded block of queries and a bounded shard of movies,
co-located by a shuffle and scored by matrix multiplication. Tasks emit only the top matches.
Tiles are as large as comfortably fits in task memory, since each query is replicated to every
shard it needs. Small cells (clusters of movies) share a shard; large cells span several.

When the movies exceed a few shards, each query first probes its most promising cell. Its k-th
score there is a lower bound used to prune the remaining cells. This is exact, and the saving
depends on how well the vectors cluster. Approximate search also caps the probes per query,
calibrating the cap on a sample of queries to meet the target recall. If even the largest
sample has too few matches for calibration, it falls back to exact search.

A self-search of a large catalogue scores each pair once and emits it for both movies. Lists can
then be truncated only after merging, so top-k searches use this path only if matches are sparse.

One shuffle gathers each query's partial lists, which are then merged into pages. When many
pairs match, that shuffle is larger than the result, so queries can run in sequential waves.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    inline,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from reelrank.functions.scores import DECIMALS
from reelrank.functions.vectors import is_nonzero, to_matrix
from reelrank.operators.als import vector_bytes
from reelrank.operators.joins import hash_bucket, lookup_join, union_by_name
from reelrank.operators.ranking import PAGE_SIZE
from reelrank.operators.vector_cells import (
    Cells,
    rank_cells,
    assign_kmeans_cells,
    assign_hash_cells,
    points,
    route_queries,
    collect_sample,
    assign_single_cell,
)
from reelrank.operators.vector_shards import HELD_MATCHES, QueryBatch, Shard
from reelrank.runtime import (
    MAX_TASKS_PER_CORE,
    core_count,
    partition_round_robin,
    run_in_waves,
    materialise,
    wave_count,
)

_RECS = "recs array<struct<mid:bigint,score:double>>"
_QUERY = ["qid", "features", "depth", "floor"]
_UNCUT = 2**31 - 1
# Vector elements on each side of a tile: 64 MiB in single precision.
_TILE_VALUES = 2**24
# Up to this many shards, replicating a query to all of them is cheaper than pruning.
_FEW_SHARDS = 4
# Target number of pairs scored per task.
_TASK_PAIRS = 2**30
# Initial and maximum number of queries scored per chunk.
_FIRST_CHUNK, _LARGEST_CHUNK = 256, 4096
# Sample sizes tried until the target recall is confirmed, and the confidence margin in standard errors.
SAMPLE_SIZES, _MARGIN = (1024, 4096, 16_384), 2.0
# Lists that may exceed a page are shuffled in score bands, so the merge buffers only one band at a time.
_BANDS_PER_UNIT = 256
# Exact search may route a query to every cell, so keep the cell count low.
_CELLS_PER_SHARD = 8
# Above this many movies, symmetric scoring is worth the merge cost. Only pairs within a cell are scored twice.
_MANY_MOVIES, _EVEN_CELLS = 2**16, 32
# Maximum matches per movie that are cheap to shuffle untruncated, and the sample size for estimating them.
_FEW_MATCHES, _DENSITY_SAMPLE = 256, 2048
# At or above this match rate, shuffling the matches costs far more than scoring every pair.
_DENSE_SHARE = 1 / 64
# Approximate size of one match in a shuffle file.
_MATCH_BYTES = 16


@dataclass(frozen=True)
class VectorSearch:
    """Match criteria and tuning options for a vector search.

    Attributes:
        above: Exclusive score threshold. Must be non-negative, so zero vectors never match.
        k: Maximum matches per query, or None for all. A ``depth`` column on the queries overrides it.
        cosine: Use cosine similarity and exclude pairs with equal ids. Otherwise use the dot product.
        recall: Target recall for the matches above each score threshold, or None for exact search.
        decimals: Scores equal to this many decimal places are tied. Must be at least six.
        seed: Random seed for clustering and the calibration sample.
        shard_size: Maximum movies per tile. By default it is derived from the vector dimension.
        is_dense: Matches are too dense to benefit from pruning cells or materialising matches to free vectors.
    """

    above: float = 0.0
    k: int | None = None
    cosine: bool = False
    recall: Mapping[float, float] | None = None
    decimals: int = DECIMALS
    seed: int = 42
    shard_size: int | None = None
    is_dense: bool = False

    def __post_init__(self) -> None:
        if (
            self.above < 0
            or self.decimals < DECIMALS
            or (self.k is not None and self.k < 1)
        ):
            raise ValueError(
                "A search needs a threshold of at least 0, six or more decimals and a k of at least 1."
            )

    @property
    def page_size(self) -> int:
        """Maximum number of matches per output row."""
        return min(self.shard_size or PAGE_SIZE, PAGE_SIZE)


def find_matches(
    queries: DataFrame | None,
    movies: DataFrame,
    search: VectorSearch,
    hidden: DataFrame | None = None,
) -> DataFrame:
    """Return ``(qid, first_rank, recs)`` pages of the top ``(mid, features)`` for each ``(qid, features)``.

    ``hidden`` holds ``(qid, mid)`` pairs to exclude before taking the top ``k``. If ``queries`` is
    None, the movies are searched against themselves, so each pair of cells may need scoring only once.
    """
    lists, is_complete = _find_partial_lists(queries, movies, search, hidden)
    if is_complete:
        return lists.select("qid", lit(1).alias("first_rank"), "recs")
    sorted_lists = lists.repartition("qid").sortWithinPartitions("qid", desc("band"))
    return sorted_lists.mapInArrow(
        lambda batches: _merge_lists(batches, search),
        f"qid bigint, first_rank int, {_RECS}",
    )


def find_matches_in_waves(movies: DataFrame, search: VectorSearch) -> list[DataFrame]:
    """Run :func:`find_matches` as a self-search, in waves that each hold complete lists for a subset of movies.

    Writing the waves sequentially limits the shuffle files to one wave's matches at a time.
    """
    valid_movies = movies.filter(is_nonzero(col("features"))).select("mid", "features")
    if search.k is None and (n_movies := valid_movies.count()) > search.page_size:
        match_rate = _estimate_match_rate(valid_movies, search)
        if match_rate >= _DENSE_SHARE:
            queries = valid_movies.withColumnRenamed("mid", "qid")
            dense_search = replace(search, is_dense=True)
            n_waves = wave_count(int(match_rate * n_movies**2) * _MATCH_BYTES)
            return [
                find_matches(
                    queries.filter(hash_bucket("qid", n_waves) == n),
                    movies,
                    dense_search,
                )
                for n in range(n_waves)
            ]
    return [find_matches(None, movies, search)]


def find_pairs(
    queries: DataFrame, movies: DataFrame, search: VectorSearch
) -> DataFrame:
    """Return all matches as ``(qid, mid, score)``, avoiding the cost of ranking. ``search.k`` is ignored."""
    lists, _ = _find_partial_lists(
        queries, movies, replace(search, k=None), hidden=None
    )
    return lists.select("qid", inline("recs"))


def _find_partial_lists(
    queries: DataFrame | None,
    movies: DataFrame,
    search: VectorSearch,
    hidden: DataFrame | None,
) -> tuple[DataFrame, bool]:
    """Return partial lists covering all matches, and whether each query already has a single sorted list."""
    is_symmetric = queries is None and hidden is None and not search.recall
    queries = (
        movies.select(col("mid").alias("qid"), "features")
        if queries is None
        else queries
    )
    max_depth = _UNCUT if "depth" in queries.columns else search.k or _UNCUT
    depth = (
        (col("depth") if "depth" in queries.columns else lit(max_depth))
        .cast("int")
        .alias("depth")
    )
    queries = queries.select(col("qid").cast("bigint"), "features", depth)
    queries = queries.filter(is_nonzero(col("features")) & (col("depth") > 0))
    movies = movies.filter(is_nonzero(col("features"))).select(
        col("mid").cast("bigint"), "features"
    )
    if hidden is not None:
        hidden = hidden.select(
            col("qid").cast("bigint"), col("mid").cast("bigint")
        ).dropna()
    n_movies, n_dims = movies.agg(F.count("*"), F.max(F.size("features"))).first()
    search = replace(
        search,
        shard_size=search.shard_size or max(PAGE_SIZE, _TILE_VALUES // (n_dims or 1)),
    )
    if is_symmetric and search.k:
        is_symmetric = (
            n_movies > _MANY_MOVIES
            and _estimate_match_rate(movies, search) * n_movies <= _FEW_MATCHES
        )
    is_complete = (
        n_movies <= search.shard_size and min(n_movies, max_depth) <= search.page_size
    )
    skip_clustering = search.recall is None and (
        search.is_dense or n_movies <= _FEW_SHARDS * search.shard_size
    )
    if skip_clustering or n_movies == 0 or queries.isEmpty():
        if is_symmetric and n_movies > _MANY_MOVIES:
            return (
                _search_cells_symmetric(assign_hash_cells(movies, _EVEN_CELLS), search),
                False,
            )
        return (
            _search_brute_force(queries, movies, n_movies, search, hidden),
            is_complete,
        )
    samples = (
        collect_sample(queries, "qid", size, search.seed + 1).sort_by("qid")
        for size in SAMPLE_SIZES
    )
    first_sample = next(samples)
    n_cells = (
        math.isqrt(n_movies)
        if search.recall
        else math.ceil(_CELLS_PER_SHARD * n_movies / search.shard_size)
    )
    cells = assign_kmeans_cells(
        movies,
        n_cells,
        points(first_sample["features"], search.cosine),
        search.cosine,
        search.seed,
    )
    if is_symmetric:
        return _search_cells_symmetric(cells, search), False
    trials = zip(chain([first_sample], samples), SAMPLE_SIZES) if search.recall else ()
    probe_counts = (
        _calibrate_probes(sample, len(sample) < size, cells, search)
        for sample, size in trials
    )
    return (
        _search_cells(
            queries, cells, next(filter(None, probe_counts), None), search, hidden
        ),
        is_complete,
    )


def _estimate_match_rate(movies: DataFrame, search: VectorSearch) -> float:
    """Estimate the fraction of movie pairs that score above the threshold."""
    vectors = points(
        collect_sample(movies, "mid", _DENSITY_SAMPLE, search.seed)["features"],
        search.cosine,
    )
    return np.triu(vectors @ vectors.T > search.above, 1).sum() / math.comb(
        len(vectors), 2
    )


def _search_brute_force(
    queries: DataFrame,
    movies: DataFrame,
    n_movies: int,
    search: VectorSearch,
    hidden: DataFrame | None = None,
) -> DataFrame:
    routed = queries.withColumns(
        {"floor": lit(float(search.above)), "cells": array(lit(0))}
    )
    return _score_tiles(routed, assign_single_cell(movies, n_movies), search, hidden)


def _search_cells(
    queries: DataFrame,
    cells: Cells,
    probes: int | None,
    search: VectorSearch,
    hidden: DataFrame | None,
) -> DataFrame:
    queries = queries.withColumn("floor", lit(float(search.above)))
    if (
        cells.sizes.sum() <= _FEW_SHARDS * search.shard_size
        or queries.filter(col("depth") < _UNCUT).isEmpty()
    ):
        return _score_tiles(
            materialise(route_queries(queries, cells.shapes, search.cosine, probes)),
            cells,
            search,
            hidden,
        )
    first_probes = materialise(
        route_queries(queries, cells.shapes, search.cosine, probes=1)
    )
    first_lists = materialise(_score_tiles(first_probes, cells, search, hidden))
    kth_scores = first_lists.groupBy("qid").agg(
        F.max(get("recs", col("depth") - 1)["score"]).alias("reached")
    )
    bounded_queries = first_probes.join(kth_scores, "qid", "left").select(
        "qid",
        "features",
        "depth",
        coalesce("reached", "floor").alias("floor"),
        col("cells").alias("visited"),
    )
    rerouted = route_queries(bounded_queries, cells.shapes, search.cosine, probes)
    remaining_probes = materialise(
        rerouted.withColumn("cells", array_except("cells", "visited"))
    )
    return first_lists.unionByName(
        _score_tiles(remaining_probes, cells, search, hidden)
    )


def _search_cells_symmetric(cells: Cells, search: VectorSearch) -> DataFrame:
    """Probe each movie's own cell (``home``) and all later cells, emitting cross-cell matches in both directions."""
    queries = cells.members.selectExpr(
        "mid AS qid", "features", f"{search.k or _UNCUT} AS depth", "cell AS home"
    )
    queries = queries.withColumn("floor", lit(float(search.above)))
    if cells.shapes is None:
        upper_triangle = queries.withColumn(
            "cells", sequence("home", lit(len(cells.sizes) - 1))
        )
        return _score_tiles(upper_triangle, cells, search, hidden=None)
    routed = route_queries(queries, cells.shapes, search.cosine, probes=None)
    upper_triangle = routed.withColumn(
        "cells", F.filter("cells", lambda cell: cell >= col("home"))
    )
    return _score_tiles(materialise(upper_triangle), cells, search, hidden=None)


def _calibrate_probes(
    sample: pa.Table, has_all_queries: bool, cells: Cells, search: VectorSearch
) -> int | None:
    """Return the minimum probes per query that meet the target recall, or None if the sample is inconclusive."""
    queries = cells.members.sparkSession.createDataFrame(sample)
    vectors = points(sample["features"], search.cosine)
    ground_truth = _search_brute_force(
        queries, cells.members, int(cells.sizes.sum()), search
    )
    counts = [count_if(col("score") > threshold) for threshold in search.recall]
    match_cells = lookup_join(
        ground_truth.select("qid", inline("recs")),
        cells.members.select("mid", "cell"),
        ["mid"],
    )
    # Collects at most one row per sampled query and cell.
    qid, cell, *threshold_counts = (
        column.to_numpy()
        for column in match_cells.groupBy("qid", "cell").agg(*counts).toArrow()
    )
    query_idx = np.searchsorted(sample["qid"].to_numpy(), qid)
    rank = rank_cells(vectors, cells.shapes.centres, query_idx, cell)
    n_cells = len(cells.sizes)

    def meets_recall(probes: int) -> bool:
        for target, matches in zip(search.recall.values(), threshold_counts):
            recall = (
                matches[rank < probes].sum() / matches.sum() if matches.any() else 1.0
            )
            if (
                recall
                if has_all_queries
                else _wilson_lower_bound(recall, np.bincount(query_idx, matches))
            ) < target:
                return False
        return True

    probes = bisect_left(range(n_cells + 1), True, lo=1, key=meets_recall)
    return probes if probes <= n_cells else None


def _wilson_lower_bound(recall: float, matches_per_query: np.ndarray) -> float:
    """Return the Wilson lower bound. A query's matches may all be missed together, so they count as one trial."""
    if not matches_per_query.any():
        return 0.0
    z2_over_n = (
        _MARGIN**2
        * (matches_per_query @ matches_per_query)
        / matches_per_query.sum() ** 2
    )
    return (
        recall
        + z2_over_n / 2
        - math.sqrt(z2_over_n * recall * (1 - recall) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)


def _score_tiles(
    routed: DataFrame, cells: Cells, search: VectorSearch, hidden: DataFrame | None
) -> DataFrame:
    """Partition queries and movies into tiles and return each query's partial match lists per tile."""
    queries_per_cell = (
        _count_queries_per_cell(routed, cells)
        if search.recall and cells.shapes
        else np.ones_like(cells.sizes)
    )
    cell_to_group = _bin_pack_cells(cells.sizes, queries_per_cell, search.shard_size)
    sizes = np.bincount(cell_to_group, cells.sizes).astype(np.int64)
    group = col("group")
    cell_to_group = _array_literal(cell_to_group)
    queries = routed.withColumn(
        "group",
        explode(array_distinct(transform("cells", lambda cell: cell_to_group[cell]))),
    )
    group_cells = F.filter("cells", lambda cell: cell_to_group[cell] == group).alias(
        "cells"
    )
    queries = queries.select(
        *_QUERY, "group", group_cells, *(["home"] if "home" in routed.columns else [])
    )
    movies = cells.members.withColumns(
        {"group": cell_to_group[col("cell")], "hidden": lit(None).cast("array<bigint>")}
    )
    query_counts = np.zeros_like(sizes)
    for group_id, count in queries.groupBy("group").count().collect():
        query_counts[group_id] = count
    cores = core_count(routed)
    n_shards = -(-sizes // search.shard_size)
    block_size = min(
        max(PAGE_SIZE, search.shard_size), query_counts @ n_shards // cores + 1
    )
    n_blocks = -(-query_counts // block_size)
    n_tiles = n_blocks * n_shards
    tasks_per_core = np.clip(
        query_counts @ sizes.astype(float) // (_TASK_PAIRS * cores),
        1,
        MAX_TASKS_PER_CORE,
    )
    n_tasks = int(np.clip(n_tiles.sum(), 1, tasks_per_core * cores))

    blocks, shards, first_tile = (
        _array_literal(n)[group]
        for n in (n_blocks, n_shards, np.cumsum(n_tiles) - n_tiles)
    )
    query_block = pmod(xxhash64("qid"), blocks)
    movie_shard = pmod(xxhash64("mid"), shards)

    def assign_tiles(df: DataFrame, block: Column, shard: Column) -> DataFrame:
        assigned = (
            df.filter(blocks * shards > 0)
            .withColumn("block", block)
            .withColumn("shard", shard)
        )
        tile = first_tile + col("block") * shards + col("shard")
        return assigned.withColumn("tile", tile).drop("group", "block", "shard")

    tile_inputs = [
        assign_tiles(queries, query_block, explode(sequence(lit(0), shards - 1))),
        assign_tiles(movies, explode(sequence(lit(0), blocks - 1)), movie_shard),
    ]
    n_copies = query_counts @ n_shards + sizes @ n_blocks
    n_waves = (
        1
        if search.is_dense or n_tiles.sum() <= cores
        else wave_count(n_copies * vector_bytes(movies))
    )
    if hidden is not None:
        if len(sizes) == 1:
            exclusions = hidden.withColumn("group", lit(0))
        else:
            exclusions = lookup_join(hidden, movies.select("mid", "group"), ["mid"])
        # A query's pairs are scattered across the input, so map-side aggregation would only spill.
        pairs = assign_tiles(exclusions, query_block, movie_shard).repartition(
            "tile", "qid"
        )
        exclusion_lists = pairs.groupBy("tile", "qid").agg(
            collect_set("mid").alias("hidden")
        )
        tile_inputs.append(
            materialise(exclusion_lists) if n_waves > 1 else exclusion_lists
        )
    n_cells = len(cells.sizes)
    is_paginated = bool(sizes.sum() > search.page_size)

    def score_batches(tile: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _score_tile(tile, search, n_cells, is_paginated)

    def score_wave(wave_idx: int) -> DataFrame:
        wave_input = union_by_name(*tile_inputs).filter(
            lit(n_waves == 1) | (floor(col("tile") / cores) % n_waves == wave_idx)
        )
        tiles = partition_round_robin(wave_input, "tile", n_tasks).groupBy(
            "task", "tile"
        )
        return tiles.applyInArrow(
            score_batches, f"qid bigint, depth int, band bigint, {_RECS}"
        )

    return run_in_waves(score_wave, n_waves)


def _count_queries_per_cell(routed: DataFrame, cells: Cells) -> np.ndarray:
    """Count the queries routed to each cell."""
    counts = dict(
        routed.select(explode("cells").alias("cell")).groupBy("cell").count().collect()
    )
    return np.array([counts.get(cell, 0) for cell in range(len(cells.sizes))])


def _bin_pack_cells(
    sizes: np.ndarray, query_counts: np.ndarray, shard_size: int
) -> np.ndarray:
    """Return each cell's group id. A group holds as many cells as fit in one shard, or one oversized cell.

    Cells are packed by descending ``query_counts``, so frequently probed cells fall into few groups.
    Cells with no queries are grouped separately and never shuffled.
    """
    groups = np.empty(len(sizes), np.int64)
    group = 0
    group_size = 0
    for rank, cell in enumerate(np.argsort(-query_counts, kind="stable")):
        if group_size and (
            group_size + sizes[cell] > shard_size
            or rank == np.count_nonzero(query_counts)
        ):
            group, group_size = group + 1, 0
        groups[cell] = group
        group_size += sizes[cell]
    return groups


def _array_literal(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _split_tile(tile: Iterator[pa.RecordBatch]) -> list[pa.Table]:
    """Split a tile into queries, movies and exclusion lists, dropping non-finite vectors."""

    def select_non_null(batch: pa.RecordBatch, *names: str) -> pa.RecordBatch:
        return batch.select(
            [name for name in names if name in batch.column_names]
        ).drop_null()

    def filter_finite(batch: pa.RecordBatch) -> pa.RecordBatch:
        return (
            batch.filter(np.isfinite(to_matrix(batch["features"])).all(axis=1))
            if batch.num_rows
            else batch
        )

    queries, movies, hidden = [], [], []
    for batch in tile:
        queries.append(filter_finite(select_non_null(batch, *_QUERY, "cells", "home")))
        movies.append(filter_finite(select_non_null(batch, "mid", "cell", "features")))
        hidden.append(select_non_null(batch, "qid", "hidden"))
    return [
        _concat_and_sort(queries, "qid"),
        _concat_and_sort(movies, "mid"),
        pa.Table.from_batches(hidden),
    ]


def _concat_and_sort(batches: list[pa.RecordBatch], key: str) -> pa.Table:
    """Combine batches into one contiguous sorted table. Clears ``batches`` to avoid three copies in memory."""
    table = pa.Table.from_batches(batches).combine_chunks()
    batches.clear()
    pa.default_memory_pool().release_unused()
    table = table.sort_by(key)
    pa.default_memory_pool().release_unused()
    return table


def _score_tile(
    tile: Iterator[pa.RecordBatch],
    search: VectorSearch,
    n_cells: int,
    is_paginated: bool,
) -> Iterator[pa.RecordBatch]:
    """Score a tile in chunks of queries, adapting the chunk size so the matches fit in memory."""
    queries, movies, hidden = _split_tile(tile)
    if not queries.num_rows or not movies.num_rows:
        return
    mids = movies["mid"].to_numpy()
    cells = movies["cell"].to_numpy()
    sample = points(queries["features"][:_LARGEST_CHUNK], search.cosine)
    shard = Shard(to_matrix(movies["features"]), cells, sample, search.cosine)
    excluded_rows, excluded_columns = _excluded_positions(
        hidden, queries["qid"].to_numpy(), mids, search.cosine
    )
    start, chunk_size = 0, _FIRST_CHUNK
    while start < queries.num_rows:
        (chunk,) = queries.slice(start, chunk_size).to_batches()
        qids, depths, min_scores = (
            chunk[name].to_numpy() for name in ("qid", "depth", "floor")
        )
        probe_mask = np.zeros((len(qids), n_cells), bool, "F")
        probe_mask[
            np.repeat(np.arange(len(qids)), chunk["cells"].value_lengths()),
            chunk["cells"].flatten(),
        ] = True
        in_chunk = slice(*np.searchsorted(excluded_rows, [start, start + chunk_size]))
        excluded = excluded_rows[in_chunk] - start, excluded_columns[in_chunk]
        # In a symmetric search, a match outside the query's top k may still be in the other movie's top k.
        limits = (
            np.full_like(depths, _UNCUT) if "home" in chunk.column_names else depths
        )
        query_batch = QueryBatch(
            points(chunk["features"], search.cosine),
            limits,
            min_scores,
            probe_mask,
            excluded,
        )
        if (
            matches := shard.winners(query_batch, search.above, search.decimals)
        ) is None:
            chunk_size = max(1, len(qids) // 4)
            continue
        rows, columns, scores = matches
        start = start + chunk_size
        chunk_size = (
            min(2 * chunk_size, _LARGEST_CHUNK)
            if 3 * len(rows) < HELD_MATCHES
            else chunk_size
        )
        qid = qids[rows]
        mid = mids[columns]
        depth = depths[rows]
        needs_bands = is_paginated & (depth > search.page_size)
        bands = np.where(
            needs_bands,
            _score_sort_keys(scores, search)
            // (10**search.decimals // _BANDS_PER_UNIT),
            0,
        ).astype(np.int64)
        yield _to_list_batch({"qid": qid, "depth": depth, "band": bands}, mid, scores)
        if "home" in chunk.column_names:
            mirrored = np.flatnonzero(chunk["home"].to_numpy()[rows] != cells[columns])
            mirrored = mirrored[np.lexsort((bands[mirrored], mid[mirrored]))]
            yield _to_list_batch(
                {
                    "qid": mid[mirrored],
                    "depth": depth[mirrored],
                    "band": bands[mirrored],
                },
                qid[mirrored],
                scores[mirrored],
            )


def _to_list_batch(
    keys: dict[str, np.ndarray], mids: np.ndarray, scores: np.ndarray
) -> pa.RecordBatch:
    """Group consecutive entries with equal keys into one row with a ``recs`` list."""
    is_boundary = np.ones(len(mids) + 1, bool)
    is_boundary[1:-1] = np.any(
        [values[1:] != values[:-1] for values in keys.values()], axis=0
    )
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    recs = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays([mids, scores], ["mid", "score"])
    )
    return pa.record_batch(
        {**{name: values[offsets[:-1]] for name, values in keys.items()}, "recs": recs}
    )


def _merge_lists(
    batches: Iterator[pa.RecordBatch], search: VectorSearch
) -> Iterator[pa.RecordBatch]:
    """Merge partial lists into pages. The input must be sorted by query, then by descending band.

    The last band seen may be incomplete, so entries from its first page onward are buffered for the next batch.
    """
    pending, rank_offset = [], 0
    for batch in chain(batches, [None]):
        parts = pending if batch is None else [*pending, _flatten_lists(batch)]
        if not parts:
            return
        entries = np.concatenate(parts)
        entries = entries[
            np.lexsort(
                (
                    entries["mid"],
                    -_score_sort_keys(entries["score"], search),
                    entries["qid"],
                )
            )
        ]
        qid = entries["qid"]
        rank = (
            np.arange(len(qid))
            - np.searchsorted(qid, qid)
            + rank_offset * (qid == qid[0])
        )
        emit_mask = rank < entries["depth"]
        if batch is not None:
            last_band_start = np.flatnonzero(
                (qid == qid[-1]) & (entries["band"] == entries["band"][-1])
            )[0]
            pending_start = last_band_start - rank[last_band_start] % search.page_size
            pending, rank_offset, emit_mask[pending_start:] = (
                [entries[pending_start:]],
                rank[pending_start],
                False,
            )
        first_rank = (rank - rank % search.page_size + 1).astype(np.int32)[emit_mask]
        output = entries[emit_mask]
        yield _to_list_batch(
            {"qid": output["qid"], "first_rank": first_rank},
            output["mid"].copy(),
            output["score"].copy(),
        )


def _flatten_lists(lists: pa.RecordBatch) -> np.ndarray:
    parent_rows = lists.drop_columns("recs").take(lists["recs"].value_parent_indices())
    columns = [*parent_rows.columns, *lists["recs"].flatten().flatten()]
    return np.rec.fromarrays(
        [column.to_numpy() for column in columns], names="qid, depth, band, mid, score"
    )


def _excluded_positions(
    hidden: pa.Table, qids: np.ndarray, mids: np.ndarray, exclude_self: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix indices, sorted by row, of ``hidden`` pairs and, if ``exclude_self``, pairs with equal ids."""
    self_ids = qids if exclude_self else qids[:0]
    qid = np.append(
        self_ids,
        np.repeat(
            hidden["qid"].to_numpy(), pc.list_value_length(hidden["hidden"]).to_numpy()
        ),
    )
    mid = np.append(self_ids, pc.list_flatten(hidden["hidden"]).to_numpy())
    in_tile = np.flatnonzero(np.isin(qid, qids) & np.isin(mid, mids))
    in_tile = in_tile[np.argsort(qid[in_tile])]
    return np.searchsorted(qids, qid[in_tile]), np.searchsorted(mids, mid[in_tile])


def _score_sort_keys(scores: np.ndarray, search: VectorSearch) -> np.ndarray:
    return np.rint(scores * 10.0**search.decimals)
