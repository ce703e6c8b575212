"""Tests that complete neighbour lists are built with little disk usage beyond the output table."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from reelrank import runtime
from reelrank.operators import vector_search
from reelrank.operators.collaborative import find_similar_movies_in_batches
from reelrank.operators.ranking import unnest
from reelrank.plans.models import publish_neighbour_lists
from reelrank.sources import tables
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    create_df,
    leaving_no_shuffle_files,
    collect_sorted,
)

PAGE_SIZE = 25


@pytest.fixture
def small_waves(monkeypatch):
    monkeypatch.setattr(vector_search, "PAGE_SIZE", PAGE_SIZE)
    monkeypatch.setattr(vector_search, "_TILE_VALUES", 1)
    monkeypatch.setattr(runtime, "WAVE_BYTES", 100_000)


def vector_table(spark, vectors):
    return create_df(
        spark, "mid bigint, features array<float>", enumerate(vectors.tolist())
    )


def stored_files(store):
    return list(Path(store.path(tables.NEIGHBOUR_LISTS)).rglob("*.parquet"))


def test_dense_neighbour_lists_are_written_in_batches_without_truncation(
    store, small_waves
):
    vectors = (
        np.random.default_rng(1)
        .normal(1, 0.7, (150, 200))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors[::10], vectors[1::40] = vectors[0], 0
    store.replace(tables.MOVIE_FACTORS, vector_table(store.spark, vectors))
    scratch_dir = Path(
        runtime.scratch_path(store.spark, "any").removeprefix("file:")
    ).parent
    existing_paths = set(scratch_dir.glob("*"))
    with leaving_no_shuffle_files(store.spark):
        publish_neighbour_lists(store)
    assert set(scratch_dir.glob("*")) <= existing_paths
    neighbours_df = store.read(tables.NEIGHBOUR_LISTS)
    expected = brute_force.neighbours(dict(enumerate(vectors)))
    assert_rows_equal(collect_sorted(unnest(neighbours_df)), expected)
    assert all(
        first_rank % PAGE_SIZE == 1 and len(recs) <= PAGE_SIZE
        for _, first_rank, recs in collect_sorted(neighbours_df)
    )
    # Files from the same write share the UUID that follows "part-00000-" in their names.
    sizes_df = neighbours_df.selectExpr(
        "substr(_metadata.file_name, 12, 36) AS write", "size(recs) AS size"
    )
    assert (
        max(size for _, size in collect_sorted(sizes_df.groupBy("write").sum()))
        < len(expected) / 2
    )


def test_catalogue_with_few_similar_pairs_uses_single_batch(
    spark, small_waves, monkeypatch
):
    monkeypatch.setattr(vector_search, "_MATCH_BYTES", runtime.WAVE_BYTES)
    vectors = np.eye(90)[np.arange(100) % 90]
    (neighbours_df,) = find_similar_movies_in_batches(vector_table(spark, vectors))
    assert_rows_equal(
        collect_sorted(unnest(neighbours_df)),
        brute_force.neighbours(dict(enumerate(vectors))),
    )


def test_large_catalogue_ids_compress_to_under_four_bytes_each(store):
    entry_expr = "struct(xxhash64(pmod(hash(id, place), 200000)) AS mid, 0.9D AS score)"
    recs_expr = f"transform(sequence(1, 20000), place -> {entry_expr}) AS recs"
    neighbours_df = store.spark.range(100, numPartitions=1).selectExpr(
        "id AS src_mid", "1 AS first_rank", recs_expr
    )
    store.replace(tables.NEIGHBOUR_LISTS, neighbours_df)
    (path,) = stored_files(store)
    assert len(pq.read_table(path)["recs"].combine_chunks().flatten()) == 2_000_000
    assert path.stat().st_size < 4 * 2_000_000
