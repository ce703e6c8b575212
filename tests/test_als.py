"""Tests that distributed ALS matches a reference implementation and outperforms a mean baseline."""

import time
import tracemalloc
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from reelrank import runtime
from reelrank.functions.vectors import from_bytes, to_bytes
from reelrank.operators import als, collaborative
from reelrank.operators.als import ALSParams
from reelrank.queries import models
from tests import brute_force
from tests.brute_force import as_vectors, table_rows
from tests.support import (
    assert_rows_equal,
    configured,
    create_df,
    collect_sorted,
    shuffle_files,
)

RATINGS_SCHEMA = "uid bigint, mid bigint, score double"


def synthetic_ratings(count=3000):
    """Generate ratings from latent factors, with duplicate pairs, 64-bit ids and a third of the rows on one movie."""
    rng = np.random.default_rng(1)
    users = rng.normal(1, 0.4, (150, 3))
    movies = rng.normal(1, 0.4, (40, 3))
    pairs = zip(
        rng.integers(150, size=count),
        np.where(rng.random(count) < 1 / 3, 0, rng.integers(40, size=count)),
    )
    return [
        (
            int(u) * 2**32 - 9,
            int(m) - 5,
            float(users[u] @ movies[m] + rng.normal(0, 0.1)),
        )
        for u, m in pairs
    ]


def collect_vectors(factors_df, id_column):
    return as_vectors(collect_sorted(factors_df, id_column, "features"))


def assert_vectors_close(actual, expected, tolerance):
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=tolerance
    )


def measure_peak_disk_usage(spark, monkeypatch, scratch_dir, job):
    """Return a job's result and the peak bytes used by its tables and shuffle files, sampled after each write."""
    existing_files = shuffle_files(spark)
    original_write = DataFrameWriter.parquet
    sizes = []

    def record_disk_usage():
        # Spark deletes released shuffle files asynchronously, so wait until the listing is stable.
        snapshot = None
        while snapshot != (snapshot := shuffle_files(spark)):
            time.sleep(0.3)
        shuffle_bytes = sum(
            size
            for path, size in shuffle_files(spark).items()
            if path not in existing_files
        )
        sizes.append(
            shuffle_bytes
            + sum(path.stat().st_size for path in scratch_dir.rglob("part-*"))
        )

    with monkeypatch.context() as patch:
        patch.setattr(
            runtime,
            "scratch_path",
            lambda spark, purpose: str(scratch_dir / uuid4().hex),
        )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path: (original_write(writer, path), record_disk_usage()),
        )
        result = job()
    record_disk_usage()
    return result, max(sizes)


def test_peak_disk_usage_does_not_grow_with_iterations(spark, monkeypatch, tmp_path):
    ratings_df = create_df(spark, RATINGS_SCHEMA, synthetic_ratings())
    _, short_run_peak = measure_peak_disk_usage(
        spark,
        monkeypatch,
        tmp_path / "short",
        lambda: als.fit(ratings_df, iterations=1),
    )
    _, long_run_peak = measure_peak_disk_usage(
        spark, monkeypatch, tmp_path / "long", lambda: als.fit(ratings_df, iterations=3)
    )
    assert long_run_peak < 1.2 * short_run_peak


def test_batched_fit_matches_unbatched_fit(spark, monkeypatch):
    ratings_df = create_df(spark, RATINGS_SCHEMA, synthetic_ratings(600))
    params = ALSParams(6)
    unbatched = collect_vectors(als.fit(ratings_df, params, iterations=1).movies, "mid")
    monkeypatch.setattr(als, "BLOCK_VALUES", 6 * 400 // runtime.core_count(ratings_df))
    monkeypatch.setattr(runtime, "WAVE_BYTES", 1000)
    assert_vectors_close(
        collect_vectors(als.fit(ratings_df, params, iterations=1).movies, "mid"),
        unbatched,
        1e-5,
    )


@pytest.mark.parametrize("block_rows", [10_000, 25], ids=["whole ids", "split ids"])
def test_refit_matches_reference_implementation(spark, monkeypatch, block_rows):
    monkeypatch.setattr(als, "BLOCK_VALUES", block_rows * 6)
    monkeypatch.setattr(als, "FAN_IN", 2)
    ratings = synthetic_ratings(600)
    rng = np.random.default_rng(2)
    initial_factors = {mid: rng.normal(size=6) * (mid % 7 > 0) for mid in range(-5, 40)}
    initial_df = create_df(
        spark,
        "mid bigint, features array<double>",
        [(m, list(v)) for m, v in initial_factors.items() if v.any()],
    )
    model = als.refit(
        create_df(spark, RATINGS_SCHEMA, ratings), initial_df, iterations=2
    )
    users, movies = brute_force.alternating_least_squares(
        ratings, initial_factors, 0.1, 2
    )
    assert_vectors_close(collect_vectors(model.users, "uid"), users, 1e-9)
    assert_vectors_close(collect_vectors(model.movies, "mid"), movies, 1e-9)
    assert dict(collect_sorted(model.movies, "mid", "n_ratings"))[-5] == sum(
        mid == -5 for _, mid, _ in ratings
    )


def test_fit_multiple_trains_each_model_independently(spark, monkeypatch):
    ratings_df = create_df(spark, RATINGS_SCHEMA, synthetic_ratings(600))
    param_grid = [ALSParams(2, 1.0), ALSParams(5, 0.05)]
    expected = collect_vectors(
        als.fit(ratings_df, param_grid[1], iterations=2).movies, "mid"
    )
    monkeypatch.setattr(als, "BLOCK_VALUES", 7 * 60)
    combined_factors = collect_vectors(
        als.fit_multiple(ratings_df.repartition(5), param_grid, iterations=2).movies,
        "mid",
    )
    assert_vectors_close(
        {mid: vector[2:] for mid, vector in combined_factors.items()}, expected, 1e-5
    )


def test_warm_start_matches_reference_on_edge_cases(spark, awkward_dir):
    ratings = table_rows(awkward_dir, "ratings", "uid", "mid", "score")
    initial_factors = as_vectors(
        table_rows(awkward_dir, "movie_factors", "mid", "features")
    )
    users, movies = brute_force.alternating_least_squares(
        ratings,
        {mid: initial_factors.get(mid, np.zeros(48)) for _, mid, _ in ratings},
        0.1,
        5,
    )
    expected = {(uid, mid, float(users[uid] @ movies[mid])) for uid, mid, _ in ratings}
    assert_rows_equal(
        collect_sorted(models.als_warm_start(spark, str(awkward_dir))), expected, 1e-7
    )


@pytest.mark.parametrize("data_set", ["sample_dir", "awkward_dir"])
def test_fold_in_uses_latest_ratings_of_new_users(request, spark, data_set):
    data_dir = request.getfixturevalue(data_set)
    movies = as_vectors(table_rows(data_dir, "movie_factors", "mid", "features"))
    known_uids = {uid for (uid,) in table_rows(data_dir, "user_factors", "uid")}
    events = sorted(table_rows(data_dir, "rating_events", "seq", "uid", "mid", "score"))
    latest_scores = {
        (uid, mid): score
        for _, uid, mid, score in events
        if uid not in known_uids and mid in movies
    }
    users = brute_force.least_squares(
        [(*pair, score) for pair, score in latest_scores.items()], movies, 0.1
    )
    assert users
    actual = collect_sorted(models.fold_in_new_users(spark, str(data_dir)))
    assert_rows_equal(actual, brute_force.best_dot_products(users, movies, 20))


def test_trained_model_fits_ratings_with_optimal_movie_factors(spark, sample_dir):
    ratings = table_rows(sample_dir, "ratings", "uid", "mid", "score")
    model_rows = collect_sorted(models.als_train_model(spark, str(sample_dir)))
    users, movies = (
        as_vectors((key, v) for kind, key, _, v in model_rows if kind == side)
        for side in ("user", "movie")
    )
    assert users.keys() == {uid for uid, _, _ in ratings} and {
        len(vector) for *_, vector in model_rows
    } == {200}
    assert sum(n_ratings for _, _, n_ratings, _ in model_rows) == 2 * len(ratings)
    assert_vectors_close(
        movies,
        brute_force.least_squares(
            [(m, u, score) for u, m, score in ratings], users, 0.1
        ),
        1e-5,
    )
    residuals = [score - users[uid] @ movies[mid] for uid, mid, score in ratings]
    assert np.sqrt(np.mean(np.square(residuals))) < np.std(
        [score for *_, score in ratings]
    )


def test_holdout_predictions_beat_mean_baseline(spark, sample_dir):
    pdf = models.als_holdout_predictions(spark, str(sample_dir)).toArrow().to_pandas()
    assert len(pdf) == len(table_rows(sample_dir, "ratings", "uid"))
    train = pdf[pdf.side == "train"]
    assert (
        pdf.prediction.notna() == (pdf.uid.isin(train.uid) & pdf.mid.isin(train.mid))
    ).all()
    test = pdf[pdf.side == "test"].dropna()
    train_mse, test_mse = (
        ((split.score - split.prediction) ** 2).mean() for split in (train, test)
    )
    assert train_mse < test_mse < ((test.score - train.score.mean()) ** 2).mean()


def test_batched_predict_returns_all_rows_and_cleans_up_shuffled_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    ratings = [*synthetic_ratings(), (None, 1, 2.0), (5, 1, 2.0), (-9, 99, 2.0)]
    users, movies = (
        {row[id_index]: rng.normal(size=200) for row in synthetic_ratings()}
        for id_index in (0, 1)
    )
    factor_dfs = (
        create_df(
            spark,
            f"{id_column} bigint, features array<double>",
            [(key, list(v)) for key, v in vectors.items()],
        )
        for id_column, vectors in [("uid", users), ("mid", movies)]
    )
    monkeypatch.setattr(runtime, "WAVE_BYTES", 2_000_000)
    existing_files = shuffle_files(spark)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        predictions_df = collaborative.predict(
            create_df(spark, RATINGS_SCHEMA, ratings), als.FactorModel(*factor_dfs)
        )
        actual = collect_sorted(predictions_df)
    assert sum(
        size
        for path, size in shuffle_files(spark).items()
        if path not in existing_files
    ) < 100 * len(ratings)
    dot_products = {
        (uid, mid): float(users[uid] @ movies[mid]) for uid in users for mid in movies
    }
    assert_rows_equal(actual, [(*row, dot_products.get(row[:2])) for row in ratings])


def test_solve_block_does_not_copy_user_factors_for_popular_movie():
    count, rng = 200_000, np.random.default_rng(4)
    user_factors = rng.normal(size=(count, 48))
    scores = rng.uniform(1, 5, count)
    ones = np.ones(count, np.int64)
    ratings = pa.table(
        {
            "id": ones,
            "other": np.arange(count),
            "weight": ones,
            "score": scores,
            "part": pa.nulls(count),
        }
    )
    vectors = pa.table({"needed": np.arange(count), "features": to_bytes(user_factors)})
    tracemalloc.start()
    try:
        solution = als._solve_block(
            ratings, vectors, [ALSParams(48)], user_factors.dtype
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = np.linalg.solve(
        user_factors.T @ user_factors + 0.1 * count * np.eye(48),
        user_factors.T @ scores,
    )
    np.testing.assert_allclose(
        from_bytes(solution["features"], user_factors.dtype)[0], expected, atol=1e-12
    )
    assert peak_bytes < user_factors.nbytes
