"""Jobs that train, evaluate and tune the rating model and publish its recommendations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelrank.operators import als, collaborative, content, evaluation
from reelrank.operators.als import SEED, FactorModel, ALSParams
from reelrank.operators.ratings import build_training_ratings
from reelrank.runtime import materialise, run_concurrently, shuffles_released
from reelrank.sources import tables
from reelrank.sources.warehouse import Warehouse


def read_model(store: Warehouse) -> FactorModel:
    """Read the latest fully committed model, or the supplied factors if no model has been trained."""
    user_version, movie_version = _read_vector_versions(store)
    return FactorModel(
        store.read(tables.USER_FACTORS, version=user_version),
        store.read(tables.MOVIE_FACTORS, version=movie_version),
    )


def read_movie_vectors(store: Warehouse) -> DataFrame:
    """Read only the movie factors of :func:`read_model`, for jobs that need no user factors."""
    return store.read(tables.MOVIE_FACTORS, version=_read_vector_versions(store)[1])


def train_model(
    store: Warehouse,
    params: ALSParams = ALSParams(),
    seed: int = SEED,
    ratings: DataFrame | None = None,
) -> FactorModel:
    """Fit a model, by default on all stored ratings, and save its factors and hyperparameters."""
    ratings = store.read(tables.RATINGS) if ratings is None else ratings
    return _store_model(store, als.fit(ratings, params, seed=seed), params, seed)


def refit_model(store: Warehouse) -> FactorModel:
    """Refit the stored model on the current ratings, save it, and return it in full precision."""
    initial_factors = read_movie_vectors(store)
    model = als.refit(store.read(tables.RATINGS), initial_factors)
    _store_model(store, model, ALSParams(als.vector_length(initial_factors)), seed=None)
    return model


def split_ratings(store: Warehouse, seed: int = SEED) -> None:
    """Overwrite the training and test tables with a deterministic 80/20 split of the ratings."""
    split = evaluation.with_holdout_side(store.read(tables.RATINGS), seed=seed)
    run_concurrently(
        store.spark,
        lambda: store.replace(tables.TRAIN_RATINGS, evaluation.side(split, "train")),
        lambda: store.replace(tables.TEST_RATINGS, evaluation.side(split, "test")),
    )


def evaluate_on_holdout(
    store: Warehouse, params: ALSParams = ALSParams(), seed: int = SEED
) -> DataFrame:
    """Fit on the training split, save each split's error and coverage, and return predictions for all ratings."""
    split = evaluation.with_holdout_side(
        store.read(tables.RATINGS).select("uid", "mid", "score"), seed=seed
    )
    model = als.fit(evaluation.side(split, "train"), params, seed=seed)
    predictions = materialise(collaborative.predict(split, model))
    store.replace(tables.MODEL_ERRORS, evaluation.error_summary(predictions, "side"))
    return predictions


def tune_model(
    store: Warehouse,
    param_grid: Sequence[ALSParams] = evaluation.TUNING_GRID,
    seed: int = SEED,
) -> DataFrame:
    """Run a grid search, then save and return each parameter set's holdout error, with the best one flagged."""
    return store.replace(
        tables.TUNING_RESULTS,
        evaluation.tune(store.read(tables.RATINGS), param_grid, seed=seed),
    )


def publish_user_lists(
    store: Warehouse,
    seen: DataFrame | None = None,
    recall: float | None = None,
    strict_order: bool = False,
) -> None:
    """Overwrite each user's recommendations with the stored model's top movies, excluding those in ``seen``."""
    recommendations = collaborative.recommend(
        read_model(store), seen=seen, recall=recall, strict_order=strict_order
    )
    store.replace(tables.USER_LISTS, recommendations)


def publish_neighbour_lists(store: Warehouse, k: int | None = None) -> None:
    """Overwrite each movie's list of similar movies, limited to the top ``k`` if given."""
    with shuffles_released(store.spark):
        batches = collaborative.find_similar_movies_in_batches(
            read_movie_vectors(store), k
        )
    store.replace(tables.NEIGHBOUR_LISTS, *batches)


def train_and_publish(
    store: Warehouse,
    params: ALSParams = ALSParams(),
    seed: int = SEED,
    max_neighbours: int | None = None,
) -> None:
    """Train a model and publish its user recommendations and neighbour lists.

    Trained vectors share a common direction, so most pairs of movies are similar. Set
    ``max_neighbours`` for a large catalogue, or the neighbour table grows quadratically.
    """
    train_model(store, params, seed)
    store.run(
        partial(publish_user_lists, strict_order=True),
        partial(publish_neighbour_lists, k=max_neighbours),
    )


def retrain_with_events(
    store: Warehouse,
    events: DataFrame,
    params: ALSParams = ALSParams(),
    seed: int = SEED,
) -> None:
    """Train on stored ratings and live events, save the training error, and publish recommendations of unrated movies."""
    training_ratings = materialise(
        build_training_ratings(store.read(tables.RATINGS), events)
    )
    model = train_model(store, params, seed, training_ratings)
    metrics = evaluation.error_summary(
        collaborative.predict(training_ratings, model)
    ).withColumn("side", lit("train"))
    run_concurrently(
        store.spark,
        lambda: store.replace(tables.MODEL_ERRORS, metrics),
        lambda: publish_user_lists(store, seen=training_ratings, strict_order=True),
    )


def publish_content_lists(
    store: Warehouse, n_buckets: int | None = content.HASH_SLOTS
) -> None:
    """Overwrite the genre similarity lists. Genres are hashed into ``n_buckets``, or compared exactly if None."""
    store.replace(
        tables.CONTENT_LISTS,
        content.alike_by_genre(store.read(tables.MOVIES), n_buckets),
    )


def _read_vector_versions(store: Warehouse) -> tuple[int | None, int | None]:
    if not store.version(tables.MODEL_SETTINGS):
        return None, None
    return (
        store.read(tables.MODEL_SETTINGS)
        .select("user_version", "movie_version")
        .first()
    )


def _store_model(
    store: Warehouse, model: FactorModel, params: ALSParams, seed: int | None
) -> FactorModel:
    """Write both factor tables before committing the metadata that makes them visible to readers."""
    if not store.version(tables.MODEL_SETTINGS):
        _write_model_metadata(store.outside_step())
    user_factors, movie_factors = run_concurrently(
        store.spark,
        lambda: store.replace(tables.USER_FACTORS, model.users),
        lambda: store.replace(tables.MOVIE_FACTORS, model.movies),
    )
    _write_model_metadata(
        store,
        factors=params.factors,
        reg=params.reg,
        iterations=als.ITERATIONS,
        seed=seed,
    )
    return FactorModel(user_factors, movie_factors)


def _write_model_metadata(store: Warehouse, **metadata: float | None) -> None:
    metadata |= {
        "user_version": store.version(tables.USER_FACTORS),
        "movie_version": store.version(tables.MOVIE_FACTORS),
    }
    record = store.spark.range(1, numPartitions=1).withColumns(
        {name: lit(value) for name, value in metadata.items()}
    )
    store.replace(tables.MODEL_SETTINGS, record)
