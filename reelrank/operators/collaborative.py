"""Score predictions, per-user recommendations and similar movies from a latent factor model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from reelrank.functions.scores import DECIMALS, FULL_DECIMALS
from reelrank.functions.vectors import dot
from reelrank.operators.als import SEED, FactorModel, fold_in, vector_bytes
from reelrank.operators.joins import hash_bucket, lookup_join, salted_join
from reelrank.operators.ratings import latest_scores
from reelrank.operators.vector_search import (
    VectorSearch,
    find_matches,
    find_matches_in_waves,
    find_pairs,
)
from reelrank.runtime import (
    fits_broadcast,
    run_in_waves,
    ensure_parallelism,
    wave_count,
)

USER_LIST_LENGTH = 20
SIMILARITY_THRESHOLD = 0.6


def with_vectors(pairs: DataFrame, model: FactorModel, how: str = "left") -> DataFrame:
    """Add ``user_vector`` and ``movie_vector`` to rows with ``uid`` and ``mid``."""
    users = model.users.select("uid", col("features").alias("user_vector"))
    movies = model.movies.select("mid", col("features").alias("movie_vector"))
    with_user = salted_join(ensure_parallelism(pairs), users, "uid", how, census=pairs)
    return salted_join(with_user, movies, "mid", how, census=pairs)


def with_vector_result(
    pairs: DataFrame, model: FactorModel, result: Column, how: str = "left"
) -> DataFrame:
    """Add a ``result`` column computed from the columns of :func:`with_vectors`.

    Unless the movies can be broadcast, each row is shuffled along with its user vector.
    Large inputs are therefore processed in waves, one per hash bucket of users.
    """
    n_waves = (
        1
        if fits_broadcast(model.movies)
        else wave_count(pairs.count() * vector_bytes(model.users))
    )

    def compute_wave(wave_index: int) -> DataFrame:
        is_in_wave = lit(n_waves == 1) | (hash_bucket("uid", n_waves) == wave_index)
        wave_model = FactorModel(model.users.filter(is_in_wave), model.movies)
        return with_vectors(pairs.filter(is_in_wave), wave_model, how).select(
            *pairs.columns, result
        )

    return run_in_waves(compute_wave, n_waves)


def predict(
    pairs: DataFrame, model: FactorModel, keep_unknown: bool = True
) -> DataFrame:
    """Add the unclipped ``prediction``. Rows with an id not in the model get null, or are dropped unless ``keep_unknown``."""
    prediction = dot(col("user_vector"), col("movie_vector")).alias("prediction")
    return with_vector_result(
        pairs, model, prediction, "left" if keep_unknown else "inner"
    )


def recommend(
    model: FactorModel,
    k: int = USER_LIST_LENGTH,
    seen: DataFrame | None = None,
    recall: float | None = None,
    seed: int = SEED,
    strict_order: bool = False,
) -> DataFrame:
    """Return each user's top ``k`` positive predictions as ``(uid, first_rank, recs)`` lists.

    A user's movies in ``seen`` are excluded before taking the top ``k``, so a heavy rater
    still gets a full list. With ``recall``, a much cheaper approximate search finds about
    that fraction of the exact results; the scores are exact either way. With
    ``strict_order``, scores are compared at full precision instead of six decimals. If the
    users have a ``depth`` column, it overrides ``k`` per user.
    """
    decimals = FULL_DECIMALS if strict_order else DECIMALS
    search = VectorSearch(
        k=k,
        recall=None if recall is None else {0.0: recall},
        decimals=decimals,
        seed=seed,
    )
    excluded = None if seen is None else seen.select(col("uid").alias("qid"), "mid")
    matches = find_matches(
        model.users.withColumnRenamed("uid", "qid"), model.movies, search, excluded
    )
    return matches.withColumnRenamed("qid", "uid")


def recommend_for_new_users(
    model: FactorModel, events: DataFrame, k: int = USER_LIST_LENGTH
) -> DataFrame:
    """Recommend movies to users who are not in the model by folding in their latest scores."""
    ratings = lookup_join(
        latest_scores(events), model.users.select("uid"), ["uid"], "left_anti"
    )
    return recommend(FactorModel(fold_in(ratings, model.movies), model.movies), k)


def find_similar_movies(
    movies: DataFrame,
    k: int | None = None,
    threshold: float = SIMILARITY_THRESHOLD,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Return ``(src_mid, first_rank, recs)`` lists of the other movies with cosine similarity above ``threshold``.

    The lists are complete unless ``k`` is given. ``sources`` restricts which movies are queried, and
    may set a per-movie ``depth``.
    """
    queries = None if sources is None else sources.withColumnRenamed("mid", "qid")
    return find_matches(
        queries, movies, VectorSearch(threshold, k, cosine=True)
    ).withColumnRenamed("qid", "src_mid")


def find_similar_movies_in_batches(
    movies: DataFrame, k: int | None = None, threshold: float = SIMILARITY_THRESHOLD
) -> list[DataFrame]:
    """Return :func:`find_similar_movies` for all movies, in batches that use less disk when written sequentially."""
    batches = find_matches_in_waves(movies, VectorSearch(threshold, k, cosine=True))
    return [batch.withColumnRenamed("qid", "src_mid") for batch in batches]


def find_approx_similar_pairs(
    movies: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    recall: float = 0.95,
    close_recall: float = 0.99,
    seed: int = SEED,
) -> DataFrame:
    """Return nearly all ``(src_mid, mid, score)`` pairs with cosine similarity above ``threshold``, in both directions.

    The target recall is ``recall`` over all such pairs, and ``close_recall`` for those in the upper
    half of the similarity range. A pair found from either movie is returned for both.
    """
    search = VectorSearch(
        threshold,
        cosine=True,
        recall={threshold: recall, (1 + threshold) / 2: close_recall},
        seed=seed,
    )
    matches = find_pairs(movies.withColumnRenamed("mid", "qid"), movies, search)
    by_unordered_pair = matches.groupBy(
        least("qid", "mid").alias("low"), greatest("qid", "mid").alias("high")
    )
    pairs = by_unordered_pair.agg(F.max("score").alias("score"))
    return pairs.selectExpr("stack(2, low, high, high, low) AS (src_mid, mid)", "score")
