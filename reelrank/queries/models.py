"""Queries for ALS training and evaluation, and for collaborative and content-based recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from reelrank.operators import collaborative, content, evaluation
from reelrank.operators.joins import union_by_name
from reelrank.operators.ranking import unnest
from reelrank.operators.ratings import RATING_KEY
from reelrank.plans import models
from reelrank.sources import tables
from reelrank.sources.warehouse import Warehouse

# Recall is estimated on a sample, so the target is set well above the 0.9 required overall.
_LIST_RECALL = 0.95


def als_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings and return the stored user and movie factors."""
    model = models.train_model(Warehouse.scratch(spark, data_dir))
    columns = ("n_ratings", "CAST(features AS array<double>) AS features")
    user_factors = model.users.selectExpr("'user' AS kind", "uid AS id", *columns)
    return user_factors.unionByName(
        model.movies.selectExpr("'movie' AS kind", "mid AS id", *columns)
    )


def offline_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings, publish user recommendations and full neighbour lists, and return the recommendations."""
    store = Warehouse.scratch(spark, data_dir)
    models.train_and_publish(store)
    return unnest(store.read(tables.USER_LISTS))


def als_retrain_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on stored ratings and live events, and recommend unrated movies, with each user's rated-movie count."""
    store = Warehouse.scratch(spark, data_dir)
    events = store.read(tables.RATING_EVENTS)
    models.retrain_with_events(store, events)
    rated_pairs = union_by_name(
        store.read(tables.RATINGS).select(RATING_KEY), events.select(RATING_KEY)
    )
    rated_counts = rated_pairs.groupBy("uid").agg(
        count_distinct("mid").alias("n_rated")
    )
    return unnest(store.read(tables.USER_LISTS).join(rated_counts, "uid")).select(
        "uid", "rank", "mid", "score", "n_rated"
    )


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start ALS from the supplied model and return a prediction for every rated (user, movie) pair."""
    store = Warehouse.scratch(spark, data_dir)
    return collaborative.predict(
        store.read(tables.RATINGS).select(RATING_KEY).distinct(),
        models.refit_model(store),
    )


def ratings_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and test tables and return their union, labelled by ``side``."""
    store = Warehouse.scratch(spark, data_dir)
    models.split_ratings(store)
    split_tables = {"train": tables.TRAIN_RATINGS, "test": tables.TEST_RATINGS}
    ratings = union_by_name(
        *(
            store.read(table).withColumn("side", lit(split))
            for split, table in split_tables.items()
        )
    )
    return ratings.select(*RATING_KEY, "score", "ts_raw", "side")


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted scores for all ratings, using a model fitted on the training split only."""
    return models.evaluate_on_holdout(Warehouse.scratch(spark, data_dir))


def als_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout error for 16 hyperparameter combinations, with the best one flagged."""
    return models.tune_model(Warehouse.scratch(spark, data_dir))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted scores for ratings whose user and movie are in the supplied model."""
    store = Warehouse.scratch(spark, data_dir)
    ratings = store.read(tables.RATINGS).select(*RATING_KEY, "score")
    return collaborative.predict(ratings, models.read_model(store), keep_unknown=False)


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplied model's RMSE and coverage over all ratings."""
    store = Warehouse.scratch(spark, data_dir)
    ratings = store.read(tables.RATINGS).select(*RATING_KEY, "score")
    return evaluation.error_summary(
        collaborative.predict(ratings, models.read_model(store))
    )


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the top 20 movies per user from the supplied model."""
    store = Warehouse.scratch(spark, data_dir)
    models.publish_user_lists(store)
    return unnest(store.read(tables.USER_LISTS))


def user_recommendations_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 movies per user, excluding movies the user has already rated."""
    store = Warehouse.scratch(spark, data_dir)
    return unnest(
        collaborative.recommend(
            models.read_model(store), seen=store.read(tables.RATINGS)
        )
    )


def user_recommendations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 movies per user, without scoring every (user, movie) pair."""
    model = models.read_model(Warehouse.scratch(spark, data_dir))
    recommendations = collaborative.recommend(
        model, recall=_LIST_RECALL, strict_order=True
    )
    return unnest(recommendations).select("uid", "mid", "score", "rank")


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 movies for each user who appears in the events but not in the supplied model."""
    store = Warehouse.scratch(spark, data_dir)
    return unnest(
        collaborative.recommend_for_new_users(
            models.read_model(store), store.read(tables.RATING_EVENTS)
        )
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hit rate and recall on subsequent positive ratings for the model and the popularity baseline."""
    store = Warehouse.scratch(spark, data_dir)
    return evaluation.hit_rates(
        models.read_model(store),
        store.read(tables.RATINGS),
        store.read(tables.RATING_EVENTS),
    )


def movie_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the full movie similarity graph for the supplied model."""
    store = Warehouse.scratch(spark, data_dir)
    models.publish_neighbour_lists(store)
    return unnest(store.read(tables.NEIGHBOUR_LISTS)).select(
        "src_mid", "mid", "score", "rank"
    )


def movie_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return similar movie pairs using an approximate search that avoids comparing all pairs but may miss a few."""
    return collaborative.find_approx_similar_pairs(
        Warehouse.scratch(spark, data_dir).read(tables.MOVIE_FACTORS)
    )


def genre_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weights of each movie's genre terms."""
    return content.genre_weights(Warehouse.scratch(spark, data_dir).read(tables.MOVIES))


def genre_hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weights of each movie's genre terms after hashing them into 50 buckets."""
    movies = Warehouse.scratch(spark, data_dir).read(tables.MOVIES)
    return content.genre_weights(movies, content.HASH_SLOTS).withColumnRenamed(
        "term", "slot"
    )


def content_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each movie's 20 nearest neighbours by hashed genre TF-IDF."""
    store = Warehouse.scratch(spark, data_dir)
    models.publish_content_lists(store)
    return unnest(store.read(tables.CONTENT_LISTS))


def content_similarity_exact_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's 20 nearest neighbours by genre TF-IDF, using exact terms to avoid hash collisions."""
    return unnest(
        content.alike_by_genre(Warehouse.scratch(spark, data_dir).read(tables.MOVIES))
    )
