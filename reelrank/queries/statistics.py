"""Queries for rating statistics and non-personalised movie rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelrank.operators import statistics
from reelrank.operators.catalog import build_movie_cards
from reelrank.operators.joins import union_by_name
from reelrank.operators.ranking import unnest
from reelrank.plans.statistics import (
    publish_genre_lists,
    rebuild_statistics,
    refresh_statistics,
)
from reelrank.runtime import materialise
from reelrank.sources import tables
from reelrank.sources.warehouse import Warehouse


def statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four statistics tables and return their union, labelled by ``stat``."""
    store = Warehouse.scratch(spark, data_dir)
    rebuild_statistics(store)
    outputs = {
        "count": (store.read(tables.RATING_COUNTS), lit("all")),
        "monthly": (store.read(tables.MONTHLY_COUNTS), col("yearmonth").cast("string")),
        "average": (
            store.read(tables.AVERAGES).select("mid", col("avg_score").alias("score")),
            lit("all"),
        ),
        "genre_top": (unnest(store.read(tables.GENRE_LISTS)), col("genre")),
    }
    stat_dfs = (
        df.withColumns({"stat": lit(stat), "bucket": bucket})
        for stat, (df, bucket) in outputs.items()
    )
    return union_by_name(*stat_dfs).select(
        "stat", "bucket", "mid", "n", "score", "rank"
    )


def statistics_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count and average before and after an incremental refresh from rating events."""
    store = Warehouse.scratch(spark, data_dir)
    rebuild_statistics(store)
    before = store.read(tables.AVERAGES).selectExpr(
        "mid", "n AS n_before", "avg_score AS avg_before"
    )
    refresh_statistics(store, store.read(tables.RATING_EVENTS))
    after = store.read(tables.AVERAGES).selectExpr(
        "mid", "n AS n_after", "avg_score AS avg_after"
    )
    return before.join(after, "mid", "right").fillna(0, ["n_before"])


def average_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and average score for each rated movie."""
    ratings = Warehouse.scratch(spark, data_dir).read(tables.RATINGS)
    return statistics.compute_movie_averages(ratings).select("mid", "n", "avg_score")


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by month and movie."""
    ratings = Warehouse.scratch(spark, data_dir).read(tables.RATINGS)
    return statistics.compute_monthly_totals(ratings).select("yearmonth", "mid", "n")


def genre_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre-to-movie mapping for the catalogue."""
    return statistics.get_genre_membership(
        Warehouse.scratch(spark, data_dir).read(tables.MOVIES)
    )


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 top-rated movies in each genre, one row per genre and movie."""
    store = Warehouse.scratch(spark, data_dir)
    return statistics.get_top_rated_per_genre(
        store.read(tables.MOVIES), _compute_movie_averages(store)
    )


def genre_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the 10 top-rated movies in each genre as one list per genre."""
    store = Warehouse.scratch(spark, data_dir)
    publish_genre_lists(store, _compute_movie_averages(store))
    return store.read(tables.GENRE_LISTS)


def hot_movies_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top 100 trending feed, ranked by most recent month and then by rating count."""
    store = Warehouse.scratch(spark, data_dir)
    monthly_totals = materialise(
        statistics.compute_monthly_totals(store.read(tables.RATINGS))
    )
    trending = statistics.get_trending_movies(monthly_totals)
    averages = statistics.roll_up_movie_averages(monthly_totals)
    feed = build_movie_cards(trending, store.read(tables.MOVIES), averages, "name")
    return feed.select("rank", "mid", "yearmonth", "n", "name", "avg_score")


def most_rated_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed of the top 100 movies by all-time rating count."""
    store = Warehouse.scratch(spark, data_dir)
    feed = statistics.most_rated(_compute_movie_averages(store)).join(
        store.read(tables.MOVIES), "mid"
    )
    return feed.select("rank", "mid", "n", "name", "genres", "avg_score")


def new_movies_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feed of the 100 latest releases."""
    store = Warehouse.scratch(spark, data_dir)
    movies = store.read(tables.MOVIES)
    feed = build_movie_cards(
        statistics.get_latest_releases(movies),
        movies,
        _compute_movie_averages(store),
        "name",
    )
    return feed.select("rank", "mid", "issue_date", "name", "avg_score")


def monthly_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by rating count for each month."""
    monthly_totals = statistics.compute_monthly_totals(
        Warehouse.scratch(spark, data_dir).read(tables.RATINGS)
    )
    return statistics.build_monthly_charts(monthly_totals).select(
        "yearmonth", "rank", "mid", "n", "avg_score"
    )


def user_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings in 10 half-star buckets for each user with a rating or an account."""
    store = Warehouse.scratch(spark, data_dir)
    return statistics.compute_rating_histograms(
        store.read(tables.RATINGS), store.read(tables.ACCOUNTS)
    )


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the size, skew and data quality of the rating matrix as a pre-training check."""
    store = Warehouse.scratch(spark, data_dir)
    return statistics.profile_rating_matrix(
        store.read(tables.RATINGS), store.read(tables.MOVIES)
    )


def monthly_audience_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct user and movie counts, per month and overall."""
    return statistics.estimate_audience(
        Warehouse.scratch(spark, data_dir).read(tables.RATINGS)
    )


def _compute_movie_averages(store: Warehouse) -> DataFrame:
    return statistics.compute_movie_averages(store.read(tables.RATINGS))
