"""Maintenance queries that apply a batch of requests or events and return the resulting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from reelrank.operators.catalog import with_row_count
from reelrank.operators.ratings import with_merge_outcome
from reelrank.plans import upkeep
from reelrank.plans.search import publish_documents
from reelrank.sources import tables
from reelrank.sources.warehouse import Warehouse


def rating_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process rating submissions and return the status of each request."""
    return _run_request_job(spark, data_dir, upkeep.submit_ratings).read(
        tables.RATING_SUBMISSIONS
    )


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rating events and return the ratings with the merge outcome for each user-movie pair."""
    store = Warehouse.scratch(spark, data_dir)
    upkeep.merge_events(store, store.read(tables.RATING_EVENTS))
    return with_merge_outcome(store.read(tables.RATINGS)).select(
        "uid", "mid", "score", "ts", "outcome"
    )


def replay_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rating submissions and deletions in request order and return the resulting ratings."""
    store = _run_request_job(spark, data_dir, upkeep.replay_rating_changes)
    return store.read(tables.RATINGS).select("uid", "mid", "score", "ts")


def delete_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rating deletions and return the remaining ratings."""
    return (
        _run_request_job(spark, data_dir, upkeep.delete_ratings)
        .read(tables.RATINGS)
        .select("uid", "mid", "score", "ts_raw")
    )


def tag_submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply tag submissions and return each movie's tags with inserted and total row counts."""
    changes = _summarise_tag_changes(spark, data_dir, upkeep.submit_tags)
    return changes.select(
        "mid", "tags", (col("tag_rows") - col("old_rows")).alias("new_rows"), "tag_rows"
    )


def delete_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply tag deletions and return each movie's tags with deleted and remaining row counts."""
    changes = _summarise_tag_changes(spark, data_dir, upkeep.delete_tags)
    return changes.select(
        "mid",
        "tags",
        (col("old_rows") - col("tag_rows")).alias("removed_rows"),
        "tag_rows",
    )


def delete_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply movie deletions and return the remaining movies."""
    return _run_request_job(spark, data_dir, upkeep.delete_movies).read(tables.MOVIES)


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process sign-up requests and return the user ID and status of each."""
    return (
        _run_request_job(spark, data_dir, upkeep.register_users)
        .read(tables.SIGN_UPS)
        .drop("ts")
    )


def add_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add submitted genre preferences and return the resulting accounts."""
    return (
        _run_request_job(spark, data_dir, upkeep.add_preferences)
        .read(tables.ACCOUNTS)
        .drop("ts")
    )


def delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user deletions and return the remaining accounts."""
    return _run_request_job(spark, data_dir, upkeep.delete_users).read(tables.ACCOUNTS)


def request_log_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all change requests in order and return the accounts with their rating and tag aggregates."""
    store = _run_request_job(spark, data_dir, upkeep.replay_requests)
    ratings_by_user, tags_by_user = (
        store.read(table).groupBy("uid")
        for table in (tables.RATINGS, tables.MOVIE_TAGS)
    )
    return (
        store.read(tables.ACCOUNTS)
        .join(
            ratings_by_user.agg(
                count("*").alias("n_ratings"), avg("score").alias("avg_score")
            ),
            "uid",
            "left",
        )
        .join(tags_by_user.agg(count("*").alias("tag_rows")), "uid", "left")
        .fillna(0, ["n_ratings", "tag_rows"])
        .select(*tables.ACCOUNTS.columns, "n_ratings", "avg_score", "tag_rows")
    )


def _run_request_job(
    spark: SparkSession, data_dir: str, job: upkeep.RequestJob
) -> Warehouse:
    store = Warehouse.scratch(spark, data_dir)
    job(store, store.read(tables.API_REQUESTS))
    return store


def _summarise_tag_changes(
    spark: SparkSession, data_dir: str, job: upkeep.RequestJob
) -> DataFrame:
    store = Warehouse.scratch(spark, data_dir)
    publish_documents(store)
    old_tags = store.read(tables.MOVIE_TAGS)
    job(store, store.read(tables.API_REQUESTS))
    documents = with_row_count(
        store.read(tables.SEARCH_DOCUMENTS), old_tags, "old_rows"
    )
    return with_row_count(documents, store.read(tables.MOVIE_TAGS), "tag_rows")
