"""Upserts and deletes for the rating table. Upserts keep the latest score and the original timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from reelrank.functions.scores import stars_from_ten_points
from reelrank.functions.times import (
    epoch_to_timestamp,
    is_milliseconds,
    to_utc_yearmonth,
)
from reelrank.operators.accounts import filter_by_endpoint
from reelrank.operators.joins import lookup_join, semi_join, union_by_name

RATING_KEY = ["uid", "mid"]


def normalise_timestamps(stored: DataFrame) -> DataFrame:
    """Replace ``ts_raw`` with the timestamp ``ts``, its ``yearmonth`` and an ``origin`` inferred from the epoch unit."""
    raw_ts = col("ts_raw")
    origin = when(is_milliseconds(raw_ts), "online").otherwise("import")
    normalised = stored.withColumns(
        {"ts": epoch_to_timestamp(raw_ts), "origin": origin}
    ).drop("ts_raw")
    return normalised.withColumn("yearmonth", to_utc_yearmonth(col("ts")))


def latest_scores(events: DataFrame) -> DataFrame:
    """Return the ``score`` and ``seq`` of the latest event per user and movie."""
    return events.groupBy(RATING_KEY).agg(
        max_by("score", "seq").alias("score"), F.max("seq").alias("seq")
    )


def merge_ratings(stored: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Deduplicate stored ratings and upsert subsequent events, returning one row per user and movie.

    Stored duplicates resolve to the latest score, or the highest on a tie. Events apply in
    ``seq`` order, regardless of timestamp. ``last_seq`` and ``first_seq`` record which events
    supplied the score and the timestamp (null for a stored row), so the result can be
    merged again with new, out-of-order or replayed events.
    """
    null_seq = lit(None).cast("bigint")
    ratings = stored.withColumns(
        {
            name: null_seq
            for name in ("first_seq", "last_seq")
            if name not in stored.columns
        }
    )
    if events is not None:
        ratings = union_by_name(
            ratings,
            events.withColumns({"first_seq": col("seq"), "last_seq": col("seq")}),
        )
    merged = ratings.groupBy(RATING_KEY).agg(
        F.max(struct("last_seq", "ts", "score")).alias("last"),
        F.min(struct("first_seq", "ts")).alias("first"),
    )
    return merged.select(
        *RATING_KEY, "last.score", "first.ts", "first.first_seq", "last.last_seq"
    )


def with_merge_outcome(merged: DataFrame) -> DataFrame:
    """Add an ``outcome`` column labelling each merged row as ``inserted``, ``updated`` or ``kept``."""
    change_type = when(col("first_seq").isNull(), "updated").otherwise("inserted")
    return merged.withColumn(
        "outcome", when(col("last_seq").isNull(), "kept").otherwise(change_type)
    )


def build_training_ratings(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Build training rows by replacing each key's stored rows with its latest event. Other duplicates are kept."""
    latest = latest_scores(events).select(*RATING_KEY, "score")
    return lookup_join(
        stored.select(*RATING_KEY, "score"), latest, RATING_KEY, "left_anti"
    ).unionByName(latest)


def submissions_to_events(submissions: DataFrame) -> DataFrame:
    """Convert accepted ``rate`` requests to rating events on the five-star scale, using ``request_id`` as ``seq``."""
    score = stars_from_ten_points(col("ui_score"))
    return submissions.select(
        col("request_id").alias("seq"), *RATING_KEY, score.alias("score"), "ts"
    )


def apply_submissions(stored: DataFrame, submissions: DataFrame) -> DataFrame:
    """Upsert accepted ``rate`` requests, returning one row per user and movie.

    Request ids are not comparable with event sequence numbers, so requests always override
    stored scores and the sequence columns are dropped.
    """
    merged = merge_ratings(
        stored.select(*RATING_KEY, "score", "ts"), submissions_to_events(submissions)
    )
    return merged.select(*RATING_KEY, "score", "ts")


def build_submission_report(validated: DataFrame, stored: DataFrame) -> DataFrame:
    """Report whether each validated ``rate`` request was ``rejected``, ``inserted`` or ``updated``."""
    is_accepted = col("reason").isNull()
    first_requests = (
        validated.filter(is_accepted)
        .groupBy(RATING_KEY)
        .agg(F.min("request_id").alias("request_id"))
    )
    inserts = first_requests.join(
        stored.select(RATING_KEY).distinct(), RATING_KEY, "left_anti"
    )
    flagged = validated.join(
        inserts.select("request_id", lit(True).alias("is_new")), "request_id", "left"
    )
    status = (
        when(~is_accepted, "rejected")
        .when(col("is_new"), "inserted")
        .otherwise("updated")
    )
    score = when(is_accepted, stars_from_ten_points(col("ui_score")))
    return flagged.select(
        "request_id", *RATING_KEY, score.alias("score"), status.alias("status")
    )


def replay_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply accepted ``rate`` and ``remove_rating`` requests to the rating table in request order.

    Only the latest removal per key matters: it deletes the stored rows and supersedes all earlier requests.
    """
    removals = (
        filter_by_endpoint(changes, "remove_rating")
        .groupBy(RATING_KEY)
        .agg(F.max("request_id").alias("removed_at"))
    )
    submissions = lookup_join(
        filter_by_endpoint(changes, "rate"), removals, RATING_KEY, "left"
    )
    upserts = submissions.filter(
        col("removed_at").isNull() | (col("request_id") > col("removed_at"))
    )
    return apply_submissions(
        lookup_join(stored, removals, RATING_KEY, "left_anti"), upserts
    )


def get_current_ratings(
    stored: DataFrame, requests: DataFrame, keys: list[str]
) -> DataFrame:
    """Join ``requests`` to the current ratings on ``keys``: either user, or user and movie."""
    return lookup_join(
        requests,
        merge_ratings(semi_join(stored, requests, keys)).select(
            *RATING_KEY, "score", "ts"
        ),
        keys,
    )
