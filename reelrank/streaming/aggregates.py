"""Incremental aggregates over the event stream, with support for arbitrarily late events.

A user's new score replaces the previous one, so the totals need retractions, which streaming
aggregations do not support. Instead, each micro-batch looks up its (user, movie) pairs in a
state table and adjusts the totals by the difference between the new and previous rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, sqrt, try_divide
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.times import to_utc_date, to_utc_yearmonth
from reelrank.operators.collaborative import predict
from reelrank.operators.joins import adjust_totals, build_key_filter, union_by_name
from reelrank.operators.ratings import RATING_KEY, latest_scores
from reelrank.operators.statistics import with_average
from reelrank.plans.models import read_model
from reelrank.sources import tables
from reelrank.sources.tables import Table
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming.batches import for_each_batch


def keep_movie_statistics(
    store: Warehouse, events: DataFrame, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Maintain each movie's event count, distinct rater count and mean of its raters' latest scores."""

    def to_rating_increments(scores_df: DataFrame) -> DataFrame:
        return scores_df.selectExpr(
            "mid", "0 AS n_events", "1 AS n_ratings", "score AS score_sum"
        )

    def process_batch(step: Warehouse, batch_df: DataFrame) -> None:
        previous_df = _read_state(step, tables.LATEST_SCORES, batch_df, RATING_KEY)
        updated_df = step.upsert(
            tables.LATEST_SCORES, latest_scores(union_by_name(previous_df, batch_df))
        )
        increments_df = union_by_name(
            to_rating_increments(updated_df),
            batch_df.selectExpr("mid", "1 AS n_events"),
        )
        previous_totals_df = _read_state(
            step, tables.LIVE_MOVIE_STATISTICS, batch_df, ["mid"]
        )
        totals_df = adjust_totals(
            previous_totals_df,
            ["mid"],
            increments_df,
            to_rating_increments(previous_df),
        )
        step.upsert(tables.LIVE_MOVIE_STATISTICS, with_average(totals_df, "n_ratings"))

    return for_each_batch(events, store, process_batch, checkpoint, live)


def keep_monthly_counts(
    store: Warehouse, events: DataFrame, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Maintain the number of users who first rated each movie in each month."""

    def to_count_increments(first_ratings_df: DataFrame) -> DataFrame:
        return first_ratings_df.selectExpr("mid", "yearmonth", "1 AS n")

    def process_batch(step: Warehouse, batch_df: DataFrame) -> None:
        previous_df = _read_state(step, tables.FIRST_RATINGS, batch_df, RATING_KEY)
        by_rating_key = union_by_name(
            previous_df, batch_df.withColumn("yearmonth", to_utc_yearmonth(col("ts")))
        ).groupBy(RATING_KEY)
        first_ratings_df = by_rating_key.agg(
            min_by("yearmonth", "seq").alias("yearmonth"), F.min("seq").alias("seq")
        )
        updated_df = step.upsert(tables.FIRST_RATINGS, first_ratings_df)
        previous_totals_df = _read_state(
            step, tables.LIVE_MONTHLY_COUNTS, batch_df, ["mid"]
        )
        totals_df = adjust_totals(
            previous_totals_df,
            ["mid", "yearmonth"],
            to_count_increments(updated_df),
            to_count_increments(previous_df),
        )
        step.upsert(tables.LIVE_MONTHLY_COUNTS, totals_df, remove_if=col("n") == 0)

    return for_each_batch(events, store, process_batch, checkpoint, live)


def keep_daily_errors(
    store: Warehouse, events: DataFrame, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Maintain daily event counts, scored event counts and prediction RMSE. The model is loaded once at startup."""
    model = read_model(store)

    def process_batch(step: Warehouse, batch_df: DataFrame) -> None:
        dated_df = batch_df.withColumn("day", to_utc_date(col("ts")))
        by_day = predict(dated_df, model).groupBy("day")
        increments_df = by_day.agg(
            count("*").alias("n_events"),
            count("prediction").alias("n_scored"),
            F.sum(F.pow(col("score") - col("prediction"), 2)).alias("squared_error"),
        )
        totals_df = adjust_totals(
            _read_state(step, tables.DAILY_ERRORS, dated_df, ["day"]),
            ["day"],
            increments_df,
        )
        step.upsert(
            tables.DAILY_ERRORS,
            totals_df.withColumn("rmse", sqrt(try_divide("squared_error", "n_scored"))),
        )

    return for_each_batch(events, store, process_batch, checkpoint, live)


def _read_state(
    step: Warehouse, table: Table, batch_df: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Read the state written by earlier batches for the keys in this batch."""
    return step.before(
        table, missing_ok=True, only=build_key_filter(batch_df, key_cols)
    )
