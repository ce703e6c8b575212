"""Parse raw input lines and log payloads into typed rows, and format ratings as log lines.

The parsers never fail and never drop a row. They add the typed columns and ``reason``,
which is null for a valid line and otherwise names its first error. All of them also work
on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    size,
    split,
    split_part,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from reelrank.functions.scores import score_text
from reelrank.functions.text import parse_decimal, parse_integer, trim_controls
from reelrank.sources.tables import MOVIE_TEXTS

# Prefix that the server logs before "uid|mid|score|epoch seconds" when it accepts a rating.
RATING_MARKER = "MOVIE_RATING_PREFIX:"


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse caret-delimited lines of a movie id and nine text fields."""
    text_columns = {
        name: _get_field(index) for index, name in enumerate(MOVIE_TEXTS, start=1)
    }
    return _parse(
        lines,
        split("line", r"\^"),
        {"mid": parse_integer(_get_field(0)), **text_columns},
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of ``uid,mid,score,epoch seconds``."""
    return _parse(
        lines,
        split("line", ","),
        _user_action_columns("score", parse_decimal(_get_field(2))),
    )


def parse_tag_lines(lines: DataFrame) -> DataFrame:
    """Parse lines of ``uid,mid,tag,epoch seconds``. There is no quoting, so a tag cannot contain a comma."""
    return _parse(lines, split("line", ","), _user_action_columns("tag", _get_field(2)))


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse payloads of ``uid|mid|score|epoch seconds``."""
    return _parse(
        payloads,
        split("payload", r"\|"),
        _user_action_columns("score", parse_decimal(_get_field(2))),
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return df.filter(col("reason").isNull()).drop("reason")


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection ``reason``."""
    return df.filter(col("reason").isNotNull())


def deduplicate_movie_lines(movie_lines: DataFrame) -> DataFrame:
    """Keep the lexicographically greatest valid line per movie id, so the result does not depend on input order."""
    deduplicated = (
        movie_lines.groupBy("mid").agg(F.max("line").alias("line")).select("line")
    )
    return parse_movie_lines(deduplicated).select("mid", *MOVIE_TEXTS)


def rating_payloads(log: DataFrame) -> DataFrame:
    """For each log line with the rating marker, extract the trimmed text after it, up to the next marker or end of line."""
    payload = trim_controls(split_part("line", lit(RATING_MARKER), lit(2)))
    return log.filter(col("line").contains(RATING_MARKER)).select(
        "seq", payload.alias("payload")
    )


def format_rating_log_lines(ratings: DataFrame) -> DataFrame:
    """Format ratings as the marker-prefixed log lines that :func:`rating_payloads` reads."""
    uid, mid, seconds = (
        value.cast("string") for value in (col("uid"), col("mid"), unix_seconds("ts"))
    )
    payload = concat_ws("|", uid, mid, score_text(col("score")), seconds)
    return ratings.select(concat(lit(RATING_MARKER), payload).alias("line"))


def _get_field(index: int) -> Column:
    return trim_controls(get("fields", index))


def _user_action_columns(name: str, value: Column) -> dict[str, Column]:
    ts = timestamp_seconds(parse_integer(_get_field(3), "int"))
    return {
        "uid": parse_integer(_get_field(0)),
        "mid": parse_integer(_get_field(1)),
        name: value,
        "ts": ts,
    }


def _parse(
    df: DataFrame, fields: Column, typed_columns: dict[str, Column]
) -> DataFrame:
    record = struct(
        size("fields").alias("n_fields"),
        *(value.alias(name) for name, value in typed_columns.items())
    )
    # Unpacking through a generator stops downstream filters from re-evaluating the split for every column they test.
    parsed = df.withColumn("fields", fields).select(*df.columns, inline(array(record)))
    reason = when(col("n_fields") < len(typed_columns), "too_few_fields")
    for name, error_code in {
        "uid": "bad_id",
        "mid": "bad_id",
        "score": "bad_score",
        "ts": "bad_time",
    }.items():
        if name in typed_columns:
            reason = reason.when(col(name).isNull(), error_code)
    return parsed.withColumn("reason", reason).drop("n_fields")
