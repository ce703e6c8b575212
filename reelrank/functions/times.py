"""Timestamp and date expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lower,
    regexp_extract,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
    when,
)

# The same column holds epoch seconds for imported rows and epoch milliseconds for rows written online.
_MIN_EPOCH_MILLIS = 10**11
_SECONDS_PER_DAY = 86_400

_MONTHS = "january february march april may june july august september october november december".split()
_RELEASE_DATE_REGEX = r"\A([A-Za-z]+) ([0-9]{1,2}), (?!0000)([0-9]{4})\z"


def is_milliseconds(epoch: Column) -> Column:
    """Check whether an epoch value is in milliseconds rather than seconds."""
    return epoch >= _MIN_EPOCH_MILLIS


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds or milliseconds to a timestamp."""
    return when(is_milliseconds(epoch), timestamp_millis(epoch)).otherwise(
        timestamp_seconds(epoch)
    )


def to_utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def to_utc_yearmonth(ts: Column) -> Column:
    """Return the UTC year and month of a timestamp as a ``yyyyMM`` integer."""
    utc_date = to_utc_date(ts)
    return F.year(utc_date) * 100 + F.month(utc_date)


def release_date(issue: Column) -> Column:
    """Parse a date such as ``March 4, 2003``; return null for other formats and invalid dates."""
    month_name, day, year = (
        regexp_extract(issue, _RELEASE_DATE_REGEX, group) for group in (1, 2, 3)
    )
    month = array_position(lit(_MONTHS), lower(month_name))
    return when(
        month > 0, concat_ws("-", year, month.cast("string"), day).try_cast("date")
    )
