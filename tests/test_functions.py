"""Tests for column functions against manually computed expected values."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from reelrank.functions import scores, text, times
from tests.support import assert_rows_equal, create_df, collect_sorted

CASES = {
    "stars": (
        scores.stars_from_ten_points,
        "double",
        {10: 5.0, 7: 3.5, 1: 0.5, 7.25: 3.63, 8.29: 4.15, -0.01: -0.01},
    ),
    "bucket": (
        scores.half_star_bucket,
        "double",
        {0.24: None, 0.25: 1, 0.5: 1, 0.75: 2, 5.0: 10, 5.25: None, 1e300: None},
    ),
    "score_text": (
        scores.score_text,
        "double",
        {5: "5.0", 3.5: "3.5", 4.15: "4.15", -1: "-1.0", 1e7: "10000000.0"},
    ),
    "exceeds": (
        lambda score: scores.exceeds_threshold(score, 0.6),
        "double",
        {0.6: False, 0.6000004: False, 0.6000006: True, float("nan"): False},
    ),
    "trim": (
        text.trim_controls,
        "string",
        {"\x00\t a b \x1f": "a b", "\xa0a": "\xa0a", " ": ""},
    ),
    "integer": (
        text.parse_integer,
        "string",
        {
            "+7": 7,
            "-007": -7,
            str(-(2**63)): -(2**63),
            str(2**63): None,
            "1.0": None,
            "7\n": None,
            "٣": None,
            "": None,
        },
    ),
    "decimal": (
        text.parse_decimal,
        "string",
        {
            "4": 4.0,
            "-1.50": -1.5,
            "4.": None,
            ".5": None,
            "1e1": None,
            "NaN": None,
            "4f": None,
            "9" * 400: None,
        },
    ),
    "words": (
        text.words,
        "string",
        {
            "It's R2-D2, naïve 東京 x²": ["it", "s", "r2", "d2", "naïve", "東京", "x"],
            "": [],
        },
    ),
    "genre_words": (
        text.genre_words,
        "string",
        {"Sci-Fi|| Science\tFiction": ["sci-fi", "science", "fiction"]},
    ),
    "comma_list": (
        text.comma_list,
        "string",
        {"": [""], ",,": [], ",a, b,,": ["", "a", " b"], "a,\n": ["a", "\n"]},
    ),
    "name_hash": (
        text.name_hash,
        "string",
        {
            "abc": 96354,
            "Aa": 2112,
            "BB": 2112,
            "😀": 0xD83D * 31 + 0xDE00,
            "polygenelubricants": -(2**31),
        },
    ),
    "month": (
        lambda epoch: times.to_utc_yearmonth(times.epoch_to_timestamp(epoch)),
        "bigint",
        {
            1580515199: 202001,
            1580515200: 202002,
            1580515199999: 202001,
            -1: 196912,
            10**11: 197303,
        },
    ),
    "release_date": (
        times.release_date,
        "string",
        {
            "September 1, 1990": date(1990, 9, 1),
            "fEBRUARY 29, 2000": date(2000, 2, 29),
            "February 29, 1900": None,
            "May 0, 2001": None,
            "May 1, 0000": None,
            "Sep 1, 1990": None,
            " May 1, 2001": None,
            "": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(spark, name):
    column_fn, sql_type, expected = CASES[name]
    input_df = create_df(spark, f"place int, value {sql_type}", enumerate(expected))
    assert_rows_equal(
        collect_sorted(
            input_df.select("place", column_fn(col("value")).alias("result"))
        ),
        enumerate(expected.values()),
    )
