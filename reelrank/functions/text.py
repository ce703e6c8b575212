"""Strict field parsers, tokenisers and the user name hash."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    conv,
    encode,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    split,
    when,
)

_SPACE_AND_CONTROL_CHARS = "".join(map(chr, range(0x21)))
_INTEGER_REGEX = r"\A[+-]?[0-9]+\z"
_DECIMAL_REGEX = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_WORD_REGEX = r"[\p{L}\p{Nd}]+"
_GENRE_TOKEN_REGEX = r"[^|\s]+"


def trim_controls(text: Column) -> Column:
    """Strip spaces and control characters (up to U+0020) from both ends."""
    return btrim(text, lit(_SPACE_AND_CONTROL_CHARS))


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer; return null for other input or on overflow."""
    return when(text.rlike(_INTEGER_REGEX), text.try_cast(sql_type))


def parse_decimal(text: Column) -> Column:
    """Parse a finite number in plain decimal notation; return null for exponents, ``NaN`` and other input."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_REGEX) & (F.abs(value) < float("inf")), value)


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving their order."""
    return regexp_extract_all(lower(text), lit(_WORD_REGEX), 0)


def genre_words(genres: Column) -> Column:
    """Lowercase a genre list and split it on pipes and whitespace only, so ``Sci-Fi`` stays one token."""
    return regexp_extract_all(lower(genres), lit(_GENRE_TOKEN_REGEX), 0)


def comma_list(text: Column) -> Column:
    """Split on commas and drop trailing empty fields. An empty string yields one empty field."""
    trimmed = rtrim(text, lit(","))
    return when((trimmed == "") & (text != ""), array()).otherwise(split(trimmed, ","))


def name_hash(name: Column) -> Column:
    """Hash a name to a signed 32-bit user id, using ``h = 31 * h + code_unit`` over its UTF-16 code units."""
    code_units = regexp_extract_all(F.hex(encode(name, "UTF-16BE")), lit(".{4}"), 0)
    return aggregate(
        code_units,
        lit(0).cast("bigint"),
        lambda acc, code_unit: (acc * 31 + conv(code_unit, 16, 10).cast("bigint"))
        % 2**32,
        lambda acc: when(acc >= 2**31, acc - 2**32).otherwise(acc),
    )
