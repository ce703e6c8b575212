"""Column expressions for comparing, rescaling and formatting scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    format_string,
    isnan,
    regexp_replace,
    rint,
    when,
)

# Scores are compared at six decimals, so the order of a floating-point sum cannot change a ranking.
DECIMALS = 6
# Pruning keeps scores within this tolerance of a bound, since they could still tie at six decimals.
TIE_TOLERANCE = 2 / 10**DECIMALS
# Meaningful decimal places of a dot product; the rest is floating-point noise.
FULL_DECIMALS = 12

# A rating above this counts as liking the movie.
LIKE_THRESHOLD = 3.0
STAR_STEPS = tuple(step / 2 for step in range(1, 11))


def quantise_score(score: Column, decimals: int = DECIMALS) -> Column:
    """Scale the score by ``10**decimals`` and round it to a whole number, for use as a sort key."""
    return rint(score * 10.0**decimals)


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Check whether the score is strictly above the threshold at six decimals. False for NaN."""
    return (quantise_score(score) > round(threshold * 10**DECIMALS)) & ~isnan(score)


def stars_from_ten_points(ui_score: Column) -> Column:
    """Convert a ten-point score to the five-star scale, rounded to two decimals."""
    return F.round(ui_score / 2, 2)


def half_star_bucket(score: Column) -> Column:
    """Return the nearest half-star bucket (1 to 10), or null if the score is out of range."""
    return when((score >= 0.25) & (score < 5.25), floor(score * 2 + 0.5).cast("int"))


def score_text(score: Column) -> Column:
    """Format a score with one decimal, or two if the second is non-zero."""
    return regexp_replace(format_string("%.2f", score), "0$", "")
