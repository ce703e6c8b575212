"""Rating counts, averages and charts. All rating rows are counted, including duplicates.

All aggregates use map-side partial aggregation before the shuffle, so a movie with most
of the ratings does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from reelrank.functions.scores import STAR_STEPS, half_star_bucket
from reelrank.functions.times import release_date, to_utc_yearmonth
from reelrank.operators.joins import lookup_join, union_by_name
from reelrank.operators.ranking import top_overall, top_per_group

# Genre labels available for browsing in the service.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "Foreign",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science",
    "Tv",
    "Thriller",
    "War",
    "Western",
)
GENRE_LIST_LENGTH = 10
CHART_LENGTH = 100

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def popularity_order() -> list[Column]:
    """Return the sort order for all popularity charts: count ``n`` descending, then movie id ascending."""
    return [desc("n"), asc("mid")]


def with_average(totals: DataFrame, count_col: str = "n") -> DataFrame:
    """Add ``avg_score``, computed as ``score_sum`` divided by ``count_col``."""
    return totals.withColumn("avg_score", try_divide("score_sum", count_col))


def compute_movie_totals(ratings: DataFrame) -> DataFrame:
    """Compute the rating count ``n`` and ``score_sum`` per rated movie."""
    return ratings.groupBy("mid").agg(
        count("*").alias("n"), F.sum("score").alias("score_sum")
    )


def compute_movie_averages(ratings: DataFrame) -> DataFrame:
    """Compute ``n``, ``score_sum`` and ``avg_score`` per rated movie, with no minimum rating count."""
    return with_average(compute_movie_totals(ratings))


def compute_monthly_totals(ratings: DataFrame) -> DataFrame:
    """Compute the rating count ``n`` and ``score_sum`` per ``yearmonth`` and movie."""
    by_month = ratings.groupBy(to_utc_yearmonth(col("ts")).alias("yearmonth"), "mid")
    return by_month.agg(count("*").alias("n"), F.sum("score").alias("score_sum"))


def roll_up_movie_averages(monthly_totals: DataFrame) -> DataFrame:
    """Roll up monthly totals to match :func:`compute_movie_averages`, avoiding a second scan of the ratings."""
    return with_average(
        monthly_totals.groupBy("mid").agg(
            F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum")
        )
    )


def get_genre_membership(
    movies: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Return ``(genre, mid)`` pairs by case-insensitive substring match, so ``Musical`` matches ``Music``."""
    labels = array_compact(
        array(*(when(col("text").contains(label.lower()), label) for label in genres))
    )
    return movies.select("mid", lower("genres").alias("text")).select(
        explode(labels).alias("genre"), "mid"
    )


def get_genre_scores(
    movies: DataFrame, averages: DataFrame, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Return the rated catalogue movies in each genre, with their average rating as ``score``."""
    return get_genre_membership(movies, genres).join(
        averages.select("mid", col("avg_score").alias("score")), "mid"
    )


def get_top_rated_per_genre(
    movies: DataFrame,
    averages: DataFrame,
    k: int = GENRE_LIST_LENGTH,
    genres: Sequence[str] = GENRES,
) -> DataFrame:
    """Return the top ``k`` rated catalogue movies per genre, ranked by average rating."""
    return top_per_group(
        get_genre_scores(movies, averages, genres), ["genre"], k
    ).select("genre", "rank", "mid", "score")


def most_rated(counts: DataFrame, n: int = CHART_LENGTH) -> DataFrame:
    """Return the top ``n`` movies by all-time rating count."""
    return top_overall(counts, n, popularity_order())


def get_trending_movies(monthly_totals: DataFrame, n: int = CHART_LENGTH) -> DataFrame:
    """Return the latest month's most rated movies, falling back to earlier months to fill ``n`` entries."""
    return top_overall(
        monthly_totals.select("mid", "yearmonth", "n"),
        n,
        [desc("yearmonth"), *popularity_order()],
    )


def get_latest_releases(movies: DataFrame, n: int = CHART_LENGTH) -> DataFrame:
    """Return the ``n`` latest releases. Movies without a parseable date sort last."""
    release_dates = movies.select("mid", release_date(col("issue")).alias("issue_date"))
    return top_overall(release_dates, n, [desc_nulls_last("issue_date"), asc("mid")])


def build_monthly_charts(monthly_totals: DataFrame, n: int = CHART_LENGTH) -> DataFrame:
    """Return the ``n`` most rated movies per month, with their average score for that month."""
    return with_average(
        top_per_group(monthly_totals, ["yearmonth"], n, popularity_order())
    )


def compute_rating_histograms(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Count ratings in ten half-star buckets, including empty ones, for each user in ``ratings`` or ``users``."""
    bucketed = ratings.select("uid", half_star_bucket(col("score")).alias("bucket"))
    counts = [
        struct(
            lit(bucket).alias("bucket"), count_if(col("bucket") == bucket).alias("n")
        )
        for bucket in range(1, len(STAR_STEPS) + 1)
    ]
    per_user = (
        union_by_name(bucketed, users.select("uid"))
        .groupBy("uid")
        .agg(array(*counts).alias("counts"))
    )
    return per_user.select("uid", inline("counts"))


def profile_rating_matrix(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute one row of exact size and data quality metrics for the rating matrix in a single scan."""
    pair_counts = ratings.groupBy("uid", "mid").agg(
        count("*").alias("n"), count_if(~col("score").isin(*STAR_STEPS)).alias("odd")
    )
    id_counts = (
        pair_counts.unpivot(["n", "odd"], ["uid", "mid"], "axis", "id")
        .groupBy("axis", "id")
        .agg(
            F.sum("n").alias("n"),
            F.sum("odd").alias("odd"),
            count("*").alias("pairs"),
            count_if(col("n") > 1).alias("repeated"),
        )
    )
    catalogue = movies.select(col("mid").alias("id"), lit(True).alias("catalogued"))
    is_movie = col("axis") == "mid"
    metrics = {
        "n_rows": F.sum(when(is_movie, col("n"))),
        "n_users": count_if(~is_movie),
        "n_movies": count_if(is_movie),
        "n_pairs": F.sum(when(is_movie, col("pairs"))),
        "repeated_pairs": F.sum(when(is_movie, col("repeated"))),
        "odd_scores": F.sum(when(is_movie, col("odd"))),
        "uncatalogued_rows": F.sum(
            when(is_movie & col("catalogued").isNull(), col("n"))
        ),
        "max_user_rows": F.max(when(~is_movie, col("n"))),
        "max_movie_rows": F.max(when(is_movie, col("n"))),
    }
    profile = lookup_join(id_counts, catalogue, ["id"], "left").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return profile.fillna(0)


def estimate_audience(ratings: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct user and movie counts, per month and for period ``all``."""
    monthly_sketches = ratings.groupBy(
        to_utc_yearmonth(col("ts")).alias("yearmonth")
    ).agg(
        count("*").alias("n"),
        hll_sketch_agg("uid", _SKETCH_BITS).alias("users"),
        hll_sketch_agg("mid", _SKETCH_BITS).alias("movies"),
    )
    periods = monthly_sketches.withColumn(
        "period", explode(array(col("yearmonth").cast("string"), lit("all")))
    )
    all_time_placeholder = ratings.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("period")
    )
    estimates = (
        union_by_name(periods, all_time_placeholder)
        .groupBy("period")
        .agg(
            F.sum("n").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("users", True)).alias("n_users"),
            hll_sketch_estimate(hll_union_agg("movies", True)).alias("n_movies"),
        )
    )
    return estimates.fillna(0)
