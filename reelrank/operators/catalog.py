"""Build search documents, cards and detail pages from movies, tags and average ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
)

from reelrank.operators.accounts import filter_by_endpoint
from reelrank.operators.joins import lookup_join, union_by_name
from reelrank.operators.ranking import collect_in_rank_order

TAG_KEY = ["mid", "uid", "tag"]


def get_distinct_tags(tags: DataFrame) -> DataFrame:
    """Return distinct ``(mid, tag)`` pairs for non-null tags. Case and whitespace matter, and empty tags are kept."""
    return tags.filter(col("tag").isNotNull()).select("mid", "tag").distinct()


def collect_tags_by_movie(tags: DataFrame) -> DataFrame:
    """Collect each tagged movie's distinct tags into an array sorted in byte order.

    Tags are deduplicated across the cluster first, so the task for a heavily tagged movie
    receives only the values that end up in its output row.
    """
    return (
        get_distinct_tags(tags)
        .groupBy("mid")
        .agg(sort_array(collect_list("tag")).alias("tags"))
    )


def search_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Add ``tags`` to every movie: its distinct tags as a pipe-delimited string, or null if it has none."""
    return movies.join(
        collect_tags_by_movie(tags).withColumn("tags", array_join("tags", "|")),
        "mid",
        "left",
    )


def extract_tag_rows(requests: DataFrame, endpoint: str) -> DataFrame:
    """Extract tag rows from accepted ``newtag`` or ``remove_tag`` requests."""
    return filter_by_endpoint(requests, endpoint).select(
        "uid", "mid", col("arg").alias("tag"), "ts", "request_id"
    )


def get_latest_tag_removals(
    changes: DataFrame, *previous_removals: DataFrame
) -> DataFrame:
    """Return the latest removal's request id as ``removed_at`` per user, movie and tag, including ``previous_removals``."""
    removals = union_by_name(
        extract_tag_rows(changes, "remove_tag").withColumnRenamed(
            "request_id", "removed_at"
        ),
        *previous_removals
    )
    return removals.groupBy(TAG_KEY).agg(F.max("removed_at").alias("removed_at"))


def apply_tag_removals(tags: DataFrame, removals: DataFrame) -> DataFrame:
    """Keep tags that were never removed or were added after their latest removal (see :func:`get_latest_tag_removals`)."""
    is_active = col("removed_at").isNull() | (col("request_id") > col("removed_at"))
    return (
        lookup_join(tags, removals, TAG_KEY, "left")
        .filter(is_active)
        .drop("removed_at")
    )


def with_row_count(movies: DataFrame, df: DataFrame, count_column: str) -> DataFrame:
    """Add ``count_column`` to each movie: the number of rows in ``df`` with its ``mid``."""
    counts = df.groupBy("mid").agg(count("*").alias(count_column))
    return movies.join(counts, "mid", "left").fillna(0, [count_column])


def build_movie_cards(
    entries: DataFrame, movies: DataFrame, averages: DataFrame, *fields: str
) -> DataFrame:
    """Enrich entries for display with catalogue ``fields`` and ``avg_score``, which is 0 if unrated.

    Entries whose movie is not in the catalogue are dropped; the others keep their rank.
    """
    details = movies.select("mid", *fields).join(
        averages.select("mid", "avg_score"), "mid", "left"
    )
    return lookup_join(entries, details.fillna(0.0, ["avg_score"]), ["mid"])


def detail_pages(
    movies: DataFrame, averages: DataFrame, tags: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Build one page per movie: title, rating count and average, tags, and ranked neighbours that are in the catalogue."""
    similar = (
        lookup_join(neighbours, movies.select("mid"), ["mid"], "left_semi")
        .groupBy("src_mid")
        .agg(collect_in_rank_order(col("mid")).alias("similar_mids"))
        .withColumnRenamed("src_mid", "mid")
    )
    pages = (
        movies.join(averages, "mid", "left")
        .join(collect_tags_by_movie(tags), "mid", "left")
        .join(similar, "mid", "left")
    )
    return pages.select(
        "mid",
        "name",
        coalesce("n", lit(0)).alias("n_ratings"),
        coalesce("avg_score", lit(0.0)).alias("avg_score"),
        coalesce("tags", array()).alias("tags"),
        coalesce("similar_mids", array()).alias("similar_mids"),
    )
