"""Jobs that build, incrementally refresh and query the search corpus and its index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelrank.operators.accounts import filter_by_endpoint
from reelrank.operators.catalog import build_movie_cards, search_documents
from reelrank.operators.joins import adjust_totals, build_key_filter, union_by_name
from reelrank.operators.ranking import nest
from reelrank.operators.search import full_text, fuzzy_genres, more_like_this
from reelrank.operators.text_index import (
    TextIndex,
    catalogue_postings,
    field_statistics,
    index_of,
    postings_of,
    term_statistics,
)
from reelrank.runtime import materialise, run_concurrently
from reelrank.sources import tables
from reelrank.sources.warehouse import Warehouse


def publish_documents(store: Warehouse) -> None:
    """Overwrite the search corpus with one JSON document per movie, including its tags."""
    store.replace(
        tables.SEARCH_DOCUMENTS,
        search_documents(store.read(tables.MOVIES), store.read(tables.MOVIE_TAGS)),
    )


def refresh_documents(store: Warehouse, changed_movies: DataFrame) -> None:
    """Upsert or delete the documents for ``changed_movies``, or publish the full corpus if none exists."""
    if not store.version(tables.SEARCH_DOCUMENTS):
        publish_documents(store)
        return
    documents = search_documents(*_read_movies_and_tags(store, changed_movies))
    store.upsert(
        tables.SEARCH_DOCUMENTS,
        documents,
        remove=changed_movies.select("mid").dropna().distinct(),
    )


def read_index(store: Warehouse) -> TextIndex:
    """Read the stored text index."""
    return TextIndex(
        *map(
            store.read,
            (tables.POSTINGS, tables.TERM_STATISTICS, tables.FIELD_STATISTICS),
        )
    )


def fresh_index(store: Warehouse) -> TextIndex:
    """Build a temporary index of the current catalogue and tags for a single run."""
    return index_of(
        catalogue_postings(store.read(tables.MOVIES), store.read(tables.MOVIE_TAGS))
    )


def build_index(store: Warehouse, fields: Sequence[str] | None = None) -> None:
    """Rebuild the postings and the term and field statistics for ``fields``, or by default all fields and tags."""
    movies = store.read(tables.MOVIES)
    new_postings = (
        postings_of(movies, fields)
        if fields
        else catalogue_postings(movies, store.read(tables.MOVIE_TAGS))
    )
    postings = store.replace(tables.POSTINGS, new_postings)
    run_concurrently(
        store.spark,
        lambda: store.replace(tables.TERM_STATISTICS, term_statistics(postings)),
        lambda: store.replace(tables.FIELD_STATISTICS, field_statistics(postings)),
    )


def refresh_index(store: Warehouse, requests: DataFrame) -> None:
    """Reindex the movies tagged, untagged or removed by ``requests``. Their source tables must be updated first.

    Statistics are adjusted by the delta between those movies' new and old postings, so the
    result matches a full rebuild. The refresh is idempotent.
    """
    changes = filter_by_endpoint(requests, "newtag", "remove_tag", "remove_movie")
    step = store.step_for("refresh-index", changes)
    changed_movies = changes.select("mid").dropna().distinct()
    old_postings, new_postings = run_concurrently(
        store.spark,
        lambda: materialise(
            step.before(tables.POSTINGS, only=build_key_filter(changed_movies, ["mid"]))
        ),
        lambda: step.upsert(
            tables.POSTINGS,
            catalogue_postings(*_read_movies_and_tags(step, changed_movies)),
            remove=changed_movies,
        ),
    )
    old_term_stats = step.before(
        tables.TERM_STATISTICS,
        only=build_key_filter(
            union_by_name(old_postings, new_postings), ["term", "field"]
        ),
    )
    term_stats = adjust_totals(
        old_term_stats,
        ["term", "field"],
        term_statistics(new_postings),
        term_statistics(old_postings),
    )
    field_stats = adjust_totals(
        step.before(tables.FIELD_STATISTICS),
        ["field"],
        field_statistics(new_postings),
        field_statistics(old_postings),
    )
    run_concurrently(
        store.spark,
        lambda: step.upsert(
            tables.TERM_STATISTICS, term_stats, remove_if=col("df") == 0
        ),
        lambda: step.upsert(
            tables.FIELD_STATISTICS, field_stats, remove_if=col("n_movies") == 0
        ),
    )


def answer_text_searches(store: Warehouse, requests: DataFrame) -> DataFrame:
    """Run a full-text search of the stored index for each ``search`` request."""
    return full_text(filter_by_endpoint(requests, "search"), read_index(store))


def answer_genre_searches(store: Warehouse, requests: DataFrame) -> DataFrame:
    """Run a fuzzy genre search of the stored index for each ``genres`` request."""
    return fuzzy_genres(filter_by_endpoint(requests, "genres"), read_index(store))


def answer_with_cards(store: Warehouse, requests: DataFrame) -> DataFrame:
    """Return full movie cards for each ``search`` and ``genres`` request, using the stored index and average ratings."""
    text_results, genre_results = run_concurrently(
        store.spark,
        lambda: answer_text_searches(store, requests).withColumn(
            "endpoint", lit("search")
        ),
        lambda: answer_genre_searches(store, requests).withColumn(
            "endpoint", lit("genres")
        ),
    )
    cards = build_movie_cards(
        union_by_name(text_results, genre_results),
        store.read(tables.MOVIES),
        store.read(tables.AVERAGES),
        *tables.MOVIE_TEXTS
    )
    return cards.select(
        "request_id",
        "rank",
        "endpoint",
        "mid",
        "score",
        *tables.MOVIE_TEXTS,
        "avg_score"
    )


def publish_alike_lists(store: Warehouse, k: int) -> None:
    """Overwrite each movie's more-like-this list with its top ``k`` matches by distinctive terms, cast and tags."""
    store.replace(
        tables.ALIKE_LISTS, nest(more_like_this(read_index(store), k), "src_mid")
    )


def _read_movies_and_tags(store: Warehouse, movie_ids: DataFrame) -> list[DataFrame]:
    return [
        store.read(table, only=build_key_filter(movie_ids, ["mid"]))
        for table in (tables.MOVIES, tables.MOVIE_TAGS)
    ]
