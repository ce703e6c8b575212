"""Queries that build the search corpus and index and run batches of search requests."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import search
from reelrank.operators.accounts import filter_by_endpoint
from reelrank.operators.feeds import SHELF_LENGTH
from reelrank.operators.text_index import TextIndex, index_of, postings_of
from reelrank.plans import upkeep
from reelrank.plans.search import (
    answer_with_cards,
    build_index,
    fresh_index,
    publish_documents,
    read_index,
    refresh_index,
)
from reelrank.plans.statistics import rebuild_statistics
from reelrank.sources import tables
from reelrank.sources.warehouse import Warehouse


def search_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the search documents: one per movie, including its tags."""
    store = Warehouse.scratch(spark, data_dir)
    publish_documents(store)
    return store.read(tables.SEARCH_DOCUMENTS)


def search_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index and return the stored postings with their statistics and BM25 weights."""
    store = Warehouse.scratch(spark, data_dir)
    build_index(store)
    return read_index(store).weighted()


def search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, refresh it with new tags and movie deletions, and return its term statistics."""
    store = Warehouse.scratch(spark, data_dir)
    requests = filter_by_endpoint(
        store.read(tables.API_REQUESTS), "newtag", "remove_movie"
    )
    build_index(store)
    for job in (upkeep.delete_movies, upkeep.submit_tags, refresh_index):
        job(store, requests)
    return store.read(tables.TERM_STATISTICS)


def full_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies for each search request, matching on title or synopsis."""
    store = Warehouse.scratch(spark, data_dir)
    requests = filter_by_endpoint(store.read(tables.API_REQUESTS), "search")
    return search.full_text(requests, _build_index(store, search.SEARCHED_FIELDS))


def fuzzy_genre_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies for each genre request, using fuzzy matching to tolerate typos."""
    store = Warehouse.scratch(spark, data_dir)
    return search.fuzzy_genres(
        filter_by_endpoint(store.read(tables.API_REQUESTS), "genres"),
        _build_index(store, ["genres"]),
    )


def search_result_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full movie cards for the top 100 results of each text or genre search, using the stored index."""
    store = Warehouse.scratch(spark, data_dir)
    store.run(
        rebuild_statistics,
        partial(build_index, fields=(*search.SEARCHED_FIELDS, "genres")),
    )
    return answer_with_cards(store, store.read(tables.API_REQUESTS))


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six movies most similar to each movie, based on the top TF-IDF terms in its text, cast and tags."""
    return search.more_like_this(
        fresh_index(Warehouse.scratch(spark, data_dir)), SHELF_LENGTH
    )


def _build_index(store: Warehouse, fields: Sequence[str]) -> TextIndex:
    return index_of(postings_of(store.read(tables.MOVIES), fields))
