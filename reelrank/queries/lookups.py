"""Lookup queries that serve each batch of read requests with one join."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators.accounts import (
    find_accounts_by_id,
    filter_by_endpoint,
    validate_requests,
    find_accounts,
)
from reelrank.operators.catalog import build_movie_cards
from reelrank.operators.joins import lookup_join, semi_join
from reelrank.operators.parsing import filter_valid
from reelrank.operators.ratings import RATING_KEY, get_current_ratings
from reelrank.operators.statistics import compute_movie_averages
from reelrank.runtime import materialise
from reelrank.sources import tables
from reelrank.sources.tables import MOVIE_TEXTS
from reelrank.sources.warehouse import Warehouse


def account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account, if any, matching each login request's username. Passwords are not checked."""
    store = Warehouse.scratch(spark, data_dir)
    results = find_accounts(_read_requests(store, "login"), store.read(tables.ACCOUNTS))
    return results.select(
        "request_id", "username", "found", "uid", "is_first", "pref_genres"
    )


def account_lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account for each user id with ratings, and the number of accounts sharing that id."""
    store = Warehouse.scratch(spark, data_dir)
    user_ids = (
        store.read(tables.RATINGS)
        .select("uid")
        .union(store.read(tables.RATING_EVENTS).select("uid"))
    )
    return find_accounts_by_id(user_ids, store.read(tables.ACCOUNTS))


def movie_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue fields and mean rating for each detail request that references a known movie."""
    store = Warehouse.scratch(spark, data_dir)
    averages = compute_movie_averages(store.read(tables.RATINGS))
    cards = build_movie_cards(
        _read_requests(store, "info"), store.read(tables.MOVIES), averages, *MOVIE_TEXTS
    )
    return cards.select("request_id", "mid", *MOVIE_TEXTS, "avg_score")


def my_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue movies each requesting user has rated, with that user's latest score."""
    store = Warehouse.scratch(spark, data_dir)
    requesters = semi_join(
        _read_account_ids(store), _read_requests(store, "myrate"), ["username"]
    )
    current_ratings = get_current_ratings(
        store.read(tables.RATINGS), requesters, ["uid"]
    )
    return lookup_join(current_ratings, store.read(tables.MOVIES), ["mid"]).select(
        "username", "mid", "name", "genres", "score"
    )


def rating_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rating, if any, that each valid rating submission or deletion would change."""
    store = Warehouse.scratch(spark, data_dir)
    valid_requests = filter_valid(
        validate_requests(
            store.read(tables.API_REQUESTS),
            _read_account_ids(store),
            "rate",
            "remove_rating",
        )
    )
    current_ratings = get_current_ratings(
        store.read(tables.RATINGS),
        materialise(valid_requests.select("request_id", *RATING_KEY)),
        RATING_KEY,
    )
    return current_ratings.select("request_id", *RATING_KEY, "score", "ts")


def movie_tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tag rows for the requested movies."""
    store = Warehouse.scratch(spark, data_dir)
    return semi_join(
        store.read(tables.MOVIE_TAGS), _read_requests(store, "tag"), ["mid"]
    ).select("mid", "uid", "tag", "ts_raw")


def my_tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requesting user's own tags for the requested movie."""
    store = Warehouse.scratch(spark, data_dir)
    lookup_keys = lookup_join(
        _read_requests(store, "mytag").select("username", "mid").distinct(),
        _read_account_ids(store),
        ["username"],
    )
    return lookup_join(store.read(tables.MOVIE_TAGS), lookup_keys, RATING_KEY).select(
        "username", "mid", "tag", "ts_raw"
    )


def _read_requests(store: Warehouse, *endpoints: str) -> DataFrame:
    return filter_by_endpoint(store.read(tables.API_REQUESTS), *endpoints)


def _read_account_ids(store: Warehouse) -> DataFrame:
    return store.read(tables.ACCOUNTS).select("username", "uid")
