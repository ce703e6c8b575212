"""Streaming upserts into the rating and tag tables."""

import zlib

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.accounts import filter_by_endpoint, validate_requests
from reelrank.operators.catalog import (
    TAG_KEY,
    get_latest_tag_removals,
    apply_tag_removals,
    extract_tag_rows,
)
from reelrank.operators.joins import build_key_filter, union_by_name
from reelrank.operators.parsing import filter_valid
from reelrank.operators.ratings import RATING_KEY, merge_ratings
from reelrank.plans.search import publish_documents, refresh_documents
from reelrank.runtime import cached
from reelrank.sources import tables
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming.batches import for_each_batch

_TAG_ENDPOINTS = ("newtag", "remove_tag")


def keep_ratings(
    store: Warehouse, events: DataFrame, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Upsert events into the rating table. On the stream's first run, deduplicate the table by user and movie."""
    dedup_step = store.step(f"collapse-{zlib.crc32(checkpoint.encode())}")
    dedup_step.replace(
        tables.RATINGS, merge_ratings(store.read(tables.RATINGS, missing_ok=True))
    )
    store.prepare_lookups(tables.RATINGS)

    def process_batch(step: Warehouse, batch_df: DataFrame) -> None:
        step.upsert(
            tables.RATINGS,
            merge_ratings(
                step.before(
                    tables.RATINGS, only=build_key_filter(batch_df, RATING_KEY)
                ),
                batch_df,
            ),
        )

    return for_each_batch(events, store, process_batch, checkpoint, live)


def keep_tags(
    store: Warehouse, requests: DataFrame, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Add and remove tags in request order, and refresh the search documents of the affected movies.

    A tag row is retained only if it is newer than the user's latest removal of that tag.
    Removals are stored as tombstones, so a late-arriving addition cannot restore a removed tag.
    """
    if not store.version(tables.SEARCH_DOCUMENTS):
        publish_documents(store)
    store.prepare_lookups(tables.ACCOUNTS, tables.MOVIES, tables.MOVIE_TAGS)

    def process_batch(step: Warehouse, batch_df: DataFrame) -> None:
        accounts_df = step.read(
            tables.ACCOUNTS, only=build_key_filter(batch_df, ["username"])
        )
        with cached(
            filter_valid(validate_requests(batch_df, accounts_df, *_TAG_ENDPOINTS))
        ) as changes_df:
            if changes_df.count():
                _apply_tag_changes(step, changes_df)
                refresh_documents(step, changes_df)

    return for_each_batch(
        filter_by_endpoint(requests, *_TAG_ENDPOINTS),
        store,
        process_batch,
        checkpoint,
        live,
    )


def _apply_tag_changes(step: Warehouse, changes_df: DataFrame) -> None:
    key_filter = build_key_filter(changes_df.withColumnRenamed("arg", "tag"), TAG_KEY)
    previous_removals_df = step.before(
        tables.TAG_REMOVALS, missing_ok=True, only=key_filter
    )
    latest_removals_df = step.upsert(
        tables.TAG_REMOVALS, get_latest_tag_removals(changes_df, previous_removals_df)
    )
    tags_df = union_by_name(
        step.before(tables.MOVIE_TAGS, only=key_filter),
        extract_tag_rows(changes_df, "newtag"),
    )
    step.upsert(
        tables.MOVIE_TAGS,
        apply_tag_removals(tags_df, latest_removals_df),
        remove=latest_removals_df,
    )
