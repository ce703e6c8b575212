"""Streaming ingestion of rating events from the server log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.parsing import (
    filter_valid,
    parse_payloads,
    rating_payloads,
    filter_rejected,
)
from reelrank.runtime import run_concurrently
from reelrank.sources import streams, tables
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming.batches import for_each_batch, start


def forward_to_folder(
    log_df: DataFrame, path: str, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Append unvalidated rating payloads from the log to a folder that a downstream query can read."""
    return start(streams.folder_sink(rating_payloads(log_df), path), checkpoint, live)


def forward_to_topic(
    log_df: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    live: bool = False,
) -> StreamingQuery:
    """Publish unvalidated rating payloads from the log to a Kafka topic."""
    return start(
        streams.topic_sink(rating_payloads(log_df), bootstrap_servers, topic),
        checkpoint,
        live,
    )


def collect_events(
    store: Warehouse, payloads_df: DataFrame, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Append valid payloads to the event table, and quarantine invalid ones with their rejection reason."""

    def process_batch(step: Warehouse, parsed_df: DataFrame) -> None:
        run_concurrently(
            step.spark,
            lambda: step.append(tables.RATING_EVENTS, filter_valid(parsed_df)),
            lambda: step.append(tables.REFUSED_PAYLOADS, filter_rejected(parsed_df)),
        )

    return for_each_batch(
        parse_payloads(payloads_df), store, process_batch, checkpoint, live
    )
