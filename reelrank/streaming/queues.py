"""Per-user queues of the most recent ratings, held in Spark's state store.

There is no watermark or timeout, because a queue stays relevant however long a user is inactive.
State is bounded to ``QUEUE_LENGTH`` entries per user.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelrank.operators.realtime import QUEUE_LENGTH
from reelrank.sources import tables
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming.batches import for_each_batch

_ENTRY_COLUMNS = ["seq", "mid", "score"]
_TRIMMED_SCHEMA = "uid bigint, seq bigint, mid bigint, score double, n_events bigint"
_STATE_SCHEMA = (
    "n_events bigint, seq array<bigint>, mid array<bigint>, score array<double>"
)


def queue_updates(events: DataFrame) -> DataFrame:
    """Return a stream of updated queues ``(uid, n_events, recent)``, one per user in each micro-batch."""
    trimmed_df = events.select("uid", *_ENTRY_COLUMNS).mapInPandas(
        _trim_chunks, _TRIMMED_SCHEMA
    )
    updates_df = trimmed_df.groupBy("uid").applyInPandasWithState(
        _update_queue_state,
        f"uid bigint, {_STATE_SCHEMA}",
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return updates_df.select(
        "uid", "n_events", arrays_zip(*_ENTRY_COLUMNS).alias("recent")
    )


def keep_queues(
    store: Warehouse, events: DataFrame, checkpoint: str, live: bool = False
) -> StreamingQuery:
    """Upsert updated queues to keep the queue table in sync with the state store."""
    return for_each_batch(
        queue_updates(events),
        store,
        lambda step, queues_df: step.upsert(tables.RATING_QUEUES, queues_df),
        checkpoint,
        live,
    )


def _trim_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each user's latest ``QUEUE_LENGTH`` rows per chunk before the shuffle, to limit skew from hot keys.

    Each user's latest row carries that user's row count in the chunk before trimming.
    """
    for chunk in chunks:
        chunk = chunk.sort_values("seq", ascending=False)
        by_user = chunk.groupby("uid")["seq"]
        recency_rank = by_user.cumcount()
        yield chunk.assign(
            n_events=by_user.transform("size").where(recency_rank == 0, 0)
        )[recency_rank < QUEUE_LENGTH]


def _update_queue_state(
    key: tuple[int], chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    n_events, *columns = state.get if state.exists else (0, [], [], [])
    entries = list(zip(*columns))
    for chunk in chunks:
        n_events += sum(chunk["n_events"].tolist())
        entries.extend(zip(*(chunk[name].tolist() for name in _ENTRY_COLUMNS)))
        entries = sorted(entries, reverse=True)[:QUEUE_LENGTH]
    new_state = (n_events, *map(list, zip(*entries)))
    state.update(new_state)
    yield pd.DataFrame(
        [(*key, *new_state)], columns=["uid", "n_events", *_ENTRY_COLUMNS]
    )
