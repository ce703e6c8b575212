"""Find candidate duplicate hashes using a *seen-once* and a *seen-twice* Bloom filter.

Both are split-block filters: a hash selects one 64-bit block and sets one bit in each of the
block's four lanes. Setting a bit that is already set in the first filter sets it in the second.
Filter pairs can be merged in any order, so each task builds a partial pair and shuffles only
the blocks it updated. The filters scale with the corpus, and no machine holds more than one shard.
"""

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, shiftrightunsigned

from reelrank.llm.arrays import get_segment_positions

# Sixteen bits per hash gives a false positive rate of about 0.5%.
HASHES_PER_BLOCK = 4
BLOCKS_PER_SHARD = 1 << 16
_LANES, _LANE_BITS = 4, 16
_BLOCKS_IN_MEMORY = 1 << 19
_FILTERS = "block bigint, once bigint, twice bigint"


class DuplicateBloomFilter:
    """Block layout for a pair of Bloom filters sized for ``n_hashes`` hashes."""

    def __init__(self, n_hashes: int):
        self.n_blocks = n_hashes // HASHES_PER_BLOCK + 1

    def fill(self, hashes: DataFrame) -> DataFrame:
        """Insert the ``hash`` column. Return the ``block`` id and ``twice`` bitmask of each block that can match."""
        inserts = hashes.select(
            self._block().alias("block"), _bit_mask().alias("once"), expr("0L AS twice")
        )
        partial_filters = inserts.mapInArrow(_build_partial_filters, _FILTERS)
        merged = partial_filters.groupBy(
            expr(f"block DIV {BLOCKS_PER_SHARD}")
        ).applyInArrow(_merge_shard, _FILTERS)
        lanes = (
            shiftrightunsigned("twice", lane * _LANE_BITS).bitwiseAND(0xFFFF)
            for lane in range(_LANES)
        )
        return merged.filter(least(*lanes) > 0).select("block", "twice")

    def suspects(self, df: DataFrame, filter_blocks: DataFrame) -> DataFrame:
        """Return the rows whose ``hash`` may have been inserted more than once, with no false negatives."""
        all_bits_set = col("twice").bitwiseAND(_bit_mask()) == _bit_mask()
        return df.join(
            filter_blocks, (self._block() == col("block")) & all_bits_set, "left_semi"
        )

    def _block(self) -> Column:
        return shiftrightunsigned("hash", 4 * _LANES) % self.n_blocks


def _bit_mask() -> Column:
    """Build a mask with one bit set per lane, each selected by four bits of the hash."""
    bit_positions = (
        f"{lane * _LANE_BITS} + int(shiftright(hash, {4 * lane}) & 15)"
        for lane in range(_LANES)
    )
    return reduce(
        add, (expr(f"shiftleft(1L, {position})") for position in bit_positions)
    )


def _build_partial_filters(
    inserts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in inserts:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BLOCKS_IN_MEMORY:
            yield _merge_blocks(buffer)
            buffer = []
    if buffer:
        yield _merge_blocks(buffer)


def _merge_shard(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield reduce(
        lambda acc, batch: _merge_blocks([acc, batch]), _build_partial_filters(parts)
    )


def _merge_blocks(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Merge the rows of each block into one by pairwise reduction."""
    table = pa.Table.from_batches(parts).sort_by("block")
    block_ids, once, twice = (
        table[name].to_numpy().copy() for name in ("block", "once", "twice")
    )
    unique_block_ids, sizes = np.unique(block_ids, return_counts=True)
    while len(once) > len(unique_block_ids):
        is_right = get_segment_positions(sizes) % 2 == 1
        right_idx = np.flatnonzero(is_right)
        twice[right_idx - 1] |= twice[right_idx] | (
            once[right_idx - 1] & once[right_idx]
        )
        once[right_idx - 1] |= once[right_idx]
        once = once[~is_right]
        twice = twice[~is_right]
        sizes = (sizes + 1) // 2
    return pa.record_batch({"block": unique_block_ids, "once": once, "twice": twice})
