"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing selects the minimum of every ``w`` consecutive k-gram hashes as a fingerprint. Two texts
that share ``w + k - 1`` consecutive words share a full window, and therefore a fingerprint. Each
fingerprint match is then extended word by word, which finds exactly the passages that are long enough.

A small benchmark is indexed and broadcast, which avoids shuffling the corpus.
A larger one is joined to the corpus with the fingerprint as the join key.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.arrays import (
    to_list_array,
    to_struct_array,
    iter_bounded_slices,
    hash_ngrams,
    hash_strings,
    offsets_to_segment_ids,
    get_segment_positions,
    split_words,
)
from reelrank.llm.frames import (
    broadcast_object,
    document_id,
    row_key,
    checkpoint_table,
    temporary_tables,
    make_text_udf,
    row_struct,
    normalised_text,
)
from reelrank.operators.joins import lookup_join

WINDOW = 13
# Maximum benchmark text size to index in memory; the index is about four times as large.
MAX_INDEXED_BYTES = 8 << 20

# Words are runs of digits, letters and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_HITS_AT_ONCE = 1 << 18
_ITEMS_PER_ROW = 256
_PASSAGES = "array<struct<start: bigint, end: bigint, item_id: string>>"
_FOUND = f"struct<n_words: bigint, passages: {_PASSAGES}>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``contaminated`` and ``passages``.

    A word is a hit if it is part of ``window`` consecutive words that also occur in a benchmark
    item, or of a full match of a shorter item. Matching ignores ASCII case. ``passages`` holds the
    matches as word offsets, end exclusive. A document is contaminated if it has hits and they
    cover at least ``percent`` percent of its words.

    Null texts have no words. Item ids are deduplicated and sorted as strings; an item with a null
    id produces hits but is not listed. Each row is evaluated independently, regardless of its id.
    Other columns are ignored.
    """
    matches_df = _with_passages(docs, document_id(), benchmark, window)
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_sort(array_distinct(array_compact("passages.item_id"))).alias("item_ids"),
        _is_contaminated(percent).alias("contaminated"),
        "passages",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged."""
    return (
        _with_passages(docs, row_struct(), benchmark, window)
        .filter(~_is_contaminated(percent))
        .select("row.*")
    )


class WinnowedTexts:
    """A batch of tokenised texts, stored as a flat word array with per-text offsets."""

    def __init__(self, texts: pa.Array):
        self.words, self.offsets = split_words(texts, _SEPARATORS)
        self.n_words = np.diff(self.offsets)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def fingerprints(
        self, thresholds: list[int], text_thresholds: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the fingerprints that detect matches of each length in ``thresholds``.

        If ``text_thresholds`` is given, each text is winnowed only for its own threshold.
        """
        word_hashes = hash_strings(self.words)
        text_ids = offsets_to_segment_ids(self.offsets)
        all_positions = [np.zeros(0, np.int64)]
        all_hashes = [np.zeros(0, np.int64)]
        for threshold in thresholds:
            k = threshold // 2 + 1
            ngram_hashes = hash_ngrams(word_hashes, k)
            n_windows, shifts = max(len(word_hashes) - threshold + 1, 0), range(
                threshold - k + 1
            )
            is_valid_window = text_ids[:n_windows] == text_ids[threshold - 1 :]
            if text_thresholds is not None:
                is_valid_window &= text_thresholds[text_ids[:n_windows]] == threshold
            min_hashes = reduce(
                np.minimum,
                (ngram_hashes[shift : shift + n_windows] for shift in shifts),
            )
            is_selected = np.zeros(len(ngram_hashes), bool)
            for shift in shifts:
                is_selected[shift : shift + n_windows] |= is_valid_window & (
                    ngram_hashes[shift : shift + n_windows] == min_hashes
                )
            all_positions.append(np.flatnonzero(is_selected))
            all_hashes.append(ngram_hashes[is_selected].view(np.int64) ^ threshold)
        return np.concatenate(all_positions), np.concatenate(all_hashes)


class BenchmarkIndex:
    """An in-memory index of benchmark item fingerprints, sorted by hash."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        self.item_ids = item_ids
        self.items = WinnowedTexts(texts)
        self.window = window
        item_thresholds = _get_guarantee_thresholds(self.items.n_words, window)
        self.spans = sorted(set(item_thresholds.tolist()) - {0})
        positions, hashes = self.items.fingerprints(self.spans, item_thresholds)
        order = np.argsort(hashes)
        self.places = positions[order]
        self.values = hashes[order]
        self._drop_repeats()

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count and the passages that match benchmark items."""
        docs = WinnowedTexts(texts)
        positions, hashes = docs.fingerprints(self.spans)
        first_hit = np.searchsorted(self.values, hashes)
        n_hits = np.searchsorted(self.values, hashes, "right") - first_hit
        positions = positions[n_hits > 0]
        first_hit = first_hit[n_hits > 0]
        n_hits = n_hits[n_hits > 0]
        passages = np.zeros((3, 0), np.int64)
        for chunk in iter_bounded_slices(n_hits, _HITS_AT_ONCE):
            entry_idx = np.repeat(
                first_hit[chunk], n_hits[chunk]
            ) + get_segment_positions(n_hits[chunk])
            matches = self._extend(
                docs, np.repeat(positions[chunk], n_hits[chunk]), self.places[entry_idx]
            )
            passages = _merge_passages(np.hstack([passages, matches]))
        item_idx, start, end = passages[:, np.argsort(passages[1], kind="stable")]
        doc_start = docs.offsets[docs.text_at(start)]
        passage_structs = to_struct_array(
            start=start - doc_start,
            end=end - doc_start,
            item_id=self.item_ids.take(item_idx),
        )
        return to_struct_array(
            n_words=docs.n_words,
            passages=to_list_array(
                np.searchsorted(start, docs.offsets), passage_structs
            ),
        )

    def _extend(
        self, docs: WinnowedTexts, doc_pos: np.ndarray, item_pos: np.ndarray
    ) -> np.ndarray:
        """Extend hits by up to ``window`` words each way. Return the item index, start and end of those long enough."""
        doc_idx = docs.text_at(doc_pos)
        item_idx = self.items.text_at(item_pos)

        def count_matching_words(
            step: int, initial_shift: int, max_lengths: np.ndarray
        ) -> np.ndarray:
            lengths = np.zeros(len(doc_pos), np.int64)
            active = np.arange(len(doc_pos))
            for distance in range(self.window):
                active = active[max_lengths[active] > distance]
                shift = initial_shift + step * distance
                is_match = pc.equal(
                    docs.words.take(doc_pos[active] + shift),
                    self.items.words.take(item_pos[active] + shift),
                )
                active = active[is_match.to_numpy(zero_copy_only=False)]
                lengths[active] += 1
            return lengths

        n_forward = count_matching_words(
            1,
            0,
            np.minimum(
                docs.offsets[doc_idx + 1] - doc_pos,
                self.items.offsets[item_idx + 1] - item_pos,
            ),
        )
        n_backward = count_matching_words(
            -1,
            -1,
            np.minimum(
                doc_pos - docs.offsets[doc_idx], item_pos - self.items.offsets[item_idx]
            ),
        )
        is_long_enough = n_backward + n_forward >= np.minimum(
            self.items.n_words[item_idx], self.window
        )
        return np.array([item_idx, doc_pos - n_backward, doc_pos + n_forward])[
            :, is_long_enough
        ]

    def _drop_repeats(self) -> None:
        """Deduplicate entries by hash, item and surrounding words, so that repetitive texts do not multiply hits."""
        item_idx = self.items.text_at(self.places)
        start = self.places - self.window
        end = self.places + self.window
        has_full_context = (start >= self.items.offsets[item_idx]) & (
            end <= self.items.offsets[item_idx + 1]
        )
        context_keys = self.places.copy()
        context_hashes = hash_ngrams(
            hash_strings(self.items.words), 2 * self.window
        ).view(np.int64)
        context_keys[has_full_context] = context_hashes[start[has_full_context]]
        unique_idx = np.sort(
            np.unique(
                np.array([self.values, item_idx, context_keys]),
                axis=1,
                return_index=True,
            )[1]
        )
        self.places, self.values = self.places[unique_idx], self.values[unique_idx]


def _get_guarantee_thresholds(n_words: np.ndarray, window: int) -> np.ndarray:
    """Return each item's guarantee threshold: ``window``, or a shorter item's length rounded down to a power of two."""
    return np.where(
        n_words >= window, window, (1 << np.frexp(np.minimum(n_words, window))[1]) >> 1
    )


def _merge_passages(passages: np.ndarray) -> np.ndarray:
    """Merge overlapping passages that match the same item."""
    item_idx, start, end = passages[:, np.lexsort(passages[1::-1])]
    item_offset = item_idx * (end.max(initial=0) + 1)
    group_starts = np.flatnonzero(
        start + item_offset
        >= np.append(0, np.maximum.accumulate(end + item_offset))[:-1]
    )
    return np.array(
        [
            item_idx[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )


def _with_passages(
    docs: DataFrame, passthrough_col: Column, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return each row's ``passthrough_col`` with its ``n_words``, sorted ``passages`` and ``n_hit``."""
    items_df = benchmark.select(
        col("item_id").cast("string"), normalised_text().alias("text")
    )
    (n_bytes,) = items_df.agg(
        F.sum(octet_length("text") + zeroifnull(octet_length("item_id")) + 16)
    ).first()
    if (n_bytes or 0) <= MAX_INDEXED_BYTES:
        matches_df = docs.select(
            passthrough_col, _search_by_broadcast(items_df, window).alias("found")
        )
    else:
        matches_df = _search_by_join(docs, passthrough_col, items_df, window)

    def add_coverage(acc: Column, passage: Column) -> Column:
        end = greatest(acc["end"], passage["end"])
        return struct(
            (acc["n"] + end - greatest(acc["end"], passage["start"])).alias("n"),
            end.alias("end"),
        )

    matches_df = matches_df.withColumns(
        {"n_words": col("found.n_words"), "passages": sort_array("found.passages")}
    )
    return matches_df.withColumn(
        "n_hit",
        aggregate("passages", expr("named_struct('n', 0L, 'end', 0L)"), add_coverage)[
            "n"
        ],
    )


def _is_contaminated(percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= percent * col("n_words"))


def _search_by_broadcast(items_df: DataFrame, window: int) -> Column:
    item_ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    index = broadcast_object(
        items_df.sparkSession, BenchmarkIndex(item_ids, texts, window)
    )
    return make_text_udf(lambda texts: index.value.search(texts), _FOUND)(
        normalised_text()
    )


def _search_by_join(
    docs: DataFrame, passthrough_col: Column, items_df: DataFrame, window: int
) -> DataFrame:
    """Join documents to items on their fingerprints, then search each document against only its candidate items."""
    texts_df = docs.select(row_key(), normalised_text().alias("text"))
    with temporary_tables(docs.sparkSession) as stage:
        items_df = stage(
            items_df.distinct().withColumn("item", monotonically_increasing_id())
        )
        lengths = (
            items_df.select(least(_count_words(), lit(window)))
            .distinct()
            .toArrow()[0]
            .to_numpy()
        )
        thresholds = sorted(
            set(_get_guarantee_thresholds(lengths, window).tolist()) - {0}
        )
        item_hashes_df = items_df.select(
            "item", _fingerprint_values(thresholds, window).alias("values")
        )
        doc_hashes_df = texts_df.select(
            "row_key", _fingerprint_values(thresholds).alias("values")
        )
        join_key = explode(array_distinct("values")).alias("value")
        candidates_df = lookup_join(
            doc_hashes_df.select("row_key", join_key),
            item_hashes_df.select("item", join_key),
            ["value"],
        )
        candidates_df = stage(candidates_df.select("row_key", "item").distinct())
        bucket_counts_df = candidates_df.groupBy("row_key").agg(
            ceil(count("*") / _ITEMS_PER_ROW).alias("n_shares")
        )
        enriched_df = lookup_join(
            lookup_join(candidates_df, bucket_counts_df, ["row_key"]),
            items_df,
            ["item"],
        )
        bucket = pmod(xxhash64("item"), col("n_shares"))
        bucketed_items_df = enriched_df.groupBy("row_key", bucket).agg(
            collect_list(struct("item_id", "text")).alias("items")
        )
        pairs_df = (
            texts_df.dropDuplicates(["row_key"])
            .join(bucketed_items_df, "row_key")
            .select("row_key", "text", "items")
        )
        output_schema = f"row_key {texts_df.schema['row_key'].dataType.simpleString()}, passages {_PASSAGES}"
        matches_df = pairs_df.mapInArrow(
            lambda batches: _search_pairs(batches, window), output_schema
        )
        matches_df = checkpoint_table(
            matches_df.groupBy("row_key").agg(
                flatten(collect_list("passages")).alias("passages")
            )
        )
    joined_df = lookup_join(
        docs.select(passthrough_col, row_key(), _count_words().alias("n_words")),
        matches_df,
        ["row_key"],
        "left",
    )
    passages = coalesce("passages", array().cast(_PASSAGES))
    return joined_df.withColumn("found", struct("n_words", passages.alias("passages")))


def _count_words() -> Column:
    return regexp_count(normalised_text(), lit(r"[0-9A-Za-z\P{ASCII}]+")).cast("bigint")


def _fingerprint_values(
    thresholds: list[int], item_window: int | None = None
) -> Column:
    def fingerprint_texts(texts: pa.Array) -> pa.ListArray:
        winnowed = WinnowedTexts(texts)
        text_thresholds = (
            _get_guarantee_thresholds(winnowed.n_words, item_window)
            if item_window
            else None
        )
        positions, hashes = winnowed.fingerprints(thresholds, text_thresholds)
        order = np.argsort(positions)
        return to_list_array(
            np.searchsorted(positions[order], winnowed.offsets), hashes[order]
        )

    return make_text_udf(fingerprint_texts, "array<bigint>")(col("text"))


def _search_pairs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexes = (
            BenchmarkIndex(*items.values.flatten(), window) for items in batch["items"]
        )
        matches = pa.concat_arrays(
            [
                index.search(batch["text"][row : row + 1])
                for row, index in enumerate(indexes)
            ]
        )
        yield pa.record_batch(
            {"row_key": batch["row_key"], "passages": matches.field("passages")}
        )
