"""Document fingerprints that embed edit distance into Hamming distance.

This is the embedding of Chakraborty, Goldenberg and Koucký (2016). A random walk starts at a text's
first character. At each step it emits the current character, then stays or advances according to a
random bit that depends only on the step and the character. After an edit, the walks over two texts
diverge until they resynchronise, and from then on emit the same output.

A fingerprint samples the output of several walks over the whole text. A long text can contain so
many edits that its walks never resynchronise, so candidates are also generated with *MinHash* over
character shingles. The number of unchanged MinHash values depends on the fraction of the text that
is edited, not on its length. Locality-sensitive hashing (LSH) on bands of samples or MinHash values
produces candidate pairs, and an explicit edit script verifies each link.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    lit,
    posexplode,
    substring,
    xxhash64,
)

from reelrank.llm.arrays import (
    to_binary_array,
    get_code_points,
    sizes_to_offsets,
    offsets_to_segment_ids,
    get_segment_positions,
    get_raw_bytes,
    hash_integers,
)
from reelrank.llm.frames import (
    row_key,
    checkpoint_table,
    temporary_tables,
    make_text_udf,
)
from reelrank.llm.linking import (
    build_text_nodes,
    filter_shared_postings,
    text_digest,
    assign_clusters,
)
from reelrank.operators.joins import lookup_join

WALKS = 4
SAMPLES_PER_WALK = 16
SAMPLES_PER_BAND = 4
SAMPLE_BYTES = 2
SAMPLES = WALKS * SAMPLES_PER_WALK
# A sample hashes the walk's current character and those just before it, so unrelated texts rarely collide.
_SAMPLE_CHARS = 4
# The transition table covers this many steps, after which it repeats, and this many character classes.
_COINS = 256
_SLICE_BYTES = 3 << 20
_ANCHOR_CHARS = 16
# MinHash values form groups of the same size as a walk's samples, and are banded and compared in the same way.
_LANDMARKS = 6 * SAMPLES_PER_WALK
# Shingle hashes are extended by these increments, from one character to twelve.
_PIECE_STEPS = (1, 2, 4, 4)


def fingerprint(text: Column) -> Column:
    """Return the binary fingerprint of a non-null text. Equal texts have equal fingerprints."""
    return make_text_udf(_compute_fingerprints, "binary", _SLICE_BYTES)(text)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1. Two empty texts score 1."""

    def compute_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        a = _unpack_samples(left_batch)
        b = _unpack_samples(right_batch)
        return pa.array(
            1
            - np.count_nonzero(a != b, axis=1)
            / np.maximum(np.count_nonzero(a | b, axis=1), 1)
        )

    return arrow_udf(compute_similarity, "double")(left, right)


def cluster_by_edit_distance(
    docs: DataFrame, max_edit_ratio: float = 0.1, min_similarity: float = 0.5
) -> DataFrame:
    """Return each document's ``doc_id``, ``row_key``, ``fingerprint`` and ``class_id``, the lowest id in its cluster.

    Two texts are linked if they share an LSH band, at least ``min_similarity`` of the samples match
    in some walk or MinHash group, and an edit script is found that costs at most ``max_edit_ratio``
    of the longer text's length. Links therefore have no false positives. Near-duplicates of any length
    with a few percent of their words changed are almost always found; recall drops as edits get denser.

    Null and empty texts form one cluster. Each row is clustered by its own text, even if ids are
    duplicated. A cluster with only null ids has a null ``class_id``. Other columns are ignored.
    """
    with temporary_tables(docs.sparkSession) as stage:
        nodes_df = build_text_nodes(
            docs, make_text_udf(_compute_signatures, "binary", _SLICE_BYTES), stage
        )
        bands_df = nodes_df.select(
            "node", "weight", posexplode(_split_into_bands(col("summary")))
        )
        non_empty_bands_df = bands_df.filter(
            col("col") != lit(bytes(SAMPLES_PER_BAND * SAMPLE_BYTES))
        )
        clusters_df = assign_clusters(
            docs,
            nodes_df,
            filter_shared_postings(
                non_empty_bands_df.select(
                    "node", "weight", xxhash64("pos", "col").alias("list")
                )
            ),
            lambda signatures: _make_fingerprint_matcher(signatures, min_similarity),
            lambda texts: _make_edit_distance_matcher(texts, max_edit_ratio),
            stage,
        )
        clusters_df = clusters_df.withColumn(
            "fingerprint", substring("summary", 1, SAMPLES * SAMPLE_BYTES)
        )
        joined_df = lookup_join(
            docs.select(row_key(), text_digest()), clusters_df, ["digest"]
        )
        return checkpoint_table(
            joined_df.select("row_key.doc_id", "row_key", "fingerprint", "class_id")
        )


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Return whether aligning the texts on shared substrings finds an edit script of at most ``max_edits`` edits."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    return _aligns_within_budget(a, b, max_edits, nearby=True) or _aligns_within_budget(
        a, b, max_edits, nearby=False
    )


def _aligns_within_budget(a: str, b: str, budget: int, nearby: bool) -> bool:
    """Match each anchor of ``a`` to its next occurrence in ``b``, and check that the gaps cost at most ``budget`` edits.

    In a long text, an edited anchor may recur far ahead and cause a misalignment. With ``nearby``,
    the search range therefore grows only as consecutive anchors fail to match.
    """
    pos_a = pos_b = 0
    for start in range(0, len(a) - _ANCHOR_CHARS + 1, _ANCHOR_CHARS):
        end = start + _ANCHOR_CHARS
        anchor, gap = a[start:end], start - pos_a
        # Fast path: most anchors of a near-duplicate directly follow the previous match, and need no search or edit.
        if not gap and b.startswith(anchor, pos_b):
            pos_a, pos_b = end, pos_b + _ANCHOR_CHARS
            continue
        max_gap = (
            2 * gap if nearby and 2 * gap < budget else budget
        ) + 2 * _ANCHOR_CHARS
        if budget < 0 or gap > max_gap:
            return False
        match_pos = b.find(anchor, pos_b, pos_b + max_gap + _ANCHOR_CHARS)
        if match_pos >= 0:
            budget -= _rewrite_cost(a[pos_a:start], b[pos_b:match_pos])
            pos_a, pos_b = end, match_pos + _ANCHOR_CHARS
    return _rewrite_cost(a[pos_a:], b[pos_b:]) <= budget


def _rewrite_cost(a: str, b: str) -> int:
    """Return an upper bound on the edit distance: the longer length minus the common prefix and suffix."""
    min_len, max_len = (len(a), len(b)) if len(a) < len(b) else (len(b), len(a))
    prefix_len, suffix_idx = 0, -1
    while prefix_len < min_len and a[prefix_len] == b[prefix_len]:
        prefix_len += 1
    while prefix_len - suffix_idx <= min_len and a[suffix_idx] == b[suffix_idx]:
        suffix_idx -= 1
    return max_len - prefix_len + suffix_idx + 1


def _split_into_bands(signature: Column) -> Column:
    band_bytes = SAMPLES_PER_BAND * SAMPLE_BYTES
    n_bytes = (SAMPLES + _LANDMARKS) * SAMPLE_BYTES
    return array(
        *(
            substring(signature, start + 1, band_bytes)
            for start in range(0, n_bytes, band_bytes)
        )
    )


def _unpack_samples(fingerprints: pa.Array) -> np.ndarray:
    """Return one row of samples per fingerprint. A sample is 0 if the walk was too short to produce it."""
    return get_raw_bytes(fingerprints)[0].view("<u2").reshape(-1, SAMPLES)


def _make_fingerprint_matcher(signatures: pa.Array, min_similarity: float):
    data = get_raw_bytes(signatures)[0]
    samples = data.view("<u2").reshape(len(signatures), -1, SAMPLES_PER_WALK)
    bands = data.view(f"<u{SAMPLES_PER_BAND * SAMPLE_BYTES}").reshape(
        len(signatures), -1
    )

    def match_candidates(node: int, candidates: np.ndarray) -> np.ndarray:
        is_match = ((bands[candidates] == bands[node]) & (bands[node] != 0)).any(axis=1)
        n_matching = (
            (samples[candidates[is_match]] == samples[node]).sum(axis=2).max(axis=1)
        )
        is_match[np.flatnonzero(is_match)] = (
            n_matching >= min_similarity * SAMPLES_PER_WALK
        )
        return is_match

    return match_candidates


def _make_edit_distance_matcher(texts: pa.Array, max_edit_ratio: float):
    strings = texts.to_pylist()

    def match_candidates(node: int, candidates: np.ndarray) -> np.ndarray:
        pairs = (
            sorted((strings[node], strings[candidate])) for candidate in candidates
        )
        return np.array(
            [
                is_within_edit_distance(a, b, int(max_edit_ratio * max(len(a), len(b))))
                for a, b in pairs
            ],
            bool,
        )

    return match_candidates


def _compute_signatures(texts: pa.Array) -> pa.BinaryArray:
    """Concatenate each text's fingerprint and MinHash values."""
    samples = np.hstack(
        [_unpack_samples(_compute_fingerprints(texts)), _compute_minhashes(texts)]
    )
    return to_binary_array(
        samples.ravel(), samples.shape[1] * np.arange(len(texts) + 1)
    )


def _compute_minhashes(texts: pa.Array) -> np.ndarray:
    """Return one MinHash row per text. Shingles are binned by hash, and each bin uses its minimum, or 0 if empty."""
    chars, offsets = get_code_points(texts)
    hashes = chars.copy()
    sentinel = np.uint32(0xFFFFFFFF)
    for step, multiplier in zip(
        _PIECE_STEPS, hash_integers(np.arange(len(_PIECE_STEPS))).astype(np.uint32) | 1
    ):
        hashes[:-step] = hashes[:-step] * multiplier + hashes[step:]
        hashes *= multiplier
        hashes ^= hashes >> 15
    # Mask each text's trailing shingles, which cross into the next text.
    n_trailing = np.minimum(np.diff(offsets), sum(_PIECE_STEPS))
    hashes[
        np.repeat(offsets[1:], n_trailing) - 1 - get_segment_positions(n_trailing)
    ] = sentinel
    min_hashes = np.full(len(texts) * _LANDMARKS, sentinel)
    bins = offsets_to_segment_ids(offsets)
    bins *= _LANDMARKS
    bins += hashes % _LANDMARKS
    np.minimum.at(min_hashes, bins, hashes)
    return (
        np.where(
            min_hashes == sentinel, 0, 1 + hash_integers(min_hashes) % np.uint64(0xFFFF)
        )
        .astype("<u2")
        .reshape(-1, _LANDMARKS)
    )


def _compute_fingerprints(texts: pa.Array) -> pa.BinaryArray:
    chars, offsets = get_code_points(texts)
    dwell_times = compute_dwell_times(classify_characters(chars), offsets)
    samples = np.zeros((len(texts), WALKS, SAMPLES_PER_WALK), "<u2")
    for walk in range(WALKS):
        arrival_steps = sizes_to_offsets(dwell_times[:, walk])
        sampled_steps = _sample_walk_steps(np.diff(arrival_steps[offsets]), walk)
        text_idx, slot = np.nonzero(sampled_steps >= 0)
        char_idx = (
            np.searchsorted(
                arrival_steps,
                arrival_steps[offsets[text_idx]] + sampled_steps[text_idx, slot],
                "right",
            )
            - 1
        )
        hashes = hash_integers(sampled_steps[text_idx, slot])
        for lag in range(_SAMPLE_CHARS):
            hashes = hash_integers(
                hashes + chars[np.maximum(char_idx - lag, offsets[text_idx])]
            )
        samples[text_idx, walk, slot] = 1 + hashes % np.uint64(0xFFFF)
    return to_binary_array(samples.ravel(), SAMPLES * np.arange(len(texts) + 1))


def _sample_walk_steps(walk_lengths: np.ndarray, walk: int) -> np.ndarray:
    """Return the step to sample for each text and sample slot, or -1 if the walk is too short.

    Steps are assigned to slots round-robin, and each slot selects its step with the lowest random
    priority. Sampling is uniform over the whole walk, yet nearly identical for walks of similar length.
    """
    rounds = np.arange(walk_lengths.max() // SAMPLES_PER_WALK + 1)[:, None]
    slots = np.arange(SAMPLES_PER_WALK)
    priority = hash_integers((rounds * SAMPLES_PER_WALK + slots) * WALKS + walk)
    best_round = np.maximum.accumulate(
        np.where(priority == np.minimum.accumulate(priority), rounds, 0)
    )
    last_round = (walk_lengths[:, None] - 1 - slots) // SAMPLES_PER_WALK
    return np.where(
        last_round >= 0, best_round[last_round, slots] * SAMPLES_PER_WALK + slots, -1
    )


def classify_characters(chars: np.ndarray) -> np.ndarray:
    """Map each code point to its character class in the transition table."""
    return (chars ^ (chars >> 8)).astype(np.uint8)


def get_transition_table() -> np.ndarray:
    """Return a table of whether a walk advances, indexed by walk, step and character class."""
    shape = (WALKS, _COINS, _COINS)
    return (
        (hash_integers(np.arange(np.prod(shape))) >> np.uint64(63))
        .astype(bool)
        .reshape(shape)
    )


def compute_dwell_times(char_classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the number of steps that each walk spends on each character of the concatenated texts.

    The computation is vectorised across walks and texts. Characters are interleaved by position:
    the first character of every text, longest text first, then the second, and so on.
    """
    lengths = np.diff(offsets)
    dwell_table = _get_dwell_time_table()
    position_offsets = sizes_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    interleaved_idx = position_offsets.take(get_segment_positions(lengths)) + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    interleaved_classes = np.empty_like(char_classes)
    interleaved_classes[interleaved_idx] = char_classes
    # A flat index into the dwell time table is the row offset for a walk and step, plus the character class.
    walk, step, _ = np.indices(dwell_table.shape, np.int32, sparse=True)
    next_row_offsets = (
        (walk * _COINS + (step + dwell_table) % _COINS) * _COINS
    ).ravel()
    flat_idx = np.repeat(interleaved_classes, WALKS).astype(np.int32)
    row_offsets = np.tile(walk.ravel() * _COINS * _COINS, len(lengths))
    for start, end in pairwise(memoryview(position_offsets * WALKS)):
        current_idx = flat_idx[start:end]
        current_idx += row_offsets[: end - start]
        row_offsets = next_row_offsets.take(current_idx)
    return (
        dwell_table.ravel()[flat_idx].reshape(-1, WALKS).take(interleaved_idx, axis=0)
    )


def _get_dwell_time_table() -> np.ndarray:
    """Return the number of steps spent on a character, indexed by walk, arrival step and character class."""
    steps = np.arange(2 * _COINS, dtype=np.int16)[:, None]
    advance_steps = np.where(
        np.tile(get_transition_table(), (1, 2, 1)), steps, steps[-1]
    )
    next_advance = np.minimum.accumulate(advance_steps[:, ::-1], axis=1)[:, ::-1]
    return (next_advance - steps + 1)[:, :_COINS].astype(np.uint8)
