"""Vectorised NumPy and Arrow kernels for batches of text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Kernels use tens of bytes of memory per byte of text, so input is processed in slices of about this size.
SLICE_BYTES = 1 << 20
# The constants of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Compute a well-mixed, collision-free 64-bit hash of each integer."""
    bits = values.astype(np.uint64) + np.uint64(_INCREMENT)
    bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(_FIRST_FACTOR)
    bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(_SECOND_FACTOR)
    return bits ^ (bits >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def iter_bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes total at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` bytes each, without splitting any text."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with one byte string per segment of ``data``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings, and the strings' offsets."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of non-null texts, and the texts' offsets."""
    joined = get_raw_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def split_words(
    texts: pa.Array, separators: bytes
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Lowercase A-Z and split on ASCII separators. Return a flat array of words and each text's offset into it."""
    data, offsets = get_raw_bytes(pc.ascii_lower(texts))
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = is_word_byte[data]
    can_start = np.append(True, ~in_word)
    can_start[offsets] = True
    can_end = np.append(~in_word, True)
    can_end[offsets] = True
    starts = np.flatnonzero(in_word & can_start[:-1])
    ends = np.flatnonzero(in_word & can_end[1:]) + 1
    return to_binary_array(
        data[in_word], sizes_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty string, reading eight bytes at a time."""
    data, offsets = get_raw_bytes(strings)
    lengths = np.diff(offsets)
    n_chunks = (lengths + 7) >> 3
    remaining_bytes = np.repeat(lengths, n_chunks) - 8 * get_segment_positions(n_chunks)
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    chunks = (
        uint64_windows[np.repeat(offsets[1:], n_chunks) - remaining_bytes]
        & masks[np.minimum(remaining_bytes, 8)]
    )
    chunk_hashes = hash_integers(
        chunks + remaining_bytes.astype(np.uint64) * np.uint64(_INCREMENT)
    )
    return np.diff(
        np.cumsum(chunk_hashes)[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``ngram_size`` hashes."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:n_ngrams]
    for shift in range(1, ngram_size):
        ngram_hashes = (
            ngram_hashes * np.uint64(_FIRST_FACTOR) + hashes[shift : shift + n_ngrams]
        )
    return hash_integers(ngram_hashes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
