"""A canonical, length-limited Huffman code for token ids, with vectorised encoding and decoding."""

import numpy as np

from reelrank.llm.arrays import sizes_to_offsets

# A code and up to seven preceding bits in its first byte must fit in one 32-bit word.
MAX_CODE_LENGTH = 25


class HuffmanCode:
    """A canonical Huffman code, with codes assigned in order of length and then token id.

    The code lengths fully determine the code. A token id with length 0 has no code.
    """

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint8)
        self.width = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        self._ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")].astype(
            np.uint32
        )
        self._shares = 1 << (self.width - self.lengths[self._ids].astype(np.int64))
        # Each code is left-aligned in a 64-bit word.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._ids] = sizes_to_offsets(self._shares)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self.width)

    @classmethod
    def from_counts(cls, counts: np.ndarray, max_bits: int) -> "HuffmanCode":
        """Build the optimal code for the token counts with lengths limited to ``max_bits``, using package-merge."""
        used_ids = np.flatnonzero(counts)
        if not 0 < max_bits <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_bits:
            raise ValueError(
                f"{len(used_ids)} ids cannot have codes limited to {max_bits} bits."
            )
        ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
        weights = np.zeros(0, np.int64)
        is_leaf_by_level = []
        for _ in range(max_bits):
            weights = np.concatenate(
                [counts[ids_by_count], weights[:-1:2] + weights[1::2]]
            )
            order = np.argsort(weights, kind="stable")
            weights = weights[order]
            is_leaf_by_level.append(order < len(used_ids))
        lengths = np.zeros(len(counts), np.uint8)
        n_selected = max(2 * len(used_ids) - 2, len(used_ids))
        for is_leaf in reversed(is_leaf_by_level):
            n_leaves = np.count_nonzero(is_leaf[:n_selected])
            lengths[ids_by_count[:n_leaves]] += 1
            n_selected = 2 * (n_selected - n_leaves)
        return cls(lengths)

    def encode(self, token_ids: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more token ids, MSB first. Return the bytes and the bit offset of every ``interval``-th token."""
        lengths = self.lengths[token_ids]
        if not lengths.all():
            raise ValueError("An id has no code.")
        offsets = sizes_to_offsets(lengths)
        starts, n_bits = offsets[:-1], offsets[-1]
        # A code spans at most two 32-bit words, and at least one code starts in every word but the last.
        shifted_codes = self._codes[token_ids] >> (starts & 31).astype(np.uint64)
        word_pairs = np.bitwise_or.reduceat(
            shifted_codes, np.flatnonzero(np.diff(starts >> 5, prepend=-1))
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> np.uint64(32)
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes()[: (n_bits + 7) // 8], starts[::interval]

    def decode(self, data: bytes, checkpoints: np.ndarray, interval: int) -> np.ndarray:
        """Decode ``interval`` token ids from each checkpoint into a flat array. Ids past the end of the data are undefined.

        Decoding is vectorised across checkpoints: each step looks up the next bits of every block in a table.
        """
        id_table = np.repeat(self._ids, self._shares)
        length_table = self.lengths[id_table]
        padded = bytes(data) + bytes(4 * interval + 4)
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        token_ids = np.empty((interval, len(checkpoints)), np.uint32)
        bit_offsets = checkpoints.astype(np.int64)
        for row in token_ids:
            lookahead = (
                word_at_byte.take(bit_offsets >> 3)
                >> (32 - self.width - (bit_offsets & 7))
            ) & ((1 << self.width) - 1)
            row[:] = id_table.take(lookahead)
            bit_offsets += length_table.take(lookahead)
        return token_ids.T.ravel()
