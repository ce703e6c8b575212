"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from reelrank.llm.arrays import to_binary_array, to_list_array, iter_text_slices
from reelrank.llm.frames import broadcast_object, make_text_udf

# A worker clears its cache of encoded pieces once it exceeds this size.
MEMO_BYTES = 48 << 20
_SLICE_BYTES, _CALL_BYTES = 6 << 20, 1 << 11
_IDS = pa.list_(pa.uint32())
_PUNCTUATION = '!"#$%&()*,.:;?'
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = f"^[{_LATIN_LETTERS}]+[{_PUNCTUATION}]*$"
_BARE_WORD = f"^[{_LATIN_LETTERS.lower()}]+$"
# Piecewise encoding of this text differs if the tokenizer is case- or whitespace-sensitive, or merges across word boundaries.
_PROBE = f"The THE the  Über\tÉTÉ\nend.\r\n\x0b\x0cwell, so{_PUNCTUATION} it's 42 {' x'.join(_PUNCTUATION)} "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and the end-of-document token id. The file is needed only on the driver."""

    path: str
    end_id: int


class Encoder:
    """Batch encoder that exactly matches the tokenizer's output for each text, without added special tokens.

    A tokenizer spends most of its time on repeated words. If it ignores whitespace and case, splits at
    punctuation and uses an end-of-word suffix, each distinct piece of text is encoded once and cached.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._definition = Path(vocabulary.path).read_text("utf-8")
        self._end_id = vocabulary.end_id
        token_to_id = self._tokenizer.get_vocab()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self.n_ids = max(*token_to_id.values(), vocabulary.end_id) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 1 << 16 else "<u4")
        self._forget()
        self._ends_word = np.zeros(self.n_ids, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in token_to_id.items()
                if word_suffix and token.endswith(word_suffix)
            ]
        ] = True
        self.works_by_piece = bool(word_suffix) and self._by_piece(
            pa.array([_PROBE])
        ) == self._whole(pa.array([_PROBE]))

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if not isinstance(value, Tokenizer)
        }

    def column(self, spark: SparkSession, text: Column) -> Column:
        """Return a binary column of each text's token ids followed by the end id, packed as :attr:`id_type`."""
        # Workers reuse broadcast values across tasks, which also preserves the encoder's cache.
        broadcast_encoder = broadcast_object(spark, self)
        return make_text_udf(
            lambda texts: broadcast_encoder.value.encode(texts), "binary", _SLICE_BYTES
        )(text)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode non-null texts in the same format as :meth:`column`."""
        id_lists = (
            self._by_piece(texts.cast(pa.string()))
            if self.works_by_piece
            else self._whole(texts)
        )
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(
            id_lists.values.to_numpy().astype(self.id_type), offsets[1:], self._end_id
        )
        return to_binary_array(ids, offsets + np.arange(len(offsets)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _bare_tokenizer(self) -> Tokenizer:
        """A tokenizer that skips normalisation and regex pre-tokenisation, which lowercase words do not need."""
        tokenizer = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        return tokenizer

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings], _IDS
        )

    def _by_piece(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD)
        base_words = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(distinct_words, _PUNCTUATION)),
            distinct_words,
        )
        trailing_punctuation = pc.if_else(
            is_plain, pc.utf8_ltrim(distinct_words, _LATIN_LETTERS), ""
        )
        interleaved_indices = (
            np.arange(2 * len(distinct_words)).reshape(2, -1).T.ravel()
        )
        ids_by_piece = self._recall(
            pa.concat_arrays([base_words, trailing_punctuation]).take(
                interleaved_indices
            )
        )
        ids_by_word = to_list_array(
            ids_by_piece.offsets.to_numpy()[::2], ids_by_piece.values
        ).take(dict_encoded.indices)
        return to_list_array(
            ids_by_word.offsets.to_numpy()[words.offsets.to_numpy()], ids_by_word.values
        )

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        dict_encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        is_lowercase_word = pc.match_substring_regex(
            dict_encoded.dictionary.filter(cache_indices < 0), _BARE_WORD
        ).to_numpy(False)
        cache_misses = np.flatnonzero(cache_indices < 0)
        for indices, encode in [
            (cache_misses[is_lowercase_word], self._bare_words),
            (cache_misses[~is_lowercase_word], self._each),
        ]:
            new_pieces = dict_encoded.dictionary.take(indices)
            cache_indices[indices] = len(self._pieces) + np.arange(len(new_pieces))
            self._ids = pa.concat_arrays(
                [
                    self._ids,
                    *(
                        encode(new_pieces[chunk])
                        for chunk in iter_text_slices(new_pieces, _CALL_BYTES)
                    ),
                ]
            )
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])

    def _bare_words(self, words: pa.Array) -> pa.ListArray:
        ids = np.array(
            self._bare_tokenizer.encode(" ".join(words.to_pylist())).ids, np.uint32
        )
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_list_array(np.append(0, end_offsets), ids)
            if len(end_offsets) == len(words)
            else self._each(words)
        )

    def _each(self, pieces: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            pieces.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(pieces) + 1))
        return to_list_array(offsets, np.array(encoding.ids, np.uint32))

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), pa.array([], _IDS)
