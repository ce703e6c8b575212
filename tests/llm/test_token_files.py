"""Tests for Huffman coding, the tokenizer fast path and token shard I/O."""

import heapq
import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelrank.llm import token_files, tokenising
from reelrank.llm.huffman import HuffmanCode
from reelrank.llm.token_files import (
    read_token_files,
    read_token_ranges,
    write_token_files,
)
from reelrank.llm.tokenising import Encoder, Vocabulary
from tests.llm.corpus import documents, random_text
from tests.support import assert_rows_equal, create_df, collect_sorted


def test_encoded_size_matches_standard_huffman_when_length_limit_is_not_reached():
    counts = np.random.default_rng(0).integers(0, 50, 300) ** 2
    heap = sorted(counts[counts > 0].tolist())
    n_bits = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        n_bits += merged
    assert HuffmanCode.from_counts(counts, 24).lengths @ counts == n_bits


def test_length_limited_code_is_optimal():
    counts = np.array([1, 1, 2, 4, 8, 16, 32])
    valid_lengths = (
        lengths
        for lengths in product(range(1, 5), repeat=7)
        if sum(2.0**-n for n in lengths) <= 1
    )
    lengths = HuffmanCode.from_counts(counts, 4).lengths
    assert lengths.max() == 4 and lengths @ counts == min(
        counts @ lengths for lengths in valid_lengths
    )
    with pytest.raises(ValueError, match="limited to 2 bits"):
        HuffmanCode.from_counts(counts, 2)


def test_codes_are_canonical():
    data, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2])).encode(
        np.array([1, 4, 0, 3]), 2
    )
    assert data == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@pytest.mark.parametrize(
    "counts", [[0, 9], [5, 5], [2**n for n in range(40)], list(range(3000))]
)
@pytest.mark.parametrize("n_ids, interval", [(1, 7), (64, 8), (5001, 64)])
def test_encoding_round_trips_from_any_checkpoint(counts, n_ids, interval):
    code = HuffmanCode.from_counts(np.array(counts), 20)
    ids = np.random.default_rng(1).choice(np.flatnonzero(counts), n_ids)
    data, checkpoints = code.encode(ids, interval)
    for start in (0, len(checkpoints) - 1):
        expected = ids[start * interval :]
        assert (
            HuffmanCode(code.lengths).decode(data, checkpoints[start:], interval)[
                : len(expected)
            ]
            == expected
        ).all()


@pytest.mark.parametrize(
    "file, by_piece", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_ids(tokenizer_dir, monkeypatch, file, by_piece):
    monkeypatch.setattr(tokenising, "MEMO_BYTES", 100_000)
    fragments = [
        *map(chr, range(256)),
        *" \n" * 40,
        *["The", "it", "'s", "'LL", ".", ",", "!!"] * 10,
    ]
    fragments += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "J̌",
        "́",
        "İ",
        "ΟΔΟΣ",
        " ",
        "日本",
        "😀",
    ] * 3
    texts = [
        "",
        *(
            "".join(random.Random(seed).choices(fragments, k=seed % 60))
            for seed in range(3000)
        ),
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / file))
    encoder = Encoder(Vocabulary(tokenizer_dir / file, 1))
    assert encoder.works_by_piece == by_piece
    encoded = [
        ids
        for i in range(0, len(texts), 500)
        for ids in encoder.encode(pa.array(texts[i : i + 500]))
    ]
    for text, ids in zip(texts, encoded, strict=True):
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert np.frombuffer(ids.as_py(), encoder.id_type).tolist() == expected


def test_shards_round_trip_and_corruption_is_detected(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_SHARD", 3)
    folder = tmp_path / "new shards"
    vocabulary = Vocabulary(str(tokenizer_dir / "byte_bpe_50k.json"), end_id=70_000)
    rows = [(n // 2 - 20, random_text(n // 2, n // 2 % 30)) for n in range(200)] + [
        (None, "last")
    ]
    docs = documents(spark, rows[::-1])
    write_token_files(docs, str(folder), vocabulary, block_tokens=100, interval=16)
    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = [
        (doc_id, [*tokenizer.encode(text).ids, 70_000]) for doc_id, text in rows
    ]

    # Simulate the partial file that a task leaves behind when its executor is lost.
    shards = sorted(folder.glob("*.bin"))
    (folder / "tokens-0000000-00000-lost.bin").write_bytes(shards[0].read_bytes()[:-9])
    stored = collect_sorted(
        read_token_files(spark, str(folder)), "start", "doc_id", "ids"
    )
    assert [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in stored
    ] == expected
    assert [start for start, _, _ in stored] == [
        0,
        *accumulate(len(ids) for _, ids in expected),
    ][:-1]
    assert len(shards) > 10

    with pytest.raises(Exception, match="already exists"):
        write_token_files(docs, str(folder), vocabulary)
    assert len(list(folder.glob("*.bin"))) == len(shards) + 1
    # Deliberately corrupt one shard.
    shards[3].write_bytes(shards[3].read_bytes()[:-4] + b"oops")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, str(folder)).collect()


def test_reads_ranges_across_checkpoints_blocks_and_shards(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    monkeypatch.setattr(token_files, "BLOCKS_PER_SHARD", 3)
    monkeypatch.setattr(token_files, "STRETCH_BITS", 6)
    vocabulary = Vocabulary(str(tokenizer_dir / "byte_bpe_50k.json"), 1)
    texts = [random_text(n, n) for n in range(50)]
    write_token_files(
        documents(spark, enumerate(texts)),
        str(tmp_path),
        vocabulary,
        block_tokens=100,
        interval=16,
    )
    tokenizer = Tokenizer.from_file(vocabulary.path)
    ids = np.array(
        [token_id for text in texts for token_id in (*tokenizer.encode(text).ids, 1)],
        "<u4",
    )
    bounds = [(start, start + start % 300) for start in range(0, len(ids), 7)]
    bounds += [(-5, 3), (0, 2**63 - 1), (16, 32), (9, 2), (len(ids), len(ids) + 1)]
    ranges_df = create_df(
        spark, "start bigint, end bigint", [*bounds, *bounds[:3], (None, 5), (5, None)]
    )
    expected = [
        (start, end, ids[max(start, 0) : end].tobytes()) for start, end in bounds
    ]
    assert_rows_equal(
        collect_sorted(read_token_ranges(ranges_df, str(tmp_path))),
        [*expected, (None, 5, b""), (5, None, b"")],
    )

    # Deliberately corrupt a shard outside the requested range.
    max(tmp_path.glob("*.bin")).write_bytes(b"oops")
    assert collect_sorted(
        read_token_ranges(ranges_df.filter("start = -5"), str(tmp_path))
    ) == [(-5, 3, ids[:3].tobytes())]
