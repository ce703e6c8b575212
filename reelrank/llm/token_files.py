"""Read and write a corpus as binary shards of Huffman-coded token ids, sorted by document id.

All shards share one Huffman code, built from corpus-wide token counts. A shard consists of a header
followed by blocks of whole documents. Decoding a block requires only the header and can start at
any of the block's checkpoints. All integers are little-endian.

    header   "RRTOKEN1", u32 number of ids, u32 tokens between checkpoints, u8 code length per id
    block    u32 CRC-32 of the rest, u32 number of documents,
             per document: i64 id, u8 whether it has an id, u32 number of tokens,
             per checkpoint: u32 bit offset,
             the codes, most significant bit first

The manifest has one row per block: ``file``, ``offset``, ``n_bytes``, ``n_tokens``, and
``start``, the number of tokens in all preceding blocks.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.arrays import (
    to_binary_array,
    iter_bounded_slices,
    sizes_to_offsets,
    get_segment_positions,
    get_raw_bytes,
    iter_text_slices,
)
from reelrank.llm.frames import (
    document_id,
    temporary_tables,
    with_prefix_sums,
    normalised_text,
)
from reelrank.llm.huffman import HuffmanCode
from reelrank.llm.storage import (
    commit_manifest,
    create_file,
    folder_uri,
    new_folder_uri,
    open_file,
    read_manifest,
)
from reelrank.llm.tokenising import Encoder, Vocabulary
from reelrank.operators.joins import lookup_join

BLOCKS_PER_SHARD = 512
# Token ranges are matched to blocks with an equi-join on bins of 2 ** STRETCH_BITS tokens.
STRETCH_BITS = 19
_MAGIC = b"RRTOKEN1"
_HEADER, _COUNT = "<8sII", "<I"
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_BLOCKS = "shard string, file string, offset bigint, n_bytes bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    max_bits: int = 18,
    block_tokens: int = 1 << 19,
    interval: int = 256,
) -> DataFrame:
    """Tokenise each text in full, append the end id, write shards to the new folder ``path`` and return the manifest.

    Null or empty text produces only the end id. Rows are not deduplicated. Null document ids sort
    last, and rows with the same id are ordered by a hash of their tokens.
    A document longer than ``block_tokens`` gets its own block. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = Encoder(vocabulary)
    folder = new_folder_uri(spark, path)
    id_type = encoder.id_type
    with temporary_tables(spark) as stage:
        tokenised = stage(
            docs.select(
                document_id(), encoder.column(spark, normalised_text()).alias("ids")
            )
        )
        code = HuffmanCode.from_counts(
            _count_token_ids(tokenised, id_type, encoder.n_ids), max_bits
        )
        # The last sort key is only a salt that spreads heavily duplicated rows across partitions.
        sort_keys = [asc_nulls_last("doc_id"), col("content"), col("copy")]
        keyed = tokenised.withColumns(
            {"content": xxhash64("ids"), "copy": col("_metadata.row_index")}
        )
        sorted_docs = (
            keyed.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "ids")
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_bytes = block_tokens * id_type.itemsize
            blocks = (
                batch[row_slice]
                for batch in batches
                for row_slice in iter_text_slices(batch["ids"], block_bytes)
            )
            for shard_index, first_block in enumerate(blocks):
                shard = f"tokens-{TaskContext.get().partitionId():07}-{shard_index:05}"
                shard_blocks = chain(
                    [first_block], islice(blocks, BLOCKS_PER_SHARD - 1)
                )
                yield _write_shard(folder, shard, shard_blocks, id_type, code, interval)

        entries = stage(sorted_docs.mapInArrow(write_partition, _BLOCKS))
        manifest = with_prefix_sums(
            entries, [col("shard"), col("offset")], {"start": col("n_tokens")}
        )
        return commit_manifest(manifest.drop("shard"), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    The ids are packed as little-endian 32-bit integers. A corrupt block raises an error.
    """
    folder = folder_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield _Block(folder, entry).by_document(entry["start"])

    return read_manifest(spark, path).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_ranges(ranges: DataFrame, path: str) -> DataFrame:
    """Read the ``ids`` of each distinct token range ``[start, end)``, such as a training sequence.

    A range may span documents and shards. Only overlapping blocks are read, and decoding starts at
    the nearest preceding checkpoint. Positions outside the corpus, empty ranges and ranges with a
    null bound yield no ids. Other columns are ignored.
    """
    spark = ranges.sparkSession
    folder = folder_uri(spark, path)
    blocks = read_manifest(spark, path).withColumnRenamed("start", "origin")
    distinct_ranges = ranges.select(
        col("start").cast("bigint"), col("end").cast("bigint")
    ).distinct()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows_per_block = np.unique(
                batch["origin"].to_numpy(), return_counts=True
            )
            for row_start, row_end in pairwise(
                sizes_to_offsets(rows_per_block).tolist()
            ):
                (entry,) = batch.slice(row_start, 1).to_pylist()
                yield from _Block(folder, entry).by_piece(batch[row_start:row_end])

    overlaps = (
        _pieces(distinct_ranges.dropna(), blocks)
        .repartitionByRange("origin", "first")
        .sortWithinPartitions("origin")
    )
    decoded = overlaps.mapInArrow(
        read_partition, "start bigint, end bigint, origin bigint, ids binary"
    )
    sorted_chunks = sort_array(collect_list(F.struct("origin", "ids")))["ids"]
    concatenated_ids = aggregate(
        sorted_chunks, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    result = distinct_ranges.join(
        decoded.groupBy("start", "end").agg(concatenated_ids.alias("ids")),
        ["start", "end"],
        "left",
    )
    return result.withColumn("ids", coalesce("ids", lit(b"")))


def _pieces(ranges: DataFrame, blocks: DataFrame) -> DataFrame:
    """Join each range to the blocks it overlaps, giving each overlap as block-relative offsets ``[first, stop)``."""

    def explode_bins(lower: Column, upper: Column) -> Column:
        return explode(
            sequence(
                shiftright(lower, STRETCH_BITS), shiftright(upper - 1, STRETCH_BITS)
            )
        )

    (n_tokens,) = blocks.agg(zeroifnull(F.sum("n_tokens"))).first()
    start = greatest("start", lit(0))
    end = least("end", lit(n_tokens))
    block_start = col("origin")
    block_end = col("origin") + col("n_tokens")
    binned_ranges = ranges.filter(start < end).withColumn(
        "stretch", explode_bins(start, end)
    )
    candidates = lookup_join(
        binned_ranges,
        blocks.withColumn("stretch", explode_bins(block_start, block_end)),
        ["stretch"],
    )
    overlap_start = greatest(start, block_start)
    overlap_end = least(end, block_end)
    # A range and a block can match in several bins. Deduplicate by keeping the bin where the overlap starts.
    overlaps = candidates.filter(
        (overlap_start < overlap_end)
        & (shiftright(overlap_start, STRETCH_BITS) == col("stretch"))
    )
    return overlaps.withColumns(
        {"first": overlap_start - block_start, "stop": overlap_end - block_start}
    )


def _count_token_ids(
    tokenised: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id. The data collected to the driver is bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch["ids"]):
                counts += np.bincount(
                    get_raw_bytes(batch["ids"][row_slice])[0].view(id_type),
                    minlength=vocab_size,
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokenised.select("ids")
        .mapInArrow(count_partition, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _write_shard(
    folder: str,
    shard: str,
    blocks: Iterable[pa.RecordBatch],
    id_type: np.dtype,
    code: HuffmanCode,
    interval: int,
) -> pa.RecordBatch:
    name, file = create_file(folder, shard, ".bin")
    entries = []
    with file:
        file.write(
            struct.pack(_HEADER, _MAGIC, len(code.lengths), interval)
            + code.lengths.tobytes()
        )
        for block in blocks:
            data, offsets = get_raw_bytes(block["ids"])
            ids, lengths, offset = (
                data.view(id_type),
                np.diff(offsets) // id_type.itemsize,
                file.tell(),
            )
            n_bytes = file.write(
                _encode_block(block["doc_id"], lengths, ids, code, interval)
            )
            entries.append(
                {
                    "shard": shard,
                    "file": name,
                    "offset": offset,
                    "n_bytes": n_bytes,
                    "n_tokens": len(ids),
                }
            )
    return pa.RecordBatch.from_pylist(entries)


def _encode_block(
    doc_ids: pa.Array,
    n_tokens: np.ndarray,
    ids: np.ndarray,
    code: HuffmanCode,
    interval: int,
) -> bytes:
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    documents = np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), has_id, n_tokens], dtype=_DOCUMENT
    )
    bits, checkpoints = code.encode(ids, interval)
    if checkpoints[-1] >= 1 << 32:
        raise ValueError("A document's codes take more than 512 MiB.")
    body = (
        struct.pack(_COUNT, len(documents))
        + documents.tobytes()
        + checkpoints.astype("<u4").tobytes()
        + bits
    )
    return struct.pack(_COUNT, zlib.crc32(body)) + body


def _read_header(file: pa.NativeFile) -> tuple[HuffmanCode, int]:
    magic, vocab_size, interval = struct.unpack(
        _HEADER, file.read(struct.calcsize(_HEADER))
    )
    if magic != _MAGIC:
        raise ValueError("This is no token shard.")
    return HuffmanCode(np.frombuffer(file.read(vocab_size), np.uint8)), interval


class _Block:
    """A block referenced by a manifest entry, checksum-verified but not yet decoded."""

    def __init__(self, folder: str, entry: dict):
        with open_file(folder, entry["file"]) as file:
            self.code, self.interval = _read_header(file)
            data = file.read_at(entry["n_bytes"], entry["offset"])
        checksum, n_documents = struct.unpack_from("<II", data)
        if checksum != zlib.crc32(data[4:]):
            raise ValueError("A block of tokens is damaged.")
        self.documents = np.frombuffer(data, _DOCUMENT, n_documents, 8)
        self.offsets, checkpoints_offset = (
            sizes_to_offsets(self.documents["n_tokens"]),
            8 + self.documents.nbytes,
        )
        self.checkpoints = np.frombuffer(
            data, "<u4", -(-self.offsets[-1] // self.interval), checkpoints_offset
        )
        self.bits = data[checkpoints_offset + self.checkpoints.nbytes :]

    def by_document(self, start: int) -> pa.RecordBatch:
        """Decode all documents in the block. ``start`` is the block's token offset in the corpus."""
        ids = self.code.decode(self.bits, self.checkpoints, self.interval)
        return pa.record_batch(
            {
                "doc_id": pa.array(
                    self.documents["doc_id"].copy(), mask=~self.documents["has_id"]
                ),
                "start": start + self.offsets[:-1],
                "n_tokens": np.diff(self.offsets),
                "ids": to_binary_array(ids.astype("<u4", copy=False), self.offsets),
            }
        )

    def by_piece(self, overlaps: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the token ids for overlaps from :func:`_pieces`, decoding only the checkpoint intervals they cover."""
        starts = overlaps["first"].to_numpy()
        ends = overlaps["stop"].to_numpy()
        is_needed = np.zeros(len(self.checkpoints), bool)
        for first_interval, last_interval in zip(
            starts // self.interval, (ends - 1) // self.interval
        ):
            is_needed[first_interval : last_interval + 1] = True
        ids = np.zeros((len(is_needed), self.interval), "<u4")
        decoded = self.code.decode(
            self.bits, self.checkpoints[is_needed], self.interval
        )
        ids[is_needed] = decoded.reshape(-1, self.interval)
        for row_slice in iter_bounded_slices(ends - starts, ids.size):
            lengths = ends[row_slice] - starts[row_slice]
            selected_ids = ids.take(
                np.repeat(starts[row_slice], lengths) + get_segment_positions(lengths)
            )
            keys = overlaps[row_slice].select(["start", "end", "origin"])
            yield keys.append_column(
                "ids", to_binary_array(selected_ids, sizes_to_offsets(lengths))
            )
