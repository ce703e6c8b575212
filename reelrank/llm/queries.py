"""Queries that run each corpus operator on a directory of Parquet tables and return compact, easily compared results."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from reelrank.llm.capture_index import build_capture_index
from reelrank.llm.decontamination import find_contamination
from reelrank.llm.language_id import fit_language_model, identify_languages
from reelrank.llm.line_dedup import drop_repeated_lines
from reelrank.llm.mixing import MixConfig, build_mix_report
from reelrank.llm.near_dedup import SimilarityConfig, find_near_duplicates
from reelrank.llm.personal_data import PII_PATTERNS, find_personal_data
from reelrank.llm.secret_scan import STRONG_PATTERNS, find_secrets
from reelrank.llm.spans import Pattern
from reelrank.llm.token_files import read_token_files, write_token_files
from reelrank.llm.tokenising import Vocabulary
from reelrank.llm.warc import read_archives, write_archives
from reelrank.runtime import scratch_path

TRAINING_MIX = MixConfig(weights=(5, 2, 1), volume=1.5, max_repeats=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of its remaining text.

    Boilerplate lines are kept only in the newest document (highest id).
    """
    deduplicated = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), descending=True
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component at 85% Jaccard similarity of word trigrams, and whether the document is kept."""
    components = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width=3, percent=85)
    )
    return components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split. Null ids are not held out."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :data:`TRAINING_MIX` samples from each document."""
    report = build_mix_report(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        expr("size * copies AS taken"),
        "copies",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the credential spans in each document."""
    return _summarise_spans(
        find_secrets(read_table(spark, data_dir, "documents")), STRONG_PATTERNS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and the number of benchmark items it matches."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and summarise their contents."""
    return round_trip_tokens(read_table(spark, data_dir, "documents"))


def round_trip_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token shards and read back each document's offset, token count and checksum.

    Shards are written to ``path``, or under the shared checkpoint directory by default. The vocabulary
    is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or scratch_path(docs.sparkSession, "tokens")
    vocabulary = Vocabulary(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", end_id=1
    )
    write_token_files(docs, path, vocabulary)
    tokens = read_token_files(docs.sparkSession, path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, index them, and return each capture with its position in its URL's history."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    index = build_capture_index(read_archives(spark, path, payloads=False))
    return index.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_number",
        "n_captures",
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the spans of personal data, and of words that could re-identify it, in each document."""
    return _summarise_spans(
        find_personal_data(read_table(spark, data_dir, "documents")), PII_PATTERNS
    )


def _summarise_spans(findings: DataFrame, patterns: Sequence[Pattern]) -> DataFrame:
    """Return per-kind counts and a digest of the spans matched directly by ``patterns``, plus all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    kinds = [pattern.kind for pattern in patterns]
    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
