"""Pipeline that converts raw documents into token shards for language model training.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet
tables. All stages but the last return rows of ``docs`` with every column unchanged, including any
extra columns. All stages accept null and duplicate ids, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.frames import checkpoint_table, temporary_tables
from reelrank.llm.language_id import fit_language_model, filter_by_language
from reelrank.llm.mixing import mix_sources
from reelrank.llm.near_dedup import drop_near_duplicates
from reelrank.llm.queries import TRAINING_MIX, read_table, round_trip_tokens
from reelrank.runtime import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents, and drop documents with an unknown language or no letters."""
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap in five-word shingles), keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source mix. Copies keep their id."""
    return mix_sources(docs, TRAINING_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token shards, and return its position, length and checksum."""
    return round_trip_tokens(docs, shard_dir)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, shard_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by the
    next, so losing an executor recomputes only part of one stage. Shards are written to the same
    directory, or to the new directory ``shard_dir`` if given.
    """
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as stage:
        for _, transform in STAGES[:-1]:
            docs = stage(transform(spark, docs, sf_dir))
        return checkpoint_table(write_tokens(spark, docs, sf_dir, shard_dir))


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token shards."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="new folder for the token shards")
    args = parser.parse_args()
    result_df = run(build_session("corpus pipeline"), args.tables, args.shards)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
