"""Small test corpora. All texts, addresses and credentials are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key key hash lines place digest node label summary weight guess score size origin draw target copies "
    "col found n_words passages spans kind start ids content capture payload is_head first_id _route _range"
).split()


def words(seed: int, n: int) -> list[str]:
    """Generate n random words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(n)
    ]


def random_text(seed: int, n: int) -> str:
    """Generate a text of n random words."""
    return " ".join(words(seed, n))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples that start with doc_id and text."""
    return create_df(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's own or break column resolution."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, "a.b")}
    )


def table_rows(folder: Path, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(folder / f"{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def write_corpus(folder: Path, rows_by_table: dict[str, list[tuple]]) -> Path:
    """Write the three corpus tables to Parquet, adding columns with conflicting names to each."""
    for name, schema in SCHEMAS.items():
        table = arrow_table(schema, rows_by_table.get(name, []))
        for column in CONFLICTING_COLUMN_NAMES:
            table = table.append_column(
                column, arrow_table("x string", [(column,)] * len(table))["x"]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


def edge_case_rows() -> dict[str, list[tuple]]:
    """Return rows covering nulls in every column, empty and very long texts, ties, and duplicate rows and IDs."""
    footer = "All rights are reserved by nobody."
    duplicate_text = random_text(1, 80)
    benchmark_text = random_text(2, 30)
    long_text = "\n".join(random_text(seed, 500) for seed in range(1000, 1400))
    page = f"<html>{random_text(3, 40)} é😀\r\n\r\nWARC/1.1\r\n</html>"
    docs = [
        (None, None, None, None),
        (None, f"{duplicate_text}\n{footer}", "en", "a"),
        (None, random_text(4, 20), "en", None),
        (-(2**63), "", "en", "a"),
        (2**63 - 1, f" \t{footer.upper()}\r\n\n{footer}\n", None, "b"),
        (1, None, "en", "empty"),
        (2, " \n\x0b\x0c ", "de", "empty"),
        (3, f"{duplicate_text}\n{footer}", "en", "a"),
        (3, f"{duplicate_text}\n{footer}", "en", "a"),
        (3, f"{random_text(5, 50)} {benchmark_text}", "en", "b"),
        (4, f"{duplicate_text.upper()} more\n{footer}", "en", "É"),
        (5, "one", "en", "a"),
        (6, "One", "en", ""),
        (7, "12345 !!! 678", "en", "a"),
        (8, "Ünï 😀 ǅ İ Σ \x00   日本語 <|endoftext|> é J̌", "de", "b"),
        (
            9,
            "😀 mail nobody@example.org, +1 (555) 010-0000 or 192.0.2.1 with password=made-up-123",
            "en",
            "a",
        ),
        (10, f"{long_text}\n{footer}\n{benchmark_text}", "en", "c"),
        (11, f"{long_text} and a little more", "en", "c"),
        (12, "a" * 300_000 + " " + "1" * 100_000 + " x@" + "y." * 50_000, "en", "c"),
    ]
    benchmark = [
        (10, benchmark_text),
        (9, benchmark_text),
        (9, benchmark_text),
        (None, random_text(4, 13)),
        (1, None),
        (2, ""),
        (3, "ONE"),
        (4, "?"),
    ]
    pages = [
        (None, None, None),
        (None, "https://example.org/a", page),
        (5, "https://example.org/a", page),
        (2, "http://www.example.org/a/#top", page),
        (2, "http://www.example.org/a/#top", page),
        (3, "https://example.org/é x\r\nWARC-Type: revisit", ""),
        (4, "", "x" * 99),
        (6, "not a url", "x" * 99),
        (-7, None, "é" * 50),
        (8, "https://example.org/b", "é" * 50),
        (9, "https://example.org/long", long_text),
    ]
    return {"documents": docs, "benchmark": benchmark, "pages": pages}
