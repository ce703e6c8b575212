"""Shared pytest fixtures: a local Spark session, test data and temporary directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelrank.runtime import SESSION_SETTINGS
from reelrank.sources.warehouse import Warehouse
from tests.awkward_tables import generate_edge_case_rows, write_tables
from tests.brute_force import table_rows


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        **SESSION_SETTINGS,
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Thousands of small queries would fill the default JVM code cache and slow down later queries.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        # Fail on missing join keys instead of producing a Cartesian product.
        "spark.sql.crossJoin.enabled": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> Path:
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {table: [] for table in generate_edge_case_rows()},
    )


@pytest.fixture(scope="session")
def delivery(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Write the smallest sample as raw movie, rating and tag text files, and return their paths."""
    output_dir = tmp_path_factory.mktemp("delivery")
    paths = {}
    for entity in ("movie", "rating", "tag"):
        lines = table_rows(data_root / "sf0.001", f"{entity}_lines", "line")
        (output_dir / entity).write_text(
            "".join(f"{line}\n" for (line,) in lines), encoding="utf-8"
        )
        paths[f"{entity}s"] = str(output_dir / entity)
    return paths


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
