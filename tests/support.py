"""Helpers for building small inputs and comparing results."""

import math
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.tables import Table
from reelrank.sources.warehouse import Warehouse


def from_epoch(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, UTC)


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Missing trailing values become null."""
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so that evaluating it does not need a Python worker."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def collect_sorted(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting structs to tuples and timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        map(
            _normalise_value, (table.select(columns) if columns else table).to_pylist()
        ),
        key=_sort_key,
    )


def assert_rows_equal(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, including duplicates, comparing floats within the tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    """Run a DuckDB query with each Parquet file in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_files(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file on disk for a local session."""
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


@contextmanager
def leaving_no_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Assert that the block's shuffle files are cleaned up. Polls because Spark deletes them asynchronously."""
    existing_files = shuffle_files(spark).keys()
    yield
    deadline = time.monotonic() + 5
    while shuffle_files(spark).keys() - existing_files:
        assert time.monotonic() < deadline, "Shuffle files were left on disk."
        time.sleep(0.1)


def bytes_shuffled(spark: SparkSession) -> int:
    """Return the cumulative shuffle write bytes of a local session."""
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def failing_to_write(monkeypatch: pytest.MonkeyPatch, failing: Table) -> Iterator[None]:
    """Inject a commit failure for the given table and assert that the block raises it."""
    original_commit = Warehouse._commit

    def commit_or_fail(store: Warehouse, table: Table, *args, **kwargs) -> DataFrame:
        if table is failing:
            raise OSError("planned failure")
        return original_commit(store, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="planned failure"
    ):
        patch.setattr(Warehouse, "_commit", commit_or_fail)
        yield


@contextmanager
def started_together(run: Callable, cases: Iterable) -> Iterator[dict[object, Future]]:
    """Run cases concurrently and yield their futures, since one job on small tables leaves most cores idle."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(run, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def _normalise_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalise_value, value.values()))
    if isinstance(value, list):
        return [_normalise_value(item) for item in value]
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value):
    if isinstance(value, tuple | list):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return 0, 0
    return 1, round(value, 5) if isinstance(value, float) else value


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
