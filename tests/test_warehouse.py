"""Table replacement is atomic and steps are idempotent."""

import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, length, raise_error, udf, when

from reelrank.operators.joins import build_id_filter, build_key_filter
from reelrank.sources import files, warehouse
from reelrank.sources.tables import Table
from reelrank.sources.warehouse import Warehouse
from tests.support import (
    assert_rows_equal,
    create_df,
    leaving_no_shuffle_files,
    collect_sorted,
)

NOTES = Table("notes", ("id",), {"id": "bigint", "text": "string"})


def notes_df(store, *rows):
    return create_df(store.spark, NOTES.schema, rows)


def test_replace_from_same_table_preserves_reader_snapshot(store):
    store.replace(NOTES, notes_df(store, (1, "a"), (2, "b")))
    snapshot_df = store.read(NOTES)
    store.replace(NOTES, snapshot_df.filter("id = 2"))
    assert collect_sorted(store.read(NOTES)) == [(2, "b")]
    assert collect_sorted(snapshot_df) == [(1, "a"), (2, "b")]


def test_failed_write_preserves_previous_version(store):
    store.replace(NOTES, notes_df(store, (1, "old")))
    failing_df = store.spark.range(100).withColumn(
        "text", when(col("id") == 99, raise_error("stop")).otherwise("x")
    )
    with pytest.raises(SparkRuntimeException):
        store.step("job").replace(NOTES, failing_df)
    assert collect_sorted(store.read(NOTES)) == [(1, "old")]
    store.step("job").replace(NOTES, notes_df(store, (1, "new")))
    assert collect_sorted(store.read(NOTES)) == [(1, "new")]


def test_multipart_write_commits_only_after_all_parts_are_written(store):
    store.replace(NOTES, notes_df(store, (1, "old")))
    table_dir = Path(store.path(NOTES))
    count_markers = udf(lambda: str(len(list(table_dir.rglob("_SUCCESS")))))
    parts = [
        store.spark.range(i, i + 1).withColumn("text", count_markers())
        for i in range(3)
    ]
    store.replace(NOTES, *parts)
    assert collect_sorted(store.read(NOTES)) == [(0, "1"), (1, "1"), (2, "1")]
    assert store.version(NOTES) == 2


def test_failed_multipart_write_rolls_back_all_parts(store):
    store.replace(NOTES, notes_df(store, (1, "old")))
    files_before = set(Path(store.path(NOTES)).rglob("*.parquet"))
    failing_df = store.spark.range(1).withColumn(
        "text", when(col("id") == 0, raise_error("stop")).otherwise("x")
    )
    with pytest.raises(SparkRuntimeException):
        store.step("job").replace(NOTES, notes_df(store, (1, "lost")), failing_df)
    assert collect_sorted(store.read(NOTES)) == [(1, "old")]
    assert set(Path(store.path(NOTES)).rglob("*.parquet")) == files_before
    store.step("job").replace(
        NOTES, notes_df(store, (1, "a")), notes_df(store, (2, "b")), notes_df(store)
    )
    assert collect_sorted(store.read(NOTES)) == [(1, "a"), (2, "b")]


def test_directory_without_success_marker_is_ignored(store):
    store.replace(NOTES, notes_df(store, (1, "old")))
    store.step("job").upsert(NOTES, notes_df(store, (1, "half written")))
    Path(store.live_paths(NOTES)[0], "_SUCCESS").unlink()
    assert collect_sorted(store.read(NOTES)) == [(1, "old")]
    assert not store.step("job").has_written(NOTES)


def test_step_is_idempotent_and_retains_previous_snapshot(store):
    store.replace(NOTES, notes_df(store, (1, "a")))
    step = store.step("batch-7")
    for text in ("first try", "second try"):
        assert collect_sorted(step.before(NOTES)) == [(1, "a")]
        assert collect_sorted(step.append(NOTES, notes_df(store, (2, text)))) == [
            (2, "first try")
        ]
    assert collect_sorted(store.read(NOTES)) == [(1, "a"), (2, "first try")]


def test_concurrent_write_conflict_raises(store, monkeypatch):
    original_write = Warehouse._write

    def write_with_conflict(self, *args):
        original_write(self, *args)
        return original_write(self, *args)

    monkeypatch.setattr(Warehouse, "_write", write_with_conflict)
    with pytest.raises(RuntimeError, match="also wrote version 1"):
        store.replace(NOTES, notes_df(store, (1, "a")))


def test_batch_is_identified_by_content(store):
    batch_df = notes_df(store, (1, "a"), (2, "b"))
    assert store.step_for("job", batch_df) == store.step_for(
        "job", batch_df.repartition(3)
    )
    assert store.step_for("job", batch_df) != store.step_for(
        "job", notes_df(store, (1, "a"), (2, "c"))
    )


def test_upsert_overlays_input_table_without_modifying_it(store, tmp_path):
    input_path = str(tmp_path / "inputs" / "notes.parquet")
    notes_df(store, (1, "a"), (2, "b")).write.parquet(input_path)
    store = Warehouse(store.spark, store.root, str(tmp_path / "inputs"))
    store.upsert(
        NOTES, notes_df(store, (1, ""), (2, "c"), (3, "d")), remove_if=col("text") == ""
    )
    assert collect_sorted(store.read(NOTES)) == [(2, "c"), (3, "d")]
    assert collect_sorted(store.spark.read.parquet(input_path)) == [(1, "a"), (2, "b")]
    with pytest.raises(FileNotFoundError):
        Warehouse(store.spark, store.root).read(NOTES, missing_ok=True)


def test_missing_table_raises_unless_missing_ok(store):
    with pytest.raises(FileNotFoundError):
        store.read(NOTES)
    assert collect_sorted(store.read(NOTES, missing_ok=True)) == []


def test_large_json_record_round_trips_and_malformed_record_raises(store):
    table = Table("notes", NOTES.key, NOTES.required, format="json")
    store.replace(
        table, store.spark.sql("SELECT 1 AS id, repeat('tag|', 5100000) AS text")
    )
    store.upsert(
        table, store.spark.sql("SELECT 2 AS id, repeat('tag|', 5200000) AS text")
    )
    assert collect_sorted(store.read(table).select("id", length("text"))) == [
        (1, 20_400_000),
        (2, 20_800_000),
    ]
    # Deliberately corrupted for the test.
    Path(store.live_paths(table)[1], "part-cut.json").write_text('{"id": 3, "te')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        collect_sorted(store.read(table).select("id", length("text")))


def test_key_lookup_prunes_buckets(store, monkeypatch):
    monkeypatch.setattr(warehouse, "BUCKET_BYTES", 20_000)
    store.replace(
        NOTES, store.spark.range(60_000).selectExpr("id", "string(id) AS text")
    )
    store.upsert(NOTES, notes_df(store, (7, "changed")))
    for _ in range(2):
        store.prepare_lookups(NOTES)
    buckets = sorted(Path(*store.live_paths(NOTES)).glob("_bucket=*"))
    assert (
        store.version(NOTES) == 3
        and len(buckets) > 10
        and store.read(NOTES).count() == 60_000
    )

    single_row_df = notes_df(store, (7, "changed"))
    bucket_df = store.spark.read.parquet(str(buckets[0]))
    assert bucket_df.count() > 1000
    for expected_df, key_filter in [
        (single_row_df, build_id_filter(single_row_df, "id")),
        (single_row_df, build_key_filter(single_row_df, ["id"])),
        (bucket_df, build_id_filter(bucket_df, "id")),
    ]:
        actual_df = store.read(NOTES, only=key_filter)
        assert len({Path(name).parent for name in actual_df.inputFiles()}) == 1
        assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_long_history_is_compacted_and_old_versions_are_not_listed(store, monkeypatch):
    monkeypatch.setattr(warehouse, "GROUP_SIZE", 3)
    for version in range(1, 18):
        store.step(f"batch-{version}").upsert(
            NOTES, notes_df(store, (version % 2, str(version)))
        )
    listed_names = []
    original_child_names = files.child_names
    monkeypatch.setattr(
        files,
        "child_names",
        lambda *args: listed_names.extend(original_child_names(*args))
        or original_child_names(*args),
    )
    assert collect_sorted(store.read(NOTES)) == [(0, "16"), (1, "17")]
    assert {name[:9] for name in listed_names if name.startswith("v")} == {
        "v00000015",
        "v00000016",
        "v00000017",
    }
    assert len(store.live_paths(NOTES)) == 2
    assert collect_sorted(store.step("batch-4").before(NOTES)) == [(0, "2"), (1, "3")]


@pytest.mark.parametrize(
    ("file_format", "fold_share"), [("parquet", 1e9), ("json", 1e9), ("json", 3)]
)
def test_random_writes_read_back_correctly_with_bounded_live_paths(
    store, monkeypatch, file_format, fold_share
):
    monkeypatch.setattr(warehouse, "MERGE_FACTOR", 2)
    monkeypatch.setattr(warehouse, "FOLD_SHARE", fold_share)
    table, rng, expected = (
        Table("notes", NOTES.key, NOTES.required, format=file_format),
        random.Random(1),
        [],
    )
    for version in range(1, 18):
        rows = [
            (rng.randrange(8), rng.choice([None, "", str(version)])) for _ in range(3)
        ]
        if version == 3:
            store.replace(table, notes_df(store, *rows))
            expected = rows
        elif rng.random() < 0.3:
            store.append(table, notes_df(store, *rows))
            expected = expected + rows
        else:
            deleted_row = (rng.randrange(8), None)
            store.upsert(
                table, notes_df(store, *rows), remove=notes_df(store, deleted_row)
            )
            expected = [
                row for row in expected if row[0] not in dict([*rows, deleted_row])
            ] + rows
        assert_rows_equal(collect_sorted(store.read(table)), expected)
        assert len(store.live_paths(table)) <= 5
    store.compact(table)
    assert_rows_equal(
        collect_sorted(
            store.spark.read.load(*store.live_paths(table), file_format, table.schema)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "write", [Warehouse.replace, Warehouse.append, Warehouse.upsert]
)
def test_write_leaves_no_shuffle_files(store, write):
    with leaving_no_shuffle_files(store.spark):
        write(store, NOTES, notes_df(store, (1, "a"), (2, "b")).repartition(3))
    assert collect_sorted(store.read(NOTES)) == [(1, "a"), (2, "b")]
