"""Versioned, file-based tables with atomic commits, so jobs can be interrupted and safely retried.

Every write goes to a new version folder under ``<root>/<table>/`` and is committed once Spark
writes its ``_SUCCESS`` marker. Committed folders are never overwritten or deleted. This gives
snapshot isolation: readers never see a partial write, a job can replace the table it is
reading, and a DataFrame stays pinned to the version it was created from.

A folder holds either a full snapshot or a delta of changed rows. The cost of a micro-batch
depends on the data it touches, not on the table's size or the length of its history:

* Folders are grouped by version, and a step looks up its commit by name. Old folders are never listed.
* Deltas are merged as they accumulate, and compacted into a snapshot once they are large relative to it.
* Compaction hash-buckets large tables by key, so key lookups scan only the matching buckets.

Each table supports a single writer at a time.
"""

from __future__ import annotations

import dataclasses
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, lit, when, xxhash64

from reelrank.functions.times import epoch_to_timestamp
from reelrank.operators.joins import KeyFilter, hash_bucket
from reelrank.runtime import run_concurrently, scratch_path, shuffles_released
from reelrank.sources import files
from reelrank.sources.tables import Table

# Deltas are merged in tiers of 8, 64, ... versions to limit the number of folders a read opens.
MERGE_FACTOR = 8
# Run a full compaction instead once the deltas reach this fraction of the snapshot size.
FOLD_SHARE = 0.25
BUCKET_BYTES, MAX_BUCKETS = 32 << 20, 1 << 16
# Directory fan-out: the number of versions per group, and of groups per parent directory.
GROUP_SIZE = 64
# Maximum lines per text file, so a stream can read each file whole and number its lines.
LINES_PER_FILE = 1 << 20

# Change types: append the row, upsert it by key, or delete the existing rows with its key.
_ADD, _PUT, _DROP = "add", "put", "drop"
_LABEL = r"\w[\w.-]*"
_FOLDER = re.compile(r"v(\d+)-from(\d+)-in(\d+)-[0-9a-f]+")
# By default, JSON records that are malformed or contain very long strings are silently read as nulls.
_READ_OPTIONS = {"json": {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}}
_WRITE_OPTIONS = {
    "json": {"ignoreNullFields": "false"},
    "text": {"maxRecordsPerFile": str(LINES_PER_FILE)},
}
_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

Job = Callable[["Warehouse"], object]


@dataclass(frozen=True)
class _VersionFolder:
    """A folder covering versions ``first`` to ``last``: a full snapshot if ``first`` is 0, otherwise a delta."""

    path: str
    last: int
    first: int
    n_buckets: int


@dataclass(frozen=True)
class Warehouse:
    """A collection of versioned tables stored under ``root``.

    If ``<inputs>/<name>.parquet`` exists, it is the table's initial snapshot and is required
    until the table is replaced or compacted. The input folder is never modified.
    """

    spark: SparkSession
    root: str
    inputs: str | None = None
    label: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession, inputs: str | None = None) -> Warehouse:
        """Create a warehouse in the shared checkpoint folder for a one-off run over ``inputs``."""
        return cls(spark, scratch_path(spark, "warehouse"), inputs)

    def run(self, *jobs: Job) -> None:
        """Run jobs concurrently against this warehouse. They must write to different tables."""
        run_concurrently(self.spark, *(partial(job, self) for job in jobs))

    def step(self, label: str) -> Warehouse:
        """Return a view scoped to a named, idempotent unit of work.

        A step writes each table at most once, and :meth:`before` returns a table as it was
        before that write. A retry therefore computes the same results and commits only the
        missing writes.
        """
        if not re.fullmatch(_LABEL, label):
            raise ValueError(
                f"A step's label is made of letters, digits, '_', '.' and '-', not {label!r}."
            )
        return dataclasses.replace(self, label=label)

    def step_for(self, job: str, batch_df: DataFrame) -> Warehouse:
        """Return the step for a batch of distinct rows, identified by its row count and content hash."""
        row_count, digest = batch_df.agg(
            count("*"), F.hex(bit_xor(xxhash64(*batch_df.columns)))
        ).first()
        return self.step(f"{job}-{row_count}-{digest}")

    def outside_step(self) -> Warehouse:
        """Return a view whose writes are not scoped to a step."""
        return dataclasses.replace(self, label="")

    def finish(self) -> None:
        """Record that this step has committed all its writes."""
        files.make_folder(self.spark, f"{self.root}/_finished/{self.label}")

    def is_finished(self) -> bool:
        """Return whether :meth:`finish` was called for this step."""
        return files.exists(self.spark, f"{self.root}/_finished/{self.label}")

    def has_written(self, table: Table) -> bool:
        """Return whether this step has already committed a write to the table."""
        return self._own(table) is not None

    def version(self, table: Table) -> int:
        """Return the table version committed by this step, if any, otherwise the latest (0 if never written)."""
        latest_folder = self._own(table) or next(self._live(table), None)
        return latest_folder.last if latest_folder else 0

    def read(
        self,
        table: Table,
        missing_ok: bool = False,
        only: KeyFilter | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read the table at ``version``, defaulting to the latest.

        A table with no commits and no input file raises an error, or is empty if ``missing_ok``.
        The key filter ``only`` is applied before deltas are merged, so a lookup of a few keys
        neither scans other buckets nor shuffles the rest of the table.
        """
        return self._assemble(table, list(self._live(table, version)), missing_ok, only)

    def before(
        self, table: Table, missing_ok: bool = False, only: KeyFilter | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but exclude this step's commit and any later ones."""
        step_folder = self._own(table)
        return self.read(
            table, missing_ok, only, step_folder.last - 1 if step_folder else None
        )

    def written(self, table: Table) -> DataFrame:
        """Return the rows this step wrote to the table."""
        return self._contents(table, self._own(table))

    def replace(self, table: Table, df: DataFrame, *extra_dfs: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and any ``extra_dfs``, and return the stored rows.

        The DataFrames are written sequentially, releasing shuffle files after each, and committed atomically.
        """
        return self._commit(
            table,
            [_cast_to_schema(table, part_df) for part_df in (df, *extra_dfs)],
            whole=True,
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table, and return the appended rows as stored."""
        df = _cast_to_schema(table, df)
        return self._commit(
            table, [_with_change_type(df, _ADD) if table.key else df], whole=False
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        remove: DataFrame | None = None,
        remove_if: Column | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all rows with matching keys, and return the upserted rows as stored.

        Existing rows with a key in ``remove`` are deleted in the same commit. Rows of ``df``
        that match ``remove_if`` are also treated as deletes.
        """
        change_type = (
            lit(_PUT) if remove_if is None else when(remove_if, _DROP).otherwise(_PUT)
        )
        changes_df = _cast_to_schema(table, df).withColumn("_change", change_type)
        if remove is not None:
            changes_df = changes_df.unionByName(
                _with_change_type(remove.select(*table.key), _DROP),
                allowMissingColumns=True,
            )
        return self._commit(table, [changes_df], whole=False)

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single snapshot folder that any reader of its file format can open."""
        live = list(self._live(table))
        self._fold(table, live, live[0].last + 1 if live else 1)

    def prepare_lookups(self, *tables: Table) -> None:
        """Compact any of ``tables`` that have far too few buckets for their size. Called at stream startup."""
        for table in tables:
            live = list(self._live(table))
            if _bucket_count(table, sum(self._sizes(table, live))) > 2 * (
                live[-1].n_buckets if live else 1
            ):
                self.compact(table)

    def path(self, table: Table) -> str:
        """Return the base path that contains all versions of the table."""
        return f"{self.root}/{table.name}"

    def live_paths(self, table: Table) -> list[str]:
        """Return the folders that make up the current version, newest first. Older folders may be expired."""
        return [folder.path for folder in self._live(table)]

    def _assemble(
        self,
        table: Table,
        live: list[_VersionFolder],
        missing_ok: bool,
        only: KeyFilter | None,
    ) -> DataFrame:
        deltas = [folder for folder in live if folder.first > 0]
        if len(deltas) < len(live):
            df = self._scan(table, self._wanted_parts(table, live[-1], only))
        else:
            df = self._given(table, missing_ok and not deltas)
        if only:
            df = only(df).select(*table.columns)
        if deltas:
            added_df, deleted_keys_df = self._net_effect(table, deltas, only)
            if table.key:
                df = df.join(deleted_keys_df, list(table.key), "left_anti")
            df = df.unionByName(added_df).select(*table.columns)
        if "ts_raw" in table.optional:
            df = df.withColumn("ts", coalesce("ts", epoch_to_timestamp(col("ts_raw"))))
        return df

    def _wanted_parts(
        self, table: Table, whole: _VersionFolder, only: KeyFilter | None
    ) -> list[str]:
        if whole.n_buckets == 1 or not only or table.bucket_column not in only.keys:
            return [whole.path]
        bucket_paths = (
            f"{whole.path}/_bucket={bucket_id}"
            for bucket_id in only.buckets(table.bucket_column, whole.n_buckets)
        )
        return [path for path in bucket_paths if files.exists(self.spark, path)]

    def _commit(self, table: Table, dfs: Sequence[DataFrame], whole: bool) -> DataFrame:
        committed_folder = self._own(table)
        if committed_folder is None:
            version = self.outside_step().version(table) + 1
            if not (whole or version > 1 or self._input_path(table)):
                # With no existing data, write the first delta as a full snapshot.
                whole = True
                if table.key:
                    dfs = [
                        df.filter(col("_change") != _DROP).drop("_change") for df in dfs
                    ]
            committed_folder = self._write(table, dfs, version, 0 if whole else version)
            same_version_folders = (
                folder
                for folder in self._group(self._group_path(table, version))
                if folder.last == version
            )
            if any(
                folder != committed_folder and self._is_complete(folder)
                for folder in same_version_folders
            ):
                raise RuntimeError(
                    f"Another job also wrote version {version} of {table.name}; only one counts."
                )
            if version % MERGE_FACTOR == 0:
                self.outside_step()._merge_changes(table)
        return self._contents(table, committed_folder)

    def _contents(self, table: Table, folder: _VersionFolder) -> DataFrame:
        return (
            self._scan(table, [folder.path])
            if folder.first == 0
            else self._net_effect(table, [folder])[0]
        )

    def _merge_changes(self, table: Table) -> None:
        live = list(self._live(table))
        version, span = live[0].last, 1
        while version % (span * MERGE_FACTOR) == 0:
            span *= MERGE_FACTOR
        deltas_to_merge = [folder for folder in live if folder.first > version - span]
        # Skip text tables: a stream reading their files would ingest the rewritten lines as duplicates.
        if len(deltas_to_merge) < 2 or table.format == "text":
            return
        snapshot_bytes, delta_bytes = self._sizes(table, live)
        if delta_bytes >= FOLD_SHARE * snapshot_bytes:
            self._fold(table, live, version)
        else:
            df, deleted_keys_df = self._net_effect(table, deltas_to_merge)
            if table.key:
                df = _with_change_type(df, _ADD).unionByName(
                    _with_change_type(deleted_keys_df, _DROP), allowMissingColumns=True
                )
            self._write(
                table, [df.hint("rebalance")], version, deltas_to_merge[-1].first
            )

    def _fold(self, table: Table, live: list[_VersionFolder], version: int) -> None:
        df = self._assemble(table, live, False, None)
        n_buckets = _bucket_count(table, sum(self._sizes(table, live)))
        if n_buckets > 1:
            df = df.withColumn(
                "_bucket", hash_bucket(table.bucket_column, n_buckets)
            ).hint("rebalance", "_bucket")
        elif table.key:
            df = df.hint("rebalance")
        self.outside_step()._write(table, [df], version, 0, n_buckets)

    def _sizes(self, table: Table, live: list[_VersionFolder]) -> tuple[int, int]:
        """Return the sizes in bytes of the latest snapshot and of the deltas written since."""
        delta_paths = [folder.path for folder in live if folder.first > 0]
        snapshot_path = (
            live[-1].path if len(delta_paths) < len(live) else self._input_path(table)
        )
        get_size = partial(files.total_bytes, self.spark)
        return get_size(snapshot_path) if snapshot_path else 0, sum(
            map(get_size, delta_paths)
        )

    def _write(
        self,
        table: Table,
        dfs: Sequence[DataFrame],
        last: int,
        first: int,
        n_buckets: int = 1,
    ) -> _VersionFolder:
        name = f"v{last:08d}-from{first}-in{n_buckets}-{uuid.uuid4().hex[:8]}"
        group_path = self._group_path(table, last)
        partition_cols = ["_bucket"] if n_buckets > 1 else []
        if self.label:
            files.make_folder(
                self.spark, f"{self.path(table)}/_steps/{self.label}/{name}"
            )
        # File streams ignore the _SUCCESS marker, so stage text output in a hidden folder until it is complete.
        path = (
            f"{group_path}/_{name}"
            if table.format == "text"
            else f"{group_path}/{name}"
        )
        options = {**_WRITE_OPTIONS.get(table.format, {}), **table.write_options}
        for part_number, df in enumerate(dfs, 1):
            if table.key:
                if table.is_sorted:
                    df = df.sortWithinPartitions(*partition_cols, *table.key)
                if first > 0:
                    df = df.withColumn("_version", lit(last).cast("bigint"))
            writer = (
                df.write.format(table.format)
                .options(**options)
                .option(_MARKER_OPTION, part_number == len(dfs))
            )
            with shuffles_released(df.sparkSession), (
                self._undone_on_failure(path) if part_number > 1 else nullcontext()
            ):
                writer.partitionBy(partition_cols).save(
                    path, mode="append" if part_number > 1 else "error"
                )
        if table.format == "text":
            files.rename(self.spark, path, f"{group_path}/{name}")
        return _VersionFolder(f"{group_path}/{name}", last, first, n_buckets)

    @contextmanager
    def _undone_on_failure(self, output_path: str) -> Iterator[None]:
        """Delete the uncommitted output folder on failure. Spark only cleans up the part that failed."""
        try:
            yield
        except Exception:
            if not files.exists(self.spark, f"{output_path}/_SUCCESS"):
                file_system, hadoop_path = files.resolve_hadoop_path(
                    self.spark, output_path
                )
                file_system.delete(hadoop_path, True)
            raise

    def _net_effect(
        self, table: Table, deltas: list[_VersionFolder], only: KeyFilter | None = None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Resolve deltas into the rows to add and the keys whose older rows must be deleted."""
        paths = [folder.path for folder in deltas]
        if not table.key:
            return self._scan(table, paths), None
        changes_df = self._scan(table, paths, ", _change string, _version bigint")
        if only:
            changes_df = only(changes_df)
        key_cols = list(table.key)
        added_df = changes_df.filter(col("_change") != _DROP)
        deleted_keys_df = changes_df.filter(col("_change") != _ADD)
        if len(deltas) > 1:
            deleted_keys_df = deleted_keys_df.groupBy(key_cols).agg(
                F.max("_version").alias("_cleared_at")
            )
            added_df = added_df.join(deleted_keys_df, key_cols, "left").filter(
                col("_version") >= coalesce("_cleared_at", lit(0))
            )
        return added_df.select(*table.columns), deleted_keys_df.select(key_cols)

    def _input_path(self, table: Table) -> str | None:
        path = f"{self.inputs}/{table.name}.parquet"
        return path if self.inputs and files.exists(self.spark, path) else None

    def _given(self, table: Table, missing_ok: bool) -> DataFrame:
        if path := self._input_path(table):
            return self.spark.read.schema(table.schema).parquet(path)
        if not missing_ok:
            raise FileNotFoundError(
                f"Table {table.name} is neither whole in {self.root} nor among the inputs."
            )
        return self._scan(table, [])

    def _scan(
        self, table: Table, paths: list[str], schema_suffix: str = ""
    ) -> DataFrame:
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {sql_type}) AS `{name}`"
                for name, sql_type in table.columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        options = {"recursiveFileLookup": "true", **_READ_OPTIONS.get(table.format, {})}
        return self.spark.read.load(
            paths, table.format, table.schema + schema_suffix, **options
        )

    def _live(
        self, table: Table, version: int | None = None
    ) -> Iterator[_VersionFolder]:
        """Yield the folders that make up ``version`` (the latest by default), newest first."""
        list_group = cache(self._group)
        if version is None:
            folders = (
                folder
                for path in self._group_paths(table)
                for folder in list_group(path)
            )
            if latest_folder := next(filter(self._is_complete, folders), None):
                yield latest_folder
            version = latest_folder.first - 1 if latest_folder else 0
        while version > 0:
            folders = (
                folder
                for folder in list_group(self._group_path(table, version))
                if folder.last == version
            )
            if not (folder := next(filter(self._is_complete, folders), None)):
                raise FileNotFoundError(
                    f"Version {version} of table {table.name} is missing from {self.root}."
                )
            yield folder
            version = folder.first - 1

    def _group_path(self, table: Table, version: int) -> str:
        return "{}/{:05d}/{:02d}".format(
            self.path(table), *divmod(version // GROUP_SIZE, GROUP_SIZE)
        )

    def _group_paths(self, table: Table) -> Iterator[str]:
        """Lazily list the table's version group paths, newest first."""

        def list_numbered_dirs(path: str) -> list[str]:
            names = filter(str.isdigit, files.child_names(self.spark, path))
            return [f"{path}/{name}" for name in sorted(names, key=int, reverse=True)]

        return (
            group
            for parent in list_numbered_dirs(self.path(table))
            for group in list_numbered_dirs(parent)
        )

    def _group(self, path: str) -> list[_VersionFolder]:
        """List a group's folders, including uncommitted ones, by newest version, then widest version range."""
        matches = filter(
            None, map(_FOLDER.fullmatch, files.child_names(self.spark, path))
        )
        folders = [
            _VersionFolder(f"{path}/{match[0]}", *map(int, match.groups()))
            for match in matches
        ]
        return sorted(
            folders, key=lambda folder: (-folder.last, folder.first, folder.path)
        )

    def _own(self, table: Table) -> _VersionFolder | None:
        """Return the committed folder among this step's recorded write attempts, if any."""
        attempt_names = (
            files.child_names(self.spark, f"{self.path(table)}/_steps/{self.label}")
            if self.label
            else []
        )
        for match in filter(None, map(_FOLDER.fullmatch, attempt_names)):
            folder = _VersionFolder(
                f"{self._group_path(table, int(match[1]))}/{match[0]}",
                *map(int, match.groups()),
            )
            if self._is_complete(folder):
                return folder
        return None

    def _is_complete(self, folder: _VersionFolder) -> bool:
        return files.exists(self.spark, f"{folder.path}/_SUCCESS")


def _bucket_count(table: Table, n_bytes: int) -> int:
    return min(n_bytes // BUCKET_BYTES + 1, MAX_BUCKETS) if table.key else 1


def _cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    input_cols = set(df.columns)
    target_types = {
        name: sql_type
        for name, sql_type in table.columns.items()
        if name in table.required or name in input_cols
    }
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in target_types.items()
        )
    )


def _with_change_type(df: DataFrame, change: str) -> DataFrame:
    return df.withColumn("_change", lit(change))
