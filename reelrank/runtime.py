"""Spark session setup, materialisation of intermediate results and concurrent job execution."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Above this limit, each task processes several blocks sequentially to keep the shuffle manageable.
MAX_TASKS_PER_CORE = 64
# Larger shuffles run in sequential batches (waves), each deleting its shuffle files before the next starts.
# Every wave rescans the input, so the number of waves is capped.
WAVE_BYTES, MAX_WAVES = 2**32, 16

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Arrays and text are exploded after a shuffle, so even a small partition can justify its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording a call site per column makes plans five times slower to build, in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_JOB_FOLDER_SETTING = "spark.reelrank.jobFolder"
_RELEASE_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of config values saved by active shuffles_released contexts, oldest first.
_pending_releases: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_pending_releases_lock = threading.Lock()


def build_session(
    app_name: str = "reelrank", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory.

    ``spark.checkpoint.dir`` is optional only in local mode, because executors on a cluster
    cannot access each other's temporary directories.
    """
    if job_dir := spark.conf.get(_JOB_FOLDER_SETTING, None):
        return f"{job_dir}/{purpose}-{uuid.uuid4().hex}"
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="reelrank-")
        sc.setCheckpointDir(root)
    return (
        f"{root.rstrip('/')}/reelrank-{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory at a :func:`scratch_path` and delete it on exit."""
    path = scratch_path(spark, purpose)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def tidy_job(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables the session created in this context.

    Use only for jobs that write all their results before exiting.
    """
    with scratch_folder(spark, "job") as job_dir:
        spark.conf.set(_JOB_FOLDER_SETTING, job_dir)
        try:
            yield
        finally:
            spark.conf.unset(_JOB_FOLDER_SETTING)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each write in this context finishes, instead of waiting for garbage collection.

    Contexts may overlap across threads; the last one to exit restores the session's original setting.
    """
    with _pending_releases_lock:
        saved_values = _pending_releases.setdefault(spark, [])
        saved_values.append(spark.conf.get(_RELEASE_SETTING))
        spark.conf.set(_RELEASE_SETTING, "true")
    try:
        yield
    finally:
        with _pending_releases_lock:
            spark.conf.set(_RELEASE_SETTING, saved_values.pop())


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared checkpoint directory and read it back.

    This truncates lineage, and the result survives executor loss. It also lets Spark base
    broadcast decisions on the actual file size rather than an estimate. Upstream shuffle
    files are no longer needed, so they are deleted immediately.
    """
    path = scratch_path(rows.sparkSession, "stage")
    with shuffles_released(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily :func:`materialise` ``rows``, deleting shuffle files immediately and the staged table on exit."""
    spark = rows.sparkSession
    with scratch_folder(spark, "staged") as staging_dir:
        with shuffles_released(spark):
            rows.write.parquet(f"{staging_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{staging_dir}/rows")


def wave_count(shuffle_bytes: int) -> int:
    """Return the number of waves to use for an estimated shuffle size."""
    return int(min(shuffle_bytes // WAVE_BYTES + 1, MAX_WAVES))


def run_in_waves(build_wave: Callable[[int], DataFrame], n_waves: int) -> DataFrame:
    """Union the results of ``build_wave`` for each wave index.

    Multiple waves are materialised sequentially so that only one has shuffle files at a time.
    """
    return (
        build_wave(0)
        if n_waves == 1
        else reduce(
            DataFrame.unionByName, [materialise(build_wave(i)) for i in range(n_waves)]
        )
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint.

    Prefer this in loops and streams: it is faster than writing a table, and Spark can
    clean up the checkpoint once it is no longer referenced.
    """
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_path(rows.sparkSession, "checkpoints"))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def core_count(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return rows.sparkSession.sparkContext.defaultParallelism


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores if there are fewer input files than cores. Use before expensive transformations."""
    n_cores = core_count(rows)
    return rows.repartition(n_cores) if len(rows.inputFiles()) < n_cores else rows


def partition_round_robin(
    rows: DataFrame, group_id_col: str, n_tasks: int
) -> DataFrame:
    """Assign groups to partitions round-robin by numeric group ID, adding the partition ID as ``task``.

    Hash partitioning so few keys would give some tasks several groups and leave others idle.
    Grouping the result by ``task`` and ``group_id_col`` requires no additional shuffle.
    """
    return rows.withColumn(
        "task", (col(group_id_col) % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast join threshold."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes)) <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
