"""Binary file I/O from within Spark tasks, on any file system that Arrow supports.

Each task attempt writes to a unique file name. A *manifest*, a Parquet table that Spark commits
at the end, lists the files from successful attempts. Readers rely only on the manifest, so
executor loss or speculative execution never exposes partial or duplicate files.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.frames import checkpoint_table
from reelrank.runtime import core_count
from reelrank.sources.files import exists, resolve_hadoop_path

BYTES_PER_TASK = 64 << 20
_MANIFEST = "manifest"


def folder_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark does and return a fully qualified URI that every executor can use."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def new_folder_uri(spark: SparkSession, path: str) -> str:
    """Return the :func:`folder_uri` of an output folder, failing fast if it already has a manifest."""
    if exists(spark, f"{path}/{_MANIFEST}"):
        raise FileExistsError(f"A manifest already exists in {path}.")
    return folder_uri(spark, path)


def create_file(folder: str, prefix: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file whose name is unique across task attempts, and return its name and output stream."""
    file_system, path = fs.FileSystem.from_uri(folder)
    file_system.create_dir(path)
    name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
    return name, file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = fs.FileSystem.from_uri(folder)
    return file_system.open_input_file(f"{path}/{name}")


def commit_manifest(entries: DataFrame, path: str) -> DataFrame:
    """Run the write tasks and commit their entries as the manifest. A folder with a manifest is never rewritten."""
    return checkpoint_table(entries, f"{path}/{_MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest entries, repartitioned according to their total ``n_bytes``."""
    entries = spark.read.parquet(f"{path}/{_MANIFEST}")
    total_bytes = entries.groupBy().sum("n_bytes").first()[0] or 0
    return entries.repartition(max(core_count(entries), total_bytes // BYTES_PER_TASK))
