"""Text and JSON readers and file utilities for any Hadoop-compatible file system."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession

RATING_DUMP_SCHEMA = "uid bigint, mid bigint, score double, ts_raw bigint"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a directory of text files into a single ``line`` column."""
    return spark.read.schema("line string").text(path)


def read_rating_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines ratings export, failing on malformed records to avoid silent data loss."""
    return spark.read.schema(RATING_DUMP_SCHEMA).option("mode", "FAILFAST").json(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"Cannot make the folder {path}.")


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory to ``new_path``, which must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Cannot rename {path} to {new_path}.")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's entry names, or an empty list if it does not exist. Names must not contain commas."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetching one "{path,path}" string from the JVM is much faster than thousands of per-entry Py4J calls.
    paths = _java_class(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = _java_class(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return [path.rpartition("/")[2] for path in listing[1:-1].split(",") if path]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)
