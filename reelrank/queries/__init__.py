"""Job entry points: ``query(spark, data_dir)`` runs a job on a directory of Parquet tables and returns the result.

The input directory is never modified. Jobs write to a new warehouse in the shared
checkpoint directory, and results are read back from there. Each ``*_sql`` module defines
the equivalent DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.queries import lookups, models, search, statistics, upkeep
