"""Tests for checkpointing to the shared directory, cleanup of intermediate data and concurrent jobs."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from reelrank.runtime import (
    CHECKPOINT_SETTING,
    checkpointed,
    materialise,
    run_concurrently,
    scratch_folder,
    scratch_path,
    shuffles_released,
    tidy_job,
)
from reelrank.sources import files
from tests.support import leaving_no_shuffle_files


def fake_session(master, checkpoint_dir=None):
    context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = fake_session("yarn", "hdfs://shared/checkpoints/")
    assert scratch_path(session, "stage").startswith(
        "hdfs://shared/checkpoints/reelrank-app-1/stage-"
    )
    assert scratch_path(session, "stage") != scratch_path(session, "stage")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(fake_session(master), "stage")


@pytest.mark.parametrize("cut", [materialise, checkpointed])
def test_lineage_is_truncated(spark, cut):
    df = cut(spark.range(10).filter("id % 2 = 0"))
    assert df.count() == 5
    assert "Range" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_materialise_cleans_up_shuffle_files(spark):
    with leaving_no_shuffle_files(spark):
        df = materialise(spark.range(1000).repartition(3))
    assert df.count() == 1000


def test_scratch_folder_deletes_only_its_own_files_on_error(spark):
    unrelated_df = materialise(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch_folder(
        spark, "trial"
    ) as scratch_dir:
        spark.range(3).write.parquet(f"{scratch_dir}/rows")
        raise ZeroDivisionError
    assert not files.exists(spark, scratch_dir) and unrelated_df.count() == 3


def test_intermediate_tables_are_deleted_on_job_exit(spark):
    with tidy_job(spark):
        (staged_path,) = materialise(spark.range(3, numPartitions=1)).inputFiles()
        assert files.exists(spark, staged_path)
    assert (
        not files.exists(spark, staged_path)
        and materialise(spark.range(3)).count() == 3
    )


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first, second = ExitStack(), ExitStack()
    for stack in (first, second):
        stack.enter_context(shuffles_released(spark))
    first.close()
    assert spark.conf.get(conf_key) == "true"
    second.close()
    assert spark.conf.get(conf_key) == "false"


def test_run_concurrently_propagates_job_failure(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
