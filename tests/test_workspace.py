"""Tests for the storage location and cleanup of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reelmill import workspace


def test_scratch_data_is_written_to_shared_directory(spark):
    fake_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/scratch"},
        sparkContext=SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: "already set"
        ),
    )
    assert workspace.get_shared_folder(fake_session) == "hdfs://shared/scratch"
    (file_path,) = workspace.materialize(
        spark.range(1).coalesce(1), "rows"
    ).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in file_path


def test_cluster_without_checkpoint_dir_raises():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_temporary_files_are_deleted_on_context_exit(spark):
    with workspace.stored_briefly(spark, spark.range(1).coalesce(1)) as df:
        file_path = Path(df.inputFiles()[0].removeprefix("file:"))
        assert file_path.exists()
    assert not file_path.exists()


def test_replace_materialized_and_scratch_scope_delete_only_their_own_tables(
    spark, tmp_path
):
    def get_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file:"))

    spark.range(1).coalesce(1).write.parquet(str(tmp_path / "given"))
    step_dfs = [spark.read.parquet(str(tmp_path / "given"))]
    with workspace.scratch_scope():
        for _ in range(2):
            step_dfs.append(
                workspace.replace_materialized(step_dfs[-1], step_dfs[-1], "step")
            )
        assert [get_input_file(df).exists() for df in step_dfs] == [True, False, True]
    assert [get_input_file(df).exists() for df in step_dfs] == [True, False, False]
