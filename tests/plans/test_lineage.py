import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from millrace.plans.lineage import Workspace, materialise
from millrace.storage.parquet import write_parquet
from millrace.storage.scratch import get_scratch_root


def make_session_without_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialise_writes_to_checkpoint_dir_and_truncates_lineage(spark, at):
    materialised_df = materialise(
        write_parquet(spark.range(10), at("source")).selectExpr("id * 2 AS twice")
    )
    shutil.rmtree(at("source"))
    spark.catalog.clearCache()
    assert sorted(row.twice for row in materialised_df.collect()) == list(
        range(0, 20, 2)
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )


def test_materialise_isolates_outputs_in_same_directory(spark, at):
    first_df, second_df = [
        materialise(spark.range(size), at("cuts")) for size in (3, 4)
    ]
    assert (first_df.count(), second_df.count()) == (3, 4)
    assert all(at("cuts") in path for path in first_df.inputFiles())


def test_workspace_cleans_up_its_tables(spark):
    with Workspace(spark) as workspace:
        older_dir = Path(workspace.folder("a"))
        newer_dir = Path(workspace.folder("b"))
        workspace.keep_latest(1)
        assert not older_dir.exists() and newer_dir.exists()
    assert not newer_dir.exists()


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert get_scratch_root(make_session_without_shared_dir("local[2]")).startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_session_without_shared_dir("yarn"))
