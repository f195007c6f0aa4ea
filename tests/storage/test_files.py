from pathlib import Path

import pytest

from millrace.storage import files
from millrace.storage.parquet import (
    append_load,
    read_loads,
    write_concurrently,
    write_parquet,
)
from tests.support.frames import to_multiset


def test_removes_only_directories_created_by_current_process(spark, at):
    Path(at("theirs")).mkdir()
    assert not files.create_owned_folder(spark, at("theirs"))
    assert (
        not files.remove_owned_folder(spark, at("theirs"))
        and Path(at("theirs")).exists()
    )
    assert files.create_owned_folder(spark, at("ours"))
    assert (
        files.remove_owned_folder(spark, at("ours")) and not Path(at("ours")).exists()
    )


def test_marker_file_cannot_be_overwritten(spark, at):
    assert files.read_marker(spark, at("marker")) is None
    files.write_marker(spark, at("marker"), {"by": "first"})
    with pytest.raises(FileExistsError):
        files.write_marker(spark, at("marker"), {"by": "second"})
    assert files.read_marker(spark, at("marker")) == {"by": "first"}


def test_write_overwrites_all_partitions_despite_dynamic_overwrite_mode(strained, at):
    strained.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_parquet(
        strained.range(2).selectExpr("id", "id AS part"), at("table"), ["part"]
    )
    written_df = write_parquet(
        strained.range(1).selectExpr("id", "id AS part"),
        f"file://{at('table')}",
        ["part"],
    )
    assert written_df.collect() == [(0, 0)]


def test_concurrent_writes_reject_overlapping_paths(spark, at):
    with pytest.raises(ValueError, match="apart"):
        write_concurrently(
            [(spark.range(1), at("out")), (spark.range(1), at("out/inner"))]
        )


def test_append_load_is_idempotent(spark, at):
    assert read_loads(spark, at("loads"), "id bigint").isEmpty()
    for load_id in ["a/b", "c", "a/b"]:
        append_load(spark.range(1), at("loads"), load_id)
    assert to_multiset(read_loads(spark, at("loads"), "id bigint")) == to_multiset(
        [(0,), (0,)]
    )
