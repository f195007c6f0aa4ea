"""Tests for idempotent appends and rewrites on plain Parquet directories."""

from pathlib import Path

import pytest

from millrace.storage import files, rewrite
from millrace.storage.deliveries import append_once
from millrace.storage.parquet import write_parquet
from millrace.storage.rewrite import RowCountMismatch, recover, rewrite_folder
from tests.support.stops import SimulatedStop


def make_range_df(spark, start, end):
    return spark.range(start, end, numPartitions=2).selectExpr("id", "id % 2 AS period")


def ids(spark, uri):
    return sorted(row.id for row in spark.read.parquet(uri).collect())


def delete_first_two_rows(spark, uri):
    recover(spark, uri)
    remaining_df = spark.read.parquet(uri).filter("id >= 2")
    rewrite_folder(remaining_df, uri, remaining_df.count(), ["period"])


def test_append_is_idempotent_across_crashes(spark, at, stops):
    append_once(make_range_df(spark, 0, 4), at("table"), "_first", ["period"])
    stops.rerun_until_done(
        at("table"),
        lambda: append_once(make_range_df(spark, 4, 8), at("table"), "a/b", ["period"]),
    )
    append_once(make_range_df(spark, 0, 4), at("table"), "_first", ["period"])
    assert ids(spark, at("table")) == list(range(8))


def test_interrupted_rewrite_preserves_rows_and_load_history(spark, at, stops):
    append_once(make_range_df(spark, 0, 8), at("table"), "_first", ["period"])
    stops.rerun_until_done(
        at("table"), lambda: delete_first_two_rows(spark, at("table"))
    )
    append_once(make_range_df(spark, 0, 8), at("table"), "_first", ["period"])
    assert ids(spark, at("table")) == list(range(2, 8))


def test_interrupted_append_is_recovered_before_rewrite(spark, at, monkeypatch):
    def move_then_crash(*args):
        monkeypatch.undo()
        files.move_files(*args)
        raise SimulatedStop

    monkeypatch.setattr(files, "move_files", move_then_crash)
    with pytest.raises(SimulatedStop):
        append_once(make_range_df(spark, 0, 4), at("table"), "first", ["period"])
    delete_first_two_rows(spark, at("table"))
    append_once(make_range_df(spark, 0, 4), at("table"), "first", ["period"])
    assert ids(spark, at("table")) == [2, 3]


def test_interrupted_rewrite_does_not_revert_later_write(spark, at, monkeypatch):
    write_parquet(make_range_df(spark, 0, 4), at("table"), ["period"])
    with monkeypatch.context() as patch:
        patch.setattr(rewrite, "_publish", lambda *_: None)
        delete_first_two_rows(spark, at("table"))
    with pytest.raises(RuntimeError, match="unfinished"):
        append_once(
            make_range_df(spark, 4, 6), at("table"), "would be lost", ["period"]
        )
    write_parquet(make_range_df(spark, 8, 10), at("table"), ["period"])
    delete_first_two_rows(spark, at("table"))
    assert ids(spark, at("table")) == [8, 9]


def test_row_count_mismatch_leaves_directory_unchanged(spark, at):
    append_once(make_range_df(spark, 0, 4), at("table"), "first")
    with pytest.raises(RowCountMismatch):
        rewrite_folder(make_range_df(spark, 0, 3), at("table"), expected_rows=4)
    assert ids(spark, at("table")) == [0, 1, 2, 3]
    assert [path.name for path in Path(at("")).iterdir()] == ["table"]
