import json
from pathlib import Path

from millrace.jobs.incremental.clean_merge import merge_landing_load
from millrace.jobs.incremental.daily_folders import take_in_delivery
from millrace.jobs.upkeep.versions import superseded_folders
from millrace.storage import files
from tests.support.frames import (
    time_at,
    list_parquet_files,
    read_parquet_rows,
    create_table_df,
)


def make_raw_events(spark, minute_offsets):
    rows = [
        ("1", "login", str(time_at(minutes=offset)), time_at(days=9))
        for offset in minute_offsets
    ]
    return create_table_df(
        spark, "raw_events", "user_id_raw event_type_raw event_time_raw landed_at", rows
    )


def list_committed_files(uri):
    latest_commit = json.loads(max(Path(uri, "commits").glob("0*")).read_text())
    return {
        path
        for directory in latest_commit["folders"]
        for path in list_parquet_files(f"{uri}/data/{directory}")
    }


def test_merge_deduplicates_late_events_and_rewrites_only_affected_day(spark, at):
    merge_landing_load(
        make_raw_events(spark, range(4000)), "history", at("valid"), at("bad")
    )
    files_before = list_committed_files(at("valid"))
    merge_landing_load(make_raw_events(spark, [5, 6]), "late", at("valid"), at("bad"))
    files_after = list_committed_files(at("valid"))

    rows = read_parquet_rows(files_after)
    assert (
        len(rows) == len({row[:4] for row in rows}) == 4000
        and sum(row[-1] for row in rows) == 4002
    )
    assert len(files_before - files_after) == 1
    superseded_dirs = [
        row.folder
        for row in superseded_folders(spark, at("valid"), keep_versions=1).collect()
    ]
    assert {
        path for directory in superseded_dirs for path in list_parquet_files(directory)
    } == files_before - files_after
    assert superseded_folders(spark, at("valid"), keep_versions=2).collect() == []


def test_new_daily_partitions_are_moved_by_directory_rename(strained, at, monkeypatch):
    moved_names, original_rename = [], files._rename
    monkeypatch.setattr(
        files,
        "_rename",
        lambda *args: moved_names.append(args[1].getName()) or original_rename(*args),
    )
    strained.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    events_df = create_table_df(
        strained,
        "user_events",
        "event_id event_ts",
        [(1, time_at()), (2, time_at(days=1))] * 3,
    )
    take_in_delivery(events_df, "first", at("table"))
    assert len(list_parquet_files(at("table"))) == 6 and not any(
        name.endswith(".parquet") for name in moved_names
    )
