"""Tests for the output written by the landing jobs. The dirty rows and lines are synthetic test data."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from millrace.jobs.landing import report_run
from millrace.jobs.landing.clean import clean_landing, rejected_rows
from millrace.jobs.landing.gate import gate_batches
from millrace.jobs.landing.ingest import CSV_HEADER, ingest_csv, ingest_json
from millrace.jobs.landing.profile import suggest_event_types
from millrace.jobs.landing.replay import replay_quarantine
from millrace.jobs.landing.report_run import published_report, run_landing_to_report
from millrace.sources.schema_check import SchemaMismatch, validate_schema
from millrace.sources.text_files import read_lines, restore_files
from millrace.storage.parquet import append_load, write_parquet
from millrace.storage.rewrite import RowCountMismatch
from tests.support.frames import (
    BASE_TIME,
    to_multiset,
    list_parquet_files,
    read_parquet_rows,
    create_table_df,
)

TIME = str(BASE_TIME)
DIRTY_ROWS = [
    (1, " 8 ", " LOGIN ", TIME, "40"),
    (1, "8", "login", TIME, "40.9"),
    (1, "9", "login", TIME, "lots"),
    (1, "9", None, TIME, "2"),
    (2, "9", "Share", "yesterday", "3"),
    (2, None, "share", TIME, None),
    (2, "8", "share", TIME, "1"),
]


def make_raw_events(spark, rows=DIRTY_ROWS):
    return create_table_df(
        spark,
        "raw_events",
        "batch_id user_id_raw event_type_raw event_time_raw amount_raw",
        rows,
    )


def read_stored_rows(uri):
    return to_multiset(read_parquet_rows(list_parquet_files(uri)))


@pytest.fixture
def inputs(spark, at):
    write_parquet(make_raw_events(spark), at("raw"))
    write_parquet(
        create_table_df(spark, "user_profiles", "user_id country", [(8, "DE")]),
        at("profiles"),
    )
    return at("raw"), at("profiles")


@pytest.mark.parametrize("keep_in", [None, "disk"])
def test_cleaning_overwrites_valid_and_invalid_outputs(spark, at, keep_in):
    clean_landing(
        make_raw_events(
            spark, [(0, "1", "old", TIME, "1"), (0, None, None, None, None)]
        ),
        at("valid"),
        at("bad"),
    )
    clean_landing(
        make_raw_events(spark, DIRTY_ROWS * 2), at("valid"), at("bad"), keep_in
    )
    assert read_stored_rows(at("valid")) == to_multiset(
        [
            (8, "login", BASE_TIME, 40),
            (9, "login", BASE_TIME, 0),
            (8, "share", BASE_TIME, 1),
        ]
    )
    invalid_rows = [
        (9, None, BASE_TIME, 2, False),
        (9, "share", None, 3, False),
        (None, "share", BASE_TIME, 0, False),
    ]
    assert read_stored_rows(at("bad")) == to_multiset(invalid_rows * 2)


def test_quality_gate_passes_batch_at_threshold_and_holds_entire_batch_above_it(
    spark, at
):
    batch_stats_df = gate_batches(
        make_raw_events(spark),
        at("valid"),
        at("bad"),
        at("hold"),
        max_invalid_percent=25,
    )
    assert to_multiset(batch_stats_df) == to_multiset(
        [(1, 4, 2, 1, 1, 1, True), (2, 3, 1, 0, 2, 1, False)]
    )
    assert read_stored_rows(at("valid")) == to_multiset(
        [(1, 8, "login", BASE_TIME, 40), (1, 9, "login", BASE_TIME, 0)]
    )
    assert read_stored_rows(at("bad")) == to_multiset(
        [(*DIRTY_ROWS[3], "type_missing", 1)]
    )
    assert read_stored_rows(at("hold")) == to_multiset(
        make_raw_events(spark, DIRTY_ROWS[4:])
    )


def test_ingest_preserves_file_names_and_handles_mixed_line_endings(spark, at):
    input_dir = Path(at("inbox"))
    input_dir.mkdir()
    (input_dir / "a b+c%.csv").write_bytes(
        f'{CSV_HEADER}\r\n1,"é,",,\r2,"cut\n \n3,b,c,d'.encode()
    )
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(b"4,b,c,d\n"))
    (input_dir / "other.jsonl").write_text('{"amount_raw": 5}\n{"amount_raw": \n')

    ingest_csv(spark, at("inbox"), at("records"), at("rejects"))
    expected_records = [
        ("a b+c%.csv", "1", "é,", None, None),
        ("a b+c%.csv", *"3bcd"),
        ("packed.csv.gz", *"4bcd"),
    ]
    assert (read_stored_rows(at("records")), read_stored_rows(at("rejects"))) == (
        to_multiset(expected_records),
        to_multiset([("a b+c%.csv", '2,"cut')]),
    )

    ingest_json(spark, at("inbox"), at("records"), at("rejects"))
    assert read_stored_rows(at("records")) == to_multiset(
        [("other.jsonl", None, None, None, "5")]
    )
    assert read_stored_rows(at("rejects")) == to_multiset(
        [("other.jsonl", '{"amount_raw": ')]
    )


def test_edit_distance_counts_code_points_and_respects_max_edits(spark):
    raw_events_df = make_raw_events(
        spark,
        [
            (1, None, event_type, None, None)
            for event_type in ["\U0001f6d2at", "bats", "cat"]
        ],
    )
    event_kinds_df = create_table_df(
        spark, "event_kinds", "event_type", [("rat",), ("cat",)]
    )
    suggestions_df = suggest_event_types(
        raw_events_df, event_kinds_df, max_edits=1
    ).select("event_type", "suggestion", "edits")
    assert to_multiset(suggestions_df) == to_multiset(
        [("\U0001f6d2at", "cat", 1), ("bats", None, None)]
    )


@pytest.mark.parametrize("hopeless", [[], ["never"]])
def test_replay_preserves_quarantine_partitioning_and_is_idempotent(
    spark, at, hopeless
):
    clean_landing(make_raw_events(spark, DIRTY_ROWS[:1]), at("valid"), at("unused"))
    for load_id, raw_times in {
        "01": [f" {TIME}"],
        "02": [f"{TIME} ", *hopeless],
    }.items():
        append_load(
            rejected_rows(
                make_raw_events(
                    spark, [(1, "8", "share", raw_time, "1") for raw_time in raw_times]
                )
            ),
            at("bad"),
            load_id,
        )

    assert replay_quarantine(spark, at("valid"), at("bad")).collect() == [
        (8, "share", BASE_TIME, 1, 2, True)
    ]
    assert replay_quarantine(spark, at("valid"), at("bad")).isEmpty()
    assert [
        path.parent.name
        for path in list_parquet_files(at("bad"))
        if read_parquet_rows([path])
    ] == ["load=02"] * len(hopeless)
    assert read_stored_rows(at("valid")) == to_multiset(
        [(8, "login", BASE_TIME, 40), (8, "share", BASE_TIME, 1)]
    )


def test_pipeline_writes_nothing_on_schema_mismatch(spark, at, inputs):
    write_parquet(
        make_raw_events(spark).drop("feed").withColumn("amount_raw", lit(1)), at("raw")
    )
    with pytest.raises(
        SchemaMismatch, match="amount_raw should be string but is int; feed .* missing"
    ):
        run_landing_to_report(spark, *inputs, at("run"))
    assert not Path(at("run")).exists()


@pytest.mark.parametrize("faulty", [0, 1, 2])
@pytest.mark.parametrize("fault", ["missing", "different types"])
def test_pipeline_writes_nothing_if_any_file_has_schema_mismatch(
    spark, at, inputs, faulty, fault
):
    valid_table = pq.read_table(inputs[0])
    invalid_table = valid_table.drop_columns("amount_raw")
    invalid_table = (
        invalid_table
        if fault == "missing"
        else invalid_table.append_column("amount_raw", valid_table["batch_id"])
    )
    Path(at("mixed")).mkdir()
    for file_index in range(3):
        pq.write_table(
            invalid_table if file_index == faulty else valid_table,
            at(f"mixed/file {file_index}.parquet"),
        )
    with pytest.raises(SchemaMismatch, match=fault):
        run_landing_to_report(spark, at("mixed"), inputs[1], at("run"))
    assert not Path(at("run")).exists()


def test_schema_validation_accepts_null_only_and_partition_columns(spark, at):
    write_parquet(
        make_raw_events(spark).withColumn("feed", lit("web")), at("raw"), ["feed"]
    )
    validate_schema(spark, at("raw"), "raw_events")


def test_replay_does_not_rewrite_unaffected_partitions(spark, at):
    clean_landing(make_raw_events(spark, DIRTY_ROWS[:1]), at("valid"), at("unused"))
    for load_id, raw_time in {"01": f" {TIME}", "02": "never"}.items():
        append_load(
            rejected_rows(make_raw_events(spark, [(1, "8", "share", raw_time, "1")])),
            at("bad"),
            load_id,
        )
    unaffected_files = list_parquet_files(at("bad/load=02"))
    assert replay_quarantine(spark, at("valid"), at("bad")).count() == 1
    assert (
        list_parquet_files(at("bad/load=02")) == unaffected_files
        and read_stored_rows(at("bad")).total() == 1
    )


@pytest.mark.parametrize("parts", [1, 2])
def test_byte_order_mark_is_stripped_only_from_first_line(spark, at, parts):
    rows = [("a.csv", 1, "\ufeffa"), ("a.csv", 2, "\ufeffb")]
    lines_df = create_table_df(
        spark, "landing_lines", "file_name line_no line_text", rows
    )
    restore_files(lines_df.repartitionByRange(parts, "line_no"), at("files"))
    assert to_multiset(read_lines(spark, at("files"), ".csv")) == to_multiset(
        [("a.csv", "a"), ("a.csv", "\ufeffb")]
    )


def test_pipeline_publishes_nothing_on_row_count_mismatch(
    spark, at, inputs, monkeypatch
):
    monkeypatch.setattr(
        report_run, "rejected_rows", lambda raw_events_df: raw_events_df.limit(1)
    )
    with pytest.raises(RowCountMismatch):
        run_landing_to_report(spark, *inputs, at("run"))
    with pytest.raises(FileNotFoundError):
        published_report(spark, at("run"))


def test_completed_stages_rerun_only_when_inputs_change(spark, at, inputs):
    run_landing_to_report(spark, *inputs, at("run"))
    files_before = list_parquet_files(at("run"))
    assert run_landing_to_report(spark, *inputs, at("run")).count() == 3
    assert list_parquet_files(at("run")) == files_before

    write_parquet(make_raw_events(spark, DIRTY_ROWS[:2]), at("raw"))
    run_landing_to_report(spark, *inputs, at("run"))
    assert published_report(spark, at("run")).collect() == [
        (BASE_TIME.date(), "DE", "login", 1, 1, 0, 40)
    ]
