import subprocess
import sys
from datetime import timedelta
from pathlib import Path

import pytest

import millrace
from millrace.cli.commands import COMMANDS
from millrace.cli.main import build_parser, parse, run
from millrace.jobs.counts.sql import EVENT_TYPE_COUNTS_TO_STORE
from millrace.sources.schema_check import SchemaMismatch
from millrace.sources.tables import table_uri
from millrace.streaming.sql import STREAM_HOURLY_COUNTRY_COUNTS
from tests.support.frames import (
    query_duckdb,
    to_multiset,
    list_parquet_files,
    read_parquet_rows,
)


@pytest.fixture
def option(data_dirs):
    """Return a function that builds the CLI input option for an edge-case table."""
    return (
        lambda name: f"--{name.replace('_', '-')}={table_uri(data_dirs['odd'], name)}"
    )


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert f"millrace {command}" in capsys.readouterr().out


def test_readme_lists_every_command():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [command for command in COMMANDS if f"`{command}`" not in readme] == []


def test_options_use_job_parameter_types_and_defaults():
    assert parse(["cut-sessions", "--user-events=a"]).gap == timedelta(minutes=30)
    assert parse(["cut-sessions", "--user-events=a", "--gap=1.5h"]).gap == timedelta(
        minutes=90
    )
    assert parse(
        [
            "count-active-users",
            "--user-events=a",
            "--user-profiles=b",
            "--spans",
            "2",
            "3",
        ]
    ).spans == [2, 3]
    assert parse(
        ["orphan-events", "--user-events=a", "--user-profiles=b", "--small-lookup"]
    ).small_lookup
    assert parse(
        [
            "clean-landing",
            "--raw-events=a",
            "--valid-uri=b",
            "--quarantine-uri=c",
            "--keep-in=disk",
        ]
    ).keep_in


@pytest.mark.parametrize(
    "wrong",
    [
        "--pairs=few",
        "--keep-in=tape",
        "--s3-bucket=reports",
        "--output=data",
        "--conf=a",
    ],
)
def test_rejects_invalid_arguments(wrong):
    with pytest.raises(SystemExit, match="2"):
        parse(["most-frequent-pairs", "--user-events=data/events", wrong])


def test_rejects_missing_input():
    with pytest.raises(SystemExit, match="2"):
        parse(["most-frequent-pairs"])


def test_multi_output_job_prints_row_counts(spark, option, at, capsys):
    run(
        spark,
        parse(
            [
                "clean-landing",
                option("raw_events"),
                "--valid-uri",
                at("a"),
                "--quarantine-uri",
                at("b"),
            ]
        ),
    )
    valid_count, quarantined_count = [
        len(read_parquet_rows(list_parquet_files(at(name)))) for name in "ab"
    ]
    assert (
        capsys.readouterr().out
        == f"valid: {valid_count} rows\nquarantine: {quarantined_count} rows\n"
    )


def test_previews_or_writes_result(spark, option, at, capsys):
    command = ["most-frequent-pairs", option("user_events"), "--pairs=3"]
    run(spark, parse([*command, "--explain"]))
    stdout = capsys.readouterr().out
    assert "Physical Plan" in stdout and "|group_count|" in stdout
    run(spark, parse([*command, "--output", at("top")]))
    assert len(read_parquet_rows(list_parquet_files(at("top")))) == 3


def test_rejects_input_with_mismatched_schema(spark, data_dirs):
    with pytest.raises(SchemaMismatch):
        run(
            spark,
            parse(
                [
                    "cut-sessions",
                    "--user-events",
                    table_uri(data_dirs["odd"], "countries"),
                ]
            ),
        )


def test_s3_options_configure_bucket_endpoint(strained):
    run(
        strained,
        parse(
            [
                "count-stand-in-events",
                "--size=5",
                "--s3-bucket=reports",
                "--s3-endpoint=http://a.invalid",
            ]
        ),
    )
    assert strained.conf.get("fs.s3a.bucket.reports.endpoint") == "http://a.invalid"


def test_stream_processes_multiple_files_in_one_micro_batch(
    spark, data_dirs, option, at
):
    output_option = f"--output-uri={at('counts')}"
    input_options = [option("user_events"), option("user_profiles")]
    run(spark, parse(["hourly-counts-stream", *input_options, output_option]))
    assert len(list(Path(at("counts/commits")).glob("0*"))) == 1
    run(spark, parse(["hourly-counts-so-far", output_option, "--output", at("copy")]))
    assert to_multiset(
        read_parquet_rows(list_parquet_files(at("copy")))
    ) == to_multiset(query_duckdb(data_dirs["odd"], STREAM_HOURLY_COUNTRY_COUNTS))


def test_package_runs_as_main_module(data_dirs, option, at):
    command = [
        "publish-type-counts",
        option("user_events"),
        f"--destination-uri={at('counts')}",
    ]
    command += [
        "--conf",
        "spark.sql.parquet.compression.codec=gzip",
        "--conf",
        "spark.sql.shuffle.partitions=2",
    ]
    subprocess.run(
        [sys.executable, "-m", "millrace", *command],
        cwd=Path(millrace.__file__).parents[1],
        check=True,
    )
    assert to_multiset(
        read_parquet_rows(list_parquet_files(at("counts")))
    ) == to_multiset(query_duckdb(data_dirs["odd"], EVENT_TYPE_COUNTS_TO_STORE))
    assert all(
        path.name.endswith(".gz.parquet") for path in list_parquet_files(at("counts"))
    )
