"""Ingest CSV and JSON Lines files into the landing schema, routing malformed lines to a reject folder."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from millrace.functions.records import parse_csv_line, parse_json_line
from millrace.jobs.landing.rules import RAW_COLUMNS
from millrace.plans.lineage import Workspace
from millrace.plans.reuse import shared
from millrace.sources.tables import load
from millrace.sources.text_files import read_lines, restore_files
from millrace.storage.parquet import write_concurrently
from millrace.storage.scratch import create_scratch_folders

CSV_HEADER = ",".join(RAW_COLUMNS)


class IngestResult(NamedTuple):
    """The parsed records and malformed lines written by an ingestion run."""

    records: DataFrame
    rejects: DataFrame

    def together(self) -> DataFrame:
        """Return the union of records and rejects, flagged by ``is_malformed``."""
        rejects = self.rejects.withColumn("is_malformed", lit(True))
        return self.records.withColumn("is_malformed", lit(False)).unionByName(
            rejects, allowMissingColumns=True
        )


def ingest_csv(
    spark: SparkSession, files_uri: str, landing_uri: str, reject_uri: str
) -> IngestResult:
    """Ingest the ``.csv`` files in a folder, overwriting the landing and reject outputs.

    Header lines are skipped at any position. Records cannot span lines, so a malformed line never affects another.
    """
    lines = read_lines(spark, files_uri, ".csv").filter(col("line") != CSV_HEADER)
    return _write_records_and_rejects(
        lines, parse_csv_line("line", RAW_COLUMNS), landing_uri, reject_uri
    )


def ingest_json(
    spark: SparkSession, files_uri: str, landing_uri: str, reject_uri: str
) -> IngestResult:
    """Ingest the ``.jsonl`` files in a folder, overwriting the landing and reject outputs.

    Keys may appear in any order or be missing; unknown and nested keys are ignored.
    """
    return _write_records_and_rejects(
        read_lines(spark, files_uri, ".jsonl"),
        parse_json_line("line", RAW_COLUMNS),
        landing_uri,
        reject_uri,
    )


def _write_records_and_rejects(
    lines: DataFrame, record: Column, landing_uri: str, reject_uri: str
) -> IngestResult:
    parsed = lines.withColumn("record", record).withColumn(
        "bad_line", when(isnull("record"), col("line"))
    )
    with shared(
        parsed.select("file_name", "record.*", "bad_line"), eager=True
    ) as cached:
        records = cached.filter(isnull("bad_line")).drop("bad_line")
        rejects = cached.filter(isnotnull("bad_line")).select("file_name", "bad_line")
        return IngestResult(
            *write_concurrently([(records, landing_uri), (rejects, reject_uri)])
        )


def _ingest_archive(
    landing_lines: DataFrame, suffix: str, ingest_fn: Callable[..., IngestResult]
) -> DataFrame:
    spark = landing_lines.sparkSession
    with Workspace(spark) as workspace:
        files_uri = workspace.folder("files")
        restore_files(
            landing_lines.filter(col("file_name").endswith(suffix)), files_uri
        )
        return ingest_fn(
            spark, files_uri, *create_scratch_folders(spark, "landing", "rejects")
        ).together()


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and ingest the archived CSV files, returning one row per record or malformed line."""
    return _ingest_archive(load(spark, data_dir, "landing_lines"), ".csv", ingest_csv)


def ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and ingest the archived JSON Lines files, returning one row per record or malformed line."""
    return _ingest_archive(
        load(spark, data_dir, "landing_lines"), ".jsonl", ingest_json
    )
