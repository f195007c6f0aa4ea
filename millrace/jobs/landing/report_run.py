"""Resumable end-to-end pipeline: clean, quarantine, deduplicate, enrich, aggregate and publish."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from millrace.functions.clock import day_of
from millrace.functions.columns import sum_or_zero
from millrace.jobs.landing.clean import rejected_rows
from millrace.jobs.landing.rules import EVENT_COLUMNS, flag_events
from millrace.operators.cleaning import deduplicate, split_quarantine
from millrace.operators.joins import enrich
from millrace.plans.stages import fingerprint, read_stage, run_stage
from millrace.session import run_concurrently
from millrace.sources.schema_check import validate_schema
from millrace.sources.tables import read_table, table_uri
from millrace.storage import files
from millrace.storage.rewrite import RowCountMismatch
from millrace.storage.scratch import create_scratch_folder


def run_landing_to_report(
    spark: SparkSession, raw_events_uri: str, user_profiles_uri: str, output_root: str
) -> DataFrame:
    """Write ``valid``, ``quarantine``, ``enriched`` and ``report`` under ``output_root``, and return the report.

    Stages already completed for the same input files are skipped. Nothing is written if any input file fails schema
    validation, and the report is published only if the row counts reconcile with the input.
    """
    validate_schema(spark, raw_events_uri, "raw_events")
    validate_schema(spark, user_profiles_uri, "user_profiles")
    input_fingerprint = fingerprint(spark, raw_events_uri, user_profiles_uri)
    raw_events = read_table(spark, raw_events_uri, "raw_events")
    user_profiles = read_table(spark, user_profiles_uri, "user_profiles")

    def run_named_stage(name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        return run_stage(
            spark, files.join(output_root, name), input_fingerprint, build_fn
        )

    valid, quarantine = run_concurrently(
        spark,
        lambda: run_named_stage("valid", lambda: _deduplicate_valid_events(raw_events)),
        lambda: run_named_stage("quarantine", lambda: rejected_rows(raw_events)),
    )
    enriched = run_named_stage("enriched", lambda: _with_country(valid, user_profiles))

    def reconcile_and_build_report() -> DataFrame:
        _reconcile_row_counts(raw_events, valid, quarantine)
        return _build_daily_report(enriched)

    return run_named_stage("report", reconcile_and_build_report)


def published_report(spark: SparkSession, output_root: str) -> DataFrame:
    """Read the report under ``output_root``, raising ``FileNotFoundError`` if it is missing or incomplete."""
    report = read_stage(spark, files.join(output_root, "report"))
    if report is None:
        raise FileNotFoundError(f"no complete report under {output_root}")
    return report


def _deduplicate_valid_events(raw_events: DataFrame) -> DataFrame:
    return deduplicate(
        split_quarantine(flag_events(raw_events)).valid,
        EVENT_COLUMNS,
        count_as="copies",
    )


def _with_country(valid: DataFrame, user_profiles: DataFrame) -> DataFrame:
    lookup = user_profiles.select("user_id", "country", lit(False).alias("is_orphan"))
    return enrich(valid.select(*EVENT_COLUMNS), lookup, "user_id").fillna(
        {"is_orphan": True}
    )


def _reconcile_row_counts(
    raw_events: DataFrame, valid: DataFrame, quarantine: DataFrame
) -> None:
    valid_stats = valid.agg(count("*"), sum_or_zero(col("copies") - 1))
    counts = run_concurrently(
        valid.sparkSession, valid_stats.first, quarantine.count, raw_events.count
    )
    (valid_count, duplicate_count), quarantined_count, raw_count = counts
    if valid_count + duplicate_count + quarantined_count != raw_count:
        raise RowCountMismatch(
            f"{valid_count} kept, {duplicate_count} duplicate and {quarantined_count} quarantined of {raw_count} rows"
        )


def _build_daily_report(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy(
        day_of("event_ts").alias("event_day"), "country", "event_type"
    ).agg(
        count("*").alias("cnt"),
        count_distinct("user_id").alias("user_count"),
        count_if("is_orphan").alias("orphan_rows"),
        F.sum("amount").alias("total_amount"),
    )


def landing_to_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return the report of clean events by day, country and event type."""
    input_uris = table_uri(data_dir, "raw_events"), table_uri(data_dir, "user_profiles")
    return run_landing_to_report(
        spark, *input_uris, create_scratch_folder(spark, "run")
    )
