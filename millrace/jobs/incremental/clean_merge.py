"""Incremental merge of landing loads into a deduplicated table of valid events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.jobs.landing.clean import rejected_rows
from millrace.jobs.landing.rules import EVENT_COLUMNS, EVENT_SCHEMA, flag_events
from millrace.operators.cleaning import split_quarantine
from millrace.sources.loads import iter_monthly_loads
from millrace.sources.tables import load
from millrace.storage.merging import (
    DEFAULT_DAYS_PER_FOLDER,
    MergeTable,
    PeriodPartitioning,
)
from millrace.storage.parquet import append_load
from millrace.storage.scratch import create_scratch_folders

_SCHEMA = f"{EVENT_SCHEMA}, first_landed_at timestamp_ntz, times_seen bigint"


def merge_landing_load(
    raw_events: DataFrame,
    load_id: str,
    valid_uri: str,
    quarantine_uri: str,
    days_per_folder: int = DEFAULT_DAYS_PER_FOLDER,
) -> None:
    """Clean one load, quarantine its invalid rows and merge the rest into the valid events table.

    The merge commits the load. A committed load is skipped on replay, and an interrupted one is reprocessed in place.
    Duplicates share an event time, so they fall in the same partition however late they arrive. Only the affected
    partitions are rewritten, before the commit, so the stored files contain no duplicates.
    """
    partitioning = PeriodPartitioning("event_ts", days_per_folder)
    table = MergeTable(
        raw_events.sparkSession,
        valid_uri,
        _SCHEMA,
        _deduplicate_events,
        partitioning,
        fold_at=0,
    )
    if table.has_load(load_id):
        return
    append_load(rejected_rows(raw_events), quarantine_uri, load_id)
    valid = split_quarantine(flag_events(raw_events, keep=["landed_at"])).valid
    table.merge(
        load_id,
        valid.withColumns({"first_landed_at": col("landed_at"), "times_seen": lit(1)}),
    )


def _deduplicate_events(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*EVENT_COLUMNS).agg(
        F.min("first_landed_at").alias("first_landed_at"),
        F.sum("times_seen").alias("times_seen"),
    )


def merged_events(spark: SparkSession, valid_uri: str) -> DataFrame:
    """Read the distinct valid events from all committed loads, with their first landing time and occurrence count."""
    return MergeTable(spark, valid_uri, _SCHEMA, _deduplicate_events).read()


def incremental_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing table in monthly loads and return the valid events table."""
    valid_uri, quarantine_uri = create_scratch_folders(spark, "valid", "quarantine")
    for load_id, batch in iter_monthly_loads(
        "landed_at", load(spark, data_dir, "raw_events")
    ):
        merge_landing_load(batch, load_id, valid_uri, quarantine_uri)
    return merged_events(spark, valid_uri)
