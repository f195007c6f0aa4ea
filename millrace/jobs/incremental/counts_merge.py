"""Counts per user and event type, updated incrementally without reprocessing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from millrace.jobs.counts.events import USER_AND_TYPE
from millrace.sources.loads import iter_monthly_loads
from millrace.sources.tables import load
from millrace.storage.merging import DEFAULT_COMPACTION_THRESHOLD, MergeTable
from millrace.storage.scratch import create_scratch_folder


def _table(
    spark: SparkSession, uri: str, fold_at: float = DEFAULT_COMPACTION_THRESHOLD
) -> MergeTable:
    """Open the counts table, which also tracks each pair's latest received time and how many loads contained it."""
    schema = "user_id bigint, event_type string, cnt bigint, last_received_at timestamp_ntz, loads bigint"
    return MergeTable(spark, uri, schema, _merge_counts, fold_at=fold_at)


def merge_event_counts(
    user_events: DataFrame,
    load_id: str,
    counts_uri: str,
    fold_at: float = DEFAULT_COMPACTION_THRESHOLD,
) -> None:
    """Upsert one load's counts exactly once, incrementing existing pairs and inserting new ones.

    The table is compacted only when its accumulated changes exceed the fraction ``fold_at`` of its size.
    """
    counts = user_events.groupBy(*USER_AND_TYPE).agg(
        count("*").alias("cnt"),
        F.max("received_at").alias("last_received_at"),
        lit(1).alias("loads"),
    )
    _table(user_events.sparkSession, counts_uri, fold_at).merge(load_id, counts)


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*USER_AND_TYPE).agg(
        F.sum("cnt").alias("cnt"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("loads").alias("loads"),
    )


def merged_counts(spark: SparkSession, counts_uri: str) -> DataFrame:
    """Read the counts per user and event type across all committed loads."""
    return _table(spark, counts_uri).read()


def incremental_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event log in monthly loads and return the counts table."""
    counts_uri = create_scratch_folder(spark, "counts")
    for load_id, batch in iter_monthly_loads(
        "received_at", load(spark, data_dir, "user_events")
    ):
        merge_event_counts(batch, load_id, counts_uri)
    return merged_counts(spark, counts_uri)
