"""Counts per user and event type. All rows are counted, nulls form their own group, and strings are matched exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from millrace.operators.aggregates import (
    count_by,
    build_descending_order,
    summarise_counts,
)
from millrace.plans.lineage import materialise
from millrace.plans.reuse import StorageMode, shared
from millrace.sources.tables import load
from millrace.storage.object_store import Bucket
from millrace.storage.parquet import write_parquet, write_sorted
from millrace.storage.scratch import create_scratch_folder

USER_AND_TYPE = ["user_id", "event_type"]


def write_event_counts(user_events: DataFrame, report_uri: str) -> DataFrame:
    """Overwrite the report of counts per user and event type, sorted by descending count."""
    return write_sorted(
        count_by(user_events, USER_AND_TYPE),
        report_uri,
        build_descending_order("cnt", USER_AND_TYPE),
    )


def event_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the counts per user and event type to scratch storage and return them."""
    return write_event_counts(
        load(spark, data_dir, "user_events"), create_scratch_folder(spark, "report")
    )


def publish_type_counts(
    user_events: DataFrame, destination_uri: str, bucket: Bucket | None = None
) -> DataFrame:
    """Overwrite the counts per event type at ``destination_uri``, an object store path or any other directory.

    ``bucket`` provides the object store's connection settings and can be omitted if the session is already configured.
    """
    if bucket:
        bucket.attach(user_events.sparkSession)
    return write_parquet(count_by(user_events, ["event_type"]), destination_uri)


def event_type_counts_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the counts per event type to scratch storage and return them."""
    return publish_type_counts(
        load(spark, data_dir, "user_events"),
        create_scratch_folder(spark, "type-counts"),
    )


def most_frequent_pairs(
    user_events: DataFrame, pairs: int = 5, keep_in: StorageMode = "both"
) -> DataFrame:
    """Return the most frequent (user, event type) pairs, with the total number of pairs as ``group_count``.

    The counts are computed once, persisted in memory, on disk or both according to ``keep_in``, and then unpersisted.
    """
    with shared(count_by(user_events, USER_AND_TYPE), keep_in) as counts:
        group_count, top_pairs = summarise_counts(counts, USER_AND_TYPE, pairs)
        return materialise(
            top_pairs.withColumn("group_count", lit(group_count).cast("bigint"))
        )


def user_event_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent (user, event type) pairs and the total number of pairs."""
    return most_frequent_pairs(load(spark, data_dir, "user_events"))
