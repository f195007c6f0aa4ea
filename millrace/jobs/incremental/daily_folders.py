"""Incremental ingestion into a table partitioned by event day, with support for late-arriving rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
    xxhash64,
)

from millrace.functions.clock import day_of
from millrace.jobs.quality.arrivals import get_received_date_range
from millrace.operators.joins import join_null_safe
from millrace.operators.layout import FILE_PATH_COLUMN, with_file_metadata
from millrace.plans.lineage import materialise
from millrace.sources.tables import SCHEMAS, load
from millrace.storage.deliveries import append_once
from millrace.storage.rewrite import recover
from millrace.storage.scratch import create_scratch_folder


def take_in_delivery(user_events: DataFrame, delivery_id: str, table_uri: str) -> None:
    """Append a delivery to its ``event_day`` partitions exactly once.

    Existing rows are neither read nor rewritten, so a late-arriving row only adds one small file. Rows with a null
    event time share one partition. Large partitions are written by multiple tasks.
    """
    recover(user_events.sparkSession, table_uri)
    rebalanced = user_events.withColumn("event_day", day_of("event_ts")).hint(
        "rebalance", "event_day"
    )
    append_once(rebalanced, table_uri, delivery_id, partition_by=["event_day"])


def read_daily_folders(spark: SparkSession, table_uri: str) -> DataFrame:
    """Read the stored events, including the ``event_day`` partition column."""
    return spark.read.schema(f"{SCHEMAS['user_events']}, event_day date").parquet(
        table_uri
    )


def _summarise_partitions(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each partition's row count, a digest of its file paths, sizes and timestamps, and any ``extra_aggs``."""
    file_hash = when(
        col("_metadata.row_index") == 0,
        xxhash64(FILE_PATH_COLUMN, "file_bytes", "file_time"),
    )
    hashed = with_file_metadata(df).withColumn("file_hash", file_hash)
    digest = bit_xor("file_hash").alias("digest")
    return hashed.groupBy("event_day").agg(
        count("*").alias("row_count"), digest, *extra_aggs
    )


def ingest_and_diff_partitions(
    user_events: DataFrame, delivery_id: str, table_uri: str
) -> DataFrame:
    """Ingest a delivery into an existing table and report how each partition changed, based on the stored files."""
    spark = user_events.sparkSession
    before = materialise(_summarise_partitions(read_daily_folders(spark, table_uri)))
    before = before.withColumnsRenamed(
        {"row_count": "rows_before", "digest": "digest_before"}
    )
    take_in_delivery(user_events, delivery_id, table_uri)

    after = _summarise_partitions(
        read_daily_folders(spark, table_uri),
        count_distinct("user_id").alias("user_count"),
    )
    return join_null_safe(after, before, ["event_day"], "left").select(
        "event_day",
        "row_count",
        "user_count",
        (col("row_count") - coalesce("rows_before", lit(0))).alias("added_rows"),
        (~col("digest").eqNullSafe(col("digest_before"))).alias("folder_changed"),
    )


def refresh_daily_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all but the last received day of the event log, then ingest that day's rows as a new delivery."""
    user_events = load(spark, data_dir, "user_events")
    table_uri = create_scratch_folder(spark, "daily")
    _, last_day = get_received_date_range(user_events)
    is_new = day_of("received_at") == lit(last_day)
    take_in_delivery(user_events.filter(~is_new), "history", table_uri)
    return ingest_and_diff_partitions(
        user_events.filter(is_new), str(last_day), table_uri
    )
