"""Incrementally aggregate an event stream into hourly counts per country and event type."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.clock import floor_time
from millrace.operators.joins import join_rollup, prefilter_by_keys
from millrace.plans.sizing import is_auto_broadcastable
from millrace.sources.tables import load
from millrace.storage.merging import MergeTable, PeriodPartitioning
from millrace.storage.scratch import create_scratch_folder
from millrace.streaming.replay import replay
from millrace.streaming.runner import StreamJob, batch_writer
from millrace.streaming.timeliness import is_timely

_GROUP_KEYS = ["hour_start", "country_id", "event_type"]


def _table(spark: SparkSession, output_uri: str) -> MergeTable:
    """Return the counts table, partitioned by day so that a batch rewrites only the affected days."""
    schema = (
        "hour_start timestamp_ntz, country_id bigint, event_type string, cnt bigint"
    )
    return MergeTable(
        spark,
        output_uri,
        schema,
        _sum_counts,
        PeriodPartitioning("hour_start"),
        fold_at=0,
    )


def hourly_counts_stream(
    user_events: DataFrame, user_profiles: DataFrame, output_uri: str
) -> StreamJob:
    """Maintain a table of timely event counts for known users, grouped by hour, country and event type.

    Each batch's counts are added to the stored totals, so a late row updates its hour and no other state is needed.
    A lookup table too large to broadcast is filtered to the batch's users before the shuffle.
    """
    hour_start = floor_time("event_ts", timedelta(hours=1)).alias("hour_start")
    timely_events = user_events.filter(is_timely()).select(
        "user_id", "event_type", hour_start
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        lookup = user_profiles.select("user_id", "country_id")
        if not is_auto_broadcastable(lookup):
            lookup = prefilter_by_keys(lookup, batch_df.select("user_id"))
        _table(batch_df.sparkSession, output_uri).merge(
            load_id, join_rollup(batch_df, lookup, "user_id", _GROUP_KEYS)
        )

    return StreamJob(
        user_events.sparkSession,
        [batch_writer(timely_events, output_uri, process_batch)],
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_KEYS).agg(F.sum("cnt").alias("cnt"))


def hourly_counts_so_far(spark: SparkSession, output_uri: str) -> DataFrame:
    """Return the current counts per hour, country and event type."""
    return _table(spark, output_uri).read()


def stream_hourly_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log and return the resulting hourly counts."""
    user_profiles = load(spark, data_dir, "user_profiles")
    output_uri = create_scratch_folder(spark, "hourly")
    replay(
        spark,
        data_dir,
        ["user_events"],
        lambda events: hourly_counts_stream(events, user_profiles, output_uri),
    )
    return hourly_counts_so_far(spark, output_uri)
