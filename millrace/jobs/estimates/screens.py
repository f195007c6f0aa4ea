"""Detection of heavy hitters and unknown users in the event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from millrace.operators.aggregates import count_by
from millrace.operators.heavy_hitters import heavy_hitters
from millrace.operators.key_filter import find_definitely_absent, write_key_filter
from millrace.sources.tables import load
from millrace.storage.scratch import create_scratch_folder


def find_heavy_users(user_events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users with at least ``min_share`` of the events with a non-null ``user_id``, without counting every user."""
    return heavy_hitters(user_events, "user_id", min_share).withColumnRenamed(
        "key_rows", "approx_rows"
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter users that would skew joins and windows."""
    return find_heavy_users(load(spark, data_dir, "user_events"))


def write_user_filter(user_profiles: DataFrame, filter_uri: str) -> None:
    """Write a reusable Bloom filter of the lookup's user IDs, using under three bytes per user."""
    write_key_filter(user_profiles, "user_id", filter_uri)


def screen_unknown_users(user_events: DataFrame, filter_uri: str) -> DataFrame:
    """Return users absent from the stored Bloom filter, with their ``event_rows``, without reading the lookup.

    Known users are never flagged. About 1 in 2,000 unknown users is missed due to Bloom filter false positives.
    """
    per_user = count_by(
        user_events.filter(isnotnull("user_id")), ["user_id"], "event_rows"
    )
    return find_definitely_absent(per_user, "user_id", filter_uri)


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a Bloom filter to find users in the event log that are definitely missing from the lookup."""
    filter_uri = create_scratch_folder(spark, "user-filter")
    write_user_filter(load(spark, data_dir, "user_profiles"), filter_uri)
    return screen_unknown_users(load(spark, data_dir, "user_events"), filter_uri)
