"""Synthetic tables of any size, for load testing a cluster before real data is available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.jobs.counts.events import USER_AND_TYPE
from millrace.operators.aggregates import count_by
from millrace.plans.lineage import materialise
from millrace.sources.sequence import sequence_table
from millrace.sources.tables import load


def generate_synthetic_events(
    spark: SparkSession, size: int, users: int, event_types: int
) -> DataFrame:
    """Generate ``size`` events, assigned round-robin to the given numbers of users and event types."""
    if min(users, event_types) < 1:
        raise ValueError("there must be at least one user and one event type")
    return sequence_table(
        spark,
        size,
        {"user_id": col("id") % users, "event_type": col("id") % event_types},
    )


def generate_synthetic_profiles(
    spark: SparkSession, users: int, countries: int
) -> DataFrame:
    """Generate profiles for the users in `generate_synthetic_events`, assigning countries round-robin."""
    return sequence_table(
        spark, users, {"user_id": col("id"), "country_id": col("id") % countries}
    )


def count_stand_in_events(
    spark: SparkSession, size: int, users: int = 10_000, event_types: int = 50
) -> DataFrame:
    """Count ``size`` synthetic events per user and event type, with the number of pairs as ``group_count``."""
    counts = materialise(
        count_by(
            generate_synthetic_events(spark, size, users, event_types), USER_AND_TYPE
        )
    )
    return counts.withColumn("group_count", lit(counts.count()).cast("bigint"))


def sequence_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the grouped count on a synthetic table with the same row count as the event log."""
    return count_stand_in_events(spark, load(spark, data_dir, "user_events").count())
