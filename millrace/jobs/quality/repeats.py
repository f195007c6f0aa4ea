"""Deduplication of redelivered events and event bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from millrace.functions.columns import all_not_null
from millrace.operators.cleaning import deduplicate
from millrace.operators.sessions import END, START, sessionise
from millrace.sources.tables import load


def first_deliveries(user_events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id``, keeping the earliest received row intact and adding a ``deliveries`` count."""
    order_cols = ["received_at", "user_id", "event_type", "event_ts", "device_id"]
    return deduplicate(user_events, ["event_id"], order_cols, count_as="deliveries")


def dedup_event_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events, keeping the first delivery."""
    return first_deliveries(load(spark, data_dir, "user_events"))


def event_bursts(
    user_events: DataFrame, gap: timedelta = timedelta(seconds=2)
) -> DataFrame:
    """Collapse double taps and retries: consecutive events with the same user and type, at most ``gap`` apart.

    Each burst keeps the minimum ``event_id`` at its earliest timestamp. An isolated event forms its own burst.
    """
    keys = ["user_id", "event_type"]
    events = user_events.filter(all_not_null(*keys, "event_ts")).select(
        *keys,
        "event_ts",
        struct("event_ts", "event_id").alias("first"),
        lit(1).alias("row_count")
    )
    bursts = sessionise(
        events, keys, "event_ts", gap, {"first": F.min, "row_count": F.sum}
    )
    renamed = bursts.withColumnsRenamed({START: "first_ts", END: "last_ts"})
    return renamed.select(*keys, "first_ts", "last_ts", "first.event_id", "row_count")


def collapse_event_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per burst of closely spaced events with the same user and event type."""
    return event_bursts(load(spark, data_dir, "user_events"))
