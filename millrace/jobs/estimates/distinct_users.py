"""Approximate distinct user counts per event type and period, from mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
)

from millrace.functions.clock import day_of, week_start
from millrace.sources.tables import load
from millrace.storage.parquet import write_parquet
from millrace.storage.scratch import create_scratch_folder

# 2**14 registers: a sketch stays under 17 KB, with a standard error of 0.8 percent.
DEFAULT_LOG_REGISTERS = 14


def write_user_sketches(
    user_events: DataFrame, sketch_uri: str, log_registers: int = DEFAULT_LOG_REGISTERS
) -> DataFrame:
    """Write a HyperLogLog sketch of user IDs and an exact row count per received day and event type."""
    sketches = (
        user_events.filter(isnotnull("user_id"))
        .groupBy(day_of("received_at").alias("received_day"), "event_type")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("user_id", log_registers).alias("users"),
        )
    )
    return write_parquet(sketches, sketch_uri)


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into row counts and distinct user estimates per event type by day, week and overall."""
    starts = {
        "day": col("received_day"),
        "week": week_start("received_day"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    approx_users = hll_sketch_estimate(hll_union_agg("users"))
    return (
        sketches.select(inline(array(*periods)), "event_type", "row_count", "users")
        .groupBy("grain", "period_start", "event_type")
        .agg(F.sum("row_count").alias("row_count"), approx_users.alias("approx_users"))
    )


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per event type by day, week and overall, each to within 5 percent."""
    sketches = write_user_sketches(
        load(spark, data_dir, "user_events"), create_scratch_folder(spark, "sketches")
    )
    return estimate_distinct_users(sketches)
