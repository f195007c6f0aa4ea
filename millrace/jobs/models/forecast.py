"""One-week forecast of daily event counts, backtested against actuals."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    floor,
    lit,
    pmod,
    try_divide,
    when,
)

from millrace.functions.columns import sum_or_zero
from millrace.jobs.quality.arrivals import daily_type_counts, get_received_date_range
from millrace.sources.tables import empty_table, read_tables

_SCHEMA = "event_type string, received_day date, actual bigint, baseline double, forecast double"
_DAYS_PER_WEEK = 7
_BASELINE_DAYS = 28
# Events per weekday at which a type's own weekday seasonality and the pooled seasonality have equal weight.
_POOLING_EVENTS = 2_000


def forecast_last_week(
    user_events: DataFrame, event_kinds: DataFrame, half_life_weeks: float = 12
) -> DataFrame:
    """Forecast each catalog type's counts for the log's last seven days from all preceding days.

    The forecast is the type's recent daily mean times a weekday factor, estimated with exponentially decaying weights
    that halve every ``half_life_weeks``. Factors for rare types are shrunk towards the pooled factors of all types.
    ``baseline`` is the unweighted mean of the preceding 28 days, included for comparison.
    """
    first_day, last_day = get_received_date_range(user_events)
    if last_day is None:
        return empty_table(user_events.sparkSession, _SCHEMA)
    test_start = last_day - timedelta(days=_DAYS_PER_WEEK - 1)
    counts = daily_type_counts(
        user_events, event_kinds, min(first_day, test_start), last_day
    )

    age = datediff(lit(test_start), "received_day")
    cnt = col("cnt")
    is_recent = age.between(1, _BASELINE_DAYS)
    # Cast the weights to decimal so that their sum does not depend on the order of addition.
    weight = when(
        age > 0, F.pow(0.5, floor((age - 1) / _DAYS_PER_WEEK) / half_life_weeks)
    ).cast("decimal(10, 9)")
    # Map each historical day to the test day with the same weekday, giving seven rows per type.
    test_day = date_add(lit(test_start), pmod(-age, lit(_DAYS_PER_WEEK))).alias(
        "test_day"
    )
    weekday_stats = counts.groupBy("event_type", test_day).agg(
        sum_or_zero(when(age <= 0, cnt)).alias("actual"),
        sum_or_zero(weight * cnt).cast("double").alias("past_events"),
        sum_or_zero(weight).cast("double").alias("past_days"),
        sum_or_zero(when(is_recent, cnt)).alias("recent_events"),
        count_if(is_recent).alias("recent_days"),
    )

    type_window = Window.partitionBy("event_type")
    weekday_window = Window.partitionBy("test_day")
    sum_cols = ["past_events", "past_days", "recent_events", "recent_days"]
    weekday_stats = weekday_stats.withColumns(
        {f"type_{name}": F.sum(name).over(type_window) for name in sum_cols}
    )
    weekday_share = try_divide("past_days", "type_past_days")
    expected_if_uniform = F.sum("type_past_events").over(weekday_window) * weekday_share
    pooled_factor = try_divide(
        F.sum("past_events").over(weekday_window), expected_if_uniform
    )
    smoothed_events = col("past_events") + _POOLING_EVENTS * coalesce(
        pooled_factor, lit(1.0)
    )
    weekday_factor = smoothed_events / (
        col("type_past_events") * weekday_share + _POOLING_EVENTS
    )
    level = try_divide("type_recent_events", "type_recent_days")
    return weekday_stats.select(
        "event_type",
        col("test_day").alias("received_day"),
        "actual",
        (col("type_recent_events") / _BASELINE_DAYS).alias("baseline"),
        F.round(coalesce(level * weekday_factor, lit(0.0)), 6).alias("forecast"),
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast, baseline and actual count per event type for each of the last seven days."""
    return forecast_last_week(
        *read_tables(spark, data_dir, "user_events", "event_kinds")
    )
