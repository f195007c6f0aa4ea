"""Event arrival delay and volume checks."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence, when

from millrace.functions.clock import day_of
from millrace.operators.aggregates import count_by
from millrace.sources.tables import load, read_tables

_DAYS_PER_WEEK = 7


def arrival_delays(user_events: DataFrame) -> DataFrame:
    """Count each received day's rows by delay bucket, and the earlier event days affected by late-arriving data.

    This shows how long a daily report must wait for late data. Bucket upper bounds are inclusive.
    """
    delay = col("received_at") - col("event_ts")
    minute = timedelta(minutes=1)
    hour = timedelta(hours=1)
    day = timedelta(days=1)
    buckets = {
        "no_time_rows": delay.isNull(),
        "ahead_rows": delay < timedelta(0),
        "minute_rows": delay.between(timedelta(0), minute),
        "hour_rows": (delay > minute) & (delay <= hour),
        "day_rows": (delay > hour) & (delay <= day),
        "later_rows": delay > day,
    }
    day_cols = [
        day_of("received_at").alias("received_day"),
        day_of("event_ts").alias("event_day"),
    ]
    day_pair_counts = user_events.groupBy(*day_cols).agg(
        count("*").alias("row_count"),
        *[count_if(condition).alias(name) for name, condition in buckets.items()],
    )
    return day_pair_counts.groupBy("received_day").agg(
        *[F.sum(name).alias(name) for name in ["row_count", *buckets]],
        count_if(col("event_day") < col("received_day")).alias("earlier_days_touched"),
    )


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of event arrival delays per day."""
    return arrival_delays(load(spark, data_dir, "user_events"))


def get_received_date_range(user_events: DataFrame) -> tuple[date | None, date | None]:
    """Return the first and last dates on which an event was received."""
    return tuple(
        user_events.agg(
            day_of(F.min("received_at")), day_of(F.max("received_at"))
        ).first()
    )


def daily_type_counts(
    user_events: DataFrame,
    event_kinds: DataFrame,
    first_day: date | None,
    last_day: date | None,
) -> DataFrame:
    """Return ``cnt`` per catalog type and ``received_day`` from ``first_day`` to ``last_day``, filling gaps with 0."""
    days = sequence(lit(first_day).cast("date"), lit(last_day).cast("date"))
    date_spine = event_kinds.select(explode(days).alias("received_day"), "event_type")
    counts = count_by(
        user_events.withColumn("received_day", day_of("received_at")),
        date_spine.columns,
    )
    return date_spine.join(counts, date_spine.columns, "left").fillna({"cnt": 0})


def volume_verdicts(
    user_events: DataFrame, event_kinds: DataFrame, factor: float = 2
) -> DataFrame:
    """Compare each catalog type's daily count with the preceding week, starting on the eighth day of data.

    The verdict is ``spike`` above ``factor`` times that week's daily mean, ``drop`` below the mean divided by
    ``factor``, and otherwise ``normal``.
    """
    counts = daily_type_counts(
        user_events, event_kinds, *get_received_date_range(user_events)
    )
    prior_week_window = (
        Window.partitionBy("event_type")
        .orderBy("received_day")
        .rowsBetween(-_DAYS_PER_WEEK, -1)
    )
    with_prior = counts.withColumns(
        {
            "prior_week_cnt": F.sum("cnt").over(prior_week_window),
            "prior_days": count("*").over(prior_week_window),
        }
    )
    weekly_rate = col("cnt") * _DAYS_PER_WEEK
    prior_cnt = col("prior_week_cnt")
    verdict = (
        when(weekly_rate > prior_cnt * factor, "spike")
        .when(weekly_rate * factor < prior_cnt, "drop")
        .otherwise("normal")
    )
    return with_prior.filter(col("prior_days") == _DAYS_PER_WEEK).select(
        *counts.columns, prior_cnt, verdict.alias("verdict")
    )


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event type's daily volume as a spike, a drop or normal."""
    return volume_verdicts(*read_tables(spark, data_dir, "user_events", "event_kinds"))
