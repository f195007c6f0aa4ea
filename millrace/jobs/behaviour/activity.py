"""User activity and retention metrics.

Each job first reduces the event log to one row per user and day or week. Per-user window partitions are therefore
bounded by the date range, regardless of how many events a user has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    struct,
    when,
)

from millrace.functions.clock import day_of, week_start
from millrace.functions.columns import all_not_null, sum_or_zero
from millrace.jobs.enrichment.lookups import with_category
from millrace.operators.aggregates import count_by
from millrace.sources.tables import load, read_tables

CATEGORIES = ("account", "browse", "find", "commerce", "social", "support")


def count_active_users(
    user_events: DataFrame, user_profiles: DataFrame, spans: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count exact distinct users over the trailing ``n`` days as ``users_<n>d``, per country and day with activity.

    Each active day opens an interval that ends when the span expires or on the user's next active day. A user's
    intervals never overlap, so a running sum of starts minus ends equals the distinct count.
    """
    valid_events = user_events.filter(all_not_null("user_id", "event_ts"))
    user_days = valid_events.select(
        "user_id", day_of("event_ts").alias("day")
    ).distinct()
    gap_days = datediff(
        lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    joined = user_days.withColumn("pause", least(gap_days, lit(max(spans)))).join(
        user_profiles, "user_id", "left"
    )
    intervals = count_by(joined, ["country_id", "day", "pause"], "users")

    def build_boundary(day: Column, ends_span: int) -> Column:
        return struct(day.alias("event_day"), lit(ends_span).alias("ends_span"))

    def sum_users(span: int) -> Column:
        return sum_or_zero(when(col("ends_span") == span, col("users")))

    end_boundaries = [
        build_boundary(date_add("day", least("pause", lit(span))), span)
        for span in spans
    ]
    deltas = (
        intervals.select(
            "country_id",
            "users",
            inline(array(build_boundary(col("day"), 0), *end_boundaries)),
        )
        .groupBy("event_day", "country_id")
        .agg(
            sum_users(0).alias("starts"),
            *[sum_users(span).alias(f"ends_{span}") for span in spans],
        )
    )
    window = Window.partitionBy("country_id").orderBy("event_day")
    active_counts = {
        f"users_{span}d": F.sum(col("starts") - col(f"ends_{span}")).over(window)
        for span in spans
    }
    return (
        deltas.withColumns(active_counts)
        .filter(col("starts") > 0)
        .select("event_day", "country_id", *active_counts)
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 1-, 7- and 28-day active user counts per country."""
    return count_active_users(
        *read_tables(spark, data_dir, "user_events", "user_profiles")
    )


def retention_by_cohort(user_events: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week and compute each cohort's weekly retention.

    Weeks start on Monday and are based on ``received_at``, since device clocks can be wrong.
    """
    user_weeks = user_events.filter(isnotnull("user_id")).select(
        "user_id", week_start("received_at").alias("week")
    )
    cohorts = user_weeks.distinct().withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    with_week_offset = cohorts.withColumn(
        "weeks_since", (datediff("week", "cohort_week") / 7).cast("int")
    )
    return (
        count_by(with_week_offset, ["cohort_week", "weeks_since"], "active_users")
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each weekly cohort in each subsequent week."""
    return retention_by_cohort(load(spark, data_dir, "user_events"))


def summarise_users(
    user_profiles: DataFrame,
    user_events: DataFrame,
    user_transactions: DataFrame,
    event_kinds: DataFrame,
) -> DataFrame:
    """Summarise event counts by category, active days, last seen time and spend for every known user, active or not."""
    category = when(col("category").isin(*CATEGORIES), col("category")).otherwise(
        "other"
    )
    count_exprs = {"event_rows": count("*")}
    count_exprs |= {
        f"{name}_rows": count_if(col("category") == name)
        for name in (*CATEGORIES, "other")
    }
    activity = (
        with_category(user_events, event_kinds)
        .withColumn("category", category)
        .groupBy("user_id", day_of("received_at"))
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max("received_at").alias("last_seen"),
        )
        .groupBy("user_id")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            count("*").alias("active_days"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    spend = user_transactions.groupBy("user_id").agg(
        count("*").alias("txn_rows"), F.sum("amount").alias("net_amount")
    )
    return (
        user_profiles.select("user_id", "country")
        .join(activity, "user_id", "left")
        .join(spend, "user_id", "left")
        .fillna(0, [*count_exprs, "active_days", "txn_rows", "net_amount"])
    )


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity and spend metrics for every known user."""
    tables = read_tables(
        spark,
        data_dir,
        "user_profiles",
        "user_events",
        "user_transactions",
        "event_kinds",
    )
    return summarise_users(*tables)
