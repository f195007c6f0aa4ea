"""Churn probability scoring per user."""

import logging
from datetime import date
from math import ceil

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    isnotnull,
    lit,
    log1p,
    sqrt,
    when,
)

from millrace.functions.clock import day_of
from millrace.jobs.quality.arrivals import get_received_date_range
from millrace.plans.lineage import materialise
from millrace.sources.tables import read_tables

log = logging.getLogger(__name__)

# Round the coefficients for reproducibility: their last digits depend on task completion order.
_COEFFICIENT_DIGITS = 5


def score_churn(
    user_events: DataFrame, user_transactions: DataFrame, horizon_days: int = 14
) -> DataFrame:
    """Return each user's probability of having no event in the log's last ``horizon_days``, and the actual outcome.

    A logistic regression is trained at an earlier cutoff: one horizon earlier, or halfway through the history if that
    is shorter than two horizons. Labels are built for several inactivity spans, with the span as a feature, so the
    model can extrapolate to a horizon longer than any it was trained on. Data received on or after the scoring cutoff
    is excluded from training and features, so ``stayed_away`` can be used for evaluation without leakage.
    """
    first_day, last_day = get_received_date_range(user_events)
    history_days = (
        0 if last_day is None else (last_day - first_day).days + 1 - horizon_days
    )
    offset_days = max(1, min(horizon_days, history_days // 2))
    snapshots = materialise(
        _build_snapshots(
            user_events, user_transactions, last_day, horizon_days, offset_days
        )
    )

    def label_snapshot(days_back: int, *spans: int) -> DataFrame:
        df = snapshots.filter(col("days_back") == days_back).withColumn(
            "span", explode(lit(sorted(set(spans))))
        )
        return df.withColumn(
            "stayed_away", coalesce(col("days_to_return") >= col("span"), lit(True))
        )

    score = _fit(
        label_snapshot(
            offset_days, ceil(offset_days / 3), ceil(2 * offset_days / 3), offset_days
        )
    )
    return label_snapshot(0, horizon_days).select(
        "user_id", "idle_days", "stayed_away", score.alias("score")
    )


def _build_snapshots(
    user_events: DataFrame,
    user_transactions: DataFrame,
    last_day: date | None,
    horizon_days: int,
    offset_days: int,
) -> DataFrame:
    """Snapshot user activity at the cutoff and ``offset_days`` before it, with the days until the next event."""

    def select_days(df: DataFrame, is_event: bool) -> DataFrame:
        return df.select(
            "user_id",
            day_of("received_at").alias("day"),
            lit(is_event).alias("is_event"),
        )

    days = (
        select_days(user_events, True)
        .union(select_days(user_transactions, False))
        .filter(isnotnull("user_id"))
        .distinct()
    )
    cutoff = date_add(lit(last_day).cast("date"), 1 - horizon_days - col("days_back"))
    with_age = days.withColumn("days_back", explode(lit([0, offset_days]))).withColumn(
        "age", datediff(cutoff, "day")
    )

    age, is_event = col("age"), col("is_event")
    is_active_day = is_event & (age > 0)
    is_paying_day = ~is_event & (age > 0)
    return (
        with_age.groupBy("user_id", "days_back")
        .agg(
            F.min(when(is_active_day, age)).alias("idle_days"),
            F.max(when(is_active_day, age)).alias("known_days"),
            count_if(is_active_day).alias("active_days"),
            count_if(is_active_day & (age <= 2 * horizon_days)).alias(
                "recent_active_days"
            ),
            count_if(is_paying_day & (age <= 2 * horizon_days)).alias(
                "recent_paying_days"
            ),
            F.min(when(is_event & (age <= 0), -age)).alias("days_to_return"),
        )
        .filter(isnotnull("idle_days"))
    )


def _build_features() -> list[Column]:
    idle_days = col("idle_days")
    active_days = col("active_days")
    # Scale by visit frequency: inactivity is a stronger churn signal for a daily user than for an occasional one.
    missed_visits = idle_days * active_days / (col("known_days") - idle_days + 7)
    counts = [
        idle_days,
        missed_visits,
        active_days,
        col("recent_active_days"),
        col("recent_paying_days"),
    ]
    return [F.log("span"), sqrt(idle_days), *map(log1p, counts)]


def _fit(train_df: DataFrame) -> Column:
    """Fit the model and return the churn probability as an expression over the snapshot columns."""
    if train_df.select("stayed_away").distinct().count() < 2:
        log.warning(
            "the history does not show both users who return and users who stay away, so nothing is learned"
        )
        return col("idle_days") / (col("idle_days") + col("span"))
    features = _build_features()
    label = col("stayed_away").cast("double")
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"), label.alias("label")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(examples)
    intercept, *weights = [
        round(float(value), _COEFFICIENT_DIGITS)
        for value in [model.intercept, *model.coefficients]
    ]
    return 1 / (
        1
        + exp(
            -sum(
                (feature * weight for feature, weight in zip(features, weights)),
                lit(intercept),
            )
        )
    )


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted two-week churn probability and the actual outcome."""
    return score_churn(
        *read_tables(spark, data_dir, "user_events", "user_transactions")
    )
