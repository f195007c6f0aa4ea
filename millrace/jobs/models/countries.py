"""Country inference from users' hourly activity and shared devices.

The model is naive Bayes. Active hours are predictive because countries lie in different time zones, and users who
share a primary device usually belong to the same household.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    isnotnull,
    least,
    lit,
    log,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from millrace.functions.clock import day_of
from millrace.functions.columns import all_not_null, typed_literal, sum_or_zero
from millrace.operators.aggregates import count_by
from millrace.operators.joins import enrich
from millrace.plans.lineage import materialise
from millrace.sources.tables import read_tables

_HOURS = 24
# Cap each user's weight at this many visits so that a shared account cannot dominate a country's hourly distribution.
_MAX_USER_WEIGHT = 30
_SMOOTHING_VISITS_PER_HOUR = 1.0
_MODEL_TYPE = (
    "array<struct<country_id: bigint, prior: double, log_hours: array<double>>>"
)


def infer_countries(
    user_events: DataFrame,
    user_profiles: DataFrame,
    countries: DataFrame,
    hold_out_every: int = 5,
) -> DataFrame:
    """Predict the country of every active user whose country is missing or not in ``countries``.

    Users whose id is divisible by ``hold_out_every`` form a holdout set. They are excluded from training and returned
    with both a prediction and their ``true_country_id``, so accuracy can be measured on every run.
    """
    valid_profiles = enrich(
        user_profiles,
        countries.select("country_id"),
        "country_id",
        "left_semi",
        small_lookup=True,
    )
    identified_events = user_events.filter(isnotnull("user_id"))
    users = materialise(
        _build_hourly_activity(identified_events)
        .join(_get_primary_devices(identified_events), "user_id", "left")
        .join(valid_profiles.select("user_id", "country_id"), "user_id", "left")
    )
    is_train = isnotnull("country_id") & (col("user_id") % hold_out_every != 0)
    train_df = users.filter(is_train)

    model = _fit_hours(train_df)
    households = _aggregate_households(train_df)
    prediction = _predict_country(
        typed_literal(model, _MODEL_TYPE), _estimate_household_weight(households, model)
    )
    scoring_df = enrich(users.filter(~is_train), households, "device_id")
    return scoring_df.select(
        "user_id",
        col("country_id").alias("true_country_id"),
        prediction.alias("predicted_country_id"),
    )


def _build_hourly_activity(user_events: DataFrame) -> DataFrame:
    """Build each user's ``hours`` histogram of active days per hour, scaled to sum to at most `_MAX_USER_WEIGHT`."""
    visits = user_events.select(
        "user_id", day_of("received_at"), F.hour("received_at").alias("hour")
    ).distinct()
    hourly_counts = visits.groupBy("user_id").agg(
        array(*[count_if(col("hour") == hour) for hour in range(_HOURS)]).alias(
            "visits"
        ),
        least(lit(1.0), _MAX_USER_WEIGHT / F.count("*")).alias("scale"),
    )
    return hourly_counts.select(
        "user_id",
        transform("visits", lambda count: count * col("scale")).alias("hours"),
    )


def _get_primary_devices(user_events: DataFrame) -> DataFrame:
    device_counts = count_by(
        user_events.filter(isnotnull("device_id")), ["user_id", "device_id"]
    )
    return device_counts.groupBy("user_id").agg(
        F.max(struct("cnt", "device_id"))["device_id"].alias("device_id")
    )


def _fit_hours(train_df: DataFrame) -> list[dict]:
    """Estimate the prior and smoothed hourly log-probabilities for each country in the training set."""
    # Sum as decimals so that the result does not depend on the order of addition.
    hourly_sums = [
        F.sum(col("hours")[hour].cast("decimal(8,4)")).cast("double")
        for hour in range(_HOURS)
    ]
    rows = sorted(
        train_df.groupBy("country_id").agg(F.count("*"), array(*hourly_sums)).collect()
    )
    total_users = sum(user_count for _, user_count, _ in rows)
    model = []
    for country_id, user_count, visits in rows:
        smoothed = np.array(visits) + _SMOOTHING_VISITS_PER_HOUR
        log_probs = np.log(smoothed / smoothed.sum()).tolist()
        model.append(
            {
                "country_id": country_id,
                "prior": user_count / total_users,
                "log_hours": log_probs,
            }
        )
    return model


def _aggregate_households(train_df: DataFrame) -> DataFrame:
    """Count each primary device's training users, in total and by country, and their ordered same-country pairs."""
    country_counts = count_by(
        train_df.filter(all_not_null("device_id")), ["device_id", "country_id"]
    )
    return country_counts.groupBy("device_id").agg(
        F.sum("cnt").alias("members"),
        map_from_entries(collect_list(struct("country_id", "cnt"))).alias(
            "members_by_country"
        ),
        F.sum(col("cnt") * (col("cnt") - 1)).alias("agreeing_pairs"),
    )


def _estimate_household_weight(households: DataFrame, model: list[dict]) -> float:
    """Estimate the probability that users sharing a primary device share a country, corrected for chance agreement."""
    agreeing_members = (col("agreeing_pairs") / (col("members") - 1)).cast(
        "decimal(20,4)"
    )
    shared_devices = households.filter(col("members") > 1)
    total_agreeing, total_members = shared_devices.agg(
        sum_or_zero(agreeing_members), sum_or_zero("members")
    ).first()
    chance_agreement = sum(country["prior"] ** 2 for country in model)
    # A pseudocount of one disagreeing member keeps the weight below 1, so no country gets zero probability.
    agreement = float(total_agreeing) / (total_members + 1)
    return (
        (agreement - chance_agreement) / (1 - chance_agreement)
        if agreement > chance_agreement
        else 0.0
    )


def _predict_country(model: Column, household_weight: float) -> Column:
    def score_country(country: Column) -> Column:
        hourly_terms = zip_with(
            "hours", country["log_hours"], lambda visits, log_prob: visits * log_prob
        )
        log_likelihood = aggregate(hourly_terms, lit(0.0), lambda acc, x: acc + x)
        household_share = try_element_at(
            "members_by_country", country["country_id"]
        ) / col("members")
        prior = (1 - household_weight) * country["prior"] + household_weight * coalesce(
            household_share, lit(0.0)
        )
        return struct(
            (log(prior) + log_likelihood).alias("score"),
            country["country_id"].alias("country_id"),
        )

    return array_max(transform(model, score_country))["country_id"]


def missing_country_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country for users without one and for a 20% holdout of the remaining users."""
    return infer_countries(
        *read_tables(spark, data_dir, "user_events", "user_profiles", "countries")
    )
