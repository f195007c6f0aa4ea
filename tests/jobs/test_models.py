"""Validate the ML jobs against held-out labels, simple baselines and brute-force results."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise
from math import isfinite
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, datediff, desc, lit

from millrace.jobs.behaviour.visits import purchase_reach_probability
from millrace.jobs.models.churn import churn_scores, score_churn
from millrace.jobs.models.countries import infer_countries, missing_country_inference
from millrace.jobs.models.forecast import daily_volume_forecast, forecast_last_week
from millrace.jobs.models.segments import user_behaviour_segments
from millrace.jobs.models.unusual import score_transactions, unusual_transaction_scores
from millrace.jobs.quality.arrivals import get_received_date_range
from millrace.sources.tables import read_tables
from tests.support import sessions
from tests.support.frames import (
    time_at,
    query_duckdb,
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    create_table_df,
)

LAST_DAY = "(SELECT max(received_at)::DATE FROM user_events)"


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def churn(spark, data_dir):
    scores_pdf = churn_scores(spark, data_dir).toPandas()
    expected_sql = f"""SELECT user_id, min(age) FILTER (age > 0) AS idle, bool_and(age > 0)
                FROM (SELECT user_id, {LAST_DAY} - 13 - received_at::DATE AS age FROM user_events)
                WHERE user_id IS NOT NULL GROUP BY user_id HAVING idle IS NOT NULL"""
    assert to_multiset(
        scores_pdf.drop(columns="score").itertuples(index=False)
    ) == to_multiset(query_duckdb(data_dir, expected_sql))
    assert scores_pdf.score.between(0, 1).all()
    assert_beats_baselines(scores_pdf)


def assert_beats_baselines(scores_pdf, allowance=0):
    churned = scores_pdf.stayed_away
    if min(churned.sum(), len(churned) - churned.sum()) >= 200:
        assert (
            compute_roc_auc(scores_pdf.score, churned)
            > compute_roc_auc(scores_pdf.idle_days, churned) - allowance
        )
        assert ((scores_pdf.score - churned) ** 2).mean() < churned.var(ddof=0)


def countries(spark, data_dir):
    predictions = missing_country_inference(spark, data_dir).collect()
    user_countries_sql = """SELECT DISTINCT user_id, c.country_id FROM user_events LEFT JOIN user_profiles p USING (user_id)
                LEFT JOIN countries c ON c.country_id = p.country_id WHERE user_id IS NOT NULL"""
    user_countries = query_duckdb(data_dir, user_countries_sql)
    training_rows = [
        (user_id, country_id)
        for user_id, country_id in user_countries
        if country_id is not None and user_id % 5
    ]
    class_counts = Counter(country_id for _, country_id in training_rows)
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        user_countries
    ) - to_multiset(training_rows)
    assert all(row.predicted_country_id in class_counts for row in predictions)
    holdout_rows = [row for row in predictions if row.true_country_id is not None]
    if len(holdout_rows) >= 500:
        num_correct = sum(
            row.true_country_id == row.predicted_country_id for row in holdout_rows
        )
        assert num_correct > sum(
            row.true_country_id == max(class_counts, key=class_counts.get)
            for row in holdout_rows
        )


def forecast(spark, data_dir):
    rows = daily_volume_forecast(spark, data_dir).collect()
    expected_sql = f"""SELECT event_type, {LAST_DAY} - back::INT, count(*) FILTER (age = back),
                       count(*) FILTER (age BETWEEN 7 AND 34) / 28
                FROM (SELECT event_type, unnest(range(7)) AS back FROM event_kinds)
                LEFT JOIN (SELECT event_type, {LAST_DAY} - received_at::DATE AS age FROM user_events) USING (event_type)
                GROUP BY event_type, back"""
    assert_same_rows([row[:4] for row in rows], query_duckdb(data_dir, expected_sql))
    assert all(isfinite(row.forecast) and row.forecast >= 0 for row in rows)
    if sum(row.actual for row in rows) >= 10_000:
        assert (
            sum(
                abs(row.forecast - row.actual) - abs(row.baseline - row.actual)
                for row in rows
            )
            < 0
        )


def segments(spark, data_dir):
    segments_pdf = (
        user_behaviour_segments(spark, data_dir)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    categories_sql = "SELECT user_id, category FROM user_events JOIN event_kinds USING (event_type) WHERE user_id IS NOT NULL"
    events_pdf = connect_duckdb(data_dir).execute(categories_sql).df()
    counts = pd.crosstab(events_pdf.user_id, events_pdf.category)
    counts = counts[counts.sum(axis=1) >= 10]
    assert (
        segments_pdf.event_rows.to_dict() == counts.sum(axis=1).to_dict()
        and segments_pdf.segment.between(0, 4).all()
    )
    category_shares = counts.div(segments_pdf.event_rows, axis=0)

    def compute_squared_distances(cluster_labels):
        return (
            (
                category_shares
                - category_shares.groupby(cluster_labels).transform("mean")
            )
            ** 2
        ).sum(axis=1)

    assert list(segments_pdf.squared_distance) == pytest.approx(
        list(compute_squared_distances(segments_pdf.segment)), abs=1e-12
    )
    if len(segments_pdf) >= 500:
        centroid_distances = [
            ((category_shares - centroid) ** 2).sum(axis=1)
            for centroid in category_shares.groupby(segments_pdf.segment).mean().values
        ]
        assert (
            segments_pdf.squared_distance <= np.min(centroid_distances, axis=0) + 1e-12
        ).mean() >= 0.9
        quintiles = (
            (category_shares[category_shares.var().idxmax()].rank(method="first") - 1)
            * 5
            // len(category_shares)
        )
        assert (
            segments_pdf.squared_distance.sum()
            <= compute_squared_distances(quintiles).sum()
        )


def reach(spark, data_dir):
    ordered_events_sql = """SELECT DISTINCT user_id, event_ts, event_id, event_type FROM user_events
                  WHERE user_id IS NOT NULL AND event_ts IS NOT NULL AND event_type IS NOT NULL ORDER BY ALL"""
    events = query_duckdb(data_dir, ordered_events_sql)
    event_counts = Counter(event[3] for event in events)
    transition_counts = Counter(
        (prev[3], curr[3])
        for prev, curr in pairwise(events)
        if prev[0] == curr[0] and curr[1] - prev[1] <= timedelta(minutes=30)
    )
    probabilities = Counter()
    for _ in range(2000):
        prev_probabilities, probabilities = probabilities, Counter(purchase=1.0)
        for (from_type, to_type), count in transition_counts.items():
            if from_type != "purchase":
                probabilities[from_type] += (
                    count / event_counts[from_type] * prev_probabilities[to_type]
                )
    expected = [
        (event_type, count, float(probabilities[event_type]))
        for event_type, count in event_counts.items()
    ]
    assert_same_rows(purchase_reach_probability(spark, data_dir).collect(), expected)


def unusual(spark, data_dir):
    rows = unusual_transaction_scores(spark, data_dir).collect()
    assert to_multiset(row[:1] for row in rows) == to_multiset(
        query_duckdb(data_dir, "SELECT txn_id FROM user_transactions")
    )
    assert all(isfinite(row.score) and row.score >= 0 for row in rows)
    if len(rows) >= 10_000:
        assert sum(row.is_unusual for row in rows) < 0.03 * len(rows)
        data_entry_errors = [row for row in rows if abs(row.amount or 0) > 2**31]
        assert data_entry_errors and all(row.is_unusual for row in data_entry_errors)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs):
    def run_check(check, tables):
        check(
            (
                sessions.create_stress_session(spark)
                if tables == "odd"
                else spark.newSession()
            ),
            data_dirs[tables],
        )

    yield from sessions.run_cases_concurrently(request, run_check)


@pytest.mark.parametrize("tables", ["large_sample", "sample", "odd", "empty"])
@pytest.mark.parametrize(
    "check", [churn, countries, forecast, segments, reach, unusual]
)
def test_model_matches_reference_and_beats_baseline_given_enough_data(
    outcomes, check, tables
):
    outcomes[check, tables].result()


def downsample_last_days(df, days):
    _, last_day = get_received_date_range(df)
    return df.where(
        (datediff(lit(last_day), "received_at") >= days) | (col("user_id") % 3 == 0)
    )


def test_churn_scores_ignore_data_after_cutoff(spark, data_dirs):
    input_dfs = read_tables(
        spark, data_dirs["sample"], "user_events", "user_transactions"
    )
    downsampled_dfs = [downsample_last_days(df, 14) for df in input_dfs]
    assert to_multiset(score_churn(*input_dfs).drop("stayed_away")) == to_multiset(
        score_churn(*downsampled_dfs).drop("stayed_away")
    )


def test_forecast_ignores_data_from_holdout_week(spark, data_dirs):
    events_df, event_kinds_df = read_tables(
        spark, data_dirs["sample"], "user_events", "event_kinds"
    )
    downsampled_forecast_df = forecast_last_week(
        downsample_last_days(events_df, 7), event_kinds_df
    )
    assert to_multiset(
        forecast_last_week(events_df, event_kinds_df).drop("actual")
    ) == to_multiset(downsampled_forecast_df.drop("actual"))


def test_country_predictions_ignore_holdout_labels(spark, data_dirs):
    events_df, profiles_df, countries_df = read_tables(
        spark, data_dirs["sample"], "user_events", "user_profiles", "countries"
    )
    masked_predictions_df = infer_countries(
        events_df, profiles_df.where(col("user_id") % 5 != 0), countries_df
    ).drop("true_country_id")
    assert to_multiset(
        infer_countries(events_df, profiles_df, countries_df).drop("true_country_id")
    ) == to_multiset(masked_predictions_df)


def test_segments_are_deterministic_across_spark_sessions(spark, strained, data_dirs):
    strained.conf.set("spark.sql.shuffle.partitions", 7)
    default_result, stress_result = [
        to_multiset(user_behaviour_segments(session, data_dirs["sample"]))
        for session in (spark, strained)
    ]
    assert default_result == stress_result


def test_injected_anomalies_score_highest_with_expected_reasons(spark):
    rng = Random(6)
    normal_rows = [
        (
            user_id,
            time_at(days=day, hours=user_id),
            (1 + user_id % 2 * 200) * rng.randrange(400, 600),
        )
        for user_id in range(12)
        for day in range(60)
    ]
    anomalies_by_reason = {
        "amount": (0, time_at(days=60), 100_000),
        "time": (2, time_at(days=60, hours=14), 500),
        "pace": (4, time_at(days=59, hours=4, seconds=1), 500),
    }
    rows = [
        (txn_id, user_id, str(ts), amount)
        for txn_id, (user_id, ts, amount) in enumerate(
            [*anomalies_by_reason.values(), *normal_rows]
        )
    ]
    scored_df = score_transactions(
        create_table_df(spark, "user_transactions", "txn_id user_id ts amount", rows)
    )
    top_anomalies_df = (
        scored_df.orderBy(desc("score")).limit(3).select("txn_id", "main_reason")
    )
    assert dict(top_anomalies_df.collect()) == dict(enumerate(anomalies_by_reason))


@pytest.mark.parametrize("days", [21, 28])
def test_churn_model_trains_on_history_shorter_than_two_horizons(
    spark, data_dirs, days
):
    input_dfs = read_tables(
        spark, data_dirs["large_sample"], "user_events", "user_transactions"
    )
    is_recent = col("received_at").cast("date") > get_received_date_range(input_dfs[0])[
        1
    ] - timedelta(days=days)
    scores_pdf = score_churn(*[df.where(is_recent) for df in input_dfs]).toPandas()
    assert 200 <= scores_pdf.stayed_away.sum() <= len(scores_pdf) - 200
    assert_beats_baselines(scores_pdf, allowance=0.02)


def test_oldest_of_twenty_weeks_affects_forecast(spark):
    def compute_forecast(day_offsets):
        events_df = create_table_df(
            spark,
            "user_events",
            "event_type received_at",
            [("login", time_at(days=day)) for day in day_offsets],
        )
        return [
            row.forecast
            for row in sorted(forecast_last_week(events_df, event_kinds_df).collect())
        ]

    event_kinds_df = create_table_df(spark, "event_kinds", "event_type", [("login",)])
    assert (
        compute_forecast(range(140)) == [1] * 7
        and compute_forecast([*range(140), *[0] * 50])[0] > 1.1
    )
