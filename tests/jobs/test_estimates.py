"""Check that each estimate is within its stated error bound of the exact result."""

from bisect import bisect_left, bisect_right
from math import ceil, floor, sqrt
from shutil import copytree

import pytest

from millrace.jobs.estimates.amounts import QUANTILES, approx_amount_quantiles
from millrace.jobs.estimates.distinct_users import (
    approx_distinct_users,
    write_user_sketches,
)
from millrace.jobs.estimates.previews import sample_stored_rows, sampled_country_rollup
from millrace.jobs.estimates.screens import approx_orphan_screen
from millrace.storage.parquet import write_parquet
from tests.support.frames import query_duckdb, to_multiset

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["large_sample", "sample", "odd", "empty"]
)


@parametrize_datasets
def test_distinct_users_are_within_five_percent(spark, data_dirs, tables):
    period_exprs = {
        "day": "received_at",
        "week": "date_trunc('week', received_at)",
        "all": "NULL",
    }
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {start_expr}::DATE, event_type, count(*), count(DISTINCT user_id)
            FROM user_events WHERE user_id IS NOT NULL GROUP BY ALL"""
        for grain, start_expr in period_exprs.items()
    )
    exact_counts = {
        row[:4]: row[4] for row in query_duckdb(data_dirs[tables], exact_sql)
    }
    estimates = {
        row[:4]: row[4]
        for row in approx_distinct_users(spark, data_dirs[tables]).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketch_size_is_bounded_at_high_cardinality(spark, at):
    events_df = spark.range(500_000).selectExpr(
        "id AS user_id", "'login' AS event_type", "localtimestamp() received_at"
    )
    assert len(write_user_sketches(events_df, at("sketches")).first().users) < 17_000


@parametrize_datasets
def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dirs, tables):
    exact_sql = """SELECT received_at::DATE AS day, list(amount ORDER BY amount) FROM user_transactions
               WHERE amount IS NOT NULL GROUP BY ROLLUP (day) HAVING count(*) > 0"""
    amounts_by_day = dict(query_duckdb(data_dirs[tables], exact_sql))
    rows = approx_amount_quantiles(spark, data_dirs[tables]).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (day, len(amounts)) for day, amounts in amounts_by_day.items()
    )
    for row in rows:
        amounts = amounts_by_day[row.received_day]
        for column, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[column]) + 1
            max_rank = bisect_right(amounts, row[column])
            assert max(min_rank, floor((quantile - 0.002) * len(amounts))) <= min(
                max_rank, ceil((quantile + 0.002) * len(amounts))
            )


@parametrize_datasets
def test_orphan_detection_has_no_false_positives_and_high_recall(
    strained, data_dirs, tables
):
    exact_sql = """SELECT user_id, count(*) FROM user_events ANTI JOIN user_profiles USING (user_id)
               WHERE user_id IS NOT NULL GROUP BY ALL"""
    orphans = to_multiset(query_duckdb(data_dirs[tables], exact_sql))
    flagged = to_multiset(approx_orphan_screen(strained, data_dirs[tables]))
    assert flagged <= orphans and len(flagged) >= 0.98 * len(orphans)


@parametrize_datasets
def test_sampled_rollup_is_within_six_standard_deviations(spark, data_dirs, tables):
    exact_sql = "SELECT country_id, event_type, count(*) FROM user_events JOIN user_profiles USING (user_id) GROUP BY ALL"
    exact_counts = {
        row[:2]: row[2] for row in query_duckdb(data_dirs[tables], exact_sql)
    }
    rows = sampled_country_rollup(spark, data_dirs[tables]).collect()
    assert all(
        row.sampled_rows <= exact_counts[row[:2]]
        and row.approx_cnt == 10 * row.sampled_rows
        for row in rows
    )
    estimates = {row[:2]: row.approx_cnt for row in rows}
    pairs = [(estimates.get(group, 0), count) for group, count in exact_counts.items()]
    for estimate, count in [
        *pairs,
        (sum(estimates.values()), sum(exact_counts.values())),
    ]:
        assert abs(estimate - count) <= 30 + 18 * sqrt(count)


def test_sample_depends_on_seed_but_not_on_partition_count(strained, at):
    stored_df = write_parquet(strained.range(5000, numPartitions=5), at("table"))
    sample = to_multiset(sample_stored_rows(stored_df, 0.1, seed=1))
    strained.conf.set("spark.sql.files.maxPartitionNum", 1)
    assert (
        to_multiset(sample_stored_rows(stored_df, 0.1, seed=1))
        == sample
        != to_multiset(sample_stored_rows(stored_df, 0.1, seed=2))
    )


def test_sampling_is_independent_across_same_named_files_and_ignores_table_location(
    spark, at
):
    df = spark.range(2000, numPartitions=1).selectExpr(
        "id % 100 AS place", "id DIV 100 AS folder"
    )
    sample = to_multiset(
        sample_stored_rows(write_parquet(df, at("table"), ["folder"]), 0.1, seed=1)
    )
    assert len({row_index for row_index, _ in sample}) > 70
    copytree(at("table"), at("elsewhere"))
    assert (
        to_multiset(
            sample_stored_rows(spark.read.parquet(at("elsewhere")), 0.1, seed=1)
        )
        == sample
    )
