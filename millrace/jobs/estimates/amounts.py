"""Approximate median and tail quantiles of transaction amounts, with bounded rank error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, percentile_approx

from millrace.functions.clock import day_of
from millrace.sources.tables import load

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_amount_quantiles(
    user_transactions: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate amount quantiles per booking day, plus an overall row with a null ``received_day``.

    Each estimate is an observed amount whose rank is off by at most ``rank_error`` times the group's row count. Only
    bounded-size summaries are shuffled, never the raw amounts.
    """
    # Spark's error bound is 1 / accuracy. Use a quarter of rank_error to allow for its rounding of quantiles to ranks.
    estimates = percentile_approx(
        "amount", list(QUANTILES.values()), accuracy=int(4 / rank_error)
    )
    return (
        user_transactions.filter(isnotnull("amount"))
        .withColumn("received_day", day_of("received_at"))
        .rollup("received_day")
        .agg(
            count("*").alias("txn_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 1st, 50th, 90th and 99th percentiles of amounts per booking day and overall."""
    return estimate_amount_quantiles(load(spark, data_dir, "user_transactions"))
