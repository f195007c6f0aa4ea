"""Spend rankings and value scores across all paying users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from millrace.functions.clock import epoch_micros
from millrace.functions.columns import all_not_null
from millrace.jobs.ledger.history import get_timestamped_transactions
from millrace.operators.folds import RowNumber, RunningSum
from millrace.operators.quantiles import exact_percentiles
from millrace.operators.sliced_window import SlicedWindow
from millrace.plans.lineage import materialise
from millrace.sources.tables import load

_QUINTILES = (20, 40, 60, 80)


def compute_net_spend(user_transactions: DataFrame) -> DataFrame:
    """Compute ``net_amount`` (including refunds) and ``txn_count`` per user, ignoring null amounts."""
    valid_txns = user_transactions.filter(all_not_null("user_id", "amount"))
    return valid_txns.groupBy("user_id").agg(
        F.sum("amount").alias("net_amount"), count("*").alias("txn_count")
    )


def rank_all_spenders(user_transactions: DataFrame) -> DataFrame:
    """Rank users with positive net spend in descending order and add their cumulative share of revenue.

    The ordering is global, so row numbers and running sums are computed in slices to avoid a single-partition window.
    """
    spenders = materialise(
        compute_net_spend(user_transactions)
        .filter(col("net_amount") > 0)
        .drop("txn_count")
    )
    revenue = spenders.agg(F.sum("net_amount")).scalar()
    with_sort_key = spenders.withColumn("minus_amount", -col("net_amount"))
    window_aggs = {
        "spend_place": RowNumber(),
        "running_amount": RunningSum("net_amount"),
    }
    ranked = SlicedWindow(with_sort_key, [], ["minus_amount", "user_id"]).accumulate(
        with_sort_key, window_aggs
    )
    return ranked.select(
        *spenders.columns,
        *window_aggs,
        (col("running_amount") / revenue).alias("running_share"),
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paying users to measure revenue concentration."""
    return rank_all_spenders(load(spark, data_dir, "user_transactions"))


def score_user_value(user_transactions: DataFrame) -> DataFrame:
    """Score every paying user from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is ``1 + floor(5 * b / n)``, where ``b`` of the ``n`` users have a strictly smaller value. That equals 1
    plus the number of exact quintile boundaries the value exceeds, so twelve thresholds replace three global rankings.
    """
    payments = get_timestamped_transactions(user_transactions).filter(
        isnotnull("user_id") & (col("amount") > 0)
    )
    users = materialise(
        payments.groupBy("user_id").agg(
            F.max("ts").alias("last_paid"),
            count("*").alias("payments"),
            F.sum("amount").alias("paid_amount"),
        )
    )
    measures = {
        "recency_score": epoch_micros("last_paid"),
        "frequency_score": col("payments"),
        "amount_score": col("paid_amount"),
    }
    unpivoted = users.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    quintiles = {
        row.measure: [row[f"p{percentile}"] for percentile in _QUINTILES]
        for row in exact_percentiles(
            unpivoted, ["measure"], "value", _QUINTILES
        ).collect()
    }

    def quintile_score(name: str) -> Column:
        return sum(
            (
                (measures[name] > threshold).cast("int")
                for threshold in quintiles.get(name, [])
            ),
            lit(1),
        )

    return users.withColumns({name: quintile_score(name) for name in measures})


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and amount scores for every paying user."""
    return score_user_value(load(spark, data_dir, "user_transactions"))
