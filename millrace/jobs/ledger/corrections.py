"""Find transactions that need review: duplicate charges and unmatched refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from millrace.functions.columns import all_not_null
from millrace.jobs.ledger.history import get_timestamped_transactions, with_parsed_time
from millrace.operators.folds import RunningMax, LastNonNull, RunningSum
from millrace.operators.joins import enrich
from millrace.operators.sliced_window import SlicedWindow
from millrace.plans.lineage import materialise
from millrace.sources.tables import load

_CHARGE_KEY = ["user_id", "ts", "amount"]


def find_double_charges(user_transactions: DataFrame) -> DataFrame:
    """Return duplicate payments (same user, timestamp and amount), each with its ``original_txn_id``.

    The original is the first payment received, with ties broken by lowest ``txn_id``. Each duplicate is matched only
    to the original, so the output grows linearly rather than quadratically with the number of retries.
    """
    payments = get_timestamped_transactions(user_transactions).filter(
        isnotnull("user_id") & (col("amount") > 0)
    )
    original_txn_id = F.min(struct("received_at", "txn_id"))["txn_id"].alias(
        "original_txn_id"
    )
    charges = payments.groupBy(*_CHARGE_KEY).agg(
        original_txn_id, count("*").alias("times_charged")
    )
    duplicates = enrich(
        payments,
        materialise(charges.filter(col("times_charged") > 1)),
        _CHARGE_KEY,
        "inner",
    )
    return duplicates.filter(col("txn_id") != col("original_txn_id")).select(
        "txn_id", *charges.columns
    )


def double_charge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate payment with the ID of the original transaction."""
    return find_double_charges(load(spark, data_dir, "user_transactions"))


def match_refunds(user_transactions: DataFrame) -> DataFrame:
    """Match each refund to the user's latest payment of the same absolute amount at or before it, if any.

    ``is_covered`` is true if at least one such payment has not been offset by an earlier refund. Refunds with a null
    user or an unparseable timestamp cannot be matched and are not covered.
    """
    is_refund = col("is_refund")
    has_user_and_ts = all_not_null("user_id", "ts")
    transactions = with_parsed_time(user_transactions)
    transactions = transactions.withColumns(
        {"size": F.abs("amount"), "is_refund": col("amount") < 0}
    )
    # Refunds with a null timestamp sort before all payments; those with a null user have no payments in their window.
    transactions = transactions.filter(
        is_refund | (has_user_and_ts & (col("amount") > 0))
    )
    excess_delta = when(is_refund, 1).otherwise(-1)
    running_aggs = {
        "payment": LastNonNull(when(~is_refund, struct("txn_id", "ts"))),
        "excess": RunningSum(excess_delta),
    }
    # A refund is uncovered if and only if it raises the running count of refunds minus payments to a new maximum.
    prior_max_agg = {"highest_before": RunningMax(col("excess") - excess_delta)}
    window = SlicedWindow(
        transactions, ["user_id", "size"], ["ts", "is_refund", "txn_id"]
    )
    refunds = window.accumulate(transactions, running_aggs, prior_max_agg).filter(
        is_refund
    )
    return refunds.select(
        "txn_id",
        *_CHARGE_KEY,
        col("payment.txn_id").alias("payment_txn_id"),
        col("payment.ts").alias("payment_ts"),
        (col("excess") <= col("highest_before")).alias("is_covered"),
    )


def refund_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refund with the payment it most likely reverses."""
    return match_refunds(load(spark, data_dir, "user_transactions"))
