"""Reconciliation of the event log with the payment ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from millrace.functions.clock import day_of
from millrace.functions.columns import all_not_null
from millrace.functions.parsing import parse_time
from millrace.sources.tables import read_tables


def missing_payments(user_events: DataFrame, user_transactions: DataFrame) -> DataFrame:
    """Return the user-days with more distinct purchase events than payments.

    Excess payments are not reported, since renewals have no purchase event.
    """
    purchases = (
        user_events.filter(
            (col("event_type") == "purchase") & all_not_null("user_id", "event_ts")
        )
        .groupBy("user_id", day_of("event_ts").alias("activity_day"))
        .agg(count_distinct("event_id").alias("purchases"))
    )
    payments = (
        user_transactions.filter(col("amount") > 0)
        .groupBy("user_id", day_of(parse_time("ts")).alias("activity_day"))
        .agg(count("*").alias("payments"), F.sum("amount").alias("paid_amount"))
    )
    return (
        purchases.join(payments, ["user_id", "activity_day"], "left")
        .fillna({"payments": 0, "paid_amount": 0})
        .withColumn("missing_payments", col("purchases") - col("payments"))
        .filter(col("missing_payments") > 0)
    )


def reconcile_purchases_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing payments for purchase events, by user and day."""
    return missing_payments(
        *read_tables(spark, data_dir, "user_events", "user_transactions")
    )
