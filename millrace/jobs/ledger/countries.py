"""Revenue reports by country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, trunc

from millrace.functions.clock import day_of
from millrace.jobs.ledger.history import get_timestamped_transactions
from millrace.jobs.ledger.users import compute_net_spend
from millrace.operators.joins import enrich
from millrace.operators.quantiles import exact_percentiles
from millrace.operators.windows import top_ranked
from millrace.plans.lineage import materialise
from millrace.sources.tables import read_tables


def rank_spenders(
    user_transactions: DataFrame, user_profiles: DataFrame, ranks: int = 5
) -> DataFrame:
    """Return users whose net spend rank within their country is at most ``ranks``, including ties."""
    spenders = materialise(
        user_profiles.select("user_id", "country_id").join(
            compute_net_spend(user_transactions), "user_id"
        )
    )
    top_spenders = top_ranked(
        spenders, ["country_id"], "net_amount", "user_id", ranks, "spend_rank"
    )
    return top_spenders.withColumn("spend_rank", col("spend_rank").cast("int"))


def top_spenders_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users in the top five ranks by net spend in each country."""
    return rank_spenders(
        *read_tables(spark, data_dir, "user_transactions", "user_profiles")
    )


def running_revenue(
    user_transactions: DataFrame, user_profiles: DataFrame
) -> DataFrame:
    """Compute daily, month-to-date and cumulative revenue per country. Unknown countries form one group."""
    transactions = (
        get_timestamped_transactions(user_transactions)
        .filter(isnotnull("amount"))
        .withColumn("txn_day", day_of("ts"))
    )
    daily_revenue = (
        enrich(
            transactions,
            user_profiles.select("user_id", "country_id"),
            "user_id",
            like=user_transactions,
        )
        .groupBy("country_id", "txn_day")
        .agg(count("*").alias("txn_count"), F.sum("amount").alias("day_amount"))
    )
    # These windows process one row per country and day, regardless of transaction volume.
    month_window = Window.partitionBy("country_id", trunc("txn_day", "month")).orderBy(
        "txn_day"
    )
    cumulative_window = Window.partitionBy("country_id").orderBy("txn_day")
    total = F.sum("day_amount")
    return daily_revenue.withColumn(
        "running_amount", total.over(cumulative_window)
    ).select(
        *daily_revenue.columns,
        total.over(month_window).alias("month_to_date"),
        "running_amount"
    )


def country_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and running totals per country."""
    return running_revenue(
        *read_tables(spark, data_dir, "user_transactions", "user_profiles")
    )


def payment_percentiles(
    user_transactions: DataFrame, user_profiles: DataFrame
) -> DataFrame:
    """Compute the payment count and the exact median, p90, p99 and maximum amount per country."""
    payments = user_transactions.select("user_id", "amount").filter(col("amount") > 0)
    payments_with_country = enrich(
        payments, user_profiles.select("user_id", "country_id"), "user_id", "inner"
    )
    percentiles = exact_percentiles(
        payments_with_country, ["country_id"], "amount", [50, 90, 99, 100]
    )
    return percentiles.withColumnsRenamed({"n": "payments", "p100": "max_amount"})


def amount_percentiles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and upper percentiles of payment amounts per country."""
    return payment_percentiles(
        *read_tables(spark, data_dir, "user_transactions", "user_profiles")
    )
