"""Data quality checks to run before joining a user lookup: duplicate keys and missing users."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit

from millrace.operators.aggregates import count_by
from millrace.sources.tables import read_tables


def audit_fanout(user_profiles: DataFrame, user_events: DataFrame) -> DataFrame:
    """Return one row per duplicated ``user_id`` in the lookup, with the ``surplus_rows`` that join fan-out would add.

    The result is empty if the join key is unique. Fan-out is computed from per-key counts without running the join.
    """
    duplicate_keys = (
        user_profiles.groupBy("user_id")
        .agg(
            count("*").alias("lookup_rows"),
            count_distinct("country").alias("country_count"),
        )
        .filter(col("lookup_rows") > 1)
    )
    counts = duplicate_keys.join(
        count_by(user_events, ["user_id"], "event_rows"), "user_id", "left"
    ).fillna({"event_rows": 0})
    return counts.withColumn(
        "surplus_rows", col("event_rows") * (col("lookup_rows") - 1)
    )


def report_orphan_users(
    user_events: DataFrame,
    user_transactions: DataFrame,
    user_profiles: DataFrame,
    profile_updates: DataFrame,
) -> DataFrame:
    """Return users referenced by events or transactions but missing from the lookup, with their row counts.

    All four tables are unioned and aggregated together, which takes a single shuffle of per-user partial counts.
    """
    source_flag = lit(True)
    tagged_sources = [
        user_events.select("user_id", "received_at", source_flag.alias("event")),
        user_transactions.select(
            "user_id", "received_at", source_flag.alias("transaction")
        ),
        user_profiles.select("user_id", source_flag.alias("profile")),
        profile_updates.select("user_id", source_flag.alias("update")),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_sources)
        .filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            count("event").alias("event_rows"),
            count("transaction").alias("txn_rows"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            (count("update") > 0).alias("in_update_feed"),
            count("profile").alias("profiles"),
        )
        .filter((col("profiles") == 0) & (col("event_rows") + col("txn_rows") > 0))
        .drop("profiles")
    )


def orphan_user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users missing from the lookup and whether they appear in the change feed."""
    tables = read_tables(
        spark,
        data_dir,
        "user_events",
        "user_transactions",
        "user_profiles",
        "profile_updates",
    )
    return report_orphan_users(*tables)
