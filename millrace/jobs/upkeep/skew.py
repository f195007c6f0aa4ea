"""Measure a key's skew before using it for grouping, joins or file layout."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    grouping,
    isnull,
    lit,
    when,
)

from millrace.functions.columns import sum_or_zero
from millrace.operators.aggregates import count_by
from millrace.operators.layout import repartition_balanced, profile_partitions
from millrace.operators.quantiles import percentiles_from_histogram
from millrace.plans.lineage import materialise
from millrace.sources.tables import load

EVENT_KEYS = ("user_id", "event_type", "device_id")


def _count_rows_per_value(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows (``value_rows``) for each distinct value of each ``key_column`` in a single pass."""
    key_column = coalesce(*[when(grouping(key) == 0, key) for key in keys])
    is_null = coalesce(*[when(grouping(key) == 0, isnull(key)) for key in keys])
    return rows.groupingSets([[key] for key in keys], *keys).agg(
        key_column.alias("key_column"),
        is_null.alias("is_null"),
        count("*").alias("value_rows"),
    )


def profile_key_skew(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key column's cardinality, null count, and median, 99th percentile and maximum rows per value."""
    histogram = materialise(
        _count_rows_per_value(rows, keys)
        .groupBy("key_column", "value_rows")
        .agg(count("*").alias("values"), bool_or("is_null").alias("has_null"))
    )
    percentiles = percentiles_from_histogram(
        histogram, ["key_column"], "value_rows", "values", [50, 99, 100]
    )
    totals = histogram.groupBy("key_column").agg(
        sum_or_zero(when(col("has_null"), col("value_rows"))).alias("null_rows"),
        F.sum(col("value_rows") * col("values")).alias("table_rows"),
    )
    return percentiles.join(totals, "key_column").select(
        "key_column",
        col("n").alias("value_count"),
        "null_rows",
        col("p50").alias("median_rows"),
        col("p99").alias("p99_rows"),
        col("p100").alias("max_rows"),
        (col("p100") / col("table_rows")).alias("top_share"),
    )


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event log's skew by user, event type and device."""
    return profile_key_skew(load(spark, data_dir, "user_events"), EVENT_KEYS)


def profile_partitioning(
    rows: DataFrame, key: str, partitions: int = 16, merged_to: int = 4
) -> DataFrame:
    """The rows in each partition of a table, empty ones too: as read, and as they would lie if partitioned by a key.

    The ``arrangement`` is ``as_read``, ``hashed`` into ``partitions``, that ``merged`` into ``merged_to`` without a
    shuffle, or ``balanced`` by size. Only one count per key is moved, so trying a bad key is safe.
    """
    key_counts = materialise(count_by(rows, [key], "key_rows"))
    hashed = key_counts.repartition(partitions, key)
    balanced = repartition_balanced(key_counts, key, partitions, "key_rows")
    profiles = {
        "as_read": profile_partitions(rows),
        "hashed": profile_partitions(hashed, "key_rows", partitions),
        "merged": profile_partitions(
            hashed.coalesce(merged_to), "key_rows", min(partitions, merged_to)
        ),
        "balanced": profile_partitions(balanced, "key_rows", partitions),
    }
    labelled_profiles = [
        profile.select(lit(name).alias("arrangement"), "*")
        for name, profile in profiles.items()
    ]
    return reduce(DataFrame.union, labelled_profiles)


def partition_spread_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the event log's rows lie in partitions now, and how they would if it were partitioned by user."""
    return profile_partitioning(load(spark, data_dir, "user_events"), "user_id")
