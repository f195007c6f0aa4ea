"""Heavy hitter detection: find the keys with at least a given share of the rows, without counting every key."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, struct, xxhash64

from millrace.operators.aggregates import count_by

_BUCKETS_PER_POSSIBLE_HITTER = 100


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return ``key``, ``key_rows`` and ``total_rows`` for each key with at least ``min_share`` of the rows.

    Rows with a null key are ignored, including in the total.

    The first pass counts rows in a fixed number of hash buckets. A heavy key's bucket must also reach the threshold,
    and at most 1% of the buckets can, so the second pass counts about 1% of the keys at worst. The result is exact
    (Fang et al., "Computing iceberg queries efficiently", 1998).
    """
    keys_df = df.select(key).filter(col(key).isNotNull())
    bucket = pmod(xxhash64(key), lit(ceil(_BUCKETS_PER_POSSIBLE_HITTER / min_share)))
    bucket_counts = keys_df.groupBy(bucket.alias("bucket")).count()
    summary_df = bucket_counts.agg(
        F.sum("count").alias("total"),
        collect_list(struct("bucket", "count")).alias("sizes"),
    )
    heavy_entries = F.filter(
        "sizes", lambda entry: entry["count"] / col("total") >= min_share
    )
    total_rows, heavy_buckets = summary_df.select(
        "total", heavy_entries["bucket"]
    ).first()

    candidate_counts = count_by(
        keys_df.filter(bucket.isin(heavy_buckets)), [key], "key_rows"
    )
    with_total = candidate_counts.withColumn(
        "total_rows", lit(total_rows).cast("bigint")
    )
    return with_total.filter(col("key_rows") / col("total_rows") >= min_share)
