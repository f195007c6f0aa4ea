"""A preview of the country rollup from a deterministic sample."""

from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, substr, xxhash64

from millrace.jobs.counts.countries import count_by_country_and_type
from millrace.operators.layout import FILE_PATH_COLUMN, one_row_per_file
from millrace.sources.tables import read_tables

_HASH_BUCKETS = 2**32


def sample_stored_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each row of a Parquet table with probability ``fraction``.

    Rows are selected by hashing their table-relative file path and row index, so duplicate rows are sampled
    independently. Unlike ``DataFrame.sample``, the result depends on neither the cluster size nor the table's
    location.
    """
    path = col("_metadata.file_path")
    min_path, max_path = (
        one_row_per_file(df)
        .agg(F.min(FILE_PATH_COLUMN), F.max(FILE_PATH_COLUMN))
        .first()
    )
    root_length = commonprefix([min_path or "", max_path or ""]).rfind("/") + 1
    bucket = pmod(
        xxhash64(lit(seed), substr(path, lit(root_length + 1)), "_metadata.row_index"),
        lit(_HASH_BUCKETS),
    )
    return df.filter(bucket < fraction * _HASH_BUCKETS)


def preview_country_rollup(
    user_events: DataFrame,
    user_profiles: DataFrame,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Estimate the counts per country and event type from a sample of stored events."""
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    counts = count_by_country_and_type(
        sample_stored_rows(user_events, fraction, seed), user_profiles
    )
    estimated_count = F.round(col("sampled_rows") / fraction).cast("bigint")
    return counts.withColumnRenamed("cnt", "sampled_rows").withColumn(
        "approx_cnt", estimated_count
    )


def sampled_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the counts per country and event type from a 10 percent sample of events."""
    return preview_country_rollup(
        *read_tables(spark, data_dir, "user_events", "user_profiles")
    )
