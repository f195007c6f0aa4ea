"""Data quality gate that holds back landing batches with too many invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from millrace.functions.columns import sum_or_zero
from millrace.functions.parsing import parse_int
from millrace.jobs.landing.clean import rejected_rows
from millrace.jobs.landing.rules import EVENT_COLUMNS, flag_events
from millrace.operators.cleaning import IS_VALID
from millrace.operators.joins import enrich
from millrace.plans.lineage import materialise
from millrace.plans.reuse import shared
from millrace.sources.tables import load
from millrace.storage.parquet import write_concurrently
from millrace.storage.scratch import create_scratch_folders


def gate_batches(
    raw_events: DataFrame,
    valid_uri: str,
    quarantine_uri: str,
    hold_uri: str,
    max_invalid_percent: float = 20,
) -> DataFrame:
    """Route each landing batch by its invalid-row rate and return per-batch counts that account for every row.

    For accepted batches, distinct valid events are published and invalid rows are quarantined. A batch with more than
    ``max_invalid_percent`` invalid rows is considered unreliable, so all its rows go unchanged to ``hold_uri``.
    """
    amount_was_defaulted = (col("amount") == 0) & parse_int("amount_raw").isNull()
    distinct_rows = (
        flag_events(raw_events, keep=["batch_id", "amount_raw"])
        .groupBy("batch_id", *EVENT_COLUMNS, IS_VALID)
        .agg(
            count("*").alias("copies"),
            count_if(amount_was_defaulted).alias("defaulted"),
        )
    )
    with shared(distinct_rows):
        batch_stats = materialise(
            _compute_batch_stats(distinct_rows, max_invalid_percent)
        )

        def filter_by_batch_status(df: DataFrame, accepted: bool) -> DataFrame:
            batch_ids = batch_stats.filter(col("accepted") == accepted).select(
                "batch_id"
            )
            return enrich(df, batch_ids, "batch_id", "left_semi", small_lookup=True)

        valid_events = distinct_rows.filter(col(IS_VALID)).select(
            "batch_id", *EVENT_COLUMNS
        )
        write_concurrently(
            [
                (filter_by_batch_status(valid_events, accepted=True), valid_uri),
                (
                    rejected_rows(filter_by_batch_status(raw_events, accepted=True)),
                    quarantine_uri,
                ),
                (filter_by_batch_status(raw_events, accepted=False), hold_uri),
            ]
        )
    return batch_stats


def _compute_batch_stats(
    distinct_rows: DataFrame, max_invalid_percent: float
) -> DataFrame:
    is_valid = col(IS_VALID)
    copies = col("copies")
    batch_stats = distinct_rows.groupBy("batch_id").agg(
        F.sum(copies).alias("raw_rows"),
        count_if(is_valid).alias("kept_rows"),
        sum_or_zero(when(is_valid, copies - 1)).alias("duplicate_rows"),
        sum_or_zero(when(~is_valid, copies)).alias("quarantined_rows"),
        F.sum("defaulted").alias("defaulted_amounts"),
    )
    return batch_stats.withColumn(
        "accepted",
        col("quarantined_rows") * 100 <= col("raw_rows") * max_invalid_percent,
    )


def landing_batch_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kept, duplicate and quarantined row counts and acceptance status of each landing batch."""
    return gate_batches(
        load(spark, data_dir, "raw_events"),
        *create_scratch_folders(spark, "valid", "quarantine", "hold")
    )
