"""Clean the landing table: deduplicate valid events and quarantine invalid rows."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, size

from millrace.jobs.landing.rules import EVENT_FIELDS, RAW_COLUMNS, flag_events
from millrace.operators.cleaning import Split, list_rule_violations, split_quarantine
from millrace.plans.reuse import StorageMode, shared
from millrace.sources.tables import load
from millrace.storage.parquet import write_concurrently, write_parquet
from millrace.storage.scratch import create_scratch_folder, create_scratch_folders


def clean_landing(
    raw_events: DataFrame,
    valid_uri: str,
    quarantine_uri: str,
    keep_in: StorageMode | None = None,
) -> Split:
    """Parse and validate landing rows, then overwrite both outputs: distinct valid events and all invalid rows.

    Deduplication runs after normalisation, so it also removes rows that differ only in formatting. By default, each
    output scans the input separately and nothing is cached. Set ``keep_in`` to read a slow input once and cache it.
    """
    flagged = flag_events(raw_events)
    with shared(flagged, keep_in, eager=True) if keep_in else nullcontext():
        valid, quarantine = split_quarantine(flagged)
        return Split(
            *write_concurrently(
                [(valid.distinct(), valid_uri), (quarantine, quarantine_uri)]
            )
        )


def clean_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landing table and return the union of valid and quarantined rows, flagged by ``is_valid``."""
    return clean_landing(
        load(spark, data_dir, "raw_events"),
        *create_scratch_folders(spark, "valid", "quarantine")
    ).together()


def rejected_rows(raw_events: DataFrame) -> DataFrame:
    """Return invalid rows with their raw values, first rule violation (``reason``) and violation count."""
    passthrough_columns = ["batch_id", *RAW_COLUMNS]
    invalid = split_quarantine(
        flag_events(raw_events, keep=passthrough_columns)
    ).quarantine
    with_reasons = invalid.withColumn("reasons", list_rule_violations(EVENT_FIELDS))
    return with_reasons.select(
        *passthrough_columns,
        get("reasons", 0).alias("reason"),
        size("reasons").alias("broken_rules")
    )


def quarantine_rejected(raw_events: DataFrame, quarantine_uri: str) -> DataFrame:
    """Overwrite the quarantine with rejected rows, including raw values and reasons so producers can fix them."""
    return write_parquet(rejected_rows(raw_events), quarantine_uri)


def quarantine_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landing rows and return them with their raw values and rejection reason."""
    return quarantine_rejected(
        load(spark, data_dir, "raw_events"), create_scratch_folder(spark, "quarantine")
    )
