"""Streaming validation and deduplication of landing rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.clock import period_start
from millrace.jobs.landing.rules import EVENT_SCHEMA, flag_events
from millrace.operators.cleaning import IS_VALID, Split, split_quarantine
from millrace.operators.joins import find_new_rows
from millrace.plans.reuse import shared
from millrace.session import run_concurrently
from millrace.storage import files
from millrace.storage.deliveries import append_once
from millrace.storage.merging import DEFAULT_DAYS_PER_FOLDER
from millrace.storage.parquet import append_load, read_folders, read_loads
from millrace.storage.rewrite import recover
from millrace.storage.scratch import create_scratch_folder
from millrace.streaming.replay import replay
from millrace.streaming.runner import StreamJob, batch_writer, pin_parameters

_PERIOD_COLUMN = "period"


def clean_stream(
    raw_events: DataFrame,
    output_uri: str,
    days_per_folder: int = DEFAULT_DAYS_PER_FOLDER,
) -> StreamJob:
    """Append deduplicated valid events to ``valid`` and all invalid rows to ``quarantine``, under ``output_uri``.

    Duplicates can arrive arbitrarily far apart, so no watermark could safely evict state. Instead, each batch is
    deduplicated against the stored events, which are partitioned by event time. Only the affected partitions are read.
    """
    valid_uri = files.join(output_uri, "valid")
    pin_parameters(raw_events.sparkSession, output_uri, days_per_folder=days_per_folder)
    recover(raw_events.sparkSession, valid_uri)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        with shared(flag_events(batch_df), eager=True) as flagged:
            valid_df, quarantine_df = split_quarantine(flagged)
            run_concurrently(
                batch_df.sparkSession,
                lambda: append_load(
                    quarantine_df, files.join(output_uri, "quarantine"), load_id
                ),
                lambda: _append_new_rows(valid_df, valid_uri, load_id, days_per_folder),
            )

    return StreamJob(
        raw_events.sparkSession, [batch_writer(raw_events, output_uri, process_batch)]
    )


def _append_new_rows(
    valid_df: DataFrame, valid_uri: str, load_id: str, days_per_folder: int
) -> None:
    spark = valid_df.sparkSession
    with_period = valid_df.withColumn(
        _PERIOD_COLUMN, period_start("event_ts", days_per_folder)
    )
    affected_partitions = {
        f"{_PERIOD_COLUMN}={row[0]}"
        for row in with_period.select(col(_PERIOD_COLUMN).cast("string"))
        .distinct()
        .collect()
    }
    paths = [
        files.join(valid_uri, name)
        for name in files.children(spark, valid_uri)
        if name in affected_partitions
    ]
    new_rows = find_new_rows(read_folders(spark, paths, EVENT_SCHEMA), with_period)
    append_once(
        new_rows.hint("rebalance", _PERIOD_COLUMN),
        valid_uri,
        load_id,
        partition_by=[_PERIOD_COLUMN],
    )


def cleaned_so_far(spark: SparkSession, output_uri: str) -> DataFrame:
    """Return the valid events and quarantined rows written so far, distinguished by ``is_valid``."""
    valid_uri = files.join(output_uri, "valid")
    partition_paths = [
        files.join(valid_uri, name) for name in files.children(spark, valid_uri)
    ]
    valid_df = read_folders(spark, partition_paths, EVENT_SCHEMA)
    quarantine_df = read_loads(
        spark,
        files.join(output_uri, "quarantine"),
        f"{EVENT_SCHEMA}, {IS_VALID} boolean",
    )
    return Split(valid_df, quarantine_df).together()


def stream_clean_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landing table through the cleaning job and return both outputs, distinguished by ``is_valid``."""
    output_uri = create_scratch_folder(spark, "cleaning")
    replay(
        spark,
        data_dir,
        ["raw_events"],
        lambda raw_events: clean_stream(raw_events, output_uri),
    )
    return cleaned_so_far(spark, output_uri)
