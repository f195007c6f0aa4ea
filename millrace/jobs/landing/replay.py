"""Reprocess quarantined rows whose timestamps use a known alternative format."""

from dataclasses import replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.functions.parsing import parse_known_time
from millrace.jobs.landing.clean import rejected_rows
from millrace.jobs.landing.rules import (
    EVENT_COLUMNS,
    EVENT_FIELDS,
    EVENT_SCHEMA,
    flag_events,
)
from millrace.operators.aggregates import count_by
from millrace.operators.cleaning import Split, split_quarantine
from millrace.operators.joins import prefilter_by_keys
from millrace.plans.lineage import materialise
from millrace.sources.tables import SCHEMAS, load
from millrace.storage.deliveries import append_once
from millrace.storage.parquet import (
    partition_columns,
    read_partitioned,
    write_concurrently,
)
from millrace.storage.rewrite import recover, rewrite_partitions
from millrace.storage.scratch import create_scratch_folders

REPLAY_FIELDS = [
    replace(field, parse=parse_known_time) if field.name == "event_ts" else field
    for field in EVENT_FIELDS
]


def replay_quarantine(
    spark: SparkSession, valid_uri: str, quarantine_uri: str
) -> DataFrame:
    """Deduplicate recoverable quarantined rows and move them into the valid table.

    The quarantine must contain the raw columns. Returns one row per recovered event, with ``source_rows`` and
    ``is_new``. Only events missing from the table are appended, and their source rows are removed afterwards, so
    the replay is idempotent and safe to retry if interrupted. Only affected quarantine partitions are rewritten.
    """
    recover(spark, valid_uri)
    recover(spark, quarantine_uri)
    if partition_columns(spark, valid_uri):
        raise ValueError(
            f"{valid_uri} is partitioned, but a replay adds its events to a plain folder"
        )
    quarantine = read_partitioned(spark, quarantine_uri, if_empty=SCHEMAS["raw_events"])
    partition_keys = partition_columns(spark, quarantine_uri)
    recovered = materialise(
        count_by(
            _revalidate_quarantine(quarantine).valid, [*partition_keys, *EVENT_COLUMNS]
        )
    )

    target = spark.read.schema(EVENT_SCHEMA).parquet(valid_uri)
    existing_events = prefilter_by_keys(
        target, recovered.select(*EVENT_COLUMNS)
    ).withColumn("is_new", lit(False))
    recovered_events = recovered.groupBy(*EVENT_COLUMNS).agg(
        F.sum("cnt").alias("source_rows")
    )
    report = materialise(
        recovered_events.join(existing_events, EVENT_COLUMNS, "left").fillna(
            {"is_new": True}
        )
    )

    if not report.isEmpty():
        append_once(
            report.filter(col("is_new")).select(*EVENT_COLUMNS),
            valid_uri,
            f"replay-{uuid4().hex}",
        )
        delete_counts = recovered.groupBy(*partition_keys).agg(
            F.sum("cnt").alias("lost_rows")
        )
        rewrite_partitions(
            quarantine,
            quarantine_uri,
            delete_counts,
            lambda partition_filter: _revalidate_quarantine(
                quarantine.filter(partition_filter)
            ).quarantine,
        )
    return report


def _revalidate_quarantine(quarantine: DataFrame) -> Split:
    return split_quarantine(flag_events(quarantine, quarantine.columns, REPLAY_FIELDS))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landing table and replay its quarantine, returning one row per recovered event."""
    raw_events = load(spark, data_dir, "raw_events")
    valid_uri, quarantine_uri = create_scratch_folders(spark, "valid", "quarantine")
    valid = split_quarantine(flag_events(raw_events)).valid.distinct()
    write_concurrently(
        [(valid, valid_uri), (rejected_rows(raw_events), quarantine_uri)]
    )
    return replay_quarantine(spark, valid_uri, quarantine_uri)
