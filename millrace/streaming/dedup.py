"""Deduplicate timely events with bounded state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnull, lit, when

from millrace.storage import files
from millrace.storage.parquet import append_load, read_loads
from millrace.storage.scratch import create_scratch_folder
from millrace.streaming.order import order_checked_writer
from millrace.streaming.replay import replay
from millrace.streaming.runner import StreamJob, batch_writer
from millrace.streaming.timeliness import (
    EVENT_INSTANT,
    is_timely,
    watermarked_timely_events,
)

_EVENT_COLUMNS = ["event_id", "user_id", "event_type", "event_ts"]
_SCHEMA = "route string, event_id bigint, user_id bigint, event_type string, event_ts timestamp_ntz"


def dedup_stream(user_events: DataFrame, output_uri: str) -> StreamJob:
    """Append deduplicated timely events to ``main`` and rows that are not timely to ``side``, under ``output_uri``.

    In the side output, ``route`` is ``no_time``, ``late`` or ``ahead``. An event is evicted from state once no timely
    duplicate can arrive.
    """
    main_uri = files.join(output_uri, "main")
    side_uri = files.join(output_uri, "side")

    def flag_first_occurrences(events: DataFrame) -> DataFrame:
        # A streaming dropDuplicates would shuffle all duplicates to one task; partial aggregation combines them first.
        # In a stream, current_timestamp is the batch's checkpointed start time, so it is stable across retries.
        return (
            watermarked_timely_events(events)
            .withColumn("batch", current_timestamp())
            .groupBy(*_EVENT_COLUMNS, EVENT_INSTANT)
            .agg((F.min("batch") == F.max("batch")).alias("is_first"))
        )

    route = (
        when(isnull("event_ts"), "no_time")
        .when(is_timely(), "main")
        .when(col("event_ts") < col("received_at"), "late")
        .otherwise("ahead")
    )
    side_output = user_events.select(route.alias("route"), *_EVENT_COLUMNS).filter(
        col("route") != "main"
    )

    def write_main_batch(batch_df: DataFrame, load_id: str) -> None:
        new_events = batch_df.filter(col("is_first")).select(
            lit("main").alias("route"), *_EVENT_COLUMNS
        )
        append_load(new_events, main_uri, load_id)

    def write_side_batch(batch_df: DataFrame, load_id: str) -> None:
        append_load(batch_df, side_uri, load_id)

    main_writer = order_checked_writer(
        flag_first_occurrences, user_events, main_uri, write_main_batch
    )
    return StreamJob(
        user_events.sparkSession,
        [main_writer, batch_writer(side_output, side_uri, write_side_batch)],
    )


def routed_so_far(spark: SparkSession, output_uri: str) -> DataFrame:
    """Return the union of the deduplication job's main and side outputs."""
    main_df, side_df = [
        read_loads(spark, files.join(output_uri, name), _SCHEMA)
        for name in ("main", "side")
    ]
    return main_df.unionByName(side_df)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log through the deduplication job and return both outputs, distinguished by ``route``."""
    output_uri = create_scratch_folder(spark, "dedup")
    replay(
        spark,
        data_dir,
        ["user_events"],
        lambda user_events: dedup_stream(user_events, output_uri),
    )
    return routed_so_far(spark, output_uri)
