"""Sessionize an event stream, allowing late events to extend or merge earlier sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from millrace.functions.clock import from_epoch_micros
from millrace.jobs.behaviour.visits import SESSION_GAP
from millrace.operators.sessions import END, START, as_spans, merge_spans
from millrace.plans.reuse import shared
from millrace.storage.scratch import create_scratch_folder
from millrace.storage.snapshots import OpenClosedTable
from millrace.streaming.order import advance_watermark, build_time_span_aggregates
from millrace.streaming.replay import replay
from millrace.streaming.runner import StreamJob, batch_writer, pin_parameters
from millrace.streaming.timeliness import is_timely

_SCHEMA = (
    f"user_id bigint, {START} timestamp_ntz, {END} timestamp_ntz, row_count bigint"
)


def sessions_stream(
    user_events: DataFrame, output_uri: str, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Maintain a table of user sessions built from timely events.

    Each batch is merged with the open sessions. A session is closed, and never reprocessed, once no timely event can
    still fall within ``gap`` of it.
    """
    pin_parameters(user_events.sparkSession, output_uri, gap=gap)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table = OpenClosedTable(batch_df.sparkSession, output_uri, _SCHEMA, _SCHEMA)
        watermark = advance_watermark(
            batch_df.sparkSession,
            batch_df.agg(*build_time_span_aggregates()).first().asDict(),
            output_uri,
            load_id,
        )
        if watermark is None:
            return
        open_sessions = table.read()
        spans = (
            as_spans(batch_df, "event_ts")
            .withColumn("row_count", lit(1))
            .select(*open_sessions.columns)
        )
        sessions = merge_spans(
            open_sessions.unionByName(spans), ["user_id"], gap, {"row_count": F.sum}
        )
        with shared(sessions, eager=True):
            is_closed = col(END) + gap < from_epoch_micros(lit(watermark))
            table.advance(
                load_id, sessions.filter(~is_closed), sessions.filter(is_closed)
            )

    timely_events = user_events.filter(is_timely() & isnotnull("user_id")).select(
        "user_id", "event_ts", "received_at"
    )
    return StreamJob(
        user_events.sparkSession,
        [batch_writer(timely_events, output_uri, process_batch)],
    )


def sessions_so_far(spark: SparkSession, output_uri: str) -> DataFrame:
    """Return the current version of every session, including open sessions."""
    open_sessions, closed_sessions = OpenClosedTable(
        spark, output_uri, _SCHEMA, _SCHEMA
    ).open_and_settled()
    return closed_sessions.unionByName(open_sessions)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log and return the resulting sessions."""
    output_uri = create_scratch_folder(spark, "sessions")
    replay(
        spark,
        data_dir,
        ["user_events"],
        lambda user_events: sessions_stream(user_events, output_uri),
    )
    return sessions_so_far(spark, output_uri)
