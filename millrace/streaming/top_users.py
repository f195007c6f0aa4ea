"""Maintain the top N users by event count for each sliding window of an event stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, row_number, unix_micros

from millrace.functions.clock import as_interval, from_epoch_micros
from millrace.storage.merging import MergeTable, PeriodPartitioning
from millrace.storage.scratch import create_scratch_folder
from millrace.storage.snapshots import SnapshotTable
from millrace.streaming.order import order_checked_writer
from millrace.streaming.replay import replay
from millrace.streaming.runner import StreamJob, pin_parameters
from millrace.streaming.timeliness import EVENT_INSTANT, watermarked_timely_events

_SCHEMA = "window_start timestamp_ntz, top_place int, user_id bigint, cnt bigint"


def top_users_stream(
    user_events: DataFrame,
    output_uri: str,
    places: int = 5,
    length: timedelta = timedelta(hours=24),
    slide: timedelta = timedelta(hours=6),
) -> StreamJob:
    """Maintain a table of the users with the most timely events per sliding window, breaking ties by lowest user ID.

    The state store holds a count per open window and user, and emits the counts updated by each batch. Counts only
    increase, so the new top N is always drawn from the stored top N and the updated counts.
    """
    pin_parameters(
        user_events.sparkSession, output_uri, places=places, length=length, slide=slide
    )
    window = F.window(EVENT_INSTANT, as_interval(length), as_interval(slide))

    def count_events(events: DataFrame) -> DataFrame:
        return (
            watermarked_timely_events(events.filter(isnotnull("user_id")))
            .groupBy(window, "user_id")
            .count()
        )

    def select_top_users(candidates: DataFrame) -> DataFrame:
        # Each task shuffles only its local top N rows per window.
        rank = row_number().over(
            Window.partitionBy("window_start").orderBy(desc("cnt"), "user_id")
        )
        return candidates.withColumn("top_place", rank).filter(
            col("top_place") <= places
        )

    def merge_top_users(candidates: DataFrame) -> DataFrame:
        return select_top_users(
            candidates.groupBy("window_start", "user_id").agg(F.max("cnt").alias("cnt"))
        )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table = MergeTable(
            batch_df.sparkSession,
            output_uri,
            _SCHEMA,
            merge_top_users,
            PeriodPartitioning("window_start"),
            fold_at=0,
        )
        window_start = from_epoch_micros(unix_micros("window.start")).alias(
            "window_start"
        )
        table.merge(
            load_id,
            select_top_users(
                batch_df.select(window_start, "user_id", col("count").alias("cnt"))
            ),
        )

    return StreamJob(
        user_events.sparkSession,
        [order_checked_writer(count_events, user_events, output_uri, process_batch)],
    )


def leaders_so_far(spark: SparkSession, output_uri: str) -> DataFrame:
    """Return the current top users for every window, including open windows."""
    return SnapshotTable(spark, output_uri, _SCHEMA).read()


def stream_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log and return the top five users per 24-hour window, sliding every 6 hours."""
    output_uri = create_scratch_folder(spark, "leaders")
    replay(
        spark,
        data_dir,
        ["user_events"],
        lambda user_events: top_users_stream(user_events, output_uri),
    )
    return leaders_so_far(spark, output_uri)
