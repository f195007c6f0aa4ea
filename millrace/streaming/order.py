"""Fail a stream on out-of-order input before it drops rows or emits incorrect results.

A job that evicts state or numbers rows in arrival order cannot process out-of-order rows. A micro-batch containing one
fails without committing. To recover, replay the input into a new output: rows within one batch may be in any order.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millrace.functions.clock import epoch_micros
from millrace.plans.reuse import shared
from millrace.storage import files
from millrace.streaming.runner import (
    batch_writer,
    get_observed_metrics,
    get_previous_load_id,
)
from millrace.streaming.timeliness import MAX_LATE, is_timely

_TIME_SPAN_OBSERVATION = "time_span"


class OutOfOrderInput(RuntimeError):
    """Raised when a micro-batch contains rows that should have arrived before those of an earlier batch."""

    def __init__(self, output_uri: str, load_id: str):
        super().__init__(
            f"{load_id} of {output_uri} is not in order of arrival; replay the input into a new output"
        )


def build_time_span_aggregates() -> list[Column]:
    """Build aggregates for the earliest event time and the watermark of timely rows, in epoch microseconds."""
    min_event_ts = F.min("event_ts")
    batch_watermark = F.max("received_at") - MAX_LATE
    return [
        epoch_micros(min_event_ts).alias("oldest"),
        epoch_micros(batch_watermark).alias("reached"),
    ]


def advance_watermark(
    spark: SparkSession, metrics: dict[str, int | None], output_uri: str, load_id: str
) -> int | None:
    """Validate a batch against the stream's watermark and return the new watermark, in epoch microseconds.

    ``metrics`` holds the batch's `build_time_span_aggregates` results. In-order input never has an event time before
    the watermark. A retry is validated against the same watermark as the first attempt.
    """
    previous_marker, current_marker = (
        files.join(output_uri, "_horizons", name)
        for name in (get_previous_load_id(load_id), load_id)
    )
    watermark = (files.read_marker(spark, previous_marker) or {}).get("horizon")
    min_event_ts = metrics["oldest"]
    batch_watermark = metrics["reached"]
    if None not in (min_event_ts, watermark) and min_event_ts < watermark:
        raise OutOfOrderInput(output_uri, load_id)
    watermark = max({watermark, batch_watermark} - {None}, default=None)
    if not files.exists(spark, current_marker):
        files.write_marker(spark, current_marker, {"horizon": watermark})
    return watermark


def order_checked_writer(
    aggregate: Callable[[DataFrame], DataFrame],
    user_events: DataFrame,
    output_uri: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a `batch_writer` for a watermarked ``aggregate`` of timely events that fails instead of dropping rows.

    Timestamps are observed upstream of the aggregation, because Spark reports dropped rows only after a commit.
    """
    timely_events = user_events.filter(is_timely()).observe(
        _TIME_SPAN_OBSERVATION, *build_time_span_aggregates()
    )

    def validate_and_process(batch_df: DataFrame, load_id: str) -> None:
        with shared(batch_df, eager=True):
            advance_watermark(
                batch_df.sparkSession,
                get_observed_metrics(timely_events, output_uri, _TIME_SPAN_OBSERVATION),
                output_uri,
                load_id,
            )
            process_batch(batch_df, load_id)

    return batch_writer(
        aggregate(timely_events), output_uri, validate_and_process, "update"
    )
