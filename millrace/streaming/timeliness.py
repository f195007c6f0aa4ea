"""Identify timely rows: those whose event time is within the allowed lateness and clock skew.

Each row is compared with its own ``received_at`` rather than a watermark. The result is therefore independent of
micro-batch boundaries, and a device clock set years ahead cannot cause other rows to be dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from millrace.functions.clock import as_instant, as_interval

MAX_LATE = timedelta(hours=24)
MAX_AHEAD = timedelta(minutes=5)

EVENT_INSTANT = "event_instant"


def is_timely(time_col: str = "event_ts") -> Column:
    """Check that ``time_col`` is between `MAX_LATE` before and `MAX_AHEAD` after ``received_at``; null if missing."""
    return col(time_col).between(
        col("received_at") - MAX_LATE, col("received_at") + MAX_AHEAD
    )


def watermarked_timely_events(user_events: DataFrame) -> DataFrame:
    """Return timely events with a watermark on ``event_instant`` that evicts state without dropping timely rows.

    The maximum event time is at most `MAX_AHEAD` ahead of the collector's clock, and any later row is at most
    `MAX_LATE` behind that clock.
    """
    delay = MAX_LATE + MAX_AHEAD + timedelta(seconds=1)
    timely_events = user_events.filter(is_timely()).withColumn(
        EVENT_INSTANT, as_instant("event_ts")
    )
    return timely_events.withWatermark(EVENT_INSTANT, as_interval(delay))
