from datetime import datetime, timedelta

from millrace.functions.clock import (
    MICROSECOND,
    epoch_micros,
    floor_time,
    from_epoch_micros,
    week_start,
)
from millrace.sources.tables import inline_table

TIMES = [
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 11, 2, 1, 30),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
]


def test_arithmetic_ignores_session_timezone_and_handles_pre_epoch_timestamps(strained):
    df = inline_table(strained, [(ts,) for ts in TIMES], "time timestamp_ntz")
    micros = epoch_micros("time")
    result = df.select(
        micros,
        from_epoch_micros(micros),
        floor_time("time", timedelta(hours=1)),
        week_start("time"),
    )
    assert result.collect() == [
        (
            (ts - datetime(1970, 1, 1)) // MICROSECOND,
            ts,
            ts.replace(minute=0, second=0, microsecond=0),
            ts.date() - timedelta(days=ts.weekday()),
        )
        for ts in TIMES
    ]
