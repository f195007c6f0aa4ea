from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from millrace.operators.sessions import END, START, merge_spans, sessionise
from millrace.sources.tables import inline_table
from tests.support.frames import time_at, to_multiset


def compute_expected_sessions(events, gap):
    sessions = []
    for key, time, _ in sorted(events):
        if sessions and sessions[-1][0] == key and time - sessions[-1][2] <= gap:
            sessions[-1][2:] = [time, sessions[-1][3] + 1]
        else:
            sessions.append([key, time, time, 1])
    return sessions


@pytest.mark.parametrize(("gap_seconds", "step_seconds"), [(0, 1), (2, 1), (1800, 900)])
def test_sessions_around_midnight(strained, gap_seconds, step_seconds):
    rng = Random(4)
    gap = timedelta(seconds=gap_seconds)
    key_offsets = [
        (rng.choice([1, 1, rng.randrange(2, 20)]), rng.randrange(-200, 200))
        for _ in range(400)
    ]
    across_midnight = [(1, -1), (1, 1)]
    events = [
        (key, time_at(minutes=-90, seconds=offset * step_seconds), 1)
        for key, offset in key_offsets + across_midnight
    ]
    df = inline_table(strained, events, "key int, time timestamp_ntz, rows int")
    assert to_multiset(
        sessionise(df, ["key"], "time", gap, {"rows": F.sum})
    ) == to_multiset(compute_expected_sessions(events, gap))


def test_long_span_bridges_gaps_between_later_spans(spark):
    minute_ranges = [(0, 100), (10, 20), (60, 60), (105, 106), (112, 112)]
    spans = [
        (1, time_at(minutes=start), time_at(minutes=end))
        for start, end in minute_ranges
    ]
    df = inline_table(
        spark, spans, f"key int, {START} timestamp_ntz, {END} timestamp_ntz"
    )
    merged = merge_spans(df, ["key"], timedelta(minutes=5), {})
    assert to_multiset(merged) == to_multiset(
        [(1, time_at(), time_at(minutes=106)), spans[-1]]
    )
