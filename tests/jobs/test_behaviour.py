"""Tests for the behaviour and quality jobs with non-default parameters."""

from datetime import timedelta

import pytest

from millrace.jobs.behaviour.activity import count_active_users
from millrace.jobs.behaviour.funnel import daily_funnel
from millrace.jobs.behaviour.visits import (
    count_transitions,
    cut_sessions,
    user_sessions,
)
from millrace.jobs.quality.arrivals import volume_verdicts
from tests.support.frames import (
    BASE_TIME,
    time_at,
    to_multiset,
    get_query_plan,
    create_table_df,
)


def make_events(spark, rows):
    """Build events from ``(user_id, event_type, minutes)`` tuples, with IDs from 0 and no ingestion delay."""
    timestamped_rows = [
        (user_id, event_type, time_at(minutes=minutes), time_at(minutes=minutes))
        for user_id, event_type, minutes in rows
    ]
    event_rows = [(event_id, *row) for event_id, row in enumerate(timestamped_rows)]
    return create_table_df(
        spark,
        "user_events",
        "event_id user_id event_type event_ts received_at",
        event_rows,
    )


@pytest.mark.parametrize(
    ("stages", "users"), [("a", [3]), ("ab", [3, 1]), ("baa", [3, 2, 0])]
)
def test_funnel_stages_require_strictly_increasing_timestamps(spark, stages, users):
    events_df = make_events(
        spark,
        [
            (1, "a", 0),
            (1, "b", 1),
            (1, "a", 2),
            (2, "a", 0),
            (2, "b", 0),
            (3, "b", 0),
            (3, "a", 1),
        ],
    )
    assert daily_funnel(events_df, list(stages)).collect() == [
        (BASE_TIME.date(), *users)
    ]


def test_inactivity_equal_to_gap_does_not_end_session(spark):
    events_df = make_events(spark, [(1, "a", 0), (1, "b", 5), (1, "c", 11)])
    gap = timedelta(minutes=5)
    assert to_multiset(
        cut_sessions(events_df, gap).select("entry_type", "exit_type")
    ) == to_multiset([("a", "b"), ("c", "c")])
    assert count_transitions(events_df, gap).collect() == [("a", "b", 1, 1.0, 300.0)]


def test_active_users_are_counted_once_per_window(spark):
    events_df = make_events(
        spark,
        [
            (user_id, "a", day * 24 * 60)
            for user_id, day in [(1, 0), (2, 1), (2, 2), (3, 3)]
        ],
    )
    active_users_df = count_active_users(
        events_df, create_table_df(spark, "user_profiles", "user_id", []), spans=[2, 3]
    )
    assert [row[2:] for row in sorted(active_users_df.collect())] == [
        (1, 1),
        (2, 2),
        (1, 2),
        (2, 2),
    ]


@pytest.mark.parametrize(("factor", "verdict"), [(3, "normal"), (2.5, "spike")])
def test_volume_spike_must_exceed_threshold_factor(spark, factor, verdict):
    events_df = make_events(
        spark, [(1, "a", day * 24 * 60) for day in [*range(7), 7, 7, 7]]
    )
    verdicts_df = volume_verdicts(
        events_df, create_table_df(spark, "event_kinds", "event_type", [("a",)]), factor
    )
    assert verdicts_df.collect() == [(time_at(days=7).date(), "a", 3, 7, verdict)]


def test_sessionization_uses_one_shuffle_without_skew(spark, data_dirs):
    assert (
        get_query_plan(user_sessions(spark, data_dirs["sample"])).count("Exchange") == 1
    )
