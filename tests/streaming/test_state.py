"""Tests for streaming state retention and eviction."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from millrace.storage.snapshots import SnapshotTable
from millrace.streaming.balances import balances_stream
from millrace.streaming.checkouts import checkouts_so_far, checkouts_stream
from millrace.streaming.dedup import dedup_stream, routed_so_far
from millrace.streaming.sessions import sessions_so_far, sessions_stream
from millrace.streaming.top_users import leaders_so_far, top_users_stream
from tests.support.frames import time_at, to_multiset
from tests.support.inbox import FileStreamSource


@pytest.fixture
def events(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "user_events")


def make_checkout_event(event_id, hours, late_hours=0):
    return (
        event_id,
        1,
        "checkout",
        time_at(hours=hours),
        time_at(hours=hours + late_hours),
        None,
    )


def make_payment(txn_id, hours):
    return txn_id, 1, str(time_at(hours=hours)), 500, time_at(hours=hours)


def count_state_rows(spark, output_uri):
    return SnapshotTable(spark, output_uri, "user_id bigint").read().count()


def test_dedup_retains_state_only_within_allowed_lateness(spark, events, at):
    job = dedup_stream(events.stream, at("output"))
    far_future_event = make_checkout_event(2, 90_000, late_hours=-90_000)
    near_future_event = make_checkout_event(3, 24 + 5 / 60, late_hours=-5 / 60)
    for batch in (
        [make_checkout_event(1, 0), far_future_event],
        [near_future_event],
        [make_checkout_event(1, 0, 24)],
        [make_checkout_event(1, 0, 24)],
        [make_checkout_event(4, 99)],
    ):
        events.deliver(batch)
        job.run()
    events.deliver([make_checkout_event(4, 99), make_checkout_event(1, 0, 99)])
    job.run()

    expected = [("main", 1), ("ahead", 2), ("main", 3), ("main", 4), ("late", 1)]
    assert to_multiset(
        routed_so_far(spark, at("output")).select("route", "event_id")
    ) == to_multiset(expected)
    state_df = spark.read.format("statestore").load(at("output/main/_progress"))
    assert state_df.select("key.event_id").collect() == [(4,)]


@pytest.mark.parametrize(
    "stream",
    [
        dedup_stream,
        top_users_stream,
        sessions_stream,
        checkouts_stream,
        balances_stream,
    ],
)
def test_out_of_order_batch_fails_on_every_attempt(spark, events, tmp_path, at, stream):
    payments = FileStreamSource(spark, tmp_path, "user_transactions")
    sources = {checkouts_stream: [events, payments], balances_stream: [payments]}.get(
        stream, [events]
    )
    job = replace(
        stream(*[source.stream for source in sources], at("output")), partitions=1
    )
    events.deliver([make_checkout_event(1, 99), make_checkout_event(2, 0)])
    payments.deliver([make_payment(1, 99), make_payment(2, 0)])
    job.run()
    events.deliver([make_checkout_event(3, 50)])
    payments.deliver([make_payment(3, 50)])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="not in order of arrival"):
            job.run()


@pytest.mark.parametrize("stream", [dedup_stream, top_users_stream])
def test_arrival_order_check_does_not_rescan_input(events, at, stream):
    events.deliver([make_checkout_event(i, i) for i in range(10)])
    queries = stream(events.stream, at("output")).run()
    assert {query.lastProgress.numInputRows for query in queries} == {10}


@pytest.mark.parametrize(
    ("stream", "read"),
    [(dedup_stream, routed_so_far), (top_users_stream, leaders_so_far)],
)
def test_running_stream_rejects_entire_batch_with_out_of_order_null_user_row(
    spark, events, at, stream, read
):
    queries = replace(stream(events.stream, at("output")), partitions=1).start(
        every=timedelta(milliseconds=100)
    )
    try:
        for batch in [make_checkout_event(1, 0)], [
            (2, None, None, time_at(hours=99), time_at(hours=99), None)
        ]:
            events.deliver(batch)
            queries[0].processAllAvailable()
        output_before_failure = to_multiset(read(spark, at("output")))
        events.deliver(
            [
                make_checkout_event(3, 100),
                (4, None, None, time_at(hours=50), time_at(hours=50), None),
            ]
        )
        with pytest.raises(StreamingQueryException, match="not in order of arrival"):
            queries[0].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert to_multiset(read(spark, at("output"))) == output_before_failure


def test_dedup_handles_nulls_duplicates_and_batches_without_on_time_rows(
    spark, tmp_path, at
):
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "true")
    events = FileStreamSource(session, tmp_path, "user_events")
    job = replace(dedup_stream(events.stream, at("output")), partitions=1)
    null_user_event = (1, None, None, time_at(), time_at(), None)
    null_time_event = (2, None, None, None, time_at(hours=500), None)
    for batch in (
        [],
        [null_time_event, null_time_event],
        [null_user_event, null_user_event, make_checkout_event(1, 0)],
        [null_user_event, make_checkout_event(3, -200, 99)],
    ):
        events.deliver(batch)
        job.run()
    expected = [
        ("no_time", 2, None),
        ("no_time", 2, None),
        ("main", 1, None),
        ("main", 1, 1),
        ("late", 3, 1),
    ]
    assert to_multiset(
        routed_so_far(session, at("output")).select("route", "event_id", "user_id")
    ) == to_multiset(expected)


def test_triggers_can_alternate_and_only_processing_time_writes_changelog(
    spark, events, tmp_path
):
    output_dir = tmp_path / "output"
    job = replace(dedup_stream(events.stream, str(output_dir)), partitions=1)
    for num_events, trigger_interval in enumerate(
        [None, timedelta(milliseconds=100), None], start=1
    ):
        events.deliver(
            [make_checkout_event(event_id, 0) for event_id in range(num_events)]
        )
        for query in job.start(trigger_interval):
            query.processAllAvailable()
            query.stop()
    assert [path.name for path in output_dir.rglob("*.changelog")] == ["2.changelog"]
    assert to_multiset(
        routed_so_far(spark, str(output_dir)).select("event_id")
    ) == to_multiset([(0,), (1,), (2,)])


def test_top_users_handles_nulls_duplicates_and_empty_batches_in_one_scan(
    spark, events, at
):
    job = top_users_stream(
        events.stream, at("output"), places=2, slide=timedelta(hours=24)
    )
    input_row_counts = []
    for user_ids in [None] * 9, [*range(20), None], [], [19, 19]:
        events.deliver(
            [(1, user_id, None, time_at(), time_at(), None) for user_id in user_ids]
        )
        input_row_counts += [query.lastProgress.numInputRows for query in job.run()]
    assert to_multiset(
        leaders_so_far(spark, at("output")).drop("window_start")
    ) == to_multiset([(1, 19, 3), (2, 0, 1)])
    assert input_row_counts == [9, 21, 0, 2]


def test_checkout_and_payment_state_is_evicted_when_only_logins_arrive(
    spark, events, tmp_path, at
):
    payments = FileStreamSource(spark, tmp_path, "user_transactions")
    job = checkouts_stream(events.stream, payments.stream, at("output"))
    state_row_counts = []
    events.deliver([make_checkout_event(1, 0)])
    for hours in 0, 240, 480:
        events.deliver(
            [(hours + 2, 1, "login", time_at(hours=hours), time_at(hours=hours), None)]
        )
        payments.deliver([make_payment(hours + i, hours) for i in range(10)])
        job.run()
        state_row_counts.append(count_state_rows(spark, at("output")))
    assert state_row_counts == [11, 10, 10]


def test_stream_rejects_restart_with_different_parameters(events, at):
    sessions_stream(events.stream, at("output"), gap=timedelta(minutes=30))
    sessions_stream(events.stream, at("output"), gap=timedelta(hours=0.5))
    with pytest.raises(ValueError, match="output of its own"):
        sessions_stream(events.stream, at("output"), gap=timedelta(hours=1))


def test_late_event_merges_two_sessions_in_running_stream(spark, events, at):
    (query,) = sessions_stream(events.stream, at("output")).start(
        every=timedelta(milliseconds=100)
    )
    session_sizes = []
    try:
        for batch in (
            [make_checkout_event(1, 0), make_checkout_event(2, 1)],
            [make_checkout_event(3, 0.5, late_hours=24)],
            [make_checkout_event(4, 99)],
        ):
            events.deliver(batch)
            query.processAllAvailable()
            session_sizes.append(
                sorted(
                    row.row_count
                    for row in sessions_so_far(spark, at("output")).collect()
                )
            )
    finally:
        query.stop()
    assert session_sizes == [[1, 1], [3], [1, 3]]
    assert count_state_rows(spark, at("output")) == 1


@pytest.mark.parametrize("payments_first", [False, True])
def test_stream_join_tolerates_either_source_lagging_by_days(
    spark, events, tmp_path, at, payments_first
):
    payments = FileStreamSource(spark, tmp_path, "user_transactions")
    job = checkouts_stream(events.stream, payments.stream, at("output"))
    source_batches = [
        (
            events,
            [
                make_checkout_event(1, 0),
                make_checkout_event(2, 5),
                make_checkout_event(3, 99),
            ],
        ),
        (payments, [make_payment(7, 0.5), make_payment(8, 98)]),
    ]
    for source, batch in reversed(source_batches) if payments_first else source_batches:
        source.deliver(batch)
        job.run()
    joined_df = checkouts_so_far(spark, at("output")).select("event_id", "txn_id")
    assert to_multiset(joined_df) == to_multiset([(1, 7), (2, None), (3, None)])
    assert count_state_rows(spark, at("output")) == 2
