"""Tests for micro-batch caching and the handling of filtered rows in the checkout stream."""

from millrace.storage.snapshots import SnapshotTable
from millrace.streaming.checkouts import checkouts_so_far, checkouts_stream
from tests.support.frames import time_at, to_multiset
from tests.support.inbox import FileStreamSource


def test_filtered_rows_are_not_cached_but_advance_watermarks(
    spark, tmp_path, at, held_rows
):
    cached_row_counts = held_rows("millrace.streaming.checkouts")
    events = FileStreamSource(spark, tmp_path, "user_events")
    payments = FileStreamSource(spark, tmp_path, "user_transactions")
    job = checkouts_stream(events.stream, payments.stream, at("output"))
    now = time_at()
    later = time_at(days=9)

    events.deliver([(0, 1, "login", now, now, None)])
    job.run()

    checkouts = [(1, 1, "checkout", now)] * 2 + [(1, 2, "checkout", now)]
    invalid_events = [
        (2, None, "checkout", now),
        (3, 1, None, now),
        (4, 1, "checkout", None),
        (5, 1, "checkout", later),
    ]
    events.deliver([(*row, now, None) for row in checkouts + invalid_events])
    # The unparseable timestamp is synthetic test data.
    invalid_payments = [
        (1, None, str(now), 5),
        (2, 1, None, 5),
        (3, 1, "soon", 5),
        (4, 1, str(now), None),
        (5, 1, str(now), 0),
    ]
    payments.deliver(
        [(*row, now) for row in [*invalid_payments, (6, 1, str(now), 500)]]
    )
    job.run()

    events.deliver([(6, None, None, None, later, None)])
    payments.deliver([(7, None, None, None, later)])
    job.run()

    assert to_multiset(checkouts_so_far(spark, at("output"))) == to_multiset(
        [(1, 1, now, 6, 500), (1, 2, now, None, None)]
    )
    assert SnapshotTable(spark, at("output"), "user_id bigint").read().isEmpty()
    assert max(cached_row_counts) == len(checkouts) + 1
