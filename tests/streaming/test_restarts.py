"""Every stream, cut in the middle of its busiest hours and stopped at every step of one batch."""

from collections.abc import Callable
from typing import NamedTuple

import pytest

from millrace.sources.tables import ARRIVAL_COLUMNS, load
from millrace.streaming import sql
from millrace.streaming.balances import balances_stream, booked_so_far
from millrace.streaming.checkouts import checkouts_so_far, checkouts_stream
from millrace.streaming.cleaning import clean_stream, cleaned_so_far
from millrace.streaming.dedup import dedup_stream, routed_so_far
from millrace.streaming.hourly_counts import hourly_counts_so_far, hourly_counts_stream
from millrace.streaming.populations import populations_so_far, populations_stream
from millrace.streaming.sessions import sessions_so_far, sessions_stream
from millrace.streaming.top_users import leaders_so_far, top_users_stream
from tests.support import odd_tables, sessions
from tests.support.frames import query_duckdb, to_multiset, get_column_types
from tests.support.inbox import FileStreamSource


class StreamTestCase(NamedTuple):
    inputs: list[str]
    read: Callable
    sql: str


CASES = {
    checkouts_stream: StreamTestCase(
        ["user_events", "user_transactions"],
        checkouts_so_far,
        sql.STREAM_CHECKOUT_PAYMENTS,
    ),
    populations_stream: StreamTestCase(
        ["profile_updates", "user_profiles"],
        populations_so_far,
        sql.STREAM_USERS_PER_COUNTRY,
    ),
    balances_stream: StreamTestCase(
        ["user_transactions"], booked_so_far, sql.STREAM_USER_BALANCES
    ),
    top_users_stream: StreamTestCase(
        ["user_events"], leaders_so_far, sql.STREAM_TOP_USERS
    ),
    clean_stream: StreamTestCase(
        ["raw_events"], cleaned_so_far, sql.STREAM_CLEAN_LANDING
    ),
    sessions_stream: StreamTestCase(
        ["user_events"], sessions_so_far, sql.STREAM_USER_SESSIONS
    ),
    hourly_counts_stream: StreamTestCase(
        ["user_events", "user_profiles"],
        hourly_counts_so_far,
        sql.STREAM_HOURLY_COUNTRY_COUNTS,
    ),
    dedup_stream: StreamTestCase(
        ["user_events"], routed_so_far, sql.STREAM_DEDUP_EVENTS
    ),
}


def split_into_three_batches(name):
    arrival = list(get_column_types(name)).index(ARRIVAL_COLUMNS[name])
    rows = sorted(
        odd_tables.generate_tables()[name], key=lambda row: (row[arrival], row[0])
    )
    first = len(rows) * 45 // 100
    second = len(rows) * 55 // 100
    return rows[:first], rows[first:second], rows[second:]


@pytest.fixture(scope="module")
def outputs(request, spark, data_dirs, tmp_path_factory, stops):
    base = tmp_path_factory.mktemp("streams")

    def run(job):
        session = spark.newSession()
        root = base / job.__name__
        inputs = CASES[job].inputs
        inboxes = {
            name: FileStreamSource(session, root, name)
            for name in inputs
            if name in ARRIVAL_COLUMNS
        }
        tables = [
            (
                inboxes[name].stream
                if name in inboxes
                else load(session, data_dirs["odd"], name)
            )
            for name in inputs
        ]
        output_uri = str(root / "output")
        for piece in range(3):
            for name, inbox in inboxes.items():
                inbox.deliver(split_into_three_batches(name)[piece])
            if piece == 1:
                stops.rerun_until_done(
                    output_uri, lambda: job(*tables, output_uri).run()
                )
            else:
                job(*tables, output_uri).run()
        return to_multiset(CASES[job].read(session, output_uri))

    yield from sessions.run_cases_concurrently(request, run)


@pytest.mark.parametrize("job", CASES)
def test_cuts_and_stops_change_no_row(outputs, data_dirs, job):
    assert outputs[(job,)].result() == to_multiset(
        query_duckdb(data_dirs["odd"], CASES[job].sql)
    )
