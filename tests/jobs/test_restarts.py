"""Jobs that change stored tables, stopped at every step and rerun: each must end as an undisturbed run would."""

from functools import partial
from math import inf

import pytest
from pyspark.sql.functions import col, lit

from millrace.jobs.incremental import sql as incremental_sql
from millrace.jobs.incremental.clean_merge import merge_landing_load, merged_events
from millrace.jobs.incremental.counts_merge import merge_event_counts, merged_counts
from millrace.jobs.incremental.daily_folders import take_in_delivery
from millrace.jobs.incremental.orphans import park_and_release, parked_and_released
from millrace.jobs.incremental.profiles import (
    apply_profile_changes,
    current_profiles,
    seed_lookup,
)
from millrace.jobs.landing import sql as landing_sql
from millrace.jobs.landing.clean import clean_landing, quarantine_rejected
from millrace.jobs.landing.replay import replay_quarantine
from millrace.jobs.landing.report_run import run_landing_to_report
from millrace.jobs.upkeep.compaction import compact_folders, store_batch_files
from millrace.jobs.upkeep.erasure import find_deleted_users, erase_from_tables
from millrace.sources.tables import SCHEMAS, load, read_tables, table_uri
from millrace.storage.parquet import write_parquet
from tests.support import sessions
from tests.support.frames import (
    time_at,
    query_duckdb,
    to_multiset,
    list_parquet_files,
    read_parquet_rows,
)


def halves(rows, arrival="received_at"):
    """Two loads, cut in the middle of the busiest day rather than at the end of a month."""
    early = col(arrival) < lit(str(time_at(minutes=30))).cast("timestamp_ntz")
    return rows.filter(early), rows.filter(~early)


def report_run(spark, data_dir, root, with_stops):
    inputs = table_uri(data_dir, "raw_events"), table_uri(data_dir, "user_profiles")
    report = with_stops(lambda: run_landing_to_report(spark, *inputs, root))
    assert to_multiset(report) == to_multiset(
        query_duckdb(data_dir, landing_sql.LANDING_TO_REPORT_RUN)
    )


def quarantine_replay(spark, data_dir, root, with_stops):
    raw_events = load(spark, data_dir, "raw_events")
    valid_uri = f"{root}/valid"
    quarantine_uri = f"{root}/bad"
    valid = to_multiset(clean_landing(raw_events, valid_uri, quarantine_uri).valid)
    quarantined = quarantine_rejected(raw_events, quarantine_uri).count()
    with_stops(lambda: replay_quarantine(spark, valid_uri, quarantine_uri))
    assert replay_quarantine(spark, valid_uri, quarantine_uri).isEmpty()

    recovered = query_duckdb(data_dir, landing_sql.QUARANTINE_REPLAY)
    assert to_multiset(spark.read.parquet(valid_uri)) == valid | to_multiset(
        row[:4] for row in recovered
    )
    assert spark.read.parquet(quarantine_uri).count() == quarantined - sum(
        row[4] for row in recovered
    )


def compaction(spark, data_dir, root, with_stops):
    raw_events = load(spark, data_dir, "raw_events")
    uri = f"{root}/table"
    store_batch_files(raw_events, uri)
    with_stops(lambda: compact_folders(spark, uri, ["feed"], max_file_rows=200))
    assert to_multiset(
        spark.read.schema(SCHEMAS["raw_events"])
        .parquet(uri)
        .select(*raw_events.columns)
    ) == to_multiset(raw_events)
    assert (
        max(len(read_parquet_rows([path])) for path in list_parquet_files(uri)) == 200
    )


def erasure(spark, data_dir, root, with_stops):
    user_events, profile_updates = read_tables(
        spark, data_dir, "user_events", "profile_updates"
    )
    write_parquet(user_events, table_uri(root, "user_events"))
    with_stops(lambda: erase_from_tables(profile_updates, root, ["user_events"]))
    deleted = {row.user_id for row in find_deleted_users(profile_updates).collect()}
    assert to_multiset(load(spark, root, "user_events")) == to_multiset(
        row for row in user_events.collect() if row[1] not in deleted
    )
    assert deleted and not deleted & {
        row[1] for row in read_parquet_rows(list_parquet_files(root))
    }


def clean_merge(spark, data_dir, root, with_stops):
    early, late = halves(load(spark, data_dir, "raw_events"), "landed_at")
    merge = partial(
        merge_landing_load, valid_uri=f"{root}/valid", quarantine_uri=f"{root}/bad"
    )
    merge(early, "early")
    with_stops(lambda: merge(late, "late"))
    merge(early, "early")
    merged = merged_events(spark, f"{root}/valid")
    assert to_multiset(merged) == to_multiset(
        query_duckdb(data_dir, incremental_sql.INCREMENTAL_CLEAN_MERGE)
    )
    assert to_multiset(
        read_parquet_rows(list_parquet_files(f"{root}/bad"))
    ) == to_multiset(query_duckdb(data_dir, landing_sql.QUARANTINE_WITH_REASONS))


def counts_merge(spark, data_dir, root, with_stops):
    early, late = halves(load(spark, data_dir, "user_events"))
    merge_event_counts(early, "early", root)
    with_stops(lambda: merge_event_counts(late, "late", root))
    merge_event_counts(early, "early", root)
    wanted = query_duckdb(data_dir, incremental_sql.INCREMENTAL_COUNTS_MERGE)
    assert to_multiset(merged_counts(spark, root).drop("loads")) == to_multiset(
        row[:-1] for row in wanted
    )


def daily_folders(spark, data_dir, root, with_stops):
    early, late = halves(load(spark, data_dir, "user_events"))
    take_in_delivery(early, "early", root)
    earlier_files = set(list_parquet_files(root))
    with_stops(lambda: take_in_delivery(late, "late", root))
    take_in_delivery(early, "early", root)
    assert to_multiset(spark.read.parquet(root).drop("event_day")) == to_multiset(
        early
    ) + to_multiset(late)
    assert earlier_files < set(list_parquet_files(root))


def profile_changes_out_of_order(spark, data_dir, root, with_stops):
    early, late = halves(load(spark, data_dir, "profile_updates"))
    seed_lookup(load(spark, data_dir, "user_profiles"), root)
    apply_profile_changes(late, "late", root)
    with_stops(lambda: apply_profile_changes(early, "early", root))
    assert to_multiset(current_profiles(spark, root)) == to_multiset(
        query_duckdb(data_dir, incremental_sql.UPSERT_USER_PROFILES)
    )


def orphan_parking(spark, data_dir, root, with_stops):
    early, late = zip(
        *map(halves, read_tables(spark, data_dir, "user_events", "profile_updates"))
    )
    user_profiles = load(spark, data_dir, "user_profiles")
    park_and_release(*early, user_profiles, "early", root)
    with_stops(lambda: park_and_release(*late, user_profiles, "late", root))
    park_and_release(*early, user_profiles, "early", root)
    assert to_multiset(parked_and_released(spark, root)) == to_multiset(
        query_duckdb(data_dir, incremental_sql.RESOLVE_ORPHAN_EVENTS)
    )


def merges_that_are_never_folded(spark, data_dir, root, with_stops):
    raw_events, user_events, profile_updates = read_tables(
        spark, data_dir, "raw_events", "user_events", "profile_updates"
    )
    seed_lookup(load(spark, data_dir, "user_profiles"), f"{root}/lookup")
    for load_id, half in {"early": 0, "late": 1}.items():
        merge_landing_load(
            halves(raw_events, "landed_at")[half],
            load_id,
            f"{root}/valid",
            f"{root}/bad",
        )
        apply_profile_changes(
            halves(profile_updates)[half], load_id, f"{root}/lookup", fold_at=inf
        )
        with_stops(
            partial(
                merge_event_counts,
                halves(user_events)[half],
                load_id,
                f"{root}/counts",
                fold_at=inf,
            )
        )

    assert to_multiset(merged_events(spark, f"{root}/valid")) == to_multiset(
        query_duckdb(data_dir, incremental_sql.INCREMENTAL_CLEAN_MERGE)
    )
    assert to_multiset(current_profiles(spark, f"{root}/lookup")) == to_multiset(
        query_duckdb(data_dir, incremental_sql.UPSERT_USER_PROFILES)
    )
    counts = query_duckdb(data_dir, incremental_sql.INCREMENTAL_COUNTS_MERGE)
    assert to_multiset(
        merged_counts(spark, f"{root}/counts").drop("loads")
    ) == to_multiset(row[:-1] for row in counts)


SCENARIOS = [
    merges_that_are_never_folded,
    orphan_parking,
    quarantine_replay,
    report_run,
    compaction,
    erasure,
    clean_merge,
    counts_merge,
    daily_folders,
    profile_changes_out_of_order,
]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dirs, tmp_path_factory, stops):
    base = tmp_path_factory.mktemp("restarts")

    def run(scenario):
        root = str(base / scenario.__name__)
        scenario(
            spark.newSession(),
            data_dirs["odd"],
            root,
            partial(stops.rerun_until_done, root),
        )

    yield from sessions.run_cases_concurrently(request, run)


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_stops_lose_and_double_nothing(outcomes, scenario):
    outcomes[(scenario,)].result()
