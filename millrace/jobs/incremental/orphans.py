"""Late-arriving dimension handling: orphan events stay pending until their user's profile arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, isnull

from millrace.jobs.enrichment.history import DELETE
from millrace.operators.cleaning import deduplicate
from millrace.operators.joins import enrich, find_unmatched_rows
from millrace.plans.reuse import shared
from millrace.sources.loads import iter_monthly_loads
from millrace.sources.tables import load, read_tables
from millrace.storage import files
from millrace.storage.merging import MergeTable
from millrace.storage.scratch import create_scratch_folder
from millrace.storage.snapshots import OpenClosedTable

_EVENT_COLUMNS = ["event_id", "user_id", "event_type"]
_EVENT_SCHEMA = "event_id bigint, user_id bigint, event_type string"
_ARRIVAL_SCHEMA = (
    "user_id bigint, arrived_at timestamp_ntz, update_id bigint, country string"
)


def _open_pending_table(spark: SparkSession, parking_uri: str) -> OpenClosedTable:
    pending_schema = f"{_EVENT_SCHEMA}, received_at timestamp_ntz"
    released_schema = f"{_EVENT_SCHEMA}, country string, released_at timestamp_ntz"
    return OpenClosedTable(
        spark, files.join(parking_uri, "events"), pending_schema, released_schema
    )


def _get_first_arrivals(arrivals: DataFrame) -> DataFrame:
    return deduplicate(arrivals, ["user_id"], prefer=["arrived_at", "update_id"])


def park_and_release(
    user_events: DataFrame,
    profile_updates: DataFrame,
    user_profiles: DataFrame,
    load_id: str,
    parking_uri: str,
) -> None:
    """Ingest one load of events and changes, retry all pending events, and release those whose profile has arrived.

    A profile arrives with the user's first non-delete change. Each event is released exactly once and is removed
    from the pending table in the same commit.
    """
    spark = user_events.sparkSession
    pending_table = _open_pending_table(spark, parking_uri)
    base = pending_table.base_for(load_id)
    if base is None:
        return

    arrivals = MergeTable(
        spark, files.join(parking_uri, "arrivals"), _ARRIVAL_SCHEMA, _get_first_arrivals
    )
    upserts = profile_updates.filter(col("op") != DELETE).withColumnRenamed(
        "received_at", "arrived_at"
    )
    new_user_upserts = find_unmatched_rows(upserts, user_profiles, "user_id")
    arrivals.merge(
        load_id,
        new_user_upserts.select("user_id", "arrived_at", "update_id", "country"),
    )

    keyed_events = user_events.select(*_EVENT_COLUMNS, "received_at").filter(
        isnotnull("user_id")
    )
    candidates = pending_table.read(base).unionByName(
        find_unmatched_rows(keyed_events, user_profiles, "user_id")
    )
    with shared(enrich(candidates, arrivals.read(), "user_id"), eager=True) as joined:
        released_at = greatest("received_at", "arrived_at").alias("released_at")
        released = joined.filter(isnotnull("arrived_at")).select(
            *_EVENT_COLUMNS, "country", released_at
        )
        pending_table.advance(load_id, joined.filter(isnull("arrived_at")), released)


def parked_and_released(spark: SparkSession, parking_uri: str) -> DataFrame:
    """Read all released and pending orphan events. Pending events have null ``country`` and ``released_at``."""
    pending, released = _open_pending_table(spark, parking_uri).open_and_settled()
    return released.unionByName(
        pending.select(*_EVENT_COLUMNS), allowMissingColumns=True
    )


def resolve_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest events and profile changes in monthly loads and return the released and pending orphan events."""
    parking_uri = create_scratch_folder(spark, "parking")
    user_profiles = load(spark, data_dir, "user_profiles")
    feeds = read_tables(spark, data_dir, "user_events", "profile_updates")
    for load_id, events, changes in iter_monthly_loads("received_at", *feeds):
        park_and_release(events, changes, user_profiles, load_id, parking_uri)
    return parked_and_released(spark, parking_uri)
