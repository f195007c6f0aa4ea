"""User country history (SCD Type 2) and point-in-time lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from millrace.operators.as_of import MATCH_COLUMN, as_of_join
from millrace.operators.folds import Lead, Lag
from millrace.operators.sliced_window import SlicedWindow
from millrace.sources.tables import read_tables
from millrace.storage.parquet import write_parquet
from millrace.storage.scratch import create_scratch_folder

DELETE = "delete"


def _build_profile_states(
    user_profiles: DataFrame, profile_updates: DataFrame
) -> DataFrame:
    """Return every ``state`` of each user: a struct containing the country, or null for a delete.

    Rows from ``user_profiles`` are the initial states and have a null ``changed_at``.
    """
    state = when(col("op") != DELETE, struct("country")).alias("state")
    changes = profile_updates.select("user_id", "changed_at", "update_id", state)
    initial_states = user_profiles.select("user_id", struct("country").alias("state"))
    return changes.unionByName(initial_states, allowMissingColumns=True)


def build_country_periods(
    user_profiles: DataFrame, profile_updates: DataFrame
) -> DataFrame:
    """Build one SCD Type 2 row per maximal continuous period in which a user existed with the same country.

    ``valid_from`` is null for the initial state. ``valid_to`` is exclusive and is null for the current state. If
    changes share a timestamp, only the one with the highest ``update_id`` applies.
    """
    states = _build_profile_states(user_profiles, profile_updates)
    deduped = states.groupBy("user_id", "changed_at").agg(
        F.max(struct("update_id", "state"))["state"].alias("state")
    )
    user_window = SlicedWindow(states, ["user_id"], ["changed_at"])
    with_previous = user_window.accumulate(deduped, {"before": Lag("state")})
    transitions = with_previous.filter(~col("state").eqNullSafe(col("before")))
    periods = user_window.accumulate(
        transitions, {"valid_to": Lead("changed_at")}
    ).filter(isnotnull("state"))
    return periods.select(
        "user_id",
        col("changed_at").alias("valid_from"),
        "valid_to",
        "state.country",
        isnull("valid_to").alias("is_current"),
    )


def write_country_history(
    user_profiles: DataFrame, profile_updates: DataFrame, history_uri: str
) -> DataFrame:
    """Overwrite the user country history table."""
    return write_parquet(
        build_country_periods(user_profiles, profile_updates), history_uri
    )


def user_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user country history to scratch storage and return it."""
    user_profiles, profile_updates = read_tables(
        spark, data_dir, "user_profiles", "profile_updates"
    )
    return write_country_history(
        user_profiles, profile_updates, create_scratch_folder(spark, "history")
    )


def with_country_as_of(
    user_events: DataFrame, user_profiles: DataFrame, profile_updates: DataFrame
) -> DataFrame:
    """Add the user's ``country`` as of ``event_ts``, and an ``is_known`` flag for whether the user existed then."""
    states = _build_profile_states(user_profiles, profile_updates)
    joined = as_of_join(
        user_events,
        states,
        "user_id",
        "event_ts",
        "changed_at",
        tie_break=["update_id"],
    )
    state = col(MATCH_COLUMN)["state"]
    return joined.select(
        *user_events.columns,
        state["country"].alias("country"),
        state.isNotNull().alias("is_known")
    )


def events_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with the user's country as of the event time."""
    user_events, *profile_tables = read_tables(
        spark, data_dir, "user_events", "user_profiles", "profile_updates"
    )
    return with_country_as_of(
        user_events.select("event_id", "user_id", "event_ts"), *profile_tables
    )
