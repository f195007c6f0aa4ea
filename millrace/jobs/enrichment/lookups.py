"""Event enrichment from the user lookup and the event type catalog."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, lit, when

from millrace.operators.joins import enrich, find_unmatched_rows
from millrace.sources.tables import read_tables

_EVENT_COLUMNS = ["event_id", "user_id", "event_type"]


def enriched_events(
    user_events: DataFrame, user_profiles: DataFrame, small_lookup: bool = False
) -> DataFrame:
    """Add the user's country to each event, or null if the user is missing from the lookup."""
    lookup = user_profiles.select("user_id", "country")
    return enrich(user_events, lookup, "user_id", small_lookup=small_lookup).select(
        *user_events.columns, "country"
    )


def orphan_events(
    user_events: DataFrame, user_profiles: DataFrame, small_lookup: bool = False
) -> DataFrame:
    """Return events with no matching user in the lookup, including those with a null ``user_id``."""
    return find_unmatched_rows(
        user_events, user_profiles, "user_id", small_lookup
    ).select(*user_events.columns)


def segment_events(
    user_events: DataFrame,
    user_profiles: DataFrame,
    country: str = "RU",
    small_lookup: bool = False,
) -> DataFrame:
    """Return the enriched events for one country. The lookup is filtered before the join."""
    lookup = user_profiles.select("user_id", "country").filter(
        col("country") == country
    )
    return enrich(user_events, lookup, "user_id", "inner", small_lookup).select(
        *user_events.columns, "country"
    )


def enrichment_results(
    user_events: DataFrame,
    user_profiles: DataFrame,
    country: str = "RU",
    small_lookup: bool = False,
) -> DataFrame:
    """Return the enriched, orphan and segment events from a single join, labelled by ``result_set``."""
    lookup = user_profiles.select("user_id", "country", lit(True).alias("has_profile"))
    joined = enrich(
        user_events.select(*_EVENT_COLUMNS),
        lookup,
        "user_id",
        small_lookup=small_lookup,
    )
    result_sets = (
        when(isnull("has_profile"), lit(["enriched", "orphan"]))
        .when(col("country") == country, lit(["enriched", "segment"]))
        .otherwise(lit(["enriched"]))
    )
    return joined.select(
        explode(result_sets).alias("result_set"), *_EVENT_COLUMNS, "country"
    )


def enrich_events_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three result sets: events with the user's country, events with no known user, and one country's events."""
    return enrichment_results(
        *read_tables(spark, data_dir, "user_events", "user_profiles")
    )


def with_category(
    user_events: DataFrame,
    event_kinds: DataFrame,
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Add the catalog category to each event. The catalog is broadcast to avoid shuffling the events."""
    labelled = enrich(user_events, event_kinds, "event_type", how, small_lookup=True)
    return labelled.select(*user_events.columns, "category")


def label_events_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with its category, which is null if the event type is missing from the catalog."""
    return with_category(
        *read_tables(spark, data_dir, "user_events", "event_kinds")
    ).select(*_EVENT_COLUMNS, "category")
