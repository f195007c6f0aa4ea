"""Counts per country and event type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    explode,
    grouping,
    isnotnull,
    lit,
    when,
)

from millrace.operators.aggregates import count_by, summarise_counts, with_group_total
from millrace.operators.joins import enrich, join_null_safe, join_rollup
from millrace.plans.lineage import materialise
from millrace.plans.reuse import shared
from millrace.sources.tables import inline_table, read_tables

COUNTRY_AND_TYPE = ["country_id", "event_type"]

_SUBTOTAL_LEVELS = ["area", "country", "event_type"]


def count_by_country_and_type(
    user_events: DataFrame, user_profiles: DataFrame
) -> DataFrame:
    """Count events per ``country_id`` and ``event_type`` as ``cnt``, excluding events with no matching profile."""
    facts = user_events.select("user_id", "event_type")
    lookup = user_profiles.select("user_id", "country_id")
    return join_rollup(facts, lookup, "user_id", COUNTRY_AND_TYPE)


def roll_up_countries(
    user_events: DataFrame, user_profiles: DataFrame, places: int = 5
) -> DataFrame:
    """Count events per country and event type, adding the group count and a ``top_place`` rank for the largest groups.

    The counts are cached so the join and aggregation run once, and are unpersisted after the result is materialised.
    """
    with shared(count_by_country_and_type(user_events, user_profiles)) as counts:
        group_count, top_groups = summarise_counts(counts, COUNTRY_AND_TYPE, places)
        with_group_count = counts.withColumn(
            "group_count", lit(group_count).cast("bigint")
        )
        return materialise(
            join_null_safe(
                with_group_count, top_groups.drop("cnt"), COUNTRY_AND_TYPE, "left"
            )
        )


def country_event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per country and event type, with the group count and ranks for the top five groups."""
    return roll_up_countries(
        *read_tables(spark, data_dir, "user_events", "user_profiles")
    )


def rank_event_types(
    user_events: DataFrame, user_profiles: DataFrame, ranks: int = 3
) -> DataFrame:
    """Return each country's top event types by dense rank, with their share of its events that have a non-null type."""
    counts = count_by_country_and_type(
        user_events.filter(isnotnull("event_type")), user_profiles
    )
    rank_window = Window.partitionBy("country_id").orderBy(desc("cnt"))
    top_types = counts.withColumn("type_rank", dense_rank().over(rank_window)).filter(
        col("type_rank") <= ranks
    )
    with_totals = with_group_total(
        top_types, ["country_id"], "cnt", "country_rows", totals_from=counts
    )
    return with_totals.select(
        *top_types.columns, (col("cnt") / col("country_rows")).alias("share")
    )


def top_event_types_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent event types per country, including ties."""
    return rank_event_types(
        *read_tables(spark, data_dir, "user_events", "user_profiles")
    )


def subtotal_by_area(
    user_events: DataFrame, user_profiles: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count events and distinct users at each ``grain``: event type, country, sales area and grand total.

    Events with an unknown user, country or area are grouped under null. The total row is returned even for empty
    input. Each user belongs to one country, so distinct user counts are computed once and summed across countries.
    """
    locations = enrich(
        user_profiles.select("user_id", "country_id"),
        countries,
        "country_id",
        "inner",
        small_lookup=True,
    )
    per_user = (
        count_by(user_events, ["user_id", "event_type"])
        .groupingSets([["user_id", "event_type"], ["user_id"]], "user_id", "event_type")
        .agg(
            F.sum("cnt").alias("cnt"), (grouping("event_type") == 1).alias("all_types")
        )
    )
    per_country = (
        per_user.join(locations, "user_id", "left")
        .groupBy(*_SUBTOTAL_LEVELS, "all_types")
        .agg(F.sum("cnt").alias("cnt"), count("user_id").alias("user_count"))
    )
    zero_total = inline_table(
        user_events.sparkSession,
        [("total", 0, 0)],
        "grain string, cnt bigint, user_count bigint",
    )

    grains = when(col("all_types"), lit(["country", "area", "total"])).otherwise(
        lit(["event_type"])
    )
    grouping_columns = [
        when(col("grain").isin(_SUBTOTAL_LEVELS[depth:]), col(level)).alias(level)
        for depth, level in enumerate(_SUBTOTAL_LEVELS)
    ]
    return (
        per_country.withColumn("grain", explode(grains))
        .unionByName(zero_total, allowMissingColumns=True)
        .groupBy("grain", *grouping_columns)
        .agg(F.sum("cnt").alias("cnt"), F.sum("user_count").alias("user_count"))
    )


def area_country_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country rollup with distinct user counts, country and sales area subtotals, and a grand total."""
    return subtotal_by_area(
        *read_tables(spark, data_dir, "user_events", "user_profiles", "countries")
    )
