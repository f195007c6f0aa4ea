"""Profile raw landing data before cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    levenshtein,
    lit,
    sequence,
    struct,
    trim,
    when,
)

from millrace.functions.columns import sum_or_zero
from millrace.functions.parsing import normalise_text
from millrace.jobs.landing.rules import RAW_COLUMNS
from millrace.operators.aggregates import count_by
from millrace.operators.joins import enrich, find_unmatched_rows
from millrace.sources.tables import load, read_tables


def profile_columns(raw_events: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts, maximum length and mode for each feed and raw column.

    Value frequencies are computed in a single pass. All metrics are exact and derived from those frequencies.
    """
    unpivoted = raw_events.unpivot("feed", RAW_COLUMNS, "column_name", "value")
    value_counts = count_by(unpivoted, ["feed", "column_name", "value"], "rows")
    value, trimmed = col("value"), trim("value")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("rows")))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-col("rows")).alias("minus_rows"), value))
    )
    return value_counts.groupBy("feed", "column_name").agg(
        F.sum("rows").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(trimmed == "").alias("blank_rows"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_rows"),
        count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["minus_rows"], lit(0)).alias("top_value_rows"),
    )


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw landing column per feed."""
    return profile_columns(load(spark, data_dir, "raw_events"))


def suggest_event_types(
    raw_events: DataFrame, event_kinds: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return normalised event types missing from the catalog, each with its closest match within ``max_edits``.

    Only names whose length differs by at most ``max_edits`` are compared, since the length difference is a lower
    bound on the Levenshtein distance.
    """
    raw_type_counts = count_by(
        raw_events.filter(isnotnull("event_type_raw")), ["event_type_raw"]
    )
    type_counts = raw_type_counts.groupBy(
        normalise_text("event_type_raw").alias("event_type")
    ).agg(F.sum("cnt").alias("row_count"), count("*").alias("spellings"))
    length = F.length("event_type")
    unknown_types = find_unmatched_rows(
        type_counts, event_kinds, "event_type", small_lookup=True
    ).withColumn("length", length)
    candidate_lengths = explode(sequence(length - max_edits, length + max_edits))
    catalog_names = event_kinds.select(
        col("event_type").alias("suggestion"), candidate_lengths.alias("length")
    )

    candidates = enrich(unknown_types, catalog_names, "length", small_lookup=True)
    candidates = candidates.withColumn("edits", levenshtein("event_type", "suggestion"))
    best_match = F.min(when(col("edits") <= max_edits, struct("edits", "suggestion")))
    return candidates.groupBy(*type_counts.columns).agg(
        best_match["suggestion"].alias("suggestion"), best_match["edits"].alias("edits")
    )


def unknown_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing event types missing from the catalog, with suggested corrections."""
    return suggest_event_types(
        *read_tables(spark, data_dir, "raw_events", "event_kinds")
    )
