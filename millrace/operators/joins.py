"""Joins between large, skewed fact tables and lookup tables of any size."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from millrace.functions.columns import all_of
from millrace.operators.hot_keys import find_hot_keys
from millrace.operators.key_filter import apply_bloom_filter
from millrace.plans.sizing import is_auto_broadcastable, fits_broadcast_limit

log = logging.getLogger(__name__)

_SALT = "_salt"


def try_broadcast(lookup: DataFrame, declared_small: bool = False) -> DataFrame | None:
    """Return the lookup ready for a broadcast join, or None if it is too large.

    ``declared_small`` raises the size limit, but the lookup is still measured to verify that it fits.
    """
    if is_auto_broadcastable(lookup):
        return lookup
    if declared_small and fits_broadcast_limit(lookup):
        return broadcast(lookup)
    if declared_small:
        log.info(
            "the lookup with the columns %s measures too large to broadcast",
            lookup.columns,
        )
    return None


def enrich(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    small_lookup: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup on columns of the same name. Null join keys never match.

    A lookup that passes the size check is broadcast. Otherwise both sides are shuffled, with each hot key salted
    across several tasks and only that key's lookup rows replicated to them. The result is the same either way.
    Hot keys are sampled from ``facts``, or from ``like`` if given as a cheaper source of the same keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if (broadcast_lookup := try_broadcast(lookup, small_lookup)) is not None:
        return facts.join(broadcast_lookup, join_keys, how)
    hot_keys = find_hot_keys(facts if like is None else like, join_keys)
    if not hot_keys:
        return facts.join(lookup, join_keys, how)

    # Salting by input partition spreads even identical rows, and is deterministic across task retries.
    salted_facts = facts.withColumn(
        _SALT, pmod(spark_partition_id(), hot_keys.tasks_for(*join_keys))
    )
    salt_count = hot_keys.tasks_for(
        *[
            col(key).try_cast(facts.schema.toNullable()[key].dataType)
            for key in join_keys
        ]
    )
    salted_lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), salt_count - 1)))
    return salted_facts.join(salted_lookup, [*join_keys, _SALT], how).drop(_SALT)


def find_unmatched_rows(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    small_lookup: bool = False,
) -> DataFrame:
    """Return the fact rows with no match in the lookup, including those with a null join key."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return enrich(
        facts, lookup.select(*join_keys), join_keys, "left_anti", small_lookup
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table to the rows matching ``keys_df``, allowing false positives. It is scanned but not shuffled.

    Falls back to a Bloom filter of bounded size if there are too many keys to broadcast.
    """
    return (
        df.join(keys_df, keys_df.columns, "left_semi")
        if is_auto_broadcastable(keys_df)
        else apply_bloom_filter(df, keys_df)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large table to exactly the rows matching ``keys_df``. The shuffle scales with the keys, not the table."""
    candidates = (
        df if is_auto_broadcastable(keys_df) else apply_bloom_filter(df, keys_df)
    )
    return candidates.join(keys_df.distinct(), keys_df.columns, "left_semi")


def find_new_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows missing from the large, deduplicated ``existing_df``, comparing all its columns.

    A plain anti join would shuffle the whole table even for a few incoming rows, so it is prefiltered by them first.
    """
    return incoming_df.distinct().join(
        prefilter_by_keys(existing_df, incoming_df.select(*existing_df.columns)),
        existing_df.columns,
        "left_anti",
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality, so that nulls match as they do in ``groupBy``."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_rollup(
    facts: DataFrame, lookup: DataFrame, on: str, by: Sequence[str]
) -> DataFrame:
    """Count the rows of the inner join per group, as ``cnt``. ``by`` may name columns from either side.

    If the lookup is too large to broadcast, the facts are pre-aggregated so that only counts are shuffled.
    """
    if is_auto_broadcastable(lookup):
        return facts.join(lookup, on).groupBy(*by).agg(count("*").alias("cnt"))
    fact_columns = [name for name in by if name in facts.columns and name != on]
    counts = facts.groupBy(on, *fact_columns).agg(count("*").alias("cnt"))
    return counts.join(lookup, on).groupBy(*by).agg(F.sum("cnt").alias("cnt"))
