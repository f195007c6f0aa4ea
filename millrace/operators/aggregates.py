"""Grouped counts and top-k reports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc_nulls_last,
    posexplode,
    sort_array,
    struct,
)

from millrace.functions.columns import nulls_last
from millrace.operators.joins import join_null_safe


def count_by(df: DataFrame, keys: Sequence[str], output_col: str = "cnt") -> DataFrame:
    """Count the rows per group. Null is treated as a regular group value."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def build_descending_order(by: str, tie_break: Sequence[str]) -> list[Column]:
    """Return sort expressions for ``by`` descending, then ``tie_break`` ascending, all with nulls last."""
    return [desc_nulls_last(by), *map(asc_nulls_last, tie_break)]


def top_k(
    df: DataFrame, by: str, k: int, tie_break: Sequence[str], place: str = "top_place"
) -> DataFrame:
    """Return the top ``k`` rows by the numeric column ``by``, with their 1-based rank in ``place``.

    ``tie_break`` is required to keep the result deterministic when values are equal. Each task emits only its own
    top ``k`` rows, so there is no global sort.
    """
    top_df = df.orderBy(*build_descending_order(by, tie_break)).limit(k)
    entry = struct(
        nulls_last(-col(by), *tie_break).alias("order"),
        struct(*df.columns).alias("row"),
    )
    ranked_df = top_df.agg(sort_array(collect_list(entry)).alias("entries")).select(
        posexplode("entries")
    )
    return ranked_df.select((col("pos") + 1).alias(place), "col.row.*")


class CountSummary(NamedTuple):
    """The number of groups in a count table, and its largest groups."""

    group_count: int
    top: DataFrame


def summarise_counts(counts: DataFrame, keys: Sequence[str], k: int) -> CountSummary:
    """Return the group count and the ``k`` largest groups. Both read ``counts``, so wrap it in `shared`."""
    return CountSummary(counts.count(), top_k(counts, "cnt", k, keys))


def with_group_total(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add the sum of ``value_col`` over each row's group in ``totals_from``, which defaults to ``df``.

    Unlike a window function, this aggregates before the shuffle.
    """
    totals = (
        (df if totals_from is None else totals_from)
        .groupBy(*keys)
        .agg(F.sum(value_col).alias(output_col))
    )
    return join_null_safe(df, totals, keys)
