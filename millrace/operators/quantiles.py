"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from millrace.operators.aggregates import count_by
from millrace.operators.joins import enrich
from millrace.operators.windows import with_running_total
from millrace.plans.lineage import materialise


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's non-null count ``n`` and a column ``p<p>`` for each percentile ``p``.

    Uses the nearest-rank method: the value at rank ``ceiling(p * n / 100)`` in ascending order, without interpolation.
    Spark's built-in exact percentile holds a group's distinct values in a single task's memory. This function instead
    builds a histogram and computes cumulative counts with a sliced window.
    """
    histogram_df = materialise(
        count_by(df.filter(col(value_col).isNotNull()), [*keys, value_col], "_rows")
    )
    return percentiles_from_histogram(
        histogram_df, keys, value_col, "_rows", percentiles
    )


def percentiles_from_histogram(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute `exact_percentiles` from a materialised histogram with one count per group and value."""
    # Wrap the keys in a struct to make the join null-safe.
    group_key = struct(lit(0), *keys).alias("_group")
    totals_df = histogram_df.groupBy(group_key).agg(F.sum(count_col).alias("n"))
    cumulative_df = with_running_total(
        histogram_df, keys, [value_col], count_col, "_up_to_here"
    ).select("*", group_key)
    joined_df = enrich(
        cumulative_df, totals_df, "_group", "inner", like=histogram_df.select(group_key)
    )
    meets_threshold = {p: col("_up_to_here") * 100 >= col("n") * p for p in percentiles}
    return joined_df.groupBy(*keys, "n").agg(
        *[
            F.min(when(meets_threshold[p], col(value_col))).alias(f"p{p}")
            for p in percentiles
        ]
    )
