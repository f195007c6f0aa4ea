"""Row-level diffs between two versions of a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, struct, when


def compare_versions(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return one row per key that was ``added``, ``removed`` or ``changed`` between two versions of a table.

    ``key`` must be unique and non-null in both versions. Columns common to both are compared using null-safe equality.
    For changed rows, ``changed_columns`` is a comma-separated list of the columns that differ.
    """
    common_cols = [
        name for name in before_df.columns if name in after_df.columns and name != key
    ]
    old_df = before_df.select(key, struct(*common_cols).alias("_old"))
    new_df = after_df.select(key, struct(*common_cols).alias("_new"))
    diff_exprs = [
        when(~col("_old")[name].eqNullSafe(col("_new")[name]), name)
        for name in common_cols
    ]
    change_type = (
        when(isnull("_old"), "added")
        .when(isnull("_new"), "removed")
        .otherwise("changed")
    )
    changed_columns = when(change_type == "changed", concat_ws(",", *diff_exprs))
    return (
        old_df.join(new_df, key, "full")
        .filter(~col("_old").eqNullSafe(col("_new")))
        .select(
            key, change_type.alias("change"), changed_columns.alias("changed_columns")
        )
    )
