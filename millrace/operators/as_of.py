"""As-of join: match each row to the nearest row in time from another table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, when

from millrace.functions.columns import all_not_null
from millrace.operators.folds import LastNonNull
from millrace.operators.sliced_window import SlicedWindow

MATCH_COLUMN = "match"

_MAX_INT32 = 2**31 - 1


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    tie_break: Sequence[str],
    tolerance: timedelta | None = None,
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each left row: the non-key columns of the nearest right row with its key, or null.

    The nearest row is the latest at or before ``left_time``, with ties resolved by the largest ``tie_break``. With
    ``forward`` it is the earliest at or after ``left_time``, with ties resolved by the smallest. ``tolerance`` is the
    maximum time difference, inclusive. A null key or null left time never matches. A null right time is treated as
    earlier than any other time.

    Both tables are unioned into one timeline per key and scanned in a single ordered pass, so no row pairs are
    generated and the cost is linear in the row count, even for a hot key.
    """
    # On equal timestamps, right rows come first in the scan direction.
    left_side, right_side = (0, 1) if forward else (1, 0)
    tagged_right = right.filter(col(key).isNotNull()).select(
        key,
        col(right_time).alias("_time"),
        lit(right_side).alias("_side"),
        *[col(name).alias(f"_tie_{name}") for name in tie_break],
        struct(*[name for name in right.columns if name != key]).alias("_offer"),
    )
    tagged_left = left.withColumns({"_time": col(left_time), "_side": lit(left_side)})
    # Using the input partition id as the last sort key lets even identical rows be split across slices.
    combined_df = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    timeline = combined_df.withColumn("_origin", spark_partition_id())
    order_cols = ["_time", "_side", *[f"_tie_{name}" for name in tie_break], "_origin"]
    # Duplicates of a right row may therefore span slices. Assign it to the first so it propagates to all later ones.
    contributing = tagged_right.withColumn(
        "_origin", lit(_MAX_INT32 if forward else -1)
    )

    window = SlicedWindow(timeline, [key], order_cols, descending=forward)
    if not window.has_slices:
        # Use a constant, because spark_partition_id() blocks predicate pushdown.
        timeline = combined_df.withColumn("_origin", lit(0))
    filled_df = window.accumulate(
        timeline, {MATCH_COLUMN: LastNonNull("_offer")}, contributing=contributing
    )

    is_valid_match = all_not_null(left_time)
    if tolerance is not None:
        is_valid_match &= (
            F.abs(col(left_time) - col(MATCH_COLUMN)[right_time]) <= tolerance
        )
    return filled_df.filter(col("_side") == left_side).select(
        *left.columns, when(is_valid_match, col(MATCH_COLUMN)).alias(MATCH_COLUMN)
    )
