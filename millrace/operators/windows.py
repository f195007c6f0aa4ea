"""Running totals, row numbers and ranks per key, with hot keys distributed across tasks.

To compute several of these in a single shuffle, use `SlicedWindow` directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.operators.folds import RowNumber, RunningSum
from millrace.operators.sliced_window import SlicedWindow


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add a running total of ``value_col`` per key, including the current row. ``order`` should have no ties."""
    return SlicedWindow(df, keys, order).accumulate(
        df, {output_col: RunningSum(value_col)}
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key. ``order`` should have no ties."""
    return SlicedWindow(df, keys, order).accumulate(df, {output_col: RowNumber()})


def with_dense_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    output_col: str,
    up_to: int | None = None,
) -> DataFrame:
    """Add a dense rank per key by ``value_col`` descending, nulls last. Rows ranked beyond ``up_to`` are dropped.

    ``id_col`` uniquely identifies rows, so long runs of equal values can be split. It does not affect the ranks.
    """
    return SlicedWindow(df, keys, [value_col, id_col], descending=True).dense_rank(
        df, output_col, up_to
    )


def top_ranked(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    id_col: str,
    top_n: int,
    output_col: str,
) -> DataFrame:
    """Return the rows with each key's ``top_n`` largest distinct values, including ties, with their dense rank."""
    return with_dense_rank(df, keys, value_col, id_col, output_col, up_to=top_n)
