"""Split historical data into batches by arrival time to backfill incrementally loaded tables."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit, trunc

from millrace.functions.clock import day_of


def iter_monthly_loads(arrival_col: str, *dfs: DataFrame) -> Iterator[tuple]:
    """Yield ``(load_id, *filtered_dfs)`` for each calendar month in ``arrival_col``, oldest first."""
    month = trunc(day_of(arrival_col), "month").alias("month")
    months = (
        reduce(DataFrame.union, [df.select(month) for df in dfs]).distinct().collect()
    )
    for first_day in sorted(row.month for row in months):
        start = lit(first_day.isoformat()).cast("date")
        end = add_months(start, 1)
        in_month = (col(arrival_col) >= start.cast("timestamp_ntz")) & (
            col(arrival_col) < end.cast("timestamp_ntz")
        )
        yield f"{first_day:%Y-%m}", *[df.filter(in_month) for df in dfs]
