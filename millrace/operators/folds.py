"""Window functions supported by `SlicedWindow`.

Each defines how to compute a local result within one slice of a key, how to summarise that slice, and how to merge
the local result with the state carried over from other slices.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lag, last, lead, lit, struct

from millrace.functions.columns import ColumnOrName, as_column


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the first row through the current row, excluding later rows that tie with it."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


class Fold(ABC):
    """A window function that can be computed slice by slice."""

    looks_ahead = False

    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)

    @abstractmethod
    def within(self, window: WindowSpec) -> Column:
        """Compute the local result, treating the slice as the entire window partition."""

    def summarise(self, value: Column, nearest: Callable[[Column], Column]) -> Column:
        """Aggregate a slice into a summary. ``nearest`` picks the non-null value closest to the receiving slice."""
        return nearest(value)

    def gather(self, summary: Column) -> Column:
        """Compute a slice's carry-in state by aggregating the summaries that lead up to it."""
        return last(summary, ignorenulls=True)

    def finish(self, local: Column, carry_in: Column) -> Column:
        return coalesce(local, carry_in)


class RunningSum(Fold):
    """The sum of the non-null values up to and including the current row; null until the first such value."""

    def within(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(cumulative_frame(window))

    def summarise(self, value: Column, nearest: Callable[[Column], Column]) -> Column:
        return F.sum(value)

    def gather(self, summary: Column) -> Column:
        return F.sum(summary)

    def finish(self, local: Column, carry_in: Column) -> Column:
        return coalesce(local + carry_in, local, carry_in)


class RowNumber(RunningSum):
    """The 1-based row number within a key, as a 64-bit integer."""

    def __init__(self):
        super().__init__(lit(1))


class RunningMax(Fold):
    """The maximum value up to and including the current row."""

    def within(self, window: WindowSpec) -> Column:
        return F.max(self.value).over(cumulative_frame(window))

    def summarise(self, value: Column, nearest: Callable[[Column], Column]) -> Column:
        return F.max(value)

    def gather(self, summary: Column) -> Column:
        return F.max(summary)

    def finish(self, local: Column, carry_in: Column) -> Column:
        return greatest(local, carry_in)


class LastNonNull(Fold):
    """The last non-null value up to and including the current row."""

    def within(self, window: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(cumulative_frame(window))


class Lag(Fold):
    """The value in the previous row; null for a key's first row."""

    def __init__(self, value: ColumnOrName):
        # Wrap in a struct to distinguish a null value from a missing row.
        super().__init__(struct(as_column(value).alias("value")))

    def within(self, window: WindowSpec) -> Column:
        return lag(self.value).over(window)

    def finish(self, local: Column, carry_in: Column) -> Column:
        return coalesce(local, carry_in)["value"]


class Lead(Lag):
    """The value in the next row; null for a key's last row."""

    looks_ahead = True

    def within(self, window: WindowSpec) -> Column:
        return lead(self.value).over(window)
