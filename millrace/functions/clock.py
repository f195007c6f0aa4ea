"""Arithmetic on wall-clock times (``timestamp_ntz``).

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` read a wall-clock time in the session's zone, and so move the
times that fall into a daylight-saving gap. The functions here give the same answer in every zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, expr, lit, pmod, timestamp_micros, unix_date

from millrace.functions.columns import ColumnOrName, as_column, integer_divide

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DAYS_FROM_MONDAY_TO_EPOCH = 3
MICROSECOND = timedelta(microseconds=1)


def as_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, watermarks and time windows."""
    return f"{duration.total_seconds():f} seconds"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return integer_divide(as_column(end) - as_column(start), lit(MICROSECOND))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(expr(_EPOCH), timestamp)


def as_instant(timestamp: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to the ``timestamp`` type that watermarks require."""
    return timestamp_micros(epoch_micros(timestamp))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. This is the inverse of `epoch_micros`."""
    return expr(_EPOCH) + lit(MICROSECOND) * as_column(micros)


def floor_micros(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``step`` and return it as epoch microseconds."""
    micros = epoch_micros(timestamp)
    return micros - pmod(micros, lit(step // MICROSECOND))


def floor_time(timestamp: ColumnOrName, step: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``step``."""
    return from_epoch_micros(floor_micros(timestamp, step))


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, days: int) -> Column:
    """Return the start date of the ``days``-day period containing ``timestamp``. Whole-week periods start on Monday."""
    day = day_of(timestamp)
    return date_sub(day, pmod(unix_date(day) + _DAYS_FROM_MONDAY_TO_EPOCH, lit(days)))


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return period_start(timestamp, 7)
