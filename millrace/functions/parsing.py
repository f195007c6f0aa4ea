"""Parsers from raw strings to typed values. Invalid input returns null and never fails a job, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring_index, trim, when

from millrace.functions.clock import from_epoch_micros
from millrace.functions.columns import ColumnOrName, as_column

# Java regexes: \s and \d are ASCII only, and \z, unlike $, does not match before a trailing newline.
_INTEGER = r"^\s*+[+-]?\d++(?:\.\d*+)?\s*+\z"
_STANDARD_TIME = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_TIME = r"^(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)Z\z"
_DOTTED_TIME = r"^(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d:\d\d)\z"
_EPOCH_SECONDS = r"^\d{10}\z"


def parse_int(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer from optionally signed ASCII digits, ignoring any fraction and outer ASCII whitespace.

    A plain ``try_cast`` would reject ``10.5``, and a default would then silently turn that amount into 0.
    """
    text = as_column(text)
    return when(text.rlike(_INTEGER), substring_index(text, ".", 1).try_cast("int"))


def normalise_text(text: ColumnOrName) -> Column:
    """Convert to lowercase and trim spaces. Tabs and non-breaking spaces are preserved."""
    return lower(trim(text))


def parse_time(text: ColumnOrName) -> Column:
    """Parse a valid ``timestamp_ntz`` in the exact format ``yyyy-MM-dd HH:mm:ss``.

    The regex validates the format and the cast validates the date and time. This is faster than a date formatter, and
    does not depend on the session time zone or parser policy.
    """
    text = as_column(text)
    return when(text.rlike(_STANDARD_TIME), text.try_cast("timestamp_ntz"))


def parse_known_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in any known upstream format, ignoring leading and trailing spaces.

    Supported formats are ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ssZ``, ``dd.MM.yyyy HH:mm:ss`` and ten-digit
    Unix epoch seconds (UTC).
    """
    text = trim(text)
    from_iso = regexp_replace(text, _ISO_TIME, "$1 $2")
    normalised = regexp_replace(from_iso, _DOTTED_TIME, "$3-$2-$1 $4")
    from_seconds = from_epoch_micros(text.try_cast("bigint") * 1_000_000)
    return when(text.rlike(_EPOCH_SECONDS), from_seconds).otherwise(
        parse_time(normalised)
    )
