"""Parsing and validation rules for the four raw event fields, shared by all batch and streaming cleaning jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions.parsing import normalise_text, parse_int, parse_time
from millrace.operators.cleaning import Field, flag_quality, normalise

EVENT_FIELDS = (
    Field("user_id", "user_id_raw", parse_int, label="user"),
    Field("event_type", "event_type_raw", normalise_text, label="type"),
    Field("event_ts", "event_time_raw", parse_time, label="time"),
    Field("amount", "amount_raw", parse_int, label="amount", default=0),
)
EVENT_SCHEMA = "user_id int, event_type string, event_ts timestamp_ntz, amount int"
EVENT_COLUMNS = [field.name for field in EVENT_FIELDS]
RAW_COLUMNS = [field.source for field in EVENT_FIELDS]


def flag_events(
    raw_events: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[Field] = EVENT_FIELDS,
) -> DataFrame:
    """Parse and validate landing rows, returning the ``keep`` columns, the four typed columns and ``is_valid``."""
    return flag_quality(normalise(raw_events, fields, keep), fields)
