"""Strict parsers for single-line records. Each returns a struct of string fields, or null if the line is malformed.

Spark's file readers are too permissive for a landing zone: they accept stray and unclosed quotes in CSV, and ignore
anything after the first JSON value, so truncated or concatenated lines would pass as valid records.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from millrace.functions.columns import ColumnOrName, as_column, evaluate_once

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_CSV_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_UP_TO_NEXT_JSON_NUMBER = rf'\G((?:[^"\d-]++|{_JSON_STRING})*+)(-?\d[\d.eE+-]*+)'
_NON_ROUND_TRIP_JSON_NUMBER = r'(?:"\s*+:|[\[,])\s*+(?:-0|-?\d++[.eE])'

_ERROR_FIELD = "error"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR_FIELD,
}


def parse_csv_line(line: ColumnOrName, names: Sequence[str]) -> Column:
    """Parse a CSV line with exactly one field per name.

    Fields must contain no quotes or be fully quoted with inner quotes doubled. Empty fields, quoted or not, are null.
    """
    line = as_column(line)
    pattern = "^" + ",".join([_CSV_FIELD] * len(names)) + r"\z"
    raw_fields = array(
        *[regexp_extract(line, pattern, i + 1) for i in range(len(names))]
    )
    fields = when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )

    def to_struct(values: Column) -> Column:
        return struct(
            *[
                when(values[i] != "", values[i]).alias(name)
                for i, name in enumerate(names)
            ]
        )

    return when(line.rlike(pattern), evaluate_once(fields, to_struct))


def parse_json_line(line: ColumnOrName, names: Sequence[str]) -> Column:
    """Parse exactly one strict JSON object and extract the top-level keys in ``names``.

    Duplicate keys resolve to the last value. Strings are unescaped, other values are returned as compact JSON, and
    numbers keep their original formatting at any depth.
    """
    line, tag = as_column(line), uuid4().hex
    tagged_line = regexp_replace(line, _UP_TO_NEXT_JSON_NUMBER, f'$1"{tag}$2"')

    def restore_raw_numbers(records: Column) -> Column:
        parsed, tagged = records[0], records[1]
        fields = [
            regexp_replace(tagged[name], f'^{tag}|"{tag}([^"]*+)"', "$1").alias(name)
            for name in names
        ]
        return when(parsed.isNotNull(), struct(*fields))

    # Parsing turns 1e2 into 100.0, which cleaning would accept as an amount. These rare lines are parsed twice.
    record = _parse_single_json_object(line, names)
    restored = evaluate_once(
        array(record, _parse_single_json_object(tagged_line, names)),
        restore_raw_numbers,
    )
    return when(line.rlike(_NON_ROUND_TRIP_JSON_NUMBER), restored).otherwise(record)


def _parse_single_json_object(line: Column, names: Sequence[str]) -> Column:
    """Parse the line in an array followed by a sentinel, which is reached only if the line is exactly one value."""
    marker = f"end_{uuid4().hex}"
    item_schema = StructType(
        [StructField(name, StringType()) for name in [*names, marker]]
    )
    envelope_schema = StructType(
        [
            StructField(marker, ArrayType(item_schema)),
            StructField(_ERROR_FIELD, StringType()),
        ]
    )
    wrapped = concat(lit(f'{{"{marker}":['), line, lit(f',{{"{marker}":""}}]}}'))

    def unwrap(parsed: Column) -> Column:
        record = get(parsed[marker], 0)
        sentinel = get(parsed[marker], 1)
        return when(
            parsed[_ERROR_FIELD].isNull() & sentinel[marker].isNotNull(),
            record.dropFields(marker),
        )

    return evaluate_once(from_json(wrapped, envelope_schema, _STRICT_JSON), unwrap)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
