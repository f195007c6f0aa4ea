"""Compare the strict line parsers with Python's. All lines are synthetic, and many are deliberately malformed."""

import csv
import json
from itertools import product
from random import Random

from millrace.functions.records import parse_csv_line, parse_json_line
from millrace.sources.tables import inline_table

FIELD_NAMES = ["a", "b"]


def parse_lines(spark, parser, lines):
    parsed = inline_table(spark, [(line,) for line in lines], "line string").select(
        "line", parser("line", FIELD_NAMES)
    )
    return {line: record and tuple(record) for line, record in parsed.collect()}


def parse_csv_reference(line):
    """Parse a CSV line, accepting it only if the field count matches and some valid quoting reproduces the line."""
    fields = next(csv.reader([line]))
    quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
    variants = [
        [quoted] if set(field) & set('",') else [quoted, field]
        for field, quoted in zip(fields, quoted_fields)
    ]
    if len(fields) == len(FIELD_NAMES) and line in map(",".join, product(*variants)):
        return tuple(field or None for field in fields)
    return None


def parse_json_reference(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        record = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return tuple(map(record.get, FIELD_NAMES)) if isinstance(record, dict) else None


def test_csv_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('x,"', repeat=length)
    ]
    assert parse_lines(spark, parse_csv_line, lines) == {
        line: parse_csv_reference(line) for line in lines
    }


def test_csv_preserves_whitespace_backslashes_and_long_fields(spark):
    expected = {
        " A\t, ": (" A\t", " "),
        '"a\\","\u2028"': ("a\\", "\u2028"),
        ' "a",b': None,
        '"' + 'x""' * 50_000 + '",': ('x"' * 50_000, None),
    }
    assert parse_lines(spark, parse_csv_line, expected) == expected


def test_json_extracts_values_as_strings(spark):
    expected = {
        "{}": (None, None),
        ' {"b": "", "a": null} ': (None, ""),
        '{"a": "first", "a": "last", "B": "other case"}': ("last", None),
        '{"a": "first", "a": null}': (None, None),
        r'{"\u0061": " \u00e9\n\"", "c": {"b": 1}}': (' é\n"', None),
        '{"a": 1e2, "b": 10.50}': ("1e2", "10.50"),
        '{"a": -0, "b": 123456789012345678901234567890}': (
            "-0",
            "123456789012345678901234567890",
        ),
        '{"a": true, "b": [1,{"c":"d"}]}': ("true", '[1,{"c":"d"}]'),
        '{"a": [1e999], "b": [1e2, 1.50, "1.50"]}': ("[1e999]", '[1e2,1.50,"1.50"]'),
        '{"a": {"c": [0, 0.12345678901234567890123]}, "b": "[1.0]"}': (
            '{"c":[0,0.12345678901234567890123]}',
            "[1.0]",
        ),
        '{"a": 1.0, "b": "' + '\\"' * 50_000 + '"}': ("1.0", '"' * 50_000),
    }
    assert parse_lines(spark, parse_json_line, expected) == expected


def test_json_requires_a_single_strictly_valid_object(spark):
    not_one_object = [
        "[]",
        '[{"a": 1}]',
        "null",
        "1",
        '"a"',
        "{}{}",
        "{},{}",
        "{} x",
        "{}]}",
        '{"a": 1',
        '{"a": "',
    ]
    nonstandard = [
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": NaN}',
        '{"c": "\t"}',
        r'{"c": "\x"}',
        "{}//",
    ]
    lines = not_one_object + nonstandard
    assert parse_lines(spark, parse_json_line, lines) == dict.fromkeys(lines)


def test_json_matches_reference_for_fuzzed_lines(spark):
    rng = Random(3)
    valid_line = r'{"a": "x\"1.5", "c": [1, {"d": null}], "b": -12.50e1}'
    lines = set()
    for _ in range(4000):
        line = valid_line
        for _ in range(rng.choice([1, 2])):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset]
                + rng.choice(["", *'{}[]",:\\ 0.-e\t'])
                + line[offset + rng.choice([0, 1, 3]) :]
            )
        lines.add(line)
    expected = {line: parse_json_reference(line) for line in lines}
    flat_cases = {
        line: record
        for line, record in expected.items()
        if all(isinstance(v, str | None) for v in record or ())
    }
    assert parse_lines(spark, parse_json_line, flat_cases) == flat_cases
