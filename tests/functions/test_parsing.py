"""Tests for the value parsers. All malformed values are synthetic."""

from datetime import datetime

import pytest

from millrace.functions.parsing import (
    normalise_text,
    parse_int,
    parse_known_time,
    parse_time,
)
from millrace.sources.tables import inline_table

DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


def parse_texts(spark, parser, texts):
    return dict(
        inline_table(spark, [(text,) for text in texts], "text string")
        .select("text", parser("text"))
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_handles_valid_boundary_and_invalid_values(strained, ansi):
    strained.conf.set("spark.sql.ansi.enabled", ansi)
    valid = {
        " 10 ": 10,
        "10.5": 10,
        "-3.99": -3,
        "5.": 5,
        "+5": 5,
        "\t\v7\r\n": 7,
        "-0": 0,
        "0" * 40 + "1": 1,
    }
    boundary = {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "2147483648": None,
        "-2147483649": None,
    }
    invalid = [
        None,
        "",
        "+",
        ".5",
        "10.x",
        "1e2",
        "--1",
        "1 0",
        "1,5",
        "1.2.3",
        "\x007",
        "7\u00a0",
        "٧",
        "9" * 40,
    ]
    expected = valid | boundary | dict.fromkeys(invalid)
    assert parse_texts(strained, parse_int, expected) == expected


def test_normalise_text_only_trims_spaces_and_lowercases(spark):
    expected = {
        " CLICK ": "click",
        "\tA b\u00a0": "\ta b\u00a0",
        "ПОИСК": "поиск",
        "  ": "",
        None: None,
    }
    assert parse_texts(spark, normalise_text, expected) == expected


def test_parse_time_requires_valid_timestamp_in_exact_format(strained):
    valid = [
        "2025-03-09 02:30:00",
        "2024-02-29 23:59:59",
        "1582-10-10 00:00:00",
        "9999-12-31 23:59:59",
    ]
    out_of_range = [
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2025-1-5 1:2:3",
        "2025-01-05T01:02:03",
        "2025-01-05 01:02",
        "2025-01-05",
        "",
        None,
    ]
    extra_chars = [
        f" {DST_GAP_TIME}",
        f"{DST_GAP_TIME}\n",
        f"{DST_GAP_TIME}.0",
        f"{DST_GAP_TIME}Z",
    ]
    expected = {text: text for text in valid} | dict.fromkeys(
        out_of_range + malformed + extra_chars
    )
    assert (
        parse_texts(strained, lambda text: parse_time(text).cast("string"), expected)
        == expected
    )


def test_parse_known_time_accepts_only_supported_formats(strained):
    valid = [
        " 2025-03-09 02:30:00 ",
        "2025-03-09T02:30:00Z",
        "09.03.2025 02:30:00",
        "1741487400",
    ]
    invalid = [
        "2025-03-09T02:30:00",
        "31.04.2025 00:00:00",
        "174148740",
        "17414874000",
        "+741487400",
        "\t1741487400",
    ]
    expected = dict.fromkeys(valid, DST_GAP_TIME) | dict.fromkeys(invalid)
    assert parse_texts(strained, parse_known_time, expected) == expected
