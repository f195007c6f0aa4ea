from millrace.functions.parsing import parse_int
from millrace.operators.cleaning import (
    Field,
    list_rule_violations,
    deduplicate,
    flag_quality,
    normalise,
    split_quarantine,
)
from millrace.operators.versions import compare_versions
from millrace.sources.tables import inline_table
from tests.support.frames import to_multiset, get_query_plan

FIELDS = [
    Field("a", "a_text", parse_int, label="first"),
    Field("b", "b_text", parse_int, label="second", default=-1),
]


def make_flagged_df(spark):
    # The unparseable values are synthetic test data.
    raw = inline_table(
        spark,
        [("1", "2"), ("3", "x"), ("x", "4"), (None, None)],
        "a_text string, b_text string",
    )
    return flag_quality(normalise(raw, FIELDS, keep=["a_text"]), FIELDS)


def test_only_invalid_fields_without_defaults_quarantine_rows(spark):
    valid, quarantine = split_quarantine(make_flagged_df(spark))
    assert to_multiset(valid) == to_multiset([("1", 1, 2), ("3", 3, -1)])
    violations = quarantine.select("a_text", list_rule_violations(FIELDS))
    assert dict(violations.collect()) == {
        "x": ["first_unreadable"],
        None: ["first_missing"],
    }


def test_filtering_on_quality_flag_does_not_reparse_fields(spark):
    assert get_query_plan(split_quarantine(make_flagged_df(spark)).valid).count(
        "RLIKE"
    ) == len(FIELDS)


def test_deduplicate_keeps_one_intact_row_per_key_regardless_of_input_order(spark):
    rows = [
        (1, None, "a"),
        (1, 5, None),
        (1, 6, "a"),
        (None, 2, "z"),
        (None, 2, "y"),
        (None, 2, None),
    ]
    for input_rows in (rows, rows[::-1]):
        deduplicated = deduplicate(
            inline_table(spark, input_rows, "key int, at int, note string"),
            ["key"],
            ["at"],
            "copies",
        )
        assert to_multiset(deduplicated) == to_multiset(
            [(1, 5, None, 3), (None, 2, "y", 3)]
        )


def test_compare_versions_uses_null_safe_equality(spark):
    schema = "key int, a int, b string"
    before = inline_table(
        spark, [(1, None, None), (2, None, None), (3, 1, "x"), (4, 1, "x")], schema
    )
    after = inline_table(
        spark, [(1, None, None), (3, None, "X"), (4, 1, "x "), (5, None, None)], schema
    )
    expected = [
        (2, "removed", None),
        (3, "changed", "a,b"),
        (4, "changed", "b"),
        (5, "added", None),
    ]
    assert to_multiset(compare_versions(before, after, "key")) == to_multiset(expected)
