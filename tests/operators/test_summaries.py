"""Tests for grouped counts, top-k, percentiles, heavy hitters and the key filter."""

from math import ceil
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from millrace.operators.aggregates import count_by, top_k, with_group_total
from millrace.operators.heavy_hitters import heavy_hitters
from millrace.operators.key_filter import find_definitely_absent, write_key_filter
from millrace.operators.quantiles import exact_percentiles
from millrace.sources.tables import inline_table
from tests.support.frames import to_multiset, get_query_plan


def test_grouping_distinguishes_null_empty_and_case_variant_keys(spark):
    df = inline_table(
        spark,
        [(None, 1), (None, 2), ("", 3), ("a", 4), ("A", 5)],
        "key string, value int",
    )
    assert dict(count_by(df, ["key"]).collect()) == {None: 2, "": 1, "a": 1, "A": 1}
    totals = with_group_total(df, ["key"], "value", "total").select("value", "total")
    assert dict(totals.collect()) == {1: 3, 2: 3, 3: 3, 4: 4, 5: 5}


def test_top_k_breaks_ties_by_code_point_with_nulls_last(spark):
    names = ["large", "Z", "a", "～", "\U0001f6d2", None]
    counts = [
        ("small", 1),
        *[(name, 9 if name == "large" else 5) for name in reversed(names)],
    ]
    top_df = top_k(
        inline_table(spark, counts, "name string, cnt bigint").repartition(3),
        "cnt",
        6,
        ["name"],
    )
    assert "TakeOrderedAndProject" in get_query_plan(top_df)
    assert dict(top_df.select("top_place", "name").collect()) == dict(
        enumerate(names, 1)
    )


def test_exact_percentiles_use_nearest_rank(strained):
    rng, percentiles = Random(1), [1, 50, 99, 100]
    groups = {
        None: [rng.randrange(-99, 99) for _ in range(400)],
        "one": [5],
        "two": [1, 2],
        "flat": [3] * 50,
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    actual = exact_percentiles(
        inline_table(strained, rows, "key string, value int"),
        ["key"],
        "value",
        percentiles,
    )
    assert to_multiset(actual) == to_multiset(
        (
            key,
            len(values),
            *[
                sorted(values)[ceil(percentile * len(values) / 100) - 1]
                for percentile in percentiles
            ],
        )
        for key, values in groups.items()
    )


def test_heavy_hitters_are_exact_at_threshold(spark):
    row_id = col("id")
    key = (
        when(row_id < 50, -1)
        .when(row_id < 99, -2)
        .when(row_id < 3000, -3)
        .when(row_id < 10_000, row_id)
    )
    actual = heavy_hitters(spark.range(15_000).select(key.alias("key")), "key", 0.005)
    assert to_multiset(actual) == to_multiset([(-1, 50, 10_000), (-3, 2901, 10_000)])


@pytest.mark.parametrize("keys", [0, 90, 50_000])
def test_key_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, at, keys
):
    write_key_filter(spark.range(keys), "id", at("filter"))
    absent_df = find_definitely_absent(spark.range(keys + 10_000), "id", at("filter"))
    absent_count, min_absent_id = absent_df.agg(count("*"), F.min("id")).first()
    assert min_absent_id >= keys and absent_count >= 9_900
    assert (
        sum(path.stat().st_size for path in Path(at("filter")).iterdir())
        <= 3 * keys + 1024
    )


def test_raises_when_key_filter_is_missing(spark, at):
    with pytest.raises(FileNotFoundError):
        find_definitely_absent(spark.range(1), "id", at("nothing"))
