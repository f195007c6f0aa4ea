"""Compare sliced windows with native Spark window functions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    dense_rank,
    desc,
    lag,
    last,
    lead,
    row_number,
)

from millrace.operators.folds import (
    Lead,
    RunningMax,
    LastNonNull,
    Lag,
    RowNumber,
    RunningSum,
)
from millrace.operators.layout import profile_partitions
from millrace.operators.sliced_window import SlicedWindow
from millrace.operators.windows import (
    with_dense_rank,
    with_running_total,
    with_row_number,
    top_ranked,
)
from millrace.sources.tables import inline_table
from tests.support.frames import time_at, to_multiset, get_query_plan


@pytest.fixture
def rows(strained):
    """Return skewed data with two hot keys (one null) and long runs of ties and nulls."""
    rng = Random(5)
    records = [
        (
            row_id,
            rng.choice(["hot", "hot", None, None, f'"{rng.randrange(9)}']),
            rng.choice(
                [None, time_at(), time_at(minutes=45, microseconds=rng.randrange(50))]
            ),
            rng.choice([None, 7, 7, 7, rng.randrange(-20, 20)]),
            rng.randrange(9) if rng.random() < 0.02 else None,
        )
        for row_id in range(600)
    ]
    return inline_table(
        strained,
        records,
        "id int, key string, time timestamp_ntz, value bigint, rare int",
    )


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("keys", [["key"], []])
def test_folds_match_native_window_functions(rows, keys, descending):
    direction = desc if descending else asc
    window_spec = Window.partitionBy(*keys).orderBy(direction("time"), direction("id"))
    folds = {
        "total": (RunningSum("rare"), F.sum("rare")),
        "number": (RowNumber(), row_number()),
        "highest": (RunningMax("value"), F.max("value")),
        "latest": (LastNonNull("rare"), last("rare", ignorenulls=True)),
        "previous": (Lag("value"), lag("value")),
        "following": (Lead("value"), lead("value")),
    }
    sliced_window = SlicedWindow(rows, keys, ["time", "id"], descending)
    actual_df = sliced_window.accumulate(
        rows, {name: fold for name, (fold, _) in folds.items()}
    )
    assert "_inherited" in get_query_plan(actual_df)
    assert to_multiset(actual_df) == to_multiset(
        rows.withColumns(
            {name: native.over(window_spec) for name, (_, native) in folds.items()}
        )
    )


def test_accumulate_step_can_reference_previous_step(rows):
    window_spec = Window.partitionBy("key").orderBy("id")
    delta = col("value") - 5
    actual_df = SlicedWindow(rows, ["key"], ["id"]).accumulate(
        rows, {"sum": RunningSum(delta)}, {"peak": RunningMax("sum")}
    )
    expected_df = rows.withColumn("sum", F.sum(delta).over(window_spec)).withColumn(
        "peak", F.max("sum").over(window_spec)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_unrepresentative_sample_does_not_affect_results(rows):
    subset_df = rows.filter(col("id") % 40 == 0)
    actual_df = SlicedWindow(rows, ["key"], ["id"]).accumulate(
        subset_df, {"number": RowNumber()}
    )
    assert to_multiset(actual_df) == to_multiset(
        with_row_number(subset_df, ["key"], ["id"], "number")
    )


@pytest.mark.parametrize("ranks", [None, 1, 12])
def test_dense_rank_is_continuous_across_slices(rows, ranks):
    expected_df = rows.withColumn(
        "rank", dense_rank().over(Window.partitionBy("key").orderBy(desc("value")))
    )
    if ranks is None:
        assert to_multiset(
            with_dense_rank(rows, ["key"], "value", "id", "rank")
        ) == to_multiset(expected_df)
    else:
        top_df = top_ranked(rows, ["key"], "value", "id", ranks, "rank")
        assert "WindowGroupLimit" in get_query_plan(top_df)
        assert to_multiset(top_df) == to_multiset(
            expected_df.filter(col("rank") <= ranks)
        )


def test_hot_key_is_split_across_tasks(strained):
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    strained.conf.set("spark.sql.shuffle.partitions", 32)
    single_key_df = strained.range(6000).withColumn("key", col("id") % 1)
    totals_df = with_running_total(single_key_df, ["key"], ["id"], "id", "total")
    correct_df = totals_df.filter(col("total") * 2 == col("id") * (col("id") + 1))
    partition_sizes = [
        row.row_count for row in profile_partitions(correct_df).collect()
    ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 600


def test_uses_single_native_window_without_hot_keys(spark):
    plan = get_query_plan(
        with_running_total(
            spark.range(100).withColumn("key", col("id") % 7),
            ["key"],
            ["id"],
            "id",
            "total",
        )
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan
