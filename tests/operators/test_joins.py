import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf, when

from millrace.operators.hot_keys import find_hot_keys
from millrace.operators.joins import (
    enrich,
    join_null_safe,
    join_rollup,
    filter_by_keys,
    find_unmatched_rows,
    find_new_rows,
)
from millrace.operators.layout import profile_partitions
from millrace.plans import sizing
from millrace.sources.tables import inline_table
from tests.support.frames import to_multiset, measure_max_shuffle_rows, get_query_plan


def make_skewed_facts(spark, num_rows=1200):
    """Build a skewed fact table where a third of the rows have key 1 and a sixth have a null key."""
    key = (
        when(col("id") % 3 == 0, 1)
        .when(col("id") % 6 != 1, col("id") % 200)
        .cast("int")
    )
    return spark.range(num_rows, numPartitions=16).select(
        key.alias("key"), (col("id") % 2).alias("kind")
    )


def make_lookup_df(spark):
    """Build a lookup table with a duplicated hot key, a null key, and a wider key type than the fact table."""
    rows = [
        (1, "a"),
        (1, "b"),
        (None, "null"),
        *[(key, None if key % 8 else "c") for key in range(2, 300, 2)],
    ]
    return inline_table(spark, rows, "key bigint, label string")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(strained, how):
    facts = make_skewed_facts(strained)
    lookup = make_lookup_df(strained)
    joined = enrich(facts, lookup, "key", how)
    assert "_salt" in get_query_plan(joined) and "Broadcast" not in get_query_plan(
        joined
    )
    assert to_multiset(joined) == to_multiset(facts.join(lookup, "key", how))


def test_hot_keys_are_split_across_partitions(strained):
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    strained.conf.set("spark.sql.shuffle.partitions", 32)
    joined = enrich(
        make_skewed_facts(strained, 6000),
        make_lookup_df(strained).dropDuplicates(["key"]),
        "key",
    )
    assert (
        max(
            row.row_count
            for row in profile_partitions(joined.filter(F.hash("label") != 0)).collect()
        )
        < 600
    )


def test_small_lookup_hint_broadcasts_only_within_size_threshold(strained):
    facts = make_skewed_facts(strained)
    lookup = make_lookup_df(strained)
    assert "Broadcast" not in get_query_plan(
        enrich(facts, lookup, "key", small_lookup=True)
    )
    strained.conf.set(sizing.SMALL_LOOKUP_BYTES_SETTING, 1 << 20)
    assert "Broadcast" not in get_query_plan(enrich(facts, lookup, "key"))
    joined = enrich(facts, lookup, "key", small_lookup=True)
    assert "BroadcastHashJoin" in get_query_plan(
        joined
    ) and "hashpartitioning" not in get_query_plan(joined)
    assert to_multiset(joined) == to_multiset(facts.join(lookup, "key", "left"))


def test_uniformly_distributed_keys_are_not_hot(strained):
    assert not find_hot_keys(
        strained.range(3000).select((col("id") % 1000).alias("key")), ["key"]
    )
    assert not find_hot_keys(strained.range(0), ["id"])


def test_finds_hot_keys_in_single_scan(strained):
    rows_read = strained.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda key: rows_read.add(1) or key, "int", useArrow=False
    ).asNondeterministic()
    facts = make_skewed_facts(strained).filter(
        counting_udf("key").eqNullSafe(col("key"))
    )
    assert (
        sorted(find_hot_keys(facts, ["key"]).rows_by_hash.values()) == [200, 402]
        and rows_read.value == 1200
    )


def test_batch_lookup_avoids_shuffling_full_history_even_without_broadcast(strained):
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    history = strained.range(50_000)
    batch = strained.range(49_900, 50_100).select(col("id").cast("int"))
    existing_df = filter_by_keys(history, batch)
    new_df = find_new_rows(history, batch)
    assert (
        measure_max_shuffle_rows(existing_df) < 400
        and measure_max_shuffle_rows(new_df) < 400
    )
    assert (to_multiset(existing_df), to_multiset(new_df)) == (
        to_multiset(strained.range(49_900, 50_000)),
        to_multiset(strained.range(50_000, 50_100)),
    )


def test_null_keys_match_only_in_null_safe_join(spark):
    facts = inline_table(spark, [(None,), (2,), (3,)], "key bigint")
    lookup = make_lookup_df(spark)
    assert to_multiset(find_unmatched_rows(facts, lookup, "key")) == to_multiset(
        [(None,), (3,)]
    )
    assert to_multiset(join_null_safe(facts, lookup, ["key"])) == to_multiset(
        [(None, "null"), (2, None)]
    )


def test_join_rollup_is_equivalent_with_and_without_preaggregation(spark, strained):
    expected = to_multiset(
        make_skewed_facts(spark)
        .join(make_lookup_df(spark), "key")
        .groupBy("label", "kind")
        .count()
    )
    for session in (spark, strained):
        assert (
            to_multiset(
                join_rollup(
                    make_skewed_facts(session),
                    make_lookup_df(session),
                    "key",
                    ["label", "kind"],
                )
            )
            == expected
        )
