import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, xxhash64

from millrace.sources.tables import inline_table
from millrace.storage.merging import MAX_PENDING_LOADS, MergeTable, PeriodPartitioning
from millrace.storage.snapshots import RETAINED_VERSIONS, OpenClosedTable, SnapshotTable
from tests.support.frames import (
    time_at,
    to_multiset,
    list_parquet_files,
    get_query_plan,
)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def make_unit_counts(spark, num_keys):
    return spark.range(num_keys).select(xxhash64("id").alias("key"), lit(1).alias("n"))


def get_count_and_sum(table):
    return tuple(table.read().agg(count("*"), F.sum("n")).first())


def test_merge_is_atomic_and_idempotent(spark, at, stops):
    table = MergeTable(spark, at("table"), "key bigint, n bigint", add_up)
    observed_states = set()
    table.merge("first", make_unit_counts(spark, 3))
    stops.rerun_until_done(
        at("table"),
        lambda: table.merge("second", make_unit_counts(spark, 5)),
        lambda: observed_states.add(get_count_and_sum(table)),
    )
    table.merge("first", make_unit_counts(spark, 3))
    assert observed_states == {(3, 3), (5, 8)} and get_count_and_sum(table) == (5, 8)


def test_small_load_appends_and_large_load_triggers_compaction(spark, at):
    table = MergeTable(spark, at("table"), "key bigint, n bigint", add_up)
    table.merge("history", make_unit_counts(spark, 5000))
    base_files = set(table.read().inputFiles())

    table.merge("small", make_unit_counts(spark, 2))
    assert base_files < set(table.read().inputFiles()) and get_count_and_sum(table) == (
        5000,
        5002,
    )
    assert [
        row.n
        for row in table.read(only=make_unit_counts(spark, 1).select("key")).collect()
    ] == [2]

    table.merge("large", make_unit_counts(spark, 6000))
    assert "Exchange" not in get_query_plan(table.read()) and get_count_and_sum(
        table
    ) == (6000, 11_002)


def test_merge_rewrites_only_affected_partitions(spark, at):
    schema = "key timestamp_ntz, n bigint"
    table = MergeTable(
        spark, at("table"), schema, add_up, PeriodPartitioning("key", days=1)
    )
    table.merge(
        "first",
        inline_table(spark, [(time_at(), 1), (time_at(days=1), 1), (None, 1)], schema),
    )
    base_files = set(table.read().inputFiles())
    table.merge(
        "second", inline_table(spark, [(time_at(days=1), 1), (None, 1)], schema)
    )

    assert to_multiset(table.read()) == to_multiset(
        [(time_at(), 1), (time_at(days=1), 2), (None, 2)]
    )
    assert [
        "period=2025-03-09" in path
        for path in base_files & set(table.read().inputFiles())
    ] == [True]
    with pytest.raises(ValueError, match="days_per_folder"):
        MergeTable(
            spark, at("table"), schema, add_up, PeriodPartitioning("key", days=7)
        ).merge("third", table.read())


def make_multi_day_counts(spark, rows, days):
    key = lit("2025-03-01").cast("timestamp_ntz") + expr(
        f"make_dt_interval(int(id % {days}), 0, 0, id)"
    )
    return spark.range(rows, numPartitions=4).select(
        key.alias("key"), lit(1).alias("n")
    )


def test_small_load_writes_partitions_in_parallel(spark, at):
    table = MergeTable(
        spark,
        at("table"),
        "key timestamp_ntz, n bigint",
        add_up,
        PeriodPartitioning("key"),
    )
    table.merge("first", make_multi_day_counts(spark, rows=120, days=12))
    task_ids = [
        path.rpartition("/")[2].split("-")[1] for path in table.read().inputFiles()
    ]
    assert len(task_ids) == 12 and len(set(task_ids)) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_large_partition_is_split_across_tasks(strained, at):
    strained.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    strained.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    table = MergeTable(
        strained,
        at("table"),
        "key timestamp_ntz, n bigint",
        add_up,
        PeriodPartitioning("key"),
    )
    table.merge("first", make_multi_day_counts(strained, rows=20_000, days=1))
    assert len(table.read().inputFiles()) > 1 and get_count_and_sum(table) == (
        20_000,
        20_000,
    )


def test_late_row_does_not_rewrite_large_partition(spark, at):
    schema = "key timestamp_ntz, n bigint"
    table = MergeTable(
        spark, at("table"), schema, add_up, PeriodPartitioning("key", days=1)
    )
    table.merge(
        "history",
        inline_table(
            spark, [(time_at(seconds=second), 1) for second in range(5000)], schema
        ),
    )
    base_files = set(table.read().inputFiles())
    table.merge(
        "next day", inline_table(spark, [(time_at(days=1), 1), (time_at(), 1)], schema)
    )
    assert base_files < set(table.read().inputFiles()) and get_count_and_sum(table) == (
        5001,
        5002,
    )


def test_small_loads_are_compacted_without_rewriting_base_files(spark, at):
    table = MergeTable(spark, at("table"), "key bigint, n bigint", add_up)
    table.merge("history", make_unit_counts(spark, 50_000))
    base_files = set(table.read().inputFiles())
    for load_number in range(MAX_PENDING_LOADS):
        table.merge(f"small {load_number}", make_unit_counts(spark, 1))
    current_files = set(table.read().inputFiles())
    assert base_files < current_files and len(current_files - base_files) == 1
    assert get_count_and_sum(table) == (50_000, 50_000 + MAX_PENDING_LOADS)


def test_expires_old_snapshots_but_retains_load_ids(spark, at):
    table = SnapshotTable(spark, at("table"), "id bigint")
    num_loads = 2 * RETAINED_VERSIONS
    for load_number in range(1, num_loads + 1):
        table.replace(f"load {load_number}", spark.range(load_number, numPartitions=1))
        assert table.latest().version == load_number
    assert (
        table.read().count() == num_loads
        and table.has_load("load 1")
        and not table.has_load("load 0")
    )
    assert len(list_parquet_files(at("table"))) == RETAINED_VERSIONS + 1


def test_rows_move_from_open_to_closed_atomically(spark, at, stops):
    table = OpenClosedTable(spark, at("table"), "id bigint", "id bigint")
    table.advance("first", spark.range(1, 4), spark.range(1))

    def assert_each_row_appears_once():
        open_df, closed_df = table.open_and_settled()
        assert to_multiset(open_df) + to_multiset(closed_df) == to_multiset(
            spark.range(4)
        )

    def close_two_rows():
        table.advance("second", spark.range(3, 4), spark.range(1, 3))

    stops.rerun_until_done(at("table"), close_two_rows, assert_each_row_appears_once)
    assert table.read().collect() == [(3,)]
