from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, nullif, when

from millrace.jobs.upkeep.compaction import compact_folders
from millrace.jobs.upkeep.erasure import erase_users
from millrace.jobs.upkeep.layouts import (
    cluster_by_user,
    clustered_event_files,
    describe_layouts,
    rewrite_layouts,
    write_and_profile_files,
    written_file_profile,
)
from millrace.jobs.upkeep.skew import partition_spread_profile, profile_partitioning
from millrace.operators.layout import profile_partitions
from millrace.sources.tables import inline_table, load
from millrace.storage import rewrite
from millrace.storage.parquet import write_parquet
from tests.support.frames import (
    time_at,
    to_multiset,
    list_parquet_files,
    get_query_plan,
    read_parquet_rows,
)


@pytest.fixture
def user_events(strained, data_dirs):
    return load(strained, data_dirs["odd"], "user_events")


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the query plan of the latest Parquet write to each path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def recording_write(writer, path, *args, **kwargs):
        plans[path] = get_query_plan(writer._df)
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return plans


def test_layouts_preserve_rows_and_colocate_each_key_in_one_file(
    strained, user_events, at
):
    strained.conf.set("spark.sql.files.maxRecordsPerFile", 50)
    rewrite_layouts(user_events, "event_id", at("keyed"), at("merged"), 9, 5)
    layouts = rewrite_layouts(user_events, "user_id", at("keyed"), at("merged"))
    for name, max_files in {"keyed": 4, "merged": 2}.items():
        paths = list_parquet_files(at(name))
        assert len(paths) == max_files and to_multiset(
            read_parquet_rows(paths)
        ) == to_multiset(user_events)
        assert (
            max(
                Counter(
                    user_id
                    for path in paths
                    for user_id in {row[1] for row in read_parquet_rows([path])}
                ).values()
            )
            == 1
        )
    summary_df = describe_layouts(layouts, "user_id", "event_id").select(
        "layout", "files_with_user_id", "layout_files"
    )
    assert set(summary_df.collect()) == {("keyed", 1, 4), ("merged", 1, 2)}


def test_large_layouts_are_balanced_and_write_plans_have_no_shuffle(
    strained, write_plans, at
):
    df = strained.range(1000, numPartitions=5).withColumn("k", col("id") % 10)
    layouts = rewrite_layouts(df, "k", at("keyed"), at("merged"))
    assert [path for path, plan in write_plans.items() if "Exchange" in plan] == []
    for name, expected_counts in {
        "keyed": [200, 200, 300, 300],
        "merged": [500, 500],
    }.items():
        assert (
            sorted(
                len(read_parquet_rows([path])) for path in list_parquet_files(at(name))
            )
            == expected_counts
        )
    assert to_multiset(layouts.keyed) == to_multiset(layouts.merged) == to_multiset(df)
    assert [path for path in write_plans if list_parquet_files(path)] == [
        at("keyed"),
        at("merged"),
    ]


def test_skewed_write_matches_hash_partitioning_with_no_shuffle_in_write_plan(
    strained, write_plans, at
):
    events_df = strained.range(600, numPartitions=5).select(
        when(col("id") % 2 == 0, col("id")).alias("user_id")
    )
    write_and_profile_files(events_df, at("table"), max_files=3)
    assert [path for path, plan in write_plans.items() if "Exchange" in plan] == []
    write_parquet(events_df.repartition(3, "user_id"), at("hashed"))
    actual, expected = (
        {
            frozenset(to_multiset(read_parquet_rows([path])).items())
            for path in list_parquet_files(at(name))
        }
        for name in ("table", "hashed")
    )
    assert actual == expected


@pytest.mark.parametrize(
    "keys, keyed_files, merged_files", [(1, 4, 2), (3, 2, 5), (40, 40, 3)]
)
def test_large_layouts_preserve_nulls_and_duplicates_across_file_limits(
    strained, at, keys, keyed_files, merged_files
):
    df = strained.range(40 * keys, numPartitions=3).select(
        nullif(col("id") % keys, lit(0)).alias("k")
    )
    rewrite_layouts(df, "k", at("keyed"), at("merged"), keyed_files, merged_files)
    for name, max_files in {"keyed": keyed_files, "merged": merged_files}.items():
        file_contents = [
            to_multiset(read_parquet_rows([path]))
            for path in list_parquet_files(at(name))
        ]
        assert (
            len(file_contents) == min(keys, keyed_files, max_files)
            and sum(map(len, file_contents)) == keys
        )
        assert sum(file_contents, Counter()) == to_multiset(df)


def test_file_profile_matches_written_files(user_events, at):
    profile = sorted(
        write_and_profile_files(user_events, at("table"), max_files=5).collect()
    )
    rows_by_file = {
        path: read_parquet_rows([path]) for path in list_parquet_files(at("table"))
    }
    file_stats = [
        (len(rows), len({row[1] for row in rows}), path.stat().st_size)
        for path, rows in rows_by_file.items()
    ]
    events_per_user = Counter(row.user_id for row in user_events.collect())
    assert to_multiset(row[1:4] for row in profile) == to_multiset(file_stats)
    assert [row[:2] for row in profile] == list(
        enumerate(sorted(map(len, rows_by_file.values()), reverse=True), 1)
    )
    assert {row[4:] for row in profile} == {
        (events_per_user.total(), len(events_per_user), max(events_per_user.values()))
    }


def test_clustering_bounds_file_size_avoids_overlap_and_splits_duplicate_rows(
    strained, at
):
    user_id_col = when(col("id") % 2 == 0, 500).otherwise(col("id")).alias("user_id")
    events_df = strained.range(2000, numPartitions=20).select(
        user_id_col, lit(time_at()).alias("received_at")
    )
    file_stats = sorted(
        cluster_by_user(events_df, at("table"), max_file_rows=250).collect()
    )
    assert all(
        previous.last_user_id <= current.first_user_id
        for previous, current in pairwise(file_stats)
    )
    assert max(file.row_count for file in file_stats) <= 250 and len(file_stats) <= 13
    assert to_multiset(strained.read.parquet(at("table"))) == to_multiset(events_df)


def test_partition_profile_matches_actual_repartition(user_events):
    partition_sizes = defaultdict(dict)
    for strategy, partition_id, row_count in profile_partitioning(
        user_events, "user_id", 6, 2
    ).collect():
        partition_sizes[strategy][partition_id] = row_count
    assert partition_sizes["hashed"] == dict(
        profile_partitions(user_events.repartition(6, "user_id")).collect()
    )
    assert {sum(row_counts.values()) for row_counts in partition_sizes.values()} == {
        user_events.count()
    }
    assert len(partition_sizes["merged"]) == 2 and max(
        partition_sizes["balanced"].values()
    ) < max(partition_sizes["hashed"].values())


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_profile_row_counts_match_source(strained, data_dirs, tables):
    total_rows = load(strained, data_dirs[tables], "user_events").count()
    for query, num_strategies in {
        written_file_profile: 1,
        clustered_event_files: 1,
        partition_spread_profile: 4,
    }.items():
        assert (
            sum(row.row_count for row in query(strained, data_dirs[tables]).collect())
            == num_strategies * total_rows
        )


def test_compaction_merges_small_files_and_skips_compact_partitions(spark, at):
    df = spark.range(260, numPartitions=12).withColumn(
        "feed", when(col("id") < 5, "tidy").otherwise("007")
    )
    write_parquet(df, at("table"), ["feed"])
    already_compact_files = list_parquet_files(at("table/feed=tidy"))

    report_df = compact_folders(spark, at("table"), ["feed"], max_file_rows=100)
    assert to_multiset(report_df) == to_multiset(
        [("007", 12, 255, 3, 100), ("tidy", 1, 5, 1, 5)]
    )
    assert to_multiset(
        read_parquet_rows(list_parquet_files(at("table/feed=007")))
    ) == to_multiset(spark.range(5, 260))
    assert list_parquet_files(at("table/feed=tidy")) == already_compact_files
    with pytest.raises(ValueError, match="partitioned by"):
        compact_folders(spark, at("table"))


def test_compacts_unpartitioned_table(spark, at):
    write_parquet(spark.range(150, numPartitions=6), at("table"))
    assert compact_folders(spark, at("table"), max_file_rows=100).collect() == [
        (6, 150, 2, 100)
    ]
    assert to_multiset(
        read_parquet_rows(list_parquet_files(at("table")))
    ) == to_multiset(spark.range(150))


def test_erasure_purges_users_and_rewrites_only_affected_partitions(spark, at):
    df = spark.range(6).select(
        when(col("id") > 0, col("id")).alias("user_id"), (col("id") % 4).alias("day")
    )
    write_parquet(df, at("table"), ["day"])
    users_df = spark.range(3, 5).toDF("user_id")
    unaffected_files = list_parquet_files(at("table/day=1")) + list_parquet_files(
        at("table/day=2")
    )

    assert erase_users(users_df.union(users_df), at("table")) == (6, 2, 4, 2)
    assert to_multiset(read_parquet_rows(list_parquet_files(at("")))) == to_multiset(
        [(None,), (1,), (2,), (5,)]
    )
    remaining_files = list_parquet_files(at("table"))
    assert {
        path.parent.name for path in remaining_files if read_parquet_rows([path])
    } == {"day=0", "day=1", "day=2"}
    assert set(unaffected_files) < set(remaining_files)
    assert (
        erase_users(users_df, at("table")) == (4, 0, 4, 0)
        and list_parquet_files(at("table")) == remaining_files
    )


def test_erasing_all_users_from_partitioned_table_is_idempotent(spark, at):
    write_parquet(
        spark.range(2).selectExpr("id AS user_id", "id AS day"), at("table"), ["day"]
    )
    all_users_df = spark.range(2).toDF("user_id")
    assert [erase_users(all_users_df, at("table")) for _ in range(2)] == [
        (2, 2, 0, 2),
        (0, 0, 0, 0),
    ]


def test_erasure_empties_nested_partitions_with_special_characters_and_nulls(spark, at):
    rows = [(1, "a b%/:=+", None), (1, "x", 1), (2, "x", 1), (2, "x", 2)]
    write_parquet(
        inline_table(spark, rows, "user_id bigint, feed string, day int"),
        at("table"),
        ["feed", "day"],
    )
    assert erase_users(spark.range(1, 2).toDF("user_id"), at("table")) == (4, 2, 2, 1)
    assert to_multiset(spark.read.parquet(at("table"))) == to_multiset(
        rows[2:]
    ) and read_parquet_rows(list_parquet_files(at(""))) == [(2,), (2,)]


def test_compaction_and_layout_rewrite_each_shuffle_once(spark, at, monkeypatch):
    source_df = write_parquet(spark.range(150, numPartitions=6), at("table"))
    plans = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        plans.extend([get_query_plan(writer._df)] * (writer._df.columns == ["id"]))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    rewrite_layouts(source_df, "id", at("keyed"), at("merged"))
    compact_folders(spark, at("table"), max_file_rows=100)
    assert [plan.count("REPARTITION") for plan in plans] == [1, 0, 1, 0]


def test_differently_escaped_partition_path_is_replaced_not_duplicated(
    spark, at, monkeypatch
):
    monkeypatch.setattr(rewrite, "PARTITIONS_AT_A_TIME", 1)
    for partition_dir in "feed=a%20b", "feed=c":
        write_parquet(spark.range(2).toDF("user_id"), at(f"table/{partition_dir}"))
    assert erase_users(spark.range(1).toDF("user_id"), at("table")) == (4, 2, 2, 1)
    assert to_multiset(spark.read.parquet(at("table"))) == to_multiset(
        [(1, "a b"), (1, "c")]
    )
