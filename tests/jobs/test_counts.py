from millrace.jobs.counts.countries import roll_up_countries, subtotal_by_area
from millrace.jobs.counts.events import (
    most_frequent_pairs,
    publish_type_counts,
    write_event_counts,
)
from millrace.jobs.counts.stand_ins import (
    count_stand_in_events,
    generate_synthetic_events,
    generate_synthetic_profiles,
)
from millrace.sources.tables import load
from millrace.storage.object_store import Bucket
from tests.support.frames import (
    to_multiset,
    list_parquet_files,
    read_parquet_rows,
    create_table_df,
)


def make_events(spark, rows):
    return create_table_df(spark, "user_events", "user_id event_type", rows)


def test_event_counts_are_sorted_descending_across_files(strained, data_dirs, at):
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    write_event_counts(load(strained, data_dirs["sample"], "user_events"), at("report"))
    counts = [
        count for _, _, count in read_parquet_rows(list_parquet_files(at("report")))
    ]
    assert len(list_parquet_files(at("report"))) > 1 and counts == sorted(
        counts, reverse=True
    )


def test_publish_overwrites_destination(spark, at):
    # Dummy credentials; a file:// destination does not use them.
    bucket = Bucket("reports", "http://store.invalid", "made-up-id", "made-up-phrase")
    publish_type_counts(make_events(spark, [(1, "old")]), f"file://{at('counts')}")
    published_df = publish_type_counts(
        make_events(spark, [(1, "a"), (2, "a"), (2, None)]),
        f"file://{at('counts')}",
        bucket,
    )
    assert dict(published_df.collect()) == {"a": 2, None: 1}


def test_most_frequent_pairs_unpersists_cached_counts(spark):
    cached_before = spark.sparkContext._jsc.getPersistentRDDs().size()
    top_pairs = most_frequent_pairs(
        make_events(spark, [(None, "a"), (2, "a"), (3, "b"), (3, "b")]),
        pairs=2,
        keep_in="disk",
    )
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= cached_before
    assert to_multiset(top_pairs) == to_multiset([(1, 3, "b", 2, 3), (2, 2, "a", 1, 3)])


def test_subtotals_have_no_null_group_if_every_event_has_a_country(spark):
    profiles_df = create_table_df(
        spark, "user_profiles", "user_id country_id", [(1, 5)]
    )
    countries_df = create_table_df(
        spark, "countries", "country_id country area", [(5, "DE", "west")]
    )
    subtotals_df = subtotal_by_area(
        make_events(spark, [(1, "a"), (1, None)]), profiles_df, countries_df
    )
    event_type_rows = [
        ("event_type", "west", "DE", event_type, 1, 1) for event_type in ("a", None)
    ]
    rollup_groups = [
        ("country", "west", "DE"),
        ("area", "west", None),
        ("total", None, None),
    ]
    assert to_multiset(subtotals_df) == to_multiset(
        [*event_type_rows, *[(*group, None, 2, 1) for group in rollup_groups]]
    )


def test_synthetic_events_are_evenly_distributed_across_groups(spark):
    assert count_stand_in_events(spark, 200_000).select(
        "cnt", "group_count"
    ).distinct().collect() == [(20, 10_000)]


def test_synthetic_rollup_ranks_exactly_five_groups_when_all_tie(spark):
    rollup_df = roll_up_countries(
        generate_synthetic_events(spark, 2_000_000, 200_000, 20),
        generate_synthetic_profiles(spark, 200_000, 50),
    )
    assert rollup_df.select("cnt", "group_count").distinct().collect() == [
        (20_000, 100)
    ]
    top_groups_df = (
        rollup_df.filter("top_place IS NOT NULL")
        .orderBy("top_place")
        .select("country_id", "event_type")
    )
    assert top_groups_df.collect() == [(0, 0), (0, 10), (1, 1), (1, 11), (2, 2)]
