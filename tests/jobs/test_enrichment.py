import pytest

from millrace.jobs.enrichment import lookups
from millrace.jobs.enrichment.audits import audit_fanout
from millrace.jobs.enrichment.history import events_country_as_of
from millrace.plans import sizing
from millrace.sources.tables import read_tables
from tests.support.frames import to_multiset, get_query_plan, create_table_df


@pytest.mark.parametrize("small_lookup", [False, True])
def test_combined_enrichment_matches_individual_results(
    strained, data_dirs, small_lookup
):
    strained.conf.set(sizing.SMALL_LOOKUP_BYTES_SETTING, 1 << 20)
    events_df, profiles_df = read_tables(
        strained, data_dirs["odd"], "user_events", "user_profiles"
    )
    input_dfs = events_df.select("event_id", "user_id", "event_type"), profiles_df
    expected = [
        ("enriched", *row)
        for row in lookups.enriched_events(*input_dfs, small_lookup).collect()
    ]
    expected += [
        ("orphan", *row, None)
        for row in lookups.orphan_events(*input_dfs, small_lookup).collect()
    ]
    expected += [
        ("segment", *row)
        for row in lookups.segment_events(*input_dfs, "DE", small_lookup).collect()
    ]
    assert to_multiset(
        lookups.enrichment_results(*input_dfs, "DE", not small_lookup)
    ) == to_multiset(expected)


def test_segment_country_filter_is_pushed_down_to_lookup_scan(spark, data_dirs):
    segment_df = lookups.segment_events(
        *read_tables(spark, data_dirs["sample"], "user_events", "user_profiles"), "DE"
    )
    assert "EqualTo(country,DE)" in get_query_plan(segment_df, "formatted")


def test_user_filter_is_pushed_down_through_as_of_join_to_all_scans(spark, data_dirs):
    plan = get_query_plan(
        events_country_as_of(spark, data_dirs["sample"]).filter("user_id = 5"),
        "formatted",
    )
    assert plan.count("EqualTo(user_id,5)") == plan.count("ReadSchema") == 3


def test_labelling_prunes_columns_and_avoids_shuffle(spark, data_dirs):
    plan = get_query_plan(
        lookups.label_events_from_catalog(spark, data_dirs["sample"]), "formatted"
    )
    assert (
        "struct<event_id:bigint,user_id:bigint,event_type:string>" in plan
        and "hashpartitioning" not in plan
    )


def test_fanout_audit_reports_extra_rows_added_by_enrichment_join(spark):
    duplicate_profiles = [(1, "DE"), (1, "de"), (1, None), (2, "KZ"), (3, "")] * 2
    profiles_df = create_table_df(
        spark, "user_profiles", "user_id country", [*duplicate_profiles, (4, None)]
    )
    events_df = create_table_df(
        spark, "user_events", "user_id", [(1,), (1,), (2,), (4,), (None,)]
    )
    assert to_multiset(audit_fanout(profiles_df, events_df)) == to_multiset(
        [(1, 6, 2, 2, 10), (2, 2, 1, 1, 1), (3, 2, 1, 0, 0)]
    )
    assert (
        lookups.enriched_events(events_df, profiles_df).count()
        == events_df.count() + 11
    )
    assert audit_fanout(profiles_df.dropDuplicates(["user_id"]), events_df).isEmpty()
