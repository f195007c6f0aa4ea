"""Compare every deterministic query with its reference SQL.

The sample tables use a default session. The edge-case tables use a stress session to exercise the code paths
for large tables: salted joins, sliced windows and non-broadcast lookups.
"""

import pytest

from millrace.jobs.behaviour import sql as behaviour_sql
from millrace.jobs.behaviour.activity import (
    rolling_active_users,
    user_activity_summary,
    weekly_retention,
)
from millrace.jobs.behaviour.funnel import purchase_funnel
from millrace.jobs.behaviour.visits import event_transitions, user_sessions
from millrace.jobs.counts import sql as counts_sql
from millrace.jobs.counts.countries import (
    area_country_subtotals,
    country_event_rollup,
    top_event_types_per_country,
)
from millrace.jobs.counts.events import (
    event_counts_report,
    event_type_counts_to_store,
    user_event_top5,
)
from millrace.jobs.counts.stand_ins import sequence_group_counts
from millrace.jobs.enrichment import sql as enrichment_sql
from millrace.jobs.enrichment.audits import orphan_user_report
from millrace.jobs.enrichment.history import events_country_as_of, user_country_history
from millrace.jobs.enrichment.lookups import (
    enrich_events_with_users,
    label_events_from_catalog,
)
from millrace.jobs.estimates import sql as estimates_sql
from millrace.jobs.estimates.screens import approx_heavy_users
from millrace.jobs.incremental import sql as incremental_sql
from millrace.jobs.incremental.clean_merge import incremental_clean_merge
from millrace.jobs.incremental.counts_merge import incremental_counts_merge
from millrace.jobs.incremental.daily_folders import refresh_daily_folders
from millrace.jobs.incremental.orphans import resolve_orphan_events
from millrace.jobs.incremental.profiles import (
    lookup_change_preview,
    upsert_user_profiles,
)
from millrace.jobs.landing import sql as landing_sql
from millrace.jobs.landing.clean import clean_landing_events, quarantine_with_reasons
from millrace.jobs.landing.gate import landing_batch_gate
from millrace.jobs.landing.ingest import ingest_csv_files, ingest_json_files
from millrace.jobs.landing.profile import landing_column_profile, unknown_event_types
from millrace.jobs.landing.replay import quarantine_replay
from millrace.jobs.landing.report_run import landing_to_report_run
from millrace.jobs.ledger import sql as ledger_sql
from millrace.jobs.ledger.corrections import (
    double_charge_report,
    refund_payment_matches,
)
from millrace.jobs.ledger.countries import (
    amount_percentiles_by_country,
    country_running_revenue,
    top_spenders_per_country,
)
from millrace.jobs.ledger.exports import (
    derive_columns_checkpointed,
    sorted_transaction_export,
)
from millrace.jobs.ledger.history import (
    last_event_before_transaction,
    top_transactions_per_user,
    trailing_week_spend,
    user_transaction_history,
)
from millrace.jobs.ledger.users import spend_concentration, user_value_scores
from millrace.jobs.networks import sql as networks_sql
from millrace.jobs.networks.devices import linked_accounts
from millrace.jobs.networks.invites import invite_chain_roots
from millrace.jobs.quality import sql as quality_sql
from millrace.jobs.quality.arrivals import arrival_delay_report, event_volume_anomalies
from millrace.jobs.quality.reconcile import reconcile_purchases_with_payments
from millrace.jobs.quality.repeats import collapse_event_bursts, dedup_event_deliveries
from millrace.jobs.upkeep import sql as upkeep_sql
from millrace.jobs.upkeep.compaction import compact_small_files
from millrace.jobs.upkeep.erasure import erase_deleted_users
from millrace.jobs.upkeep.skew import key_skew_profile
from millrace.streaming import sql as streaming_sql
from millrace.streaming.balances import stream_user_balances
from millrace.streaming.checkouts import stream_checkout_payments
from millrace.streaming.cleaning import stream_clean_landing
from millrace.streaming.dedup import stream_dedup_events
from millrace.streaming.hourly_counts import stream_hourly_country_counts
from millrace.streaming.populations import stream_users_per_country
from millrace.streaming.sessions import stream_user_sessions
from millrace.streaming.top_users import stream_top_users
from tests.support import sessions
from tests.support.frames import assert_same_rows, connect_duckdb

SQL_BY_QUERY = {
    rolling_active_users: behaviour_sql.ROLLING_ACTIVE_USERS,
    weekly_retention: behaviour_sql.WEEKLY_RETENTION,
    user_activity_summary: behaviour_sql.USER_ACTIVITY_SUMMARY,
    purchase_funnel: behaviour_sql.PURCHASE_FUNNEL,
    user_sessions: behaviour_sql.USER_SESSIONS,
    event_transitions: behaviour_sql.EVENT_TRANSITIONS,
    country_event_rollup: counts_sql.COUNTRY_EVENT_ROLLUP,
    top_event_types_per_country: counts_sql.TOP_EVENT_TYPES_PER_COUNTRY,
    area_country_subtotals: counts_sql.AREA_COUNTRY_SUBTOTALS,
    event_counts_report: counts_sql.EVENT_COUNTS_REPORT,
    event_type_counts_to_store: counts_sql.EVENT_TYPE_COUNTS_TO_STORE,
    user_event_top5: counts_sql.USER_EVENT_TOP5,
    sequence_group_counts: counts_sql.SEQUENCE_GROUP_COUNTS,
    orphan_user_report: enrichment_sql.ORPHAN_USER_REPORT,
    user_country_history: enrichment_sql.USER_COUNTRY_HISTORY,
    events_country_as_of: enrichment_sql.EVENTS_COUNTRY_AS_OF,
    enrich_events_with_users: enrichment_sql.ENRICH_EVENTS_WITH_USERS,
    label_events_from_catalog: enrichment_sql.LABEL_EVENTS_FROM_CATALOG,
    approx_heavy_users: estimates_sql.APPROX_HEAVY_USERS,
    incremental_clean_merge: incremental_sql.INCREMENTAL_CLEAN_MERGE,
    incremental_counts_merge: incremental_sql.INCREMENTAL_COUNTS_MERGE,
    refresh_daily_folders: incremental_sql.REFRESH_DAILY_FOLDERS,
    resolve_orphan_events: incremental_sql.RESOLVE_ORPHAN_EVENTS,
    upsert_user_profiles: incremental_sql.UPSERT_USER_PROFILES,
    lookup_change_preview: incremental_sql.LOOKUP_CHANGE_PREVIEW,
    clean_landing_events: landing_sql.CLEAN_LANDING_EVENTS,
    quarantine_with_reasons: landing_sql.QUARANTINE_WITH_REASONS,
    landing_batch_gate: landing_sql.LANDING_BATCH_GATE,
    ingest_csv_files: landing_sql.INGEST_CSV_FILES,
    ingest_json_files: landing_sql.INGEST_JSON_FILES,
    landing_column_profile: landing_sql.LANDING_COLUMN_PROFILE,
    unknown_event_types: landing_sql.UNKNOWN_EVENT_TYPES,
    quarantine_replay: landing_sql.QUARANTINE_REPLAY,
    landing_to_report_run: landing_sql.LANDING_TO_REPORT_RUN,
    top_spenders_per_country: ledger_sql.TOP_SPENDERS_PER_COUNTRY,
    country_running_revenue: ledger_sql.COUNTRY_RUNNING_REVENUE,
    amount_percentiles_by_country: ledger_sql.AMOUNT_PERCENTILES_BY_COUNTRY,
    sorted_transaction_export: ledger_sql.SORTED_TRANSACTION_EXPORT,
    derive_columns_checkpointed: ledger_sql.DERIVE_COLUMNS_CHECKPOINTED,
    user_transaction_history: ledger_sql.USER_TRANSACTION_HISTORY,
    top_transactions_per_user: ledger_sql.TOP_TRANSACTIONS_PER_USER,
    trailing_week_spend: ledger_sql.TRAILING_WEEK_SPEND,
    last_event_before_transaction: ledger_sql.LAST_EVENT_BEFORE_TRANSACTION,
    spend_concentration: ledger_sql.SPEND_CONCENTRATION,
    user_value_scores: ledger_sql.USER_VALUE_SCORES,
    double_charge_report: ledger_sql.DOUBLE_CHARGE_REPORT,
    refund_payment_matches: ledger_sql.REFUND_PAYMENT_MATCHES,
    linked_accounts: networks_sql.LINKED_ACCOUNTS,
    invite_chain_roots: networks_sql.INVITE_CHAIN_ROOTS,
    arrival_delay_report: quality_sql.ARRIVAL_DELAY_REPORT,
    event_volume_anomalies: quality_sql.EVENT_VOLUME_ANOMALIES,
    reconcile_purchases_with_payments: quality_sql.RECONCILE_PURCHASES_WITH_PAYMENTS,
    dedup_event_deliveries: quality_sql.DEDUP_EVENT_DELIVERIES,
    collapse_event_bursts: quality_sql.COLLAPSE_EVENT_BURSTS,
    compact_small_files: upkeep_sql.COMPACT_SMALL_FILES,
    erase_deleted_users: upkeep_sql.ERASE_DELETED_USERS,
    key_skew_profile: upkeep_sql.KEY_SKEW_PROFILE,
    stream_user_balances: streaming_sql.STREAM_USER_BALANCES,
    stream_checkout_payments: streaming_sql.STREAM_CHECKOUT_PAYMENTS,
    stream_clean_landing: streaming_sql.STREAM_CLEAN_LANDING,
    stream_dedup_events: streaming_sql.STREAM_DEDUP_EVENTS,
    stream_hourly_country_counts: streaming_sql.STREAM_HOURLY_COUNTRY_COUNTS,
    stream_users_per_country: streaming_sql.STREAM_USERS_PER_COUNTRY,
    stream_user_sessions: streaming_sql.STREAM_USER_SESSIONS,
    stream_top_users: streaming_sql.STREAM_TOP_USERS,
}
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    def run_query(query, tables):
        result_df = query(
            (
                sessions.create_stress_session(spark)
                if tables == "odd"
                else spark.newSession()
            ),
            data_dirs[tables],
        )
        return result_df.dtypes, result_df.collect()

    yield from sessions.run_cases_concurrently(request, run_query)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(results, data_dirs, query, tables):
    actual_dtypes, actual_rows = results[query, tables].result()
    expected = connect_duckdb(data_dirs[tables]).execute(SQL_BY_QUERY[query])
    expected_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    ]
    assert actual_dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in expected_dtypes
    ]
    assert_same_rows(actual_rows, expected.fetchall())
