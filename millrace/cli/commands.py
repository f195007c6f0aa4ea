"""Registry of CLI jobs. Each command is named after its function, with underscores replaced by hyphens."""

from millrace.jobs.behaviour import activity, funnel, visits
from millrace.jobs.counts import countries as country_counts
from millrace.jobs.counts import events, stand_ins
from millrace.jobs.enrichment import audits, lookups
from millrace.jobs.enrichment import history as country_history
from millrace.jobs.estimates import amounts, distinct_users, previews, screens
from millrace.jobs.incremental import (
    clean_merge,
    counts_merge,
    daily_folders,
    orphans,
    profiles,
)
from millrace.jobs.landing import clean, gate, ingest, profile, replay, report_run
from millrace.jobs.ledger import corrections, exports, history, users
from millrace.jobs.ledger import countries as revenue
from millrace.jobs.models import churn, forecast, segments, unusual
from millrace.jobs.models import countries as country_model
from millrace.jobs.networks import devices, invites
from millrace.jobs.quality import arrivals, reconcile, repeats
from millrace.jobs.upkeep import compaction, erasure, layouts, skew, versions
from millrace.streaming import (
    balances,
    checkouts,
    cleaning,
    dedup,
    hourly_counts,
    populations,
    sessions,
    top_users,
)

JOBS = (
    ingest.ingest_csv,
    ingest.ingest_json,
    profile.profile_columns,
    profile.suggest_event_types,
    clean.clean_landing,
    clean.quarantine_rejected,
    gate.gate_batches,
    replay.replay_quarantine,
    report_run.run_landing_to_report,
    report_run.published_report,
    events.write_event_counts,
    events.publish_type_counts,
    events.most_frequent_pairs,
    country_counts.roll_up_countries,
    country_counts.rank_event_types,
    country_counts.subtotal_by_area,
    stand_ins.count_stand_in_events,
    lookups.enriched_events,
    lookups.orphan_events,
    lookups.segment_events,
    lookups.enrichment_results,
    lookups.with_category,
    country_history.write_country_history,
    country_history.with_country_as_of,
    audits.audit_fanout,
    audits.report_orphan_users,
    history.transaction_history,
    history.write_transaction_history,
    history.largest_transactions,
    history.trailing_spend,
    history.attribute_transactions,
    revenue.rank_spenders,
    revenue.running_revenue,
    revenue.payment_percentiles,
    users.rank_all_spenders,
    users.score_user_value,
    corrections.find_double_charges,
    corrections.match_refunds,
    exports.export_transactions,
    exports.derive_and_checkpoint,
    repeats.first_deliveries,
    repeats.event_bursts,
    arrivals.arrival_delays,
    arrivals.volume_verdicts,
    reconcile.missing_payments,
    layouts.rewrite_layouts,
    layouts.write_and_profile_files,
    layouts.cluster_by_user,
    skew.profile_key_skew,
    skew.profile_partitioning,
    compaction.compact_folders,
    erasure.erase_from_tables,
    versions.superseded_folders,
    clean_merge.merge_landing_load,
    clean_merge.merged_events,
    counts_merge.merge_event_counts,
    counts_merge.merged_counts,
    daily_folders.take_in_delivery,
    profiles.preview_profile_changes,
    profiles.seed_lookup,
    profiles.apply_profile_changes,
    profiles.current_profiles,
    orphans.park_and_release,
    orphans.parked_and_released,
    activity.count_active_users,
    activity.retention_by_cohort,
    activity.summarise_users,
    funnel.daily_funnel,
    visits.cut_sessions,
    visits.count_transitions,
    visits.chance_of_reaching,
    distinct_users.write_user_sketches,
    distinct_users.estimate_distinct_users,
    amounts.estimate_amount_quantiles,
    screens.find_heavy_users,
    screens.write_user_filter,
    screens.screen_unknown_users,
    previews.preview_country_rollup,
    devices.link_accounts,
    invites.trace_invites,
    segments.segment_users,
    churn.score_churn,
    country_model.infer_countries,
    forecast.forecast_last_week,
    unusual.score_transactions,
    cleaning.clean_stream,
    cleaning.cleaned_so_far,
    dedup.dedup_stream,
    dedup.routed_so_far,
    hourly_counts.hourly_counts_stream,
    hourly_counts.hourly_counts_so_far,
    top_users.top_users_stream,
    top_users.leaders_so_far,
    balances.balances_stream,
    balances.booked_so_far,
    sessions.sessions_stream,
    sessions.sessions_so_far,
    checkouts.checkouts_stream,
    checkouts.checkouts_so_far,
    populations.populations_stream,
    populations.populations_so_far,
)
COMMANDS = {job.__name__.replace("_", "-"): job for job in JOBS}
