"""DuckDB reference SQL for the incremental queries, whose results must match a full recomputation."""

from millrace.functions.sql import FLAGGED_LANDING

INCREMENTAL_CLEAN_MERGE = f"""
SELECT user_id, event_type, event_ts, amount, min(landed_at) AS first_landed_at, count(*) AS times_seen
FROM {FLAGGED_LANDING} WHERE is_valid GROUP BY ALL
"""

INCREMENTAL_COUNTS_MERGE = """
SELECT user_id, event_type, count(*) AS cnt, max(received_at) AS last_received_at,
       count(DISTINCT date_trunc('month', received_at)) AS loads
FROM user_events GROUP BY ALL
"""

REFRESH_DAILY_FOLDERS = """
SELECT event_ts::DATE AS event_day, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       count(*) FILTER (is_new) AS added_rows, bool_or(is_new) AS folder_changed
FROM (SELECT *, received_at::DATE = max(received_at::DATE) OVER () AS is_new FROM user_events) GROUP BY 1
"""

UPSERT_USER_PROFILES = """
WITH deciding AS (
    SELECT * FROM profile_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT user_id, d.country, d.country_id, invited_by, changed_at
FROM deciding d LEFT JOIN user_profiles USING (user_id) WHERE op <> 'delete'
UNION ALL
SELECT user_id, country, country_id, invited_by, NULL FROM user_profiles ANTI JOIN deciding USING (user_id)
"""

RESOLVE_ORPHAN_EVENTS = """
WITH arrivals AS (
    SELECT user_id, country, received_at AS arrived_at FROM profile_updates WHERE op <> 'delete'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at, update_id) = 1
)
SELECT event_id, user_id, event_type, country,
       CASE WHEN arrived_at IS NOT NULL THEN greatest(received_at, arrived_at) END AS released_at
FROM (SELECT * FROM user_events ANTI JOIN user_profiles USING (user_id) WHERE user_id IS NOT NULL)
LEFT JOIN arrivals USING (user_id)
"""

LOOKUP_CHANGE_PREVIEW = f"""
SELECT coalesce(a.user_id, b.user_id) AS user_id,
       CASE WHEN a.user_id IS NULL THEN 'added' WHEN b.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',',
           CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
           CASE WHEN a.country_id IS DISTINCT FROM b.country_id THEN 'country_id' END
       ) END AS changed_columns
FROM user_profiles a FULL JOIN ({UPSERT_USER_PROFILES}) b ON a.user_id = b.user_id
WHERE changed_columns IS DISTINCT FROM ''
"""
