"""DuckDB reference SQL for the enrichment queries."""

ENRICH_EVENTS_WITH_USERS = """
SELECT 'enriched' AS result_set, event_id, user_id, event_type, country
FROM user_events LEFT JOIN user_profiles USING (user_id)
UNION ALL
SELECT 'orphan', event_id, user_id, event_type, NULL FROM user_events ANTI JOIN user_profiles USING (user_id)
UNION ALL
SELECT 'segment', event_id, user_id, event_type, country
FROM user_events JOIN user_profiles USING (user_id) WHERE country = 'RU'
"""

LABEL_EVENTS_FROM_CATALOG = """
SELECT event_id, user_id, event_type, category FROM user_events LEFT JOIN event_kinds USING (event_type)
"""

ORPHAN_USER_REPORT = """
SELECT user_id, count(*) FILTER (is_event) AS event_rows, count(*) FILTER (NOT is_event) AS txn_rows,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       user_id IN (SELECT user_id FROM profile_updates) AS in_update_feed
FROM (
    SELECT user_id, received_at, true AS is_event FROM user_events
    UNION ALL SELECT user_id, received_at, false FROM user_transactions
) ANTI JOIN user_profiles USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
"""

_LATEST_UPDATE_PER_TIMESTAMP = """(
    SELECT user_id, changed_at, op <> 'delete' AS present, CASE WHEN op <> 'delete' THEN country END AS country
    FROM profile_updates QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1
)"""

USER_COUNTRY_HISTORY = f"""
WITH states AS (
    SELECT * FROM {_LATEST_UPDATE_PER_TIMESTAMP} UNION ALL SELECT user_id, NULL, true, country FROM user_profiles
), turns AS (
    SELECT * FROM states WINDOW timeline AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER timeline OR country IS DISTINCT FROM lag(country) OVER timeline
)
SELECT user_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) AS valid_to,
       country, valid_to IS NULL AS is_current
FROM turns QUALIFY present
"""

EVENTS_COUNTRY_AS_OF = f"""
WITH moments AS (
    SELECT e.user_id, e.event_ts, arg_max({{present: present, country: country}}, changed_at) AS change
    FROM (SELECT DISTINCT user_id, event_ts FROM user_events) e
    JOIN {_LATEST_UPDATE_PER_TIMESTAMP} c ON c.user_id = e.user_id AND c.changed_at <= e.event_ts GROUP BY ALL
)
SELECT event_id, e.user_id, e.event_ts,
       CASE WHEN e.event_ts IS NULL THEN NULL WHEN change IS NULL THEN p.country ELSE change.country END AS country,
       e.event_ts IS NOT NULL AND coalesce(change.present, p.user_id IS NOT NULL) AS is_known
FROM user_events e LEFT JOIN moments m ON m.user_id = e.user_id AND m.event_ts = e.event_ts
LEFT JOIN user_profiles p ON p.user_id = e.user_id
"""
