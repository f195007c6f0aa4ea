"""DuckDB reference SQL for the behaviour queries."""

from millrace.jobs.behaviour.activity import CATEGORIES

ROLLING_ACTIVE_USERS = """
WITH active AS (
    SELECT DISTINCT user_id, event_ts::DATE AS day, country_id FROM user_events LEFT JOIN user_profiles USING (user_id)
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT event_day, d.country_id, count(DISTINCT user_id) FILTER (day = event_day) AS users_1d,
       count(DISTINCT user_id) FILTER (day > event_day - 7) AS users_7d, count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS event_day, country_id FROM active) d
JOIN active a ON a.country_id IS NOT DISTINCT FROM d.country_id AND day BETWEEN event_day - 27 AND event_day
GROUP BY ALL
"""

WEEKLY_RETENTION = """
WITH weeks AS (
    SELECT user_id, date_trunc('week', received_at)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM user_events WHERE user_id IS NOT NULL
), cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(DISTINCT user_id) AS active_users,
       cohort_users, active_users / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_since, cohort_users
"""

USER_ACTIVITY_SUMMARY = f"""
SELECT user_id, country, count(event_id) AS event_rows,
       {", ".join(f"count(*) FILTER (category = '{name}') AS {name}_rows" for name in CATEGORIES)},
       event_rows - count(*) FILTER (category IN {CATEGORIES}) AS other_rows,
       count(DISTINCT received_at::DATE) AS active_days, max(received_at) AS last_seen,
       coalesce(any_value(txns), 0) AS txn_rows, coalesce(any_value(net), 0)::BIGINT AS net_amount
FROM user_profiles LEFT JOIN user_events USING (user_id) LEFT JOIN event_kinds USING (event_type)
LEFT JOIN (SELECT user_id, count(*) AS txns, sum(amount) AS net FROM user_transactions GROUP BY ALL) USING (user_id)
GROUP BY user_id, country
"""

_DISTINCT_EVENTS = """(
    SELECT DISTINCT event_id, user_id, event_type, event_ts FROM user_events
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)"""
_IN_ORDER = "in_order AS (PARTITION BY user_id ORDER BY event_ts, event_id, event_type NULLS LAST)"

USER_SESSIONS = f"""
WITH marked AS (
    SELECT *, row_number() OVER in_order AS place,
           coalesce(event_ts > lag(event_ts) OVER in_order + INTERVAL 30 MINUTE, true) AS starts
    FROM {_DISTINCT_EVENTS} WINDOW {_IN_ORDER}
)
SELECT user_id, session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       first(event_type ORDER BY place) AS entry_type, last(event_type ORDER BY place) AS exit_type,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY place) AS session_no FROM marked)
GROUP BY user_id, session_no
"""

EVENT_TRANSITIONS = f"""
SELECT from_type, to_type, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
       avg(micros) / 1e6 AS mean_gap_seconds
FROM (
    SELECT event_type AS from_type, lead(event_type) OVER in_order AS to_type,
           epoch_us(lead(event_ts) OVER in_order) - epoch_us(event_ts) AS micros
    FROM {_DISTINCT_EVENTS} WHERE event_type IS NOT NULL WINDOW {_IN_ORDER}
)
WHERE micros <= 1800 * 1000000 GROUP BY from_type, to_type
"""

PURCHASE_FUNNEL = """
WITH events AS (
    SELECT user_id, event_ts::DATE AS event_day, event_type, event_ts FROM user_events
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), views AS (
    SELECT *, min(event_ts) FILTER (event_type = 'product_view') OVER (PARTITION BY user_id, event_day) AS t1
    FROM events
), carts AS (
    SELECT *, min(event_ts) FILTER (event_type = 'cart_add' AND event_ts > t1) OVER (PARTITION BY user_id, event_day) t2
    FROM views
), checkouts AS (
    SELECT *, min(event_ts) FILTER (event_type = 'checkout' AND event_ts > t2) OVER (PARTITION BY user_id, event_day) t3
    FROM carts
)
SELECT event_day, count(DISTINCT user_id) AS viewed, count(DISTINCT user_id) FILTER (t2 IS NOT NULL) AS carted,
       count(DISTINCT user_id) FILTER (t3 IS NOT NULL) AS checked_out,
       count(DISTINCT user_id) FILTER (event_type = 'purchase' AND event_ts > t3) AS purchased
FROM checkouts WHERE t1 IS NOT NULL GROUP BY event_day
"""
