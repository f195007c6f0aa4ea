"""DuckDB reference SQL for the streaming queries' final results, which do not depend on micro-batch boundaries."""

from millrace.functions.sql import TIMED_LEDGER
from millrace.jobs.incremental.sql import UPSERT_USER_PROFILES
from millrace.jobs.landing.sql import CLEAN_LANDING_EVENTS


def _build_timely_predicate(time_col: str = "event_ts") -> str:
    return f"{time_col} BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 5 MINUTE"


STREAM_CLEAN_LANDING = CLEAN_LANDING_EVENTS

STREAM_DEDUP_EVENTS = f"""
SELECT DISTINCT 'main' AS route, event_id, user_id, event_type, event_ts FROM user_events WHERE {_build_timely_predicate()}
UNION ALL
SELECT CASE WHEN event_ts IS NULL THEN 'no_time' WHEN event_ts < received_at THEN 'late' ELSE 'ahead' END,
       event_id, user_id, event_type, event_ts
FROM user_events WHERE ({_build_timely_predicate()}) IS NOT TRUE
"""

STREAM_HOURLY_COUNTRY_COUNTS = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, country_id, event_type, count(*) AS cnt
FROM user_events JOIN user_profiles USING (user_id) WHERE {_build_timely_predicate()} GROUP BY ALL
"""

STREAM_TOP_USERS = f"""
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, user_id)::INT AS top_place,
       user_id, count(*) AS cnt
FROM (
    SELECT user_id, time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM user_events WHERE user_id IS NOT NULL AND {_build_timely_predicate()}
)
GROUP BY window_start, user_id QUALIFY top_place <= 5
"""

STREAM_USER_BALANCES = """
SELECT *, max(balance) OVER (PARTITION BY user_id ORDER BY booking_no) AS peak_balance
FROM (
    SELECT txn_id, user_id, row_number() OVER booked AS booking_no,
           (sum(coalesce(amount, 0)) OVER booked)::BIGINT AS balance
    FROM user_transactions WHERE user_id IS NOT NULL
    WINDOW booked AS (PARTITION BY user_id ORDER BY received_at, txn_id)
)
"""

STREAM_USER_SESSIONS = f"""
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS after_pause
    FROM user_events WHERE user_id IS NOT NULL AND {_build_timely_predicate()}
)
SELECT user_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS row_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS session FROM marked)
GROUP BY user_id, session
"""

STREAM_CHECKOUT_PAYMENTS = f"""
SELECT event_id, c.user_id, event_ts, txn_id, amount
FROM (SELECT * FROM user_events WHERE event_type = 'checkout' AND user_id IS NOT NULL AND {_build_timely_predicate()}) c
LEFT JOIN (SELECT * FROM {TIMED_LEDGER} WHERE amount > 0 AND {_build_timely_predicate("ts")}) p
    ON p.user_id = c.user_id AND ts BETWEEN event_ts AND event_ts + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY event_id, c.user_id, event_ts ORDER BY ts, txn_id) = 1
"""

STREAM_USERS_PER_COUNTRY = f"SELECT country_id, count(*) AS user_count FROM ({UPSERT_USER_PROFILES}) GROUP BY ALL"
