"""DuckDB reference SQL for the data quality queries."""

from millrace.functions.sql import TIMED_LEDGER

DEDUP_EVENT_DELIVERIES = """
SELECT *, count(*) OVER (PARTITION BY event_id) AS deliveries FROM user_events
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at, user_id NULLS LAST, event_type NULLS LAST, event_ts NULLS LAST, device_id NULLS LAST
) = 1
"""

COLLAPSE_EVENT_BURSTS = """
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id, event_type ORDER BY event_ts) + INTERVAL 2 SECOND
              AS after_pause
    FROM user_events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id, event_type ORDER BY event_ts) AS burst
    FROM marked
)
SELECT user_id, event_type, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
       first(event_id ORDER BY event_ts, event_id) AS event_id, count(*) AS row_count
FROM numbered GROUP BY user_id, event_type, burst
"""

ARRIVAL_DELAY_REPORT = """
SELECT received_at::DATE AS received_day, count(*) AS row_count, count(*) FILTER (delay IS NULL) AS no_time_rows,
       count(*) FILTER (delay < 0) AS ahead_rows, count(*) FILTER (delay BETWEEN 0 AND 60) AS minute_rows,
       count(*) FILTER (delay > 60 AND delay <= 3600) AS hour_rows,
       count(*) FILTER (delay > 3600 AND delay <= 86400) AS day_rows, count(*) FILTER (delay > 86400) AS later_rows,
       count(DISTINCT event_ts::DATE) FILTER (event_ts::DATE < received_at::DATE) AS earlier_days_touched
FROM (SELECT *, (epoch_us(received_at) - epoch_us(event_ts)) / 1e6 AS delay FROM user_events) GROUP BY 1
"""

EVENT_VOLUME_ANOMALIES = """
WITH counts AS (SELECT received_at::DATE AS day, event_type, count(*) AS n FROM user_events GROUP BY ALL),
calendar AS (
    SELECT event_type, unnest(generate_series(
        (SELECT min(day) + 7 FROM counts), (SELECT max(day) FROM counts), INTERVAL 1 DAY
    ))::DATE AS received_day
    FROM event_kinds
)
SELECT received_day, event_type, coalesce(sum(n) FILTER (day = received_day), 0)::BIGINT AS cnt,
       coalesce(sum(n) FILTER (received_day - day BETWEEN 1 AND 7), 0)::BIGINT AS prior_week_cnt,
       CASE WHEN 7 * cnt > 2 * prior_week_cnt THEN 'spike' WHEN 14 * cnt < prior_week_cnt THEN 'drop'
            ELSE 'normal' END AS verdict
FROM calendar LEFT JOIN counts USING (event_type) GROUP BY received_day, event_type
"""

RECONCILE_PURCHASES_WITH_PAYMENTS = f"""
WITH bought AS (
    SELECT user_id, event_ts::DATE AS activity_day, count(DISTINCT event_id) AS purchases FROM user_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
)
SELECT b.user_id, activity_day, purchases, count(txn_id) AS payments, coalesce(sum(amount), 0)::BIGINT AS paid_amount,
       purchases - payments AS missing_payments
FROM bought b LEFT JOIN {TIMED_LEDGER} t ON t.user_id = b.user_id AND ts::DATE = activity_day AND amount > 0
GROUP BY b.user_id, activity_day, purchases HAVING missing_payments > 0
"""
