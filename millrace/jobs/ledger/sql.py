"""DuckDB reference SQL for the ledger queries."""

from millrace.functions.sql import TIMED_LEDGER

USER_TRANSACTION_HISTORY = f"""
SELECT txn_id, user_id, ts, amount, (sum(amount) OVER in_time)::BIGINT AS running_amount,
       row_number() OVER in_time AS row_number,
       dense_rank() OVER (PARTITION BY user_id ORDER BY amount DESC NULLS LAST) AS dense_rank_by_amount
FROM {TIMED_LEDGER} WINDOW in_time AS (PARTITION BY user_id ORDER BY ts NULLS FIRST, txn_id)
"""

TOP_TRANSACTIONS_PER_USER = f"""
SELECT txn_id, user_id, ts, amount FROM ({USER_TRANSACTION_HISTORY}) WHERE dense_rank_by_amount = 1
"""

TRAILING_WEEK_SPEND = f"""
SELECT txn_id, user_id, ts, count(*) OVER week AS week_txns, coalesce(sum(amount) OVER week, 0)::BIGINT AS week_amount
FROM {TIMED_LEDGER} WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW week AS (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE 168 * 3600 * 1000000::BIGINT - 1 PRECEDING)
"""

LAST_EVENT_BEFORE_TRANSACTION = f"""
SELECT txn_id, t.user_id, amount, event_id, event_type, event_ts
FROM {TIMED_LEDGER} t
LEFT JOIN (SELECT * FROM user_events JOIN event_kinds USING (event_type) WHERE category IN ('browse', 'find')) e
    ON e.user_id = t.user_id AND event_ts BETWEEN ts - INTERVAL 24 HOUR AND ts
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY event_ts DESC, event_id DESC, event_type DESC) = 1
"""

TOP_SPENDERS_PER_COUNTRY = """
SELECT user_id, country_id, sum(amount)::BIGINT AS net_amount, count(*) AS txn_count,
       dense_rank() OVER (PARTITION BY country_id ORDER BY sum(amount) DESC)::INT AS spend_rank
FROM user_transactions JOIN user_profiles USING (user_id) WHERE amount IS NOT NULL
GROUP BY user_id, country_id QUALIFY spend_rank <= 5
"""

COUNTRY_RUNNING_REVENUE = f"""
SELECT *,
       sum(day_amount) OVER (PARTITION BY country_id, year(txn_day), month(txn_day) ORDER BY txn_day)::BIGINT
           AS month_to_date,
       sum(day_amount) OVER (PARTITION BY country_id ORDER BY txn_day)::BIGINT AS running_amount
FROM (
    SELECT country_id, ts::DATE AS txn_day, count(*) AS txn_count, sum(amount)::BIGINT AS day_amount
    FROM {TIMED_LEDGER} LEFT JOIN user_profiles USING (user_id) WHERE amount IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
"""

AMOUNT_PERCENTILES_BY_COUNTRY = """
SELECT country_id, n AS payments, amounts[(50 * n + 99) // 100] AS p50, amounts[(90 * n + 99) // 100] AS p90,
       amounts[(99 * n + 99) // 100] AS p99, amounts[n] AS max_amount
FROM (
    SELECT country_id, count(*) AS n, list(amount ORDER BY amount) AS amounts
    FROM user_transactions JOIN user_profiles USING (user_id) WHERE amount > 0 GROUP BY country_id
)
"""

SPEND_CONCENTRATION = """
SELECT *, row_number() OVER ranking AS spend_place, (sum(net_amount) OVER ranking)::BIGINT AS running_amount,
       running_amount / sum(net_amount) OVER () AS running_share
FROM (SELECT user_id, sum(amount)::BIGINT AS net_amount FROM user_transactions WHERE user_id IS NOT NULL GROUP BY ALL)
WHERE net_amount > 0 WINDOW ranking AS (ORDER BY net_amount DESC, user_id)
"""

USER_VALUE_SCORES = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_paid) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY paid_amount) - 1) // count(*) OVER ())::INT AS amount_score
FROM (
    SELECT user_id, max(ts) AS last_paid, count(*) AS payments, sum(amount)::BIGINT AS paid_amount
    FROM {TIMED_LEDGER} WHERE user_id IS NOT NULL AND amount > 0 AND ts IS NOT NULL GROUP BY user_id
)
"""

SORTED_TRANSACTION_EXPORT = """
SELECT txn_id, user_id, ts, amount,
       row_number() OVER (ORDER BY user_id NULLS FIRST, amount DESC NULLS LAST, txn_id) AS export_position
FROM user_transactions
"""

DERIVE_COLUMNS_CHECKPOINTED = f"""
SELECT txn_id AS id, {", ".join(f"(txn_id + {shift}) % 7 AS c{shift}" for shift in range(10))},
       count(*) OVER () AS total_rows
FROM user_transactions
"""

DOUBLE_CHARGE_REPORT = f"""
SELECT txn_id, user_id, ts, amount, first(txn_id) OVER (charge ORDER BY received_at, txn_id) AS original_txn_id,
       count(*) OVER charge AS times_charged
FROM {TIMED_LEDGER} WHERE user_id IS NOT NULL AND ts IS NOT NULL AND amount > 0
WINDOW charge AS (PARTITION BY user_id, ts, amount) QUALIFY txn_id <> original_txn_id
"""

REFUND_PAYMENT_MATCHES = f"""
WITH matched AS (
    SELECT r.txn_id, r.user_id, r.ts, r.amount, p.txn_id AS payment_txn_id, p.ts AS payment_ts, refund_no,
           refund_no - count(p.txn_id) OVER (PARTITION BY r.txn_id) AS shortfall
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, amount ORDER BY ts NULLS FIRST, txn_id) AS refund_no
        FROM {TIMED_LEDGER} WHERE amount < 0
    ) r
    LEFT JOIN {TIMED_LEDGER} p ON p.user_id = r.user_id AND p.amount = -r.amount AND p.ts <= r.ts
    QUALIFY row_number() OVER (PARTITION BY r.txn_id ORDER BY p.ts DESC, p.txn_id DESC) = 1
)
SELECT * EXCLUDE (refund_no, shortfall), shortfall <= greatest(0, max(shortfall) OVER earlier) AS is_covered
FROM matched
WINDOW earlier AS (PARTITION BY user_id, amount ORDER BY refund_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
