"""DuckDB reference SQL for the only approximate query with an exact expected result."""

APPROX_HEAVY_USERS = """
SELECT user_id, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM user_events WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY 200 * approx_rows >= total_rows
"""
