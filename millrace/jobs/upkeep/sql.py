"""DuckDB reference SQL for the upkeep queries with deterministic results."""

KEY_SKEW_PROFILE = """
WITH counts AS (
    SELECT 'user_id' AS key_column, user_id IS NULL AS is_null, count(*) AS n FROM user_events GROUP BY user_id
    UNION ALL SELECT 'event_type', event_type IS NULL, count(*) FROM user_events GROUP BY event_type
    UNION ALL SELECT 'device_id', device_id IS NULL, count(*) FROM user_events GROUP BY device_id
)
SELECT key_column, count(*) AS value_count, coalesce(max(n) FILTER (is_null), 0) AS null_rows,
       list(n ORDER BY n)[(count(*) + 1) // 2] AS median_rows,
       list(n ORDER BY n)[(99 * count(*) + 99) // 100] AS p99_rows, max(n) AS max_rows, max(n) / sum(n) AS top_share
FROM counts GROUP BY key_column
"""

COMPACT_SMALL_FILES = """
WITH batches AS (SELECT feed, batch_id, count(*) AS n FROM raw_events GROUP BY ALL)
SELECT feed, count(*) AS files_before, sum(n)::BIGINT AS row_count, (row_count + 49999) // 50000 AS files_after,
       CASE WHEN files_before = files_after AND max(n) <= 50000 THEN max(n) ELSE least(row_count, 50000) END
           AS largest_file_rows
FROM batches GROUP BY feed
"""

_DELETED_USERS = """(
    SELECT user_id AS deleted_id FROM profile_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1 AND op = 'delete'
)"""

ERASE_DELETED_USERS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(deleted_id) AS rows_erased,
           rows_before - rows_erased AS rows_after, count(DISTINCT deleted_id) AS users_erased
    FROM {table} LEFT JOIN {_DELETED_USERS} ON user_id = deleted_id
    """ for table in ("user_events", "user_transactions", "user_profiles"))
