"""DuckDB reference SQL for the network queries."""

LINKED_ACCOUNTS = """
WITH RECURSIVE uses AS (SELECT DISTINCT user_id, device_id FROM user_events WHERE user_id IS NOT NULL),
reached(origin, user_id) AS (
    SELECT user_id, user_id FROM uses
    UNION
    SELECT origin, b.user_id FROM reached JOIN uses a USING (user_id) JOIN uses b USING (device_id)
    WHERE b.user_id > origin
), members AS (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)
SELECT user_id, group_id, group_users, group_devices FROM members JOIN (
    SELECT group_id, count(DISTINCT user_id) AS group_users, count(DISTINCT device_id) AS group_devices
    FROM members JOIN uses USING (user_id) GROUP BY group_id
) USING (group_id)
"""

INVITE_CHAIN_ROOTS = """
WITH RECURSIVE trees(user_id, root_id, depth) AS (
    SELECT p.user_id, p.user_id, 0::BIGINT FROM user_profiles p ANTI JOIN user_profiles q ON q.user_id = p.invited_by
    UNION ALL
    SELECT p.user_id, root_id, depth + 1 FROM trees t JOIN user_profiles p ON p.invited_by = t.user_id
)
SELECT user_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS tree_users,
       root_id IS NULL AS in_loop
FROM user_profiles LEFT JOIN trees USING (user_id)
"""
