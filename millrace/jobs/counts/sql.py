"""DuckDB reference SQL for the count queries."""

EVENT_COUNTS_REPORT = (
    "SELECT user_id, event_type, count(*) AS cnt FROM user_events GROUP BY ALL"
)

EVENT_TYPE_COUNTS_TO_STORE = (
    "SELECT event_type, count(*) AS cnt FROM user_events GROUP BY ALL"
)

USER_EVENT_TOP5 = f"""
SELECT row_number() OVER (ORDER BY cnt DESC, user_id NULLS LAST, event_type NULLS LAST)::INT AS top_place, *,
       count(*) OVER () AS group_count
FROM ({EVENT_COUNTS_REPORT}) QUALIFY top_place <= 5
"""

COUNTRY_EVENT_ROLLUP = """
SELECT *, count(*) OVER () AS group_count,
       CASE WHEN row_number() OVER largest <= 5 THEN (row_number() OVER largest)::INT END AS top_place
FROM (SELECT country_id, event_type, count(*) AS cnt FROM user_events JOIN user_profiles USING (user_id) GROUP BY ALL)
WINDOW largest AS (ORDER BY cnt DESC, country_id NULLS LAST, event_type NULLS LAST)
"""

SEQUENCE_GROUP_COUNTS = """
SELECT id % 10000 AS user_id, id % 50 AS event_type, count(*) AS cnt, count(*) OVER () AS group_count
FROM (SELECT row_number() OVER () - 1 AS id FROM user_events) GROUP BY 1, 2
"""

TOP_EVENT_TYPES_PER_COUNTRY = """
SELECT country_id, event_type, count(*) AS cnt,
       dense_rank() OVER (PARTITION BY country_id ORDER BY count(*) DESC)::INT AS type_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY country_id) AS share
FROM user_events JOIN user_profiles USING (user_id) WHERE event_type IS NOT NULL
GROUP BY country_id, event_type QUALIFY type_rank <= 3
"""

AREA_COUNTRY_SUBTOTALS = """
SELECT CASE grouping(area, c.country, event_type)
           WHEN 0 THEN 'event_type' WHEN 1 THEN 'country' WHEN 3 THEN 'area' ELSE 'total' END AS grain,
       area, c.country, event_type, count(*) AS cnt, count(DISTINCT user_id) AS user_count
FROM user_events LEFT JOIN user_profiles USING (user_id) LEFT JOIN countries c USING (country_id)
GROUP BY ROLLUP (area, c.country, event_type)
"""
