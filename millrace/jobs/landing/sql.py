"""DuckDB reference SQL for the landing queries."""

from millrace.functions.sql import FLAGGED_LANDING, integer, time, time_in_format

CLEAN_LANDING_EVENTS = f"""
WITH cleaned AS (SELECT user_id, event_type, event_ts, amount, is_valid FROM {FLAGGED_LANDING})
SELECT DISTINCT * FROM cleaned WHERE is_valid
UNION ALL
SELECT * FROM cleaned WHERE NOT is_valid
"""

QUARANTINE_WITH_REASONS = f"""
SELECT batch_id, user_id_raw, event_type_raw, event_time_raw, amount_raw,
       CASE WHEN user_id_raw IS NULL THEN 'user_missing' WHEN user_id IS NULL THEN 'user_unreadable'
            WHEN event_type_raw IS NULL THEN 'type_missing'
            WHEN event_time_raw IS NULL THEN 'time_missing' ELSE 'time_unreadable' END AS reason,
       (user_id IS NULL)::INT + (event_type IS NULL)::INT + (event_ts IS NULL)::INT AS broken_rules
FROM {FLAGGED_LANDING} WHERE NOT is_valid
"""

_LINES = r"""(
    SELECT * FROM (SELECT file_name, unnest(regexp_split_to_array(line_text, '\r\n|\r|\n')) AS line FROM landing_lines)
    WHERE NOT regexp_full_match(line, '[\t\v\f ]*')
)"""
_CSV_RECORD = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 4)

INGEST_CSV_FILES = f"""
WITH split AS (
    SELECT file_name, line, NOT regexp_full_match(line, '{_CSV_RECORD}') AS is_malformed,
           regexp_extract(line, '^{_CSV_RECORD}$', ['a', 'b', 'c', 'd']) AS part
    FROM {_LINES}
    WHERE file_name LIKE '%.csv' AND line <> 'user_id_raw,event_type_raw,event_time_raw,amount_raw'
), unquoted AS (
    SELECT *, [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN [part.a, part.b, part.c, part.d]] AS fields
    FROM split
)
SELECT file_name, fields[1] AS user_id_raw, fields[2] AS event_type_raw, fields[3] AS event_time_raw,
       fields[4] AS amount_raw, is_malformed, CASE WHEN is_malformed THEN line END AS bad_line
FROM unquoted
"""

# DuckDB accepts trailing commas, keeps the first duplicate key and reformats decimals; unit tests cover these cases.
INGEST_JSON_FILES = f"""
WITH parsed AS (
    SELECT *, CASE WHEN NOT json_valid(line) THEN NULL WHEN json_type(line) = 'OBJECT' THEN line END AS record
    FROM {_LINES} WHERE file_name LIKE '%.jsonl'
)
SELECT file_name, record ->> 'user_id_raw' AS user_id_raw, record ->> 'event_type_raw' AS event_type_raw,
       record ->> 'event_time_raw' AS event_time_raw, record ->> 'amount_raw' AS amount_raw,
       record IS NULL AS is_malformed, CASE WHEN record IS NULL THEN line END AS bad_line
FROM parsed
"""

LANDING_COLUMN_PROFILE = """
WITH cells AS (
    SELECT feed, unnest(['user_id_raw', 'event_type_raw', 'event_time_raw', 'amount_raw']) AS column_name,
           unnest([user_id_raw, event_type_raw, event_time_raw, amount_raw]) AS value
    FROM raw_events
), commonest AS (
    SELECT feed, column_name, value AS top_value, count(*) AS top_value_rows
    FROM cells WHERE value IS NOT NULL GROUP BY feed, column_name, value
    QUALIFY row_number() OVER (PARTITION BY feed, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT feed, column_name, count(*) AS row_count, count(*) FILTER (value IS NULL) AS null_rows,
       count(*) FILTER (replace(value, ' ', '') = '') AS blank_rows,
       count(*) FILTER (replace(value, ' ', '') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_rows,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length,
       any_value(top_value) AS top_value, coalesce(any_value(top_value_rows), 0) AS top_value_rows
FROM cells LEFT JOIN commonest USING (feed, column_name) GROUP BY feed, column_name
"""

LANDING_BATCH_GATE = f"""
SELECT batch_id, count(*) AS raw_rows,
       count(DISTINCT (user_id, event_type, event_ts, amount)) FILTER (is_valid) AS kept_rows,
       count(*) FILTER (is_valid) - kept_rows AS duplicate_rows,
       count(*) FILTER (NOT is_valid) AS quarantined_rows,
       count(*) FILTER ({integer("amount_raw")} IS NULL) AS defaulted_amounts,
       5 * quarantined_rows <= raw_rows AS accepted
FROM {FLAGGED_LANDING} GROUP BY batch_id
"""

# DuckDB computes edit distance over bytes. Replacing each non-ASCII character with a single-byte placeholder gives
# the character-level distance, provided the catalog names are ASCII.
UNKNOWN_EVENT_TYPES = r"""
WITH unknown AS (
    SELECT lower(trim(event_type_raw, ' ')) AS event_type, count(*) AS row_count,
           count(DISTINCT event_type_raw) AS spellings
    FROM raw_events WHERE event_type_raw IS NOT NULL GROUP BY 1
), nearest AS (
    SELECT *, (
        SELECT min({edits: levenshtein(regexp_replace(u.event_type, '[^\x00-\x7f]', '?', 'g'), k.event_type),
                    name: k.event_type})
        FROM event_kinds k
    ) AS best
    FROM unknown u ANTI JOIN event_kinds USING (event_type)
)
SELECT event_type, row_count, spellings, CASE WHEN best.edits <= 2 THEN best.name END AS suggestion,
       CASE WHEN best.edits <= 2 THEN best.edits::INT END AS edits
FROM nearest
"""

QUARANTINE_REPLAY = f"""
WITH flagged AS (SELECT *, trim(event_time_raw, ' ') AS text FROM {FLAGGED_LANDING}), retried AS (
    SELECT user_id, event_type,
           coalesce({time("text")}, {time_in_format("text", "%Y-%m-%dT%H:%M:%SZ")},
                    {time_in_format("text", "%d.%m.%Y %H:%M:%S")},
                    CASE WHEN regexp_full_match(text, '[0-9]{{10}}') THEN make_timestamp(text::BIGINT * 1000000) END
           ) AS event_ts, amount
    FROM flagged WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND flagged.event_ts IS NULL
), stored AS (SELECT DISTINCT user_id, event_type, event_ts, amount, is_valid FROM flagged WHERE is_valid)
SELECT user_id, event_type, event_ts, amount, count(*) AS source_rows, is_valid IS NULL AS is_new
FROM retried LEFT JOIN stored USING (user_id, event_type, event_ts, amount)
WHERE event_ts IS NOT NULL GROUP BY ALL
"""

LANDING_TO_REPORT_RUN = f"""
SELECT event_ts::DATE AS event_day, country, event_type, count(*) AS cnt, count(DISTINCT e.user_id) AS user_count,
       count(*) FILTER (p.user_id IS NULL) AS orphan_rows, sum(amount)::BIGINT AS total_amount
FROM (SELECT DISTINCT user_id, event_type, event_ts, amount FROM {FLAGGED_LANDING} WHERE is_valid) e
LEFT JOIN user_profiles p ON p.user_id = e.user_id GROUP BY ALL
"""
