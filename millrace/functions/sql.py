"""The parsing rules as DuckDB SQL expressions.

The ``sql`` module of each job package builds on these to state, plainly and without regard to scale, what its queries
return. The tests compare the two.
"""


def integer(text: str) -> str:
    """The 32-bit integer that a text spells, any fraction dropped."""
    pattern = r"^[\t\n\v\f\r ]*([+-]?[0-9]+)(\.[0-9]*)?[\t\n\v\f\r ]*$"
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS INTEGER)"


def time_in_format(text: str, form: str) -> str:
    """A time is written exactly in a form if printing it in that form gives the text back."""
    parsed = f"try_strptime({text}, '{form}')"
    return f"CASE WHEN strftime({parsed}, '{form}') = {text} AND year({parsed}) BETWEEN 1 AND 9999 THEN {parsed} END"


def time(text: str) -> str:
    """The time that a text spells in the standard form."""
    return time_in_format(text, "%Y-%m-%d %H:%M:%S")


# The landing table with its typed columns and flag, and the ledger with its parsed time, as subqueries.
FLAGGED_LANDING = f"""(
    SELECT *, user_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL AS is_valid
    FROM (
        SELECT *, {integer("user_id_raw")} AS user_id, lower(trim(event_type_raw, ' ')) AS event_type,
               {time("event_time_raw")} AS event_ts, coalesce({integer("amount_raw")}, 0) AS amount
        FROM raw_events
    )
)"""
TIMED_LEDGER = f"(SELECT * REPLACE ({time('ts')} AS ts) FROM user_transactions)"
