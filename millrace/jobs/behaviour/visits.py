"""Session analytics: sessionisation, event type transitions and purchase probability."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from millrace.functions.clock import micros_between
from millrace.functions.columns import all_not_null
from millrace.operators.aggregates import count_by, with_group_total
from millrace.operators.folds import Lead
from millrace.operators.markov import compute_hitting_probability
from millrace.operators.sessions import END, START, sessionise
from millrace.operators.sliced_window import SlicedWindow
from millrace.plans.lineage import materialise
from millrace.sources.tables import load

SESSION_GAP = timedelta(minutes=30)
PURCHASE = "purchase"


def _select_timestamped_events(user_events: DataFrame) -> DataFrame:
    """Select events with a user ID and timestamp, keeping the columns that match across duplicate deliveries."""
    return user_events.select("event_id", "user_id", "event_type", "event_ts").filter(
        all_not_null("user_id", "event_ts")
    )


def cut_sessions(user_events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Split each user's deduplicated events into numbered sessions wherever inactivity exceeds ``gap``."""
    sort_key = struct(
        "event_ts", "event_id", isnull("event_type").alias("untyped"), "event_type"
    )
    is_purchase = col("event_type").eqNullSafe(PURCHASE).cast("int")
    measure_columns = {
        "entry": sort_key,
        "exit": sort_key,
        "event_count": lit(1),
        "purchases": is_purchase,
    }
    agg_funcs = {
        "entry": F.min,
        "exit": F.max,
        "event_count": F.sum,
        "purchases": F.sum,
    }
    # A user's sessions are more than the gap apart, so the date range bounds the size of each window partition.
    session_no = row_number().over(Window.partitionBy("user_id").orderBy(START))

    def prepare_events(events: DataFrame) -> DataFrame:
        return events.distinct().withColumns(measure_columns)

    return sessionise(
        _select_timestamped_events(user_events),
        ["user_id"],
        "event_ts",
        gap,
        agg_funcs,
        prepare_events,
    ).select(
        "user_id",
        session_no.cast("bigint").alias("session_no"),
        START,
        END,
        col("entry.event_type").alias("entry_type"),
        col("exit.event_type").alias("exit_type"),
        "event_count",
        "purchases",
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with their entry and exit event types."""
    return cut_sessions(load(spark, data_dir, "user_events"))


def _build_transitions(user_events: DataFrame, gap: timedelta) -> DataFrame:
    """Pair each distinct event of non-null type with the user's next, as ``from_type``, ``to_type`` and ``micros``.

    ``to_type`` is null unless the next event occurs within ``gap``.
    """
    events = _select_timestamped_events(user_events).filter(isnotnull("event_type"))
    window = SlicedWindow(events, ["user_id"], ["event_ts", "event_id", "event_type"])
    lead_columns = {"next": Lead(struct("event_ts", "event_type"))}
    with_next_event = window.accumulate(
        events.distinct(), lead_columns, contributing=events
    )
    is_same_session = col("next.event_ts") <= col("event_ts") + gap
    return with_next_event.select(
        col("event_type").alias("from_type"),
        when(is_same_session, col("next.event_type")).alias("to_type"),
        micros_between("event_ts", "next.event_ts").alias("micros"),
    )


def count_transitions(
    user_events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the count, share per source type and mean time gap of each event type transition within sessions."""
    transitions = materialise(
        _build_transitions(user_events, gap)
        .filter(isnotnull("to_type"))
        .groupBy("from_type", "to_type")
        .agg(count("*").alias("cnt"), (avg("micros") / 1e6).alias("mean_gap_seconds"))
    )
    with_totals = with_group_total(transitions, ["from_type"], "cnt", "leaving")
    share = (col("cnt") / col("leaving")).alias("share")
    return with_totals.select("from_type", "to_type", "cnt", share, "mean_gap_seconds")


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transition statistics for consecutive event types."""
    return count_transitions(load(spark, data_dir, "user_events"))


def chance_of_reaching(
    user_events: DataFrame, target: str = PURCHASE, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute each event type's probability of reaching ``target`` in a session, using a first-order Markov chain."""
    counts = count_by(
        _build_transitions(user_events, gap), ["from_type", "to_type"]
    ).toDF("state", "successor", "cnt")
    return compute_hitting_probability(counts, target).toDF(
        "event_type", "event_count", "reach"
    )


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a session reaches a purchase from each event type."""
    return chance_of_reaching(load(spark, data_dir, "user_events"))
