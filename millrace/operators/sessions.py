"""Sessionisation: group each key's events into sessions separated by an inactivity gap.

Regular keys are shuffled once and processed in time order. A hot key would overload a single task, so its events are
pre-aggregated into time buckets one gap wide before any window is applied. This is safe because events in the same
bucket always belong to the same session. It leaves one row per bucket, so a hot key's row count is bounded by its time
range rather than its event volume.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from millrace.functions.clock import MICROSECOND, day_of, floor_micros
from millrace.operators.folds import preceding_frame, cumulative_frame
from millrace.operators.hot_keys import transform_with_skew_handling

Measures = Mapping[str, Callable[[str], Column]]

START, END = "start_ts", "end_ts"

# Shorter gaps can leave a hot key with over half a million buckets a year, so each day is then processed separately.
_SHORT_GAP = timedelta(minutes=1)


def as_spans(df: DataFrame, time_col: str) -> DataFrame:
    """Convert each row to a zero-length span that starts and ends at ``time_col``."""
    return df.withColumns({START: col(time_col), END: col(time_col)})


def sessionise(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    measures: Measures,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per key and session, with ``start_ts`` and ``end_ts``. ``time_col`` must not contain nulls.

    ``measures`` maps additional columns to aggregates that can be reapplied to partial results, such as ``F.sum`` and
    ``F.min``. ``preprocess`` is a per-key transformation, such as deduplication, that reuses the regular keys' shuffle.
    """

    def sessionise_regular_keys(df: DataFrame) -> DataFrame:
        return _merge_adjacent_spans(
            as_spans(preprocess(df.repartition(*keys)), time_col), keys, gap, measures
        )

    def sessionise_hot_keys(df: DataFrame) -> DataFrame:
        merge_fn = merge_spans if gap >= _SHORT_GAP else _sessionise_by_day
        return merge_fn(as_spans(preprocess(df), time_col), keys, gap, measures)

    return transform_with_skew_handling(
        events, keys, sessionise_regular_keys, sessionise_hot_keys
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, measures: Measures
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart. A span is an event or an existing session."""
    time_bucket = floor_micros(START, max(gap, MICROSECOND)).alias("_cell")
    return _merge_adjacent_spans(
        _combine(spans, [*keys, time_bucket], measures), keys, gap, measures
    )


def _sessionise_by_day(
    events: DataFrame, keys: Sequence[str], gap: timedelta, measures: Measures
) -> DataFrame:
    """Sessionise each day separately, then merge the few sessions within ``gap`` of a day boundary."""
    daily_df = merge_spans(
        events.withColumn("_day", day_of(START)), [*keys, "_day"], gap, measures
    ).drop("_day")
    near_midnight = day_of(col(START) - gap) != day_of(col(END) + gap)
    return daily_df.filter(~near_midnight).unionByName(
        _merge_adjacent_spans(daily_df.filter(near_midnight), keys, gap, measures)
    )


def _combine(
    spans: DataFrame, group_cols: Sequence[Column | str], measures: Measures
) -> DataFrame:
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    return spans.groupBy(*group_cols).agg(
        F.min(START).alias(START), F.max(END).alias(END), *agg_exprs
    )


def _merge_adjacent_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, measures: Measures
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(START)
    prev_max_end = F.max(END).over(preceding_frame(window))
    flagged_df = spans.withColumn("_after_pause", col(START) > prev_max_end + gap)
    session_id = count_if("_after_pause").over(cumulative_frame(window))
    return _combine(
        flagged_df.withColumn("_session", session_id), [*keys, "_session"], measures
    ).drop("_session")
