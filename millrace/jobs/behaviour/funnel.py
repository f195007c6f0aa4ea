"""Daily conversion funnels over an ordered sequence of event types."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from millrace.functions.clock import day_of
from millrace.functions.columns import all_not_null
from millrace.operators.joins import enrich
from millrace.plans.lineage import materialise
from millrace.session import run_concurrently
from millrace.sources.tables import load

# Maps each stage's event type to the output column that holds its user count.
PURCHASE_STAGES = {
    "product_view": "viewed",
    "cart_add": "carted",
    "checkout": "checked_out",
    "purchase": "purchased",
}

_USER_DAY = ["user_id", "event_day"]


def daily_funnel(
    user_events: DataFrame, stages: Sequence[str] = tuple(PURCHASE_STAGES)
) -> DataFrame:
    """Count the users who reach the ``n``-th event type in ``stages`` within each event day, as ``stage_<n>``.

    A stage is reached at the earliest event of its type strictly after the previous stage was reached. This is computed
    as a minimum over a join to one row per user and day, which avoids sorting or collecting any user's events.
    """
    valid_events = user_events.filter(all_not_null("user_id", "event_ts"))
    events = valid_events.select(
        "user_id", day_of("event_ts").alias("event_day"), "event_type", "event_ts"
    )
    # Materialise the rarer later-stage events up front, so the log is scanned only twice for any number of stages.
    first_stage_users, later_events = run_concurrently(
        user_events.sparkSession,
        lambda: materialise(
            _get_first_event_times(events.filter(col("event_type") == stages[0]))
        ),
        lambda: materialise(events.filter(col("event_type").isin(*stages[1:]))),
    )
    stage_dfs = [first_stage_users]
    for stage, event_type in enumerate(stages[1:], 2):
        candidates = enrich(
            later_events.filter(col("event_type") == event_type),
            stage_dfs[-1],
            _USER_DAY,
            "inner",
        )
        converted = _get_first_event_times(
            candidates.filter(col("event_ts") > col("reached_at"))
        )
        # Every stage except the last is read twice: by the next stage and by the final aggregation.
        stage_dfs.append(converted if stage == len(stages) else materialise(converted))

    labelled_dfs = [
        df.select("event_day", lit(stage).alias("stage"))
        for stage, df in enumerate(stage_dfs, 1)
    ]
    count_exprs = [
        count_if(col("stage") == stage).alias(f"stage_{stage}")
        for stage in range(1, len(stages) + 1)
    ]
    return reduce(DataFrame.union, labelled_dfs).groupBy("event_day").agg(*count_exprs)


def _get_first_event_times(events: DataFrame) -> DataFrame:
    return events.groupBy(*_USER_DAY).agg(F.min("event_ts").alias("reached_at"))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user counts for the ordered funnel of product view, add to cart, checkout and purchase."""
    return daily_funnel(load(spark, data_dir, "user_events")).toDF(
        "event_day", *PURCHASE_STAGES.values()
    )
