"""Sizing heuristics for deciding when to broadcast a table or split a hot key."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

MIN_TASK_ROWS_SETTING = "spark.millrace.minTaskRows"
MAX_TASK_ROWS_SETTING = "spark.millrace.maxTaskRows"
SMALL_LOOKUP_BYTES_SETTING = "spark.millrace.smallLookupBytes"
_DEFAULTS = {
    MIN_TASK_ROWS_SETTING: 20_000,
    MAX_TASK_ROWS_SETTING: 4_000_000,
    SMALL_LOOKUP_BYTES_SETTING: 64 << 20,
}

# Maximum number of task-sized splits per table. This also bounds the number of hot keys and slice boundaries.
MAX_TASKS = 50_000
_TASKS_PER_CORE = 4
# With dynamic allocation, a job is planned before most of its executors have started.
_MIN_CORES = 8


def _get_int_setting(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def _compute_rows_per_task(
    spark: SparkSession, total_rows: int, tasks_per_core: int
) -> int:
    target_rows = ceil(
        total_rows
        / (tasks_per_core * max(spark.sparkContext.defaultParallelism, _MIN_CORES))
    )
    capped_rows = min(target_rows, _get_int_setting(spark, MAX_TASK_ROWS_SETTING))
    return max(
        capped_rows,
        _get_int_setting(spark, MIN_TASK_ROWS_SETTING),
        ceil(total_rows / MAX_TASKS),
    )


def hot_key_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is hot: the table's rows per core, clamped to the task size limits."""
    return _compute_rows_per_task(spark, total_rows, 1)


def rows_per_task(spark: SparkSession, total_rows: int) -> int:
    """Return the target rows per task when splitting a hot key. Aims for several tasks per core to balance the load."""
    return _compute_rows_per_task(spark, total_rows, _TASKS_PER_CORE)


def choose_shuffle_partitions(
    spark: SparkSession, total_rows: int | None = None
) -> int:
    """Return the session's shuffle partition count, reduced if ``total_rows`` needs fewer partitions."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_partitions
        if total_rows is None
        else max(
            1, min(num_partitions, ceil(total_rows / rows_per_task(spark, total_rows)))
        )
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's estimate of the frame is within ``spark.sql.autoBroadcastJoinThreshold``. Runs no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def fits_broadcast_limit(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Scans it once to measure its uncompressed size."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return size_bytes <= _get_int_setting(df.sparkSession, SMALL_LOOKUP_BYTES_SETTING)
