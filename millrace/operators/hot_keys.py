"""Detection of hot keys that would cause straggler tasks.

Detection is based on a sample. It only controls how work is distributed, so a bad estimate affects performance but
never correctness.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    rand,
    when,
    xxhash64,
)

from millrace.functions.columns import ColumnOrName, key_hash, key_hash_isin
from millrace.plans.sizing import MAX_TASKS, hot_key_rows, rows_per_task

Transform = Callable[[DataFrame], DataFrame]

SAMPLED_ROWS_PER_TASK = 20
SEED = 1

# Sample all of a partition's first rows, then lower the rate, so that estimates for small tables stay accurate.
_DENSELY_SAMPLED_ROWS = 500
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION_ID = 1 << 33


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts of a table's hot keys, indexed by `key_hash`, and the target number of rows per task."""

    rows_by_hash: Mapping[int, float]
    task_rows: int

    def __bool__(self) -> bool:
        return bool(self.rows_by_hash)

    def is_hot(self, keys: Sequence[str]) -> Column:
        return key_hash_isin(keys, sorted(self.rows_by_hash))

    def tasks_for(self, *key_cols: ColumnOrName) -> Column:
        """Return the number of tasks to distribute the key across: 1 unless it is hot."""
        hashes_by_task_count = defaultdict(list)
        for hash_value, row_count in self.rows_by_hash.items():
            # Few distinct task counts keep the plan small. Odd counts avoid aligning with splits of equal-sized files.
            hashes_by_task_count[
                2 ** ceil(log2(row_count / self.task_rows)) + 1
            ].append(hash_value)
        hash_value = xxhash64(lit(0), *key_cols)
        return coalesce(
            *[
                when(hash_value.isin(hashes), task_count)
                for task_count, hashes in hashes_by_task_count.items()
            ],
            lit(1)
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_tasks: int = 1) -> HotKeys:
    """Find the hot values of ``keys`` and estimate the table size in one pass. Null is treated as a regular value.

    A key with more than ``1 / min_tasks`` of the rows is always considered hot.
    """
    spark = df.sparkSession
    row_index = monotonically_increasing_id() % _ROWS_PER_PARTITION_ID
    max_weight = max(rows_per_task(spark, 0) // SAMPLED_ROWS_PER_TASK, 1)
    weight = least(floor(row_index / _DENSELY_SAMPLED_ROWS) + 1, lit(max_weight))
    sample_df = df.select(key_hash(keys).alias("key"), weight.alias("weight")).filter(
        rand(SEED) * col("weight") < 1
    )
    key_counts = sample_df.rollup("key").agg(F.sum("weight").alias("rows"))
    if min_tasks == 1:
        key_counts = key_counts.filter(col("rows") > hot_key_rows(spark, 0))
    top_counts = dict(key_counts.orderBy(desc("rows")).limit(MAX_TASKS + 1).collect())
    total_rows = top_counts.pop(None, 0)
    task_rows, hot_threshold = [
        min(sizing_fn(spark, total_rows), ceil(total_rows / min_tasks))
        for sizing_fn in (rows_per_task, hot_key_rows)
    ]
    return HotKeys(
        {
            hash_value: row_count
            for hash_value, row_count in top_counts.items()
            if row_count > hot_threshold
        },
        task_rows,
    )


def transform_with_skew_handling(
    df: DataFrame, keys: Sequence[str], default_fn: Transform, hot_key_fn: Transform
) -> DataFrame:
    """Compute a result per key, using the skew-safe ``hot_key_fn`` for hot keys and the cheaper ``default_fn`` otherwise."""
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return default_fn(df)
    return default_fn(df.filter(~hot_keys.is_hot(keys))).unionByName(
        hot_key_fn(df.filter(hot_keys.is_hot(keys)))
    )
