"""DataFrame helpers for repartitioning, row numbering, sampling and adding columns."""

from collections.abc import Sequence
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    try_element_at,
    xxhash64,
)

from millrace.functions.columns import ColumnOrName, typed_literal
from millrace.plans.lineage import Workspace
from millrace.plans.sizing import estimate_size_bytes

_MIN_TASK_BYTES = 1 << 19
_SMALL_TABLE_BYTES = 64 << 20
# monotonically_increasing_id stores the row index in this many low bits and the partition id in the bits above.
_ROW_BITS = 33
_HASH_BUCKETS = 1 << 40
_OVERSAMPLING_FACTOR = 1.5


def temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns of the same name.

    The struct goes through ``explode`` so that a downstream filter on a field does not evaluate it a second time.
    """
    temp_col = temp_column_name()
    exploded_df = df.withColumn(temp_col, explode(array(struct_col)))
    return exploded_df.withColumns(
        {
            name: col(temp_col)[name]
            for name in exploded_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across the cores only if the table is small and has few files (often a single row group)."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    should_repartition = size_bytes <= _SMALL_TABLE_BYTES and num_partitions > max(
        len(df.inputFiles()), 1
    )
    return df.repartition(num_partitions) if should_repartition else df


def with_global_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], workspace: Workspace
) -> tuple[DataFrame, int]:
    """Add a gapless, zero-based ``position`` ordered by ``order_by``, and return the result with its row count.

    The rows are range-partitioned, sorted and materialised, so positions are stable across task retries. Only one
    count per partition is collected to the driver.
    """
    materialised_df = workspace.materialise(sort_by_range(df, order_by))
    position, row_count = gapless_position(materialised_df)
    return materialised_df.withColumn("position", position), row_count


def sort_by_range(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort by ``order_by`` and add a ``position`` that is consecutive within partitions but has gaps between them."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn("position", monotonically_increasing_id())


def gapless_position(materialised_df: DataFrame) -> tuple[Column, int]:
    """Return the ``position`` from `sort_by_range` with its gaps removed, and the number of rows that were sorted.

    ``materialised_df`` may be any subset of those rows that includes the last row of every range partition.
    """
    partition_id = shiftright("position", _ROW_BITS).cast("int")
    row_index = col("position") % (1 << _ROW_BITS)
    row_counts = dict(
        materialised_df.groupBy(partition_id).agg(F.max(row_index) + 1).collect()
    )
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=0,
        )
    )
    return (
        typed_literal(offsets, "array<bigint>")[partition_id] + row_index,
        offsets[-1],
    )


def balanced_sample(df: DataFrame, label: str, key: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct ``(label, key)`` pairs, with an equal quota for every non-null label.

    Sampling uses a hash of the key, so it does not depend on the table's physical layout. Rows are pre-filtered to
    roughly the quota before they are shuffled.
    """
    df = df.select(label, key).filter(col(label).isNotNull())
    label_counts = dict(
        df.groupBy(col(label).cast("string")).count().limit(max_rows + 1).collect()
    )
    if len(label_counts) > max_rows:
        raise ValueError(
            f"{label} has more distinct values than a sample of {max_rows} rows can hold"
        )
    quota = max_rows // max(len(label_counts), 1)
    fractions = typed_literal(
        {
            name: _OVERSAMPLING_FACTOR * quota / count
            for name, count in label_counts.items()
        },
        "map<string, double>",
    )
    bucket = pmod(xxhash64(key), lit(_HASH_BUCKETS))
    sampled_df = df.filter(
        bucket < try_element_at(fractions, col(label).cast("string")) * _HASH_BUCKETS
    ).distinct()
    rank_col = temp_column_name()
    ranked_df = sampled_df.withColumn(
        rank_col, row_number().over(Window.partitionBy(label).orderBy(bucket, key))
    )
    return ranked_df.filter(col(rank_col) <= quota).drop(rank_col)


def is_finite_vector(vector: ColumnOrName) -> Column:
    """Return a predicate that is false if the vector is null or has a null, infinite or NaN component."""
    return coalesce(
        forall(vector, lambda value: F.abs(value) < float("inf")), lit(False)
    )
