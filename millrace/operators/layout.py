"""Utilities for controlling and inspecting how rows are distributed across partitions and files."""

from collections.abc import Mapping, Sequence
from heapq import heapreplace
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod, spark_partition_id, xxhash64

from millrace.functions.columns import typed_literal
from millrace.operators.aggregates import count_by
from millrace.operators.joins import enrich
from millrace.operators.windows import with_running_total
from millrace.plans.lineage import materialise

T = TypeVar("T")

FILE_PATH_COLUMN = "file_path"

_SLOTS_PER_PARTITION = 256
_MAX_SLOTS = 1 << 18


class PartitionAssignment(NamedTuple):
    """An expression for each row's target ``partition``, and the resulting partition ``sizes``."""

    partition: Column
    sizes: list[int]


def distribute_by_size(sizes: Mapping[T, int], num_bins: int) -> list[list[T]]:
    """Distribute items across ``num_bins`` lists, greedily assigning each, largest first, to the least loaded bin."""
    bins = [[] for _ in range(num_bins)]
    load_heap = [(0, bin_id) for bin_id in range(num_bins)]
    for size, item in sorted(
        ((size, item) for item, size in sizes.items()), reverse=True
    ):
        load, bin_id = load_heap[0]
        bins[bin_id].append(item)
        heapreplace(load_heap, (load + size, bin_id))
    return bins


def assign_balanced_partitions(
    df: DataFrame, key: str, num_partitions: int, weight_col: str | None = None
) -> PartitionAssignment:
    """Assign each key to one of ``num_partitions`` partitions, balancing their sizes as far as the keys allow.

    ``repartition(num_partitions, key)`` leaves some partitions empty and overloads others when keys are few or skewed.
    This function instead hashes keys into a bounded number of slots and assigns each slot, largest first, to the least
    loaded partition. Rows are weighted by ``weight_col`` if given, and otherwise count as 1.
    """
    num_slots = max(
        num_partitions, min(num_partitions * _SLOTS_PER_PARTITION, _MAX_SLOTS)
    )
    slot = pmod(xxhash64(key), lit(num_slots)).cast("int")
    slot_sizes = dict(
        df.groupBy(slot.alias("slot")).agg(F.sum(weight_col or lit(1))).collect()
    )
    slot_to_partition = [0] * num_slots
    partition_sizes = [0] * num_partitions
    for partition_id, slot_ids in enumerate(
        distribute_by_size(slot_sizes, num_partitions)
    ):
        for slot_id in slot_ids:
            slot_to_partition[slot_id] = partition_id
            partition_sizes[partition_id] += slot_sizes[slot_id]
    return PartitionAssignment(
        get(typed_literal(slot_to_partition, "array<int>"), slot), partition_sizes
    )


def assign_hash_partitions(
    df: DataFrame, key: str, num_partitions: int
) -> PartitionAssignment:
    """Assign each key to the same partition as ``repartition(num_partitions, key)`` would."""
    partition = pmod(F.hash(key), lit(num_partitions))
    sizes = dict(df.groupBy(partition).count().collect())
    return PartitionAssignment(
        partition,
        [sizes.get(partition_id, 0) for partition_id in range(num_partitions)],
    )


def repartition_balanced(
    df: DataFrame, key: str, num_partitions: int, weight_col: str | None = None
) -> DataFrame:
    """Repartition using `assign_balanced_partitions`, keeping all rows of a key in the same partition."""
    return df.repartitionById(
        num_partitions,
        assign_balanced_partitions(df, key, num_partitions, weight_col).partition,
    )


def partition_count(df: DataFrame) -> int:
    """Return the number of partitions, including empty ones. With AQE enabled, this executes the plan's shuffles."""
    return df._jdf.queryExecution().toRdd().getNumPartitions()


def profile_partitions(
    df: DataFrame, weight_col: str | None = None, num_partitions: int | None = None
) -> DataFrame:
    """Return ``partition_no`` and ``row_count`` for every partition, including empty ones.

    Rows are weighted by ``weight_col`` if given, and otherwise count as 1. Pass ``num_partitions`` to avoid computing
    the partition count.
    """
    weights_df = df.select(
        spark_partition_id().alias("partition_no"),
        col(weight_col) if weight_col else lit(1),
    )
    partitions_df = df.sparkSession.range(
        num_partitions or partition_count(df), numPartitions=1
    )
    padded_df = weights_df.union(
        partitions_df.select(col("id").cast("int"), lit(0))
    ).toDF("partition_no", "row_count")
    return padded_df.groupBy("partition_no").agg(F.sum("row_count").alias("row_count"))


def with_file_metadata(source_df: DataFrame) -> DataFrame:
    """Add ``file_path``, ``file_bytes`` and ``file_time`` to a DataFrame read directly from files."""
    metadata_fields = {
        FILE_PATH_COLUMN: "file_path",
        "file_bytes": "file_size",
        "file_time": "file_modification_time",
    }
    return source_df.withColumns(
        {name: col(f"_metadata.{field}") for name, field in metadata_fields.items()}
    )


def one_row_per_file(source_df: DataFrame) -> DataFrame:
    """Return the first row of each Parquet file with its file metadata. Cheaper than grouping all rows by file."""
    return with_file_metadata(source_df.filter(col("_metadata.row_index") == 0))


def count_rows_per_file(source_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count rows by ``keys`` and ``file_path``, returning the count as ``file_rows``."""
    return count_by(
        with_file_metadata(source_df), [*keys, FILE_PATH_COLUMN], "file_rows"
    )


def with_stored_position(
    source_df: DataFrame,
    output_col: str,
    keys: Sequence[str] = (),
    file_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number in Parquet storage order, restarting for each value of the partition columns ``keys``.

    Files are ordered by name. Rows are not sorted: each position is the file's offset plus the row's index in that
    file. If ``file_counts_df`` from `count_rows_per_file` is given, only the files it lists are numbered and returned.
    """
    if file_counts_df is None:
        file_counts_df = materialise(count_rows_per_file(source_df, keys))
    offsets_df = with_running_total(
        file_counts_df, keys, [FILE_PATH_COLUMN], "file_rows", "_end"
    ).select(FILE_PATH_COLUMN, (col("_end") - col("file_rows")).alias("_offset"))
    indexed_df = with_file_metadata(source_df).withColumn(
        "_index", col("_metadata.row_index")
    )
    joined_df = enrich(
        indexed_df, offsets_df, FILE_PATH_COLUMN, "inner", small_lookup=True
    )
    return joined_df.select(
        *source_df.columns, (col("_offset") + col("_index") + 1).alias(output_col)
    )
