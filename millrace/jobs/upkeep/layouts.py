"""Write tables to a bounded number of files and profile how evenly a key distributes the rows."""

from collections.abc import Mapping
from functools import reduce
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from millrace.operators.aggregates import count_by, top_k
from millrace.operators.layout import (
    FILE_PATH_COLUMN,
    PartitionAssignment,
    assign_balanced_partitions,
    assign_hash_partitions,
    one_row_per_file,
    distribute_by_size,
    with_file_metadata,
)
from millrace.plans.lineage import Workspace
from millrace.plans.sizing import hot_key_rows, choose_shuffle_partitions
from millrace.session import temporary_settings
from millrace.sources.tables import load
from millrace.storage import files
from millrace.storage.parquet import (
    reading_whole_files,
    require_disjoint_paths,
    write_parquet,
)
from millrace.storage.scratch import create_scratch_folder

# A session-level row limit would split a key's rows across several files.
_ONE_FILE_PER_TASK = {"maxRecordsPerFile": 0}
# Range boundaries are sampled. Aiming below the limit keeps most ranges from overflowing into a small second file.
_TARGET_FILL = 0.8

_PARTITION = "millrace_partition"
# Keep row groups small, because a task buffers one for each open fragment.
_FRAGMENT_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}
_MAX_FRAGMENTS_PER_TASK = 32


class Layouts(NamedTuple):
    """The same table stored in two file layouts."""

    keyed: DataFrame
    merged: DataFrame


def _write_partitioned(
    rows: DataFrame, assignment: PartitionAssignment, max_files: Mapping[str, int]
) -> list[DataFrame]:
    """Write rows to each URI in ``max_files``, keeping each partition in one file, and return the written tables.

    The first URI gets one file per partition; the others coalesce whole partitions. Each file must be written by a
    single task, which reads from a shuffle for small files and streams from compressed fragments for large ones.
    """
    spark = rows.sparkSession
    if max(assignment.sizes) > hot_key_rows(spark, sum(assignment.sizes)):
        with Workspace(spark) as workspace:
            fragment_sizes = _write_fragments(
                rows, assignment, workspace.folder("pieces")
            )
            return [
                _merge_fragments(rows, distribute_by_size(fragment_sizes, limit), uri)
                for uri, limit in max_files.items()
            ]
    (uri, n_partitions), *other_targets = max_files.items()
    first_df = write_parquet(
        rows.repartitionById(n_partitions, assignment.partition),
        uri,
        options=_ONE_FILE_PER_TASK,
    )
    with reading_whole_files(spark):
        coalesced_dfs = [
            write_parquet(first_df.coalesce(limit), uri, options=_ONE_FILE_PER_TASK)
            for uri, limit in other_targets
        ]
    return [first_df, *coalesced_dfs]


def _write_fragments(
    rows: DataFrame, assignment: PartitionAssignment, uri: str
) -> dict[str, int]:
    """Write each task's rows to one subfolder per partition, and return each subfolder's size in bytes."""
    spark = rows.sparkSession
    assigned_df = rows.withColumn(_PARTITION, assignment.partition)
    if len(assignment.sizes) > _MAX_FRAGMENTS_PER_TASK:
        # One fragment per task and partition would create too many small files.
        assigned_df = assigned_df.hint("rebalance", _PARTITION)
    # Spark falls back to sorting a task's rows once it has this many files open.
    with temporary_settings(
        spark,
        {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_FRAGMENTS_PER_TASK + 1)},
    ):
        write_parquet(
            assigned_df, uri, [_PARTITION], _ONE_FILE_PER_TASK | _FRAGMENT_WRITE_OPTIONS
        )
    folders = [files.join(uri, name) for name in files.children(spark, uri)]
    return {folder: files.size(spark, folder) for folder in folders}


def _merge_fragments(
    template_df: DataFrame, folder_groups: list[list[str]], uri: str
) -> DataFrame:
    """Overwrite ``uri`` with one file per group of fragment folders, using the schema of ``template_df``."""
    spark = template_df.sparkSession
    file_dfs = [
        spark.read.schema(template_df.schema).parquet(*folders).coalesce(1)
        for folders in folder_groups
        if folders
    ]
    # Spark would otherwise collapse a union of single-partition inputs into one partition.
    with temporary_settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        return write_parquet(
            reduce(DataFrame.union, file_dfs), uri, options=_ONE_FILE_PER_TASK
        )


def rewrite_layouts(
    rows: DataFrame,
    key: str,
    keyed_uri: str,
    merged_uri: str,
    keyed_files: int = 4,
    merged_files: int = 2,
) -> Layouts:
    """Write a table twice, to at most ``keyed_files`` and ``merged_files`` files, keeping each key in a single file.

    Both folders are overwritten. The table is partitioned once; the merged layout combines whole files of the keyed one.
    One task writes each file, so choose the limits to suit the table. `cluster_by_user` lets a key span several files.
    """
    require_disjoint_paths(keyed_uri, merged_uri)
    assignment = assign_balanced_partitions(rows, key, keyed_files)
    return Layouts(
        *_write_partitioned(
            rows, assignment, {keyed_uri: keyed_files, merged_uri: merged_files}
        )
    )


def describe_layouts(layouts: Layouts, key: str, id_col: str) -> DataFrame:
    """Return the row count, ``id_col`` range and file count per ``layout`` and key, plus the layout's total files."""

    def describe_layout(name: str, df: DataFrame) -> DataFrame:
        min_col = f"min_{id_col}"
        max_col = f"max_{id_col}"
        file_stats = (
            with_file_metadata(df)
            .groupBy(key, FILE_PATH_COLUMN)
            .agg(
                count("*").alias("row_count"),
                F.min(id_col).alias(min_col),
                F.max(id_col).alias(max_col),
            )
        )
        key_stats = file_stats.groupBy(key).agg(
            F.sum("row_count").alias("row_count"),
            F.min(min_col).alias(min_col),
            F.max(max_col).alias(max_col),
            count("*").alias(f"files_with_{key}"),
        )
        layout_files = one_row_per_file(df).agg(count("*")).scalar()
        return key_stats.select(
            lit(name).alias("layout"), "*", layout_files.alias("layout_files")
        )

    return reduce(DataFrame.union, map(describe_layout, layouts._fields, layouts))


def write_and_profile_files(
    user_events: DataFrame, table_uri: str, max_files: int = 16
) -> DataFrame:
    """Write events hashed by user to at most ``max_files`` files, and return file stats ranked by descending row count.

    A user's rows are never split across files, so ``largest_user_rows`` limits how balanced this layout can be.
    """
    [written_df] = _write_partitioned(
        user_events,
        assign_hash_partitions(user_events, "user_id", max_files),
        {table_uri: max_files},
    )
    file_stats = (
        count_by(
            with_file_metadata(written_df), [FILE_PATH_COLUMN, "file_bytes", "user_id"]
        )
        .groupBy(FILE_PATH_COLUMN, "file_bytes")
        .agg(
            F.sum("cnt").alias("row_count"),
            count("*").alias("user_count"),
            F.max("cnt").alias("busiest"),
        )
    )
    ranked_files = top_k(
        file_stats, "row_count", max_files, [FILE_PATH_COLUMN], place="file_no"
    )
    # At most max_files rows remain, so it is safe to collect them in the aggregation that computes the totals.
    summary = ranked_files.agg(
        collect_list(struct("file_no", "row_count", "user_count", "file_bytes")).alias(
            "files"
        ),
        F.sum("row_count").alias("total_rows"),
        F.sum("user_count").alias("total_users"),
        F.max("busiest").alias("largest_user_rows"),
    )
    return summary.select(
        inline("files"), "total_rows", "total_users", "largest_user_rows"
    )


def written_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log hash-partitioned by user, and return each file's row count, user count and size."""
    return write_and_profile_files(
        load(spark, data_dir, "user_events"), create_scratch_folder(spark, "by-user")
    )


def cluster_by_user(
    user_events: DataFrame, table_uri: str, max_file_rows: int = 1_000_000
) -> DataFrame:
    """Write events to evenly sized files range-partitioned by user, and return each file's user range and size.

    Queries for a single user can skip other files using Parquet statistics. A hot user spans as many files as needed,
    so the layout stays balanced regardless of skew. No file exceeds ``max_file_rows``.
    """
    # The input partition ID is the final sort key, so even identical rows can be split across ranges.
    sort_cols = ["user_id", "received_at", "_origin"]
    total_rows = user_events.count()
    n_partitions = max(
        ceil(total_rows / (_TARGET_FILL * max_file_rows)),
        choose_shuffle_partitions(user_events.sparkSession, total_rows),
    )
    partitioned_df = user_events.withColumn(
        "_origin", spark_partition_id()
    ).repartitionByRange(n_partitions, *sort_cols)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_cols).drop("_origin")
    written_df = write_parquet(
        sorted_df, table_uri, options={"maxRecordsPerFile": max_file_rows}
    )
    return written_df.groupBy(
        col("_metadata.file_name"), col("_metadata.file_size").alias("file_bytes")
    ).agg(
        count("*").alias("row_count"),
        F.min("user_id").alias("first_user_id"),
        F.max("user_id").alias("last_user_id"),
    )


def clustered_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log range-partitioned by user, and return each file's row count, size and user range."""
    return cluster_by_user(
        load(spark, data_dir, "user_events"), create_scratch_folder(spark, "clustered")
    )
