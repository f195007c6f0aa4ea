"""Compaction of the small files produced by batch loads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit

from millrace.functions.columns import integer_divide
from millrace.operators.joins import join_null_safe
from millrace.operators.layout import count_rows_per_file, with_stored_position
from millrace.plans.lineage import materialise
from millrace.plans.sizing import choose_shuffle_partitions
from millrace.sources.tables import SCHEMAS, load
from millrace.storage import files
from millrace.storage.parquet import partition_columns, read_partitioned
from millrace.storage.rewrite import recover, rewrite_partitions
from millrace.storage.scratch import create_scratch_folder

_GROUP = "_file_group"


def store_batch_files(raw_events: DataFrame, table_uri: str) -> None:
    """Append raw events to a table in the batch-load layout: partitioned by feed, with one file per feed and batch."""
    spark = raw_events.sparkSession
    recover(spark, table_uri)
    staging_uri = files.create_unique_owned_folder(spark, table_uri, "_batches")
    # Set the partition count explicitly: Spark sizes tasks by bytes, but the cost here is per file.
    batches = raw_events.withColumn("batch", col("batch_id")).repartition(
        choose_shuffle_partitions(spark), "feed", "batch"
    )
    batches.write.mode("append").option("maxRecordsPerFile", 0).parquet(
        staging_uri, partitionBy=["feed", "batch"]
    )
    for feed_dir in files.children(spark, staging_uri):
        files.flatten(
            spark, files.join(staging_uri, feed_dir), files.join(table_uri, feed_dir)
        )
    files.remove_owned_folder(spark, staging_uri)


def compact_folders(
    spark: SparkSession,
    table_uri: str,
    folders: Sequence[str] = (),
    max_file_rows: int = 50_000,
    schema: str | None = None,
) -> DataFrame:
    """Compact a table, partitioned by the columns ``folders``, into the fewest files of at most ``max_file_rows``.

    Folders that are compact already are left alone. The new files replace the old only after their rows have been
    counted, and a rerun completes a compaction that was stopped. Gives each folder's files before and after. Passing
    the table's ``schema`` saves reading it from every file.
    """
    if max_file_rows < 1:
        raise ValueError("a file must be allowed at least one row")
    recover(spark, table_uri)
    if files.find_any_child(spark, table_uri) and partition_columns(
        spark, table_uri
    ) != list(folders):
        raise ValueError(
            f"{table_uri} is partitioned by {partition_columns(spark, table_uri)}, not by {list(folders)}"
        )
    table_df = _read(spark, table_uri, folders, schema)
    file_row_counts = materialise(count_rows_per_file(table_df, folders))
    stats_before = _summarise_partitions(file_row_counts, folders)

    min_files = ceil(col("row_count") / max_file_rows)
    to_compact = stats_before.filter(
        (col("files") > min_files) | (col("largest_file_rows") > max_file_rows)
    )

    def compact_partitions(predicate: Column) -> DataFrame:
        return _group_into_files(
            table_df.filter(predicate),
            file_row_counts.filter(predicate),
            folders,
            max_file_rows,
        )

    rewrite_partitions(
        table_df,
        table_uri,
        to_compact.select(*folders, lit(0).alias("lost_rows")),
        compact_partitions,
        max_file_rows,
    )
    stats_after = _summarise_partitions(
        count_rows_per_file(_read(spark, table_uri, folders, schema), folders), folders
    )
    files_before = stats_before.select(*folders, col("files").alias("files_before"))
    return join_null_safe(
        files_before, stats_after.withColumnRenamed("files", "files_after"), folders
    )


def _read(
    spark: SparkSession, table_uri: str, folders: Sequence[str], schema: str | None
) -> DataFrame:
    if schema:
        return spark.read.schema(schema).parquet(table_uri)
    return read_partitioned(
        spark,
        table_uri,
        if_empty=", ".join(f"`{name}` string" for name in folders or ["none"]),
    )


def _group_into_files(
    df: DataFrame,
    file_row_counts: DataFrame,
    folders: Sequence[str],
    max_file_rows: int,
) -> DataFrame:
    """Group consecutive rows so each table partition is written in parallel and all but its last file are full."""
    numbered = with_stored_position(df, _GROUP, folders, file_row_counts)
    grouped = numbered.withColumn(
        _GROUP, integer_divide(col(_GROUP) - 1, max_file_rows)
    )
    return grouped.repartition(*folders, _GROUP).drop(_GROUP)


def _summarise_partitions(
    file_row_counts: DataFrame, folders: Sequence[str]
) -> DataFrame:
    return file_row_counts.groupBy(*folders).agg(
        F.sum("file_rows").alias("row_count"),
        count("*").alias("files"),
        F.max("file_rows").alias("largest_file_rows"),
    )


def compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing table as batch files, compact it, and return each feed's file count before and after."""
    table_uri = files.join(create_scratch_folder(spark, "compaction"), "landing")
    store_batch_files(load(spark, data_dir, "raw_events"), table_uri)
    # Spark reads an empty partition value back as null. A feed is never null, so restore the empty string.
    return compact_folders(
        spark, table_uri, ["feed"], schema=SCHEMAS["raw_events"]
    ).fillna({"feed": ""})
