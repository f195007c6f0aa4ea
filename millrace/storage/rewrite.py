"""Rewrite a Parquet folder in place with rows derived from that same folder.

The new rows are first written to the staging folder ``<folder>.rewrite``, validated by row count and marked as staged.
Only then is the target overwritten. One of the two copies is always complete, and the marker indicates which. Use a
`SnapshotTable` instead if readers cannot pause during the overwrite.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from millrace.functions.columns import key_hash, key_hash_isin
from millrace.storage import files
from millrace.storage.deliveries import (
    recover_deliveries,
    read_journal,
    record_in_journal,
)
from millrace.storage.parquet import (
    STAGED_MARKER,
    close_rewrite,
    reading_whole_files,
    require_no_open_rewrite,
    get_rewrite_staging_uri,
    write_parquet,
)

log = logging.getLogger(__name__)

PARTITIONS_AT_A_TIME = 10_000


class RowCountMismatch(RuntimeError):
    """Rows were lost or duplicated during processing, so nothing was published."""


def rewrite_folder(
    rows: DataFrame,
    uri: str,
    expected_rows: int,
    partition_by: Sequence[str] = (),
    only: Sequence[str] | None = None,
    max_file_rows: int = 0,
) -> None:
    """Overwrite the folder at ``uri`` with ``rows``, provided that the row count equals ``expected_rows``.

    If ``only`` is given, just those partition subfolders are overwritten; any that receives no rows is left with an
    empty file. Call `recover` before reading the folder to compute ``rows``.
    """
    spark = rows.sparkSession
    staging_uri = get_rewrite_staging_uri(uri)
    require_no_open_rewrite(spark, uri)
    files.create_owned_folder(spark, staging_uri)
    staged_count = write_parquet(
        rows, staging_uri, partition_by, {"maxRecordsPerFile": max_file_rows}
    ).count()
    if staged_count != expected_rows:
        files.remove_owned_folder(spark, staging_uri)
        raise RowCountMismatch(
            f"{uri}: staged {staged_count} rows, expected {expected_rows}"
        )

    overwrite_mode = "static" if only is None else "dynamic"
    marker = {
        "schema": rows.schema.jsonValue(),
        "partition_by": list(partition_by),
        "options": {
            "partitionOverwriteMode": overwrite_mode,
            "maxRecordsPerFile": max_file_rows,
        },
        "emptied": [
            folder
            for folder in only or []
            if not files.exists(spark, files.join(staging_uri, folder))
        ],
        "deliveries": read_journal(spark, uri) if overwrite_mode == "static" else [],
    }
    files.write_marker(spark, files.join(staging_uri, STAGED_MARKER), marker)
    _publish(spark, uri, marker)


def rewrite_partitions(
    table_df: DataFrame,
    uri: str,
    affected_df: DataFrame,
    build_rows: Callable[[Column], DataFrame],
    max_file_rows: int = 0,
) -> None:
    """Rewrite the affected partitions of ``table_df``, stored at ``uri``. Other partitions are not read or modified.

    ``affected_df`` holds each partition's values and its number of removed rows in ``lost_rows``. It must not read
    from the table itself. ``build_rows`` takes a predicate that selects a bounded batch of these partitions and
    returns their new contents.
    """
    partition_by = [name for name in affected_df.columns if name != "lost_rows"]
    partition_path = regexp_extract(
        "_metadata.file_path", f"/((?:[^/]+/){{{len(partition_by)}}})[^/]+$", 1
    )
    pending = (
        affected_df.select(key_hash(partition_by).alias("hash"), "lost_rows")
        .groupBy("hash")
        .sum("lost_rows")
    )
    pending = pending.toLocalIterator()
    while removed_counts := dict(islice(pending, PARTITIONS_AT_A_TIME)):
        partition_filter = key_hash_isin(partition_by, removed_counts)
        row_counts = dict(
            table_df.filter(partition_filter).groupBy(partition_path).count().collect()
        )
        folders = (
            [unquote(path).rstrip("/") for path in row_counts] if partition_by else None
        )
        rows = build_rows(partition_filter).select(*table_df.columns)
        rewrite_folder(
            rows,
            uri,
            sum(row_counts.values()) - sum(removed_counts.values()),
            partition_by,
            folders,
            max_file_rows,
        )


def recover(spark: SparkSession, uri: str) -> None:
    """Complete a folder's interrupted rewrite or deliveries. Markers hold the recovery state, so any job can do it."""
    if marker := files.read_marker(
        spark, files.join(get_rewrite_staging_uri(uri), STAGED_MARKER)
    ):
        _publish(spark, uri, marker)
    recover_deliveries(spark, uri)


def _publish(spark: SparkSession, uri: str, marker: dict) -> None:
    staging_uri = get_rewrite_staging_uri(uri)
    staged_df = spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
        staging_uri
    )
    # Splitting a file at the row limit across tasks would produce two undersized files.
    with (
        reading_whole_files(spark)
        if marker["options"]["maxRecordsPerFile"]
        else nullcontext()
    ):
        staged_df.write.options(**marker["options"]).parquet(
            uri, "overwrite", partitionBy=marker["partition_by"] or None
        )
    for folder in marker.get("emptied", []):
        write_parquet(
            staged_df.drop(*marker["partition_by"]).limit(0), files.join(uri, folder)
        )
    if marker["deliveries"]:
        record_in_journal(
            spark, uri, set(marker["deliveries"]) - set(read_journal(spark, uri))
        )
    close_rewrite(spark, uri)
    if not files.remove_owned_folder(spark, staging_uri):
        log.warning(
            "%s was left by an earlier run and is no longer needed", staging_uri
        )
