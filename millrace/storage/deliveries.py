"""Exactly-once appends to a plain Parquet folder.

A delivery's files are written to a hidden staging folder, recorded in a journal inside the target folder, and then
moved into place. After a failure, a retry moves the remaining files. A plain append cannot resume like this because
it has no record of the failed job's progress.
"""

import logging
from collections.abc import Iterable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from millrace.storage import files
from millrace.storage.parquet import require_no_open_rewrite

log = logging.getLogger(__name__)

_JOURNAL = "_deliveries"
_STAGED, _DONE = "staged", "done"


def append_once(
    df: DataFrame, uri: str, delivery_id: str, partition_by: Sequence[str] = ()
) -> None:
    """Append a delivery to a folder without modifying existing files. An already committed delivery is skipped."""
    spark = df.sparkSession
    entry = f"id-{quote(delivery_id, safe='')}"
    require_no_open_rewrite(spark, uri)
    if _is_committed(spark, uri, entry):
        log.info("%s already holds the delivery %s", uri, delivery_id)
        return
    marker_uri = files.join(uri, _JOURNAL, _STAGED, entry)
    if not files.exists(spark, marker_uri):
        staging_uri = files.create_unique_owned_folder(
            spark, files.join(uri, _JOURNAL), "files"
        )
        df.write.parquet(staging_uri, "append", partitionBy=list(partition_by) or None)
        files.write_marker(
            spark, marker_uri, {"folder": files.get_basename(staging_uri)}
        )
    _commit_delivery(spark, uri, entry)


def recover_deliveries(spark: SparkSession, uri: str) -> None:
    """Commit any staged deliveries that were interrupted while their files were being moved into place."""
    for entry in files.children(spark, files.join(uri, _JOURNAL, _STAGED)):
        if not _is_committed(spark, uri, entry):
            _commit_delivery(spark, uri, entry)


def read_journal(spark: SparkSession, uri: str) -> list[str]:
    """Return the journal entries of a folder's committed deliveries."""
    return files.children(spark, files.join(uri, _JOURNAL, _DONE))


def record_in_journal(spark: SparkSession, uri: str, entries: Iterable[str]) -> None:
    """Mark deliveries as committed. A folder rewrite uses this to restore the entries of its source deliveries."""
    for entry in entries:
        files.write_marker(spark, files.join(uri, _JOURNAL, _DONE, entry))


def _is_committed(spark: SparkSession, uri: str, entry: str) -> bool:
    return files.exists(spark, files.join(uri, _JOURNAL, _DONE, entry))


def _commit_delivery(spark: SparkSession, uri: str, entry: str) -> None:
    marker_uri = files.join(uri, _JOURNAL, _STAGED, entry)
    staging_uri = files.join(
        uri, _JOURNAL, files.read_marker(spark, marker_uri)["folder"]
    )
    files.move_files(spark, staging_uri, uri)
    files.rename(spark, marker_uri, files.join(uri, _JOURNAL, _DONE, entry))
    files.remove_owned_folder(spark, staging_uri)
