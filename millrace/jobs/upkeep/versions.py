"""Find storage that is referenced only by old versions of a snapshot table."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import inline_table
from millrace.storage.snapshots import RETAINED_VERSIONS, SnapshotTable


def superseded_folders(
    spark: SparkSession, table_uri: str, keep_versions: int = RETAINED_VERSIONS + 1
) -> DataFrame:
    """List each ``folder`` of a snapshot table that is not referenced by its latest ``keep_versions`` versions.

    The library never deletes data written by an earlier run, so pass this list to the storage system's own cleanup
    tools. Safe to call while a load is running.
    """
    if keep_versions < 1:
        raise ValueError("at least the latest version must be kept")
    folders = SnapshotTable(spark, table_uri, schema="").unused_folders(keep_versions)
    return inline_table(spark, [(folder,) for folder in folders], "folder string")
