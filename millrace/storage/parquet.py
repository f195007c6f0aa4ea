"""Read and write Parquet folders."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.columns import ColumnOrName
from millrace.plans.sizing import choose_shuffle_partitions
from millrace.session import run_concurrently, temporary_settings
from millrace.sources.tables import empty_table
from millrace.storage import files

Options = Mapping[str, str | int]

LOAD_COLUMN = "load"
STAGED_MARKER = "_STAGED"

# Spark pads part file numbers to five digits, so beyond this count the file names no longer sort in order.
_MAX_SORTED_FILES = 100_000


def read_partitioned(spark: SparkSession, uri: str, if_empty: str) -> DataFrame:
    """Read a table for a rewrite, merging schemas and keeping partition values such as ``k=007`` as strings.

    An empty partitioned table has no files to infer a schema from, so ``if_empty`` is used as its schema.
    """
    if files.find_any_child(spark, uri) is None:
        return spark.read.schema(if_empty).parquet(uri)
    with temporary_settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        return spark.read.option("mergeSchema", "true").parquet(uri)


def read_folders(spark: SparkSession, uris: Sequence[str], schema: str) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if there are none."""
    return (
        spark.read.schema(schema).parquet(*uris) if uris else empty_table(spark, schema)
    )


def partition_columns(spark: SparkSession, uri: str) -> list[str]:
    """Infer a table's partition columns from its ``column=value`` folders, outermost first."""
    name = files.find_any_child(spark, uri) or ""
    return (
        [name.partition("=")[0], *partition_columns(spark, files.join(uri, name))]
        if "=" in name
        else []
    )


def write_parquet(
    rows: DataFrame,
    uri: str,
    partition_by: Sequence[str] = (),
    options: Options | None = None,
) -> DataFrame:
    """Overwrite the folder at ``uri`` with ``rows``, and return a DataFrame that reads the written data.

    Any interrupted rewrite of the folder is cancelled, since completing it later would restore the old rows.
    """
    close_rewrite(rows.sparkSession, uri)
    options = {**(options or {}), "partitionOverwriteMode": "static"}
    rows.write.options(**options).parquet(
        uri, "overwrite", partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).options(**options).parquet(uri)


def reading_whole_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which actions read each file of up to 1 TiB as one partition, neither split nor packed."""
    size_settings = [
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.files.openCostInBytes",
    ]
    return temporary_settings(spark, dict.fromkeys(size_settings, str(1 << 40)))


def get_rewrite_staging_uri(uri: str) -> str:
    """Return the staging folder for a rewrite of ``uri``. Its data is complete once it contains `STAGED_MARKER`."""
    return f"{uri.rstrip('/')}.rewrite"


def require_no_open_rewrite(spark: SparkSession, uri: str) -> None:
    """Raise if the folder has a staged rewrite that has not finished publishing."""
    if files.exists(spark, files.join(get_rewrite_staging_uri(uri), STAGED_MARKER)):
        raise RuntimeError(
            f"a rewrite of {uri} is unfinished; rerun the job that began it"
        )


def close_rewrite(spark: SparkSession, uri: str) -> None:
    """Mark the folder's staged rewrite, if any, as closed so that recovery will not publish it."""
    marker_uri = files.join(get_rewrite_staging_uri(uri), STAGED_MARKER)
    if files.exists(spark, marker_uri):
        files.rename(
            spark, marker_uri, files.join(get_rewrite_staging_uri(uri), "_CLOSED")
        )


def require_disjoint_paths(*uris: str) -> None:
    """Raise if any output folder is the same as, or nested inside, another."""
    folders = [uri.rstrip("/") + "/" for uri in uris]
    if any(
        sum(other.startswith(folder) for other in folders) > 1 for folder in folders
    ):
        raise ValueError(
            f"outputs must lie apart, or one would replace another: {folders}"
        )


def write_concurrently(
    outputs: Sequence[tuple[DataFrame, str]], options: Options | None = None
) -> list[DataFrame]:
    """Write several ``(rows, uri)`` outputs concurrently, and return a DataFrame of the written data for each."""
    require_disjoint_paths(*[uri for _, uri in outputs])
    writes = [
        partial(write_parquet, rows, uri, options=options) for rows, uri in outputs
    ]
    return run_concurrently(outputs[0][0].sparkSession, *writes)


def write_sorted(
    rows: DataFrame, uri: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Write files that are globally sorted by ``order_by`` when read in file name order.

    Rows with equal sort keys go to one task, so end ``order_by`` with tiebreaker columns to avoid skew.
    """
    if choose_shuffle_partitions(rows.sparkSession) > _MAX_SORTED_FILES:
        return write_parquet(
            rows.repartitionByRange(_MAX_SORTED_FILES, *order_by).sortWithinPartitions(
                *order_by
            ),
            uri,
        )
    return write_parquet(rows.orderBy(*order_by), uri)


def append_load(rows: DataFrame, uri: str, load_id: str) -> DataFrame:
    """Append a load idempotently and return the written data. A retry overwrites the load's own partition."""
    require_no_open_rewrite(rows.sparkSession, uri)
    return write_parquet(
        rows, files.join(uri, f"{LOAD_COLUMN}={quote(load_id, safe='')}")
    )


def read_loads(
    spark: SparkSession, uri: str, schema: str, up_to: str | None = None
) -> DataFrame:
    """Read all appended loads, or those whose ID sorts at or before ``up_to``. A missing folder counts as empty."""
    if not files.exists(spark, uri):
        return empty_table(spark, schema)
    loads = spark.read.schema(f"{schema}, {LOAD_COLUMN} string").parquet(uri)
    return (loads if up_to is None else loads.filter(loads[LOAD_COLUMN] <= up_to)).drop(
        LOAD_COLUMN
    )
