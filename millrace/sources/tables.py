"""Declared schemas and readers for the input tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import StructType

from millrace.functions.columns import typed_literal

SCHEMAS = {
    "user_events": (
        "event_id bigint, user_id bigint, event_type string, event_ts timestamp_ntz, received_at timestamp_ntz, "
        "device_id bigint"
    ),
    "raw_events": (
        "batch_id bigint, user_id_raw string, event_type_raw string, event_time_raw string, amount_raw string, "
        "feed string, landed_at timestamp_ntz"
    ),
    "landing_lines": "file_name string, line_no bigint, line_text string",
    "user_transactions": "txn_id bigint, user_id bigint, ts string, amount bigint, received_at timestamp_ntz",
    "user_profiles": "user_id bigint, country string, country_id bigint, invited_by bigint",
    "profile_updates": (
        "update_id bigint, user_id bigint, op string, country string, country_id bigint, changed_at timestamp_ntz, "
        "received_at timestamp_ntz"
    ),
    "countries": "country_id bigint, country string, area string",
    "event_kinds": "event_type string, category string",
}
# Arrival timestamp column for each streaming table.
ARRIVAL_COLUMNS = {
    "user_events": "received_at",
    "raw_events": "landed_at",
    "user_transactions": "received_at",
    "profile_updates": "received_at",
}


def table_uri(data_dir: str, table_name: str) -> str:
    """Return the URI of ``table_name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, uri: str, table_name: str) -> DataFrame:
    """Read Parquet from any Hadoop URI using the declared schema for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(uri)


def read_stream(spark: SparkSession, uri: str, table_name: str) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders using the declared schema for ``table_name``.

    Each micro-batch reads all available files, so files delivered atomically are never split across batches.
    """
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("recursiveFileLookup", "true")
        .parquet(uri)
    )


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a single table from ``data_dir``."""
    return read_table(spark, table_uri(data_dir, table_name), table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order given."""
    return [load(spark, data_dir, table_name) for table_name in table_names]


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from local rows. Unlike ``createDataFrame``, starts no Python workers on executors."""
    column_names = StructType.fromDDL(schema).names
    records = typed_literal(
        [dict(zip(column_names, row, strict=True)) for row in rows],
        f"array<struct<{schema}>>",
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it can be eliminated."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).limit(0).select(*columns)
