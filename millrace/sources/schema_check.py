"""Validate every file in a table against the table's declared schema."""

from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, format_string, when
from pyspark.sql.types import StructField, StructType

from millrace.sources.tables import SCHEMAS
from millrace.storage import files
from millrace.storage.parquet import partition_columns

# One sentinel per declared type, extreme enough that min/max statistics exclude it for almost every file.
_SENTINELS = {
    "bigint": "-9223372036854775801L",
    "string": r"'\U0010FFFD'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 23:59:59.999991'",
}
# Spark error conditions that indicate a type mismatch.
_TYPE_CONFLICT_ERRORS = ("CANNOT_MERGE", "PARQUET_COLUMN_DATA_TYPE_MISMATCH")
_MAX_REPORTED_FILES = 10


class SchemaMismatch(ValueError):
    """Raised when a file is missing a declared column or stores it with a different type."""


def validate_schema(spark: SparkSession, uri: str, table_name: str) -> None:
    """Raise `SchemaMismatch` if any file violates the declared schema. A plain read fills missing columns with nulls.

    The executors read every Parquet footer. Schema merging detects type mismatches, but not columns that are missing
    from only some files. To find those files, a scan defaults missing columns to a sentinel value and filters on that
    value, which lets filter pushdown skip the rows of valid files.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    try:
        errors = _find_merged_schema_errors(
            spark, uri, schema
        ) or _find_missing_file_columns(spark, uri, schema)
    except (PySparkException, Py4JJavaError) as exc:
        if not any(condition in str(exc) for condition in _TYPE_CONFLICT_ERRORS):
            raise
        raise SchemaMismatch(
            f"{table_name} at {uri}: its files hold a column under different types"
        ) from exc
    if errors:
        raise SchemaMismatch(f"{table_name} at {uri}: {'; '.join(errors)}")


def _find_merged_schema_errors(
    spark: SparkSession, uri: str, schema: StructType
) -> list[str]:
    actual_types = dict(spark.read.option("mergeSchema", "true").parquet(uri).dtypes)
    return [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]


def _find_missing_file_columns(
    spark: SparkSession, uri: str, schema: StructType
) -> list[str]:
    partition_cols = [] if files.is_file(spark, uri) else partition_columns(spark, uri)
    sentinels = {
        field: _SENTINELS[field.dataType.simpleString()]
        for field in schema
        if field.name not in partition_cols
    }
    is_sentinel = {
        field.name: col(field.name) == expr(sql) for field, sql in sentinels.items()
    }

    def scan_for_sentinels(fields: list[StructField]) -> DataFrame:
        matches_df = (
            spark.read.schema(StructType(fields))
            .parquet(uri)
            .filter(reduce(or_, is_sentinel.values()))
        )
        missing_cols = concat_ws(
            ", ", *[when(condition, name) for name, condition in is_sentinel.items()]
        )
        return matches_df.select(
            format_string("%s is missing %s", "_metadata.file_path", missing_cols)
        )

    fields_with_defaults = [
        StructField(field.name, field.dataType, True, {"EXISTS_DEFAULT": sql})
        for field, sql in sentinels.items()
    ]
    if (candidates_df := scan_for_sentinels(fields_with_defaults)).isEmpty():
        return []
    false_positives_df = scan_for_sentinels(list(sentinels))
    return [
        error
        for (error,) in candidates_df.subtract(false_positives_df).take(
            _MAX_REPORTED_FILES
        )
    ]
