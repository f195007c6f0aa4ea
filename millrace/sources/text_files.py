"""Read delivered text files as one row per line."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    sha2,
    url_decode,
    url_encode,
    when,
)

from millrace.operators.joins import enrich
from millrace.storage import files
from millrace.storage.parquet import write_parquet

# Each restored file is a partition folder "delivery=<URL-encoded file name>" of part files. A name that exceeds the
# folder name limit is replaced by its hash and recorded in a lookup table next to the partitions.
_DELIVERY_COLUMN = "delivery"
_LONG_NAMES_INDEX_PATH = "_index/long_names"
_MAX_FOLDER_NAME_LENGTH = 240


def read_lines(spark: SparkSession, uri: str, suffix: str) -> DataFrame:
    """Return ``file_name`` and ``line`` for each non-blank line of the UTF-8 files at ``uri`` ending in ``suffix``.

    Lines are delimited by LF, CR or CRLF, and a file's byte order mark is stripped. Large files are split across
    tasks. Files with an additional ``.gz`` or ``.bz2`` extension are decompressed.
    """
    lines = spark.read.schema("line string").text(uri)
    named_lines = (
        _with_restored_file_name(lines, uri)
        if _DELIVERY_COLUMN in lines.columns
        else _with_source_file_name(lines)
    )
    matches_suffix = col("file_name").rlike(rf"{re.escape(suffix)}(\.gz|\.bz2)?\z")
    return named_lines.select("file_name", "line").filter(
        matches_suffix & col("line").rlike(r"\S")
    )


def restore_files(landing_lines: DataFrame, uri: str) -> None:
    """Write archived lines back out, unchanged, as text files that `read_lines` can read.

    Lines are not shuffled, so a file whose lines span several tasks is written as one part file per task.
    """
    encoded_name = url_encode("file_name")
    # Spark escapes "%" and "*" again in partition paths, so one byte of the name can take up to five characters.
    escaped_length = length(encoded_name) + 2 * regexp_count(encoded_name, lit("[%*]"))
    name_fits = (octet_length("file_name") * 5 <= _MAX_FOLDER_NAME_LENGTH) | (
        escaped_length <= _MAX_FOLDER_NAME_LENGTH
    )
    lines = landing_lines.withColumn(
        _DELIVERY_COLUMN,
        when(name_fits, encoded_name).otherwise(sha2("file_name", 256)),
    )
    # Any line can end up first in a part file. Prepend a blank line so a leading U+FEFF is not stripped as a BOM.
    bom_guard = when(
        (col("line_no") > 1) & col("line_text").startswith("\ufeff"), "\n"
    ).otherwise("")
    writer = (
        lines.sortWithinPartitions(_DELIVERY_COLUMN, "line_no")
        .select(_DELIVERY_COLUMN, concat(bom_guard, "line_text"))
        .write
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        _DELIVERY_COLUMN
    ).text(uri)
    write_parquet(
        lines.filter(~name_fits).select(_DELIVERY_COLUMN, "file_name").distinct(),
        files.join(uri, _LONG_NAMES_INDEX_PATH),
    )


def _with_source_file_name(lines: DataFrame) -> DataFrame:
    # Spark reports file names URI-encoded, where "+" is a literal plus rather than a space.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return lines.withColumn("file_name", url_decode(encoded_name))


def _with_restored_file_name(lines: DataFrame, uri: str) -> DataFrame:
    df = lines.withColumn(_DELIVERY_COLUMN, col(_DELIVERY_COLUMN).cast("string"))
    reader = lines.sparkSession.read.schema(
        f"{_DELIVERY_COLUMN} string, file_name string"
    )
    long_names = reader.parquet(files.join(uri, _LONG_NAMES_INDEX_PATH))
    file_name = url_decode(_DELIVERY_COLUMN)
    if not long_names.isEmpty():
        df = enrich(df, long_names, _DELIVERY_COLUMN)
        file_name = coalesce("file_name", file_name)
    return df.withColumn("file_name", file_name)
