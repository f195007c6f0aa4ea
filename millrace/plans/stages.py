"""Resumable multi-stage pipelines that skip completed stages on restart."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from millrace.storage import files
from millrace.storage.parquet import write_parquet

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"


def fingerprint(spark: SparkSession, *uris: str) -> str:
    """Return a digest of the paths, sizes and modification times of the files at ``uris``, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(list(uris))
    )
    count, digest = files_df.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def read_stage(
    spark: SparkSession, uri: str, input_fingerprint: str | None = None
) -> DataFrame | None:
    """Read a completed stage. Return None if it is missing, incomplete or doesn't match ``input_fingerprint``.

    The fingerprint is only checked when one is given.
    """
    marker = files.read_marker(spark, files.join(uri, COMPLETE_MARKER))
    if marker is None or input_fingerprint not in (None, marker["inputs"]):
        return None
    return spark.read.schema(StructType.fromJson(marker["schema"])).parquet(uri)


def run_stage(
    spark: SparkSession,
    uri: str,
    input_fingerprint: str,
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Return the stage at ``uri``, writing ``build()`` there unless it already completed for ``input_fingerprint``."""
    df = read_stage(spark, uri, input_fingerprint)
    log.info("%s the stage %s", "writing" if df is None else "reusing", uri)
    if df is None:
        df = write_parquet(build(), uri)
        marker = {"inputs": input_fingerprint, "schema": df.schema.jsonValue()}
        files.write_marker(spark, files.join(uri, COMPLETE_MARKER), marker)
    return df
