"""Materialise the ledger for downstream use, as a sorted export or a checkpoint with derived columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_first, col, desc_nulls_last, least, lit

from millrace.operators.layout import with_stored_position
from millrace.plans.lineage import materialise
from millrace.sources.tables import load
from millrace.storage.parquet import write_sorted
from millrace.storage.scratch import create_scratch_folder


def export_transactions(user_transactions: DataFrame, export_uri: str) -> DataFrame:
    """Overwrite the export with transactions globally sorted by user, descending amount and ``txn_id``.

    File names follow the sort order. Files are range-partitioned on the full sort key, so a hot user key can span as
    many files as needed.
    """
    sort_order = [asc_nulls_first("user_id"), desc_nulls_last("amount"), asc("txn_id")]
    return write_sorted(
        user_transactions.select("txn_id", "user_id", "ts", "amount"),
        export_uri,
        sort_order,
    )


def sorted_transaction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted export and return each row with its physical position in the output."""
    export = export_transactions(
        load(spark, data_dir, "user_transactions"),
        create_scratch_folder(spark, "export"),
    )
    return with_stored_position(export, "export_position")


def derive_and_checkpoint(
    user_transactions: DataFrame,
    checkpoint_dir: str | None = None,
    columns: int = 10,
    modulus: int = 7,
) -> DataFrame:
    """Derive ``c<i>`` as ``(id + i) % modulus`` for each transaction ID and eagerly checkpoint the result.

    All columns are added in one projection. ``total_rows`` and later actions read the checkpoint, not the source.
    """
    ids = user_transactions.select(col("txn_id").alias("id"))
    # Applying the modulus to positive IDs first gives the same remainders and prevents overflow on the largest IDs.
    reduced_id = least("id", col("id") % modulus)
    remainders = {
        f"c{offset}": (reduced_id + offset) % modulus for offset in range(columns)
    }
    checkpointed = materialise(ids.withColumns(remainders), checkpoint_dir)
    return checkpointed.withColumn(
        "total_rows", lit(checkpointed.count()).cast("bigint")
    )


def derive_columns_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive ten columns per transaction and return the checkpointed result."""
    return derive_and_checkpoint(load(spark, data_dir, "user_transactions"))
