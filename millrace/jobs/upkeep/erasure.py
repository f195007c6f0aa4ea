"""Erasure of deleted users from stored tables, with audit counts."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from millrace.jobs.enrichment.history import DELETE
from millrace.operators.aggregates import count_by
from millrace.operators.joins import find_unmatched_rows
from millrace.plans.lineage import Workspace
from millrace.session import run_concurrently
from millrace.sources.tables import inline_table, load, table_uri
from millrace.storage.parquet import (
    partition_columns,
    read_partitioned,
    write_concurrently,
)
from millrace.storage.rewrite import recover, rewrite_partitions
from millrace.storage.scratch import create_scratch_folder

USER_TABLES = ("user_events", "user_transactions", "user_profiles")


class ErasureResult(NamedTuple):
    """Row and user counts for an erasure from one table."""

    rows_before: int
    rows_erased: int
    rows_after: int
    users_erased: int


def find_deleted_users(profile_updates: DataFrame) -> DataFrame:
    """Return the users whose latest update, ordered by ``changed_at`` and then ``update_id``, is a delete."""
    latest_op = max_by("op", struct("changed_at", "update_id"))
    return (
        profile_updates.groupBy("user_id")
        .agg(latest_op.alias("op"))
        .filter(col("op") == DELETE)
        .select("user_id")
    )


def erase_users(users: DataFrame, uri: str) -> ErasureResult:
    """Physically delete all rows for ``users`` from the table at ``uri``, so no remaining file contains them.

    Only the affected partitions are rewritten. Rerunning completes an interrupted erasure.
    """
    spark = users.sparkSession
    recover(spark, uri)
    table_df = read_partitioned(spark, uri, if_empty="user_id bigint")
    partition_cols = partition_columns(spark, uri)
    rows_before = table_df.count()
    with Workspace(spark) as workspace:
        user_row_counts = count_by(
            table_df, list(dict.fromkeys([*partition_cols, "user_id"]))
        )
        matched_counts = workspace.materialise(
            user_row_counts.join(users, "user_id", "left_semi")
        )
        users_erased = matched_counts.select("user_id").distinct().count()
        if not users_erased:
            return ErasureResult(rows_before, 0, rows_before, 0)
        delete_counts = matched_counts.groupBy(*partition_cols).agg(
            F.sum("cnt").alias("lost_rows")
        )
        rewrite_partitions(
            table_df,
            uri,
            delete_counts,
            lambda predicate: find_unmatched_rows(
                table_df.filter(predicate), users, "user_id", small_lookup=True
            ),
        )
    rows_after = spark.read.schema(table_df.schema).parquet(uri).count()
    return ErasureResult(
        rows_before, rows_before - rows_after, rows_after, users_erased
    )


def erase_from_tables(
    profile_updates: DataFrame, tables_dir: str, tables: Sequence[str] = USER_TABLES
) -> DataFrame:
    """Erase deleted users in place from the given tables in ``tables_dir``. Returns one row of metrics per table."""
    spark = profile_updates.sparkSession
    with Workspace(spark) as workspace:
        users = workspace.materialise(find_deleted_users(profile_updates))
        results = run_concurrently(
            spark,
            *[
                partial(erase_users, users, table_uri(tables_dir, name))
                for name in tables
            ],
        )
    schema = "table_name string, " + ", ".join(
        f"{metric} bigint" for metric in ErasureResult._fields
    )
    return inline_table(
        spark, [(name, *result) for name, result in zip(tables, results)], schema
    )


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the event, transaction and profile tables, and erase the deleted users from the copies."""
    copies_dir = create_scratch_folder(spark, "copies")
    write_concurrently(
        [
            (load(spark, data_dir, name), table_uri(copies_dir, name))
            for name in USER_TABLES
        ]
    )
    return erase_from_tables(load(spark, data_dir, "profile_updates"), copies_dir)
