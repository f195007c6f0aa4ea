"""Lineage truncation on shared storage, so downstream work reads a stable result that survives executor loss.

Checkpoints are written as Parquet tables. Unlike ``DataFrame.checkpoint``, they are compressed, support column pruning
and filter pushdown, and give the optimizer accurate size statistics.
"""

from pyspark.sql import DataFrame, SparkSession

from millrace.storage import files
from millrace.storage.parquet import write_parquet
from millrace.storage.scratch import create_scratch_folder


def materialise(df: DataFrame, checkpoint_dir: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to Parquet and return a DataFrame that reads it back.

    If ``checkpoint_dir`` is given, the result is written to a new subfolder there and is not cleaned up. By default it
    is written under ``spark.checkpoint.dir`` and kept for the lifetime of the application.
    """
    spark = df.sparkSession
    folder = (
        files.create_unique_owned_folder(spark, checkpoint_dir, "cut")
        if checkpoint_dir
        else create_scratch_folder(spark, "cut")
    )
    return write_parquet(df, folder)


class Workspace:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.keep_latest(0)

    def folder(self, label: str) -> str:
        self._folders.append(create_scratch_folder(self._spark, label))
        return self._folders[-1]

    def materialise(self, df: DataFrame) -> DataFrame:
        return write_parquet(df, self.folder("step"))

    def keep_latest(self, num_tables: int) -> None:
        """Delete all but the latest ``num_tables`` tables to limit storage use in iterative jobs."""
        while len(self._folders) > num_tables:
            files.remove_owned_folder(self._spark, self._folders.pop(0))
