"""File-based streaming source for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from millrace.sources.tables import read_stream
from tests.support.odd_tables import write_parquet_file


class FileStreamSource:
    def __init__(self, spark: SparkSession, parent_dir: Path, table_name: str):
        self._name = table_name
        self._folder = parent_dir / table_name
        self._folder.mkdir(parents=True)
        self.stream = read_stream(spark, str(self._folder), table_name)

    def deliver(self, rows: list[tuple]) -> None:
        """Atomically add one Parquet file, so a running stream never sees a partial write."""
        temp_path = self._folder / ".draft"
        write_parquet_file(self._name, rows, temp_path)
        temp_path.rename(self._folder / f"{len(list(self._folder.iterdir()))}.parquet")
