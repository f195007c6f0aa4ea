"""Replay historical data through a streaming job in arrival order, as in a backfill."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from millrace.functions.clock import epoch_micros
from millrace.functions.columns import integer_divide
from millrace.plans.lineage import Workspace
from millrace.plans.sizing import choose_shuffle_partitions
from millrace.sources.tables import ARRIVAL_COLUMNS, load, read_stream
from millrace.storage import files
from millrace.streaming.runner import StreamJob

_PIECE = "piece"


def replay(
    spark: SparkSession,
    data_dir: str,
    table_names: Sequence[str],
    build_job: Callable[..., StreamJob],
    num_chunks: int = 3,
) -> None:
    """Replay tables from ``data_dir`` through ``build_job(*streams)`` in ``num_chunks`` equal arrival-time intervals.

    Each chunk is moved whole into the stream's input directory. The job then resumes from its checkpoint and processes
    all available data, just as a scheduled run would. A chunk may contain any number of files.
    """
    tables = {name: load(spark, data_dir, name) for name in table_names}
    min_ts, max_ts, total_rows = _get_arrival_stats(tables)
    with Workspace(spark) as workspace:
        staging_dir = workspace.folder("pieces")
        for name, df in tables.items():
            chunk_col = integer_divide(
                epoch_micros(ARRIVAL_COLUMNS[name]) - min_ts,
                (max_ts - min_ts) // num_chunks + 1,
            )
            df.withColumn(_PIECE, chunk_col).write.parquet(
                files.join(staging_dir, name), partitionBy=_PIECE
            )

        input_dirs = {name: workspace.folder("inbox") for name in table_names}
        streams = [
            read_stream(spark, input_dir, name)
            for name, input_dir in input_dirs.items()
        ]
        job = replace(
            build_job(*streams),
            partitions=choose_shuffle_partitions(spark, total_rows // num_chunks),
        )
        for chunk_index in range(num_chunks):
            for name, input_dir in input_dirs.items():
                chunk_path = files.join(staging_dir, name, f"{_PIECE}={chunk_index}")
                if files.exists(spark, chunk_path):
                    files.rename(
                        spark, chunk_path, files.join(input_dir, str(chunk_index))
                    )
            job.run()


def _get_arrival_stats(tables: Mapping[str, DataFrame]) -> tuple[int, int, int]:
    """Return the earliest and latest arrival times (epoch microseconds) and the row count across all tables."""
    arrivals = [
        df.select(epoch_micros(ARRIVAL_COLUMNS[name]).alias("at"))
        for name, df in tables.items()
    ]
    return (
        reduce(DataFrame.union, arrivals)
        .agg(F.min("at"), F.max("at"), count("*"))
        .fillna(0)
        .first()
    )
