"""Configure and run Structured Streaming jobs."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.functions.clock import as_interval
from millrace.session import temporary_settings
from millrace.storage import files

# Applied unless set on the session. RocksDB keeps state off-heap, changelog checkpointing saves only each batch's
# changes, and tracking the state row count would cost a read per write. No job here emits output on a watermark advance
# alone, so no-data micro-batches are unnecessary.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# An availableNow job reloads its state for each batch and would have to replay a changelog row by row. It checkpoints
# the new state files instead, and unloads the executor's copy on commit because the next run cannot reuse it.
_DRAIN_DEFAULTS = _STREAM_DEFAULTS | {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
_POLL_INTERVAL_SECONDS = 1
_PROGRESS = "_progress"


@dataclass(frozen=True)
class StreamJob:
    """The streaming queries of one job, ready to be started.

    ``partitions`` sets the number of state and shuffle partitions and defaults to the session's setting. It cannot be
    changed after the first run.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    partitions: int | None = None

    def start(self, every: timedelta | None = None) -> list[StreamingQuery]:
        """Start the queries in the background, resuming from their checkpoints.

        If ``every`` is set, the queries trigger at that interval until stopped. Otherwise, they process all available
        data and terminate.
        """
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": as_interval(every)}
        )
        defaults = _DRAIN_DEFAULTS if every is None else _STREAM_DEFAULTS
        missing_conf = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        # A query copies the session's settings when it starts.
        with temporary_settings(self.spark, missing_conf | shuffle_conf):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def run(self, every: timedelta | None = None) -> list[StreamingQuery]:
        """`start` the queries and await termination. If one fails, stop the others and raise its error."""
        running = queries = self.start(every)
        try:
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return queries


def pin_parameters(spark: SparkSession, output_uri: str, **parameters: object) -> None:
    """Record the parameters that a stream's state depends on, and raise if it is resumed with different values."""
    marker = files.join(output_uri, "_PARAMETERS")
    requested = {name: str(value) for name, value in parameters.items()}
    recorded = files.read_marker(spark, marker)
    if recorded is None:
        files.write_marker(spark, marker, requested)
    elif recorded != requested:
        raise ValueError(
            f"{output_uri} was begun with {recorded}; {requested} needs an output of its own"
        )


def batch_writer(
    stream: DataFrame,
    output_uri: str,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(batch_df, load_id)`` for each micro-batch.

    A batch retried after a restart has the same rows and load ID.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, _format_load_id(batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    return writer.option("checkpointLocation", files.join(output_uri, _PROGRESS))


def get_observed_metrics(stream: DataFrame, output_uri: str, name: str) -> dict:
    """Return the metrics observed on ``stream`` under ``name`` for the batch its `batch_writer` is processing.

    Call this from ``process_batch`` after the batch is fully materialized. Retried tasks count their rows again, so
    only min and max aggregates are reliable.
    """
    spark = stream.sparkSession
    query = spark.streams.get(
        files.read_marker(spark, files.join(output_uri, _PROGRESS, "metadata"))["id"]
    )
    # Query progress reports the same values, but only after the commit, when it is too late to reject the batch.
    return json.loads(
        query._jsq.streamingQuery().lastExecution().observedMetrics().apply(name).json()
    )


def get_previous_load_id(load_id: str) -> str:
    """Return the load ID of the previous micro-batch."""
    return _format_load_id(int(load_id.removeprefix("batch-")) - 1)


def _format_load_id(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"
