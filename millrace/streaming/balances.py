"""Per-user running balances over a transaction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct

from millrace.operators.folds import RunningMax, RunningSum
from millrace.operators.sliced_window import SlicedWindow
from millrace.plans.reuse import shared
from millrace.storage import files
from millrace.storage.merging import MergeTable
from millrace.storage.parquet import append_load, read_loads
from millrace.storage.scratch import create_scratch_folder
from millrace.streaming.order import OutOfOrderInput
from millrace.streaming.replay import replay
from millrace.streaming.runner import StreamJob, batch_writer

_BOOKINGS_SCHEMA = "txn_id bigint, user_id bigint, booking_no bigint, balance bigint, peak_balance bigint"
_TOTALS_SCHEMA = f"{_BOOKINGS_SCHEMA}, received_at timestamp_ntz"
_ORDER = ["received_at", "txn_id"]


def balances_stream(user_transactions: DataFrame, output_uri: str) -> StreamJob:
    """Append each user's bookings to ``bookings`` with their sequence number, running balance and running peak.

    Bookings are ordered by ``received_at``, then ``txn_id``. A batch fails if any booking precedes its user's latest
    processed one. Each user's latest booking is retained indefinitely in ``totals``, and only the state of users in
    the current batch is shuffled.
    """

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        totals = MergeTable(
            batch_df.sparkSession,
            files.join(output_uri, "totals"),
            _TOTALS_SCHEMA,
            _get_latest_balances,
        )
        if base := totals.base_for(load_id):
            with shared(
                totals.read(base, only=batch_df.select("user_id"))
            ) as previous_totals:
                if _has_out_of_order_bookings(previous_totals, batch_df):
                    raise OutOfOrderInput(output_uri, load_id)
                balances = append_load(
                    _compute_running_balances(previous_totals, batch_df),
                    files.join(output_uri, "bookings"),
                    load_id,
                )
            totals.merge(load_id, balances)

    bookings = user_transactions.filter(isnotnull("user_id")).select(
        "txn_id", "user_id", "amount", "received_at"
    )
    return StreamJob(
        user_transactions.sparkSession,
        [batch_writer(bookings, output_uri, process_batch)],
    )


def _has_out_of_order_bookings(totals: DataFrame, bookings: DataFrame) -> bool:
    earliest_bookings = bookings.groupBy("user_id").agg(
        F.min(struct(*_ORDER)).alias("first")
    )
    return (
        not totals.join(earliest_bookings, "user_id")
        .filter(col("first") < struct(*_ORDER))
        .isEmpty()
    )


def _compute_running_balances(totals: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute running balances, seeded with each user's previous totals as an opening row that sorts first."""
    column_mapping = {
        "booking_no": "bookings",
        "balance": "amount",
        "peak_balance": "old_peak",
    }
    opening_balances = totals.drop(*_ORDER).withColumnsRenamed(column_mapping)
    entries = bookings.withColumn("bookings", lit(1)).unionByName(
        opening_balances, allowMissingColumns=True
    )
    balances = SlicedWindow(bookings, ["user_id"], _ORDER).accumulate(
        entries,
        {
            "booking_no": RunningSum("bookings"),
            "balance": RunningSum(coalesce("amount", lit(0))),
        },
        {"peak_balance": RunningMax(coalesce("old_peak", "balance"))},
    )
    return balances.filter(isnotnull("txn_id")).select(*totals.columns)


def _get_latest_balances(figures: DataFrame) -> DataFrame:
    value_columns = [name for name in figures.columns if name != "user_id"]
    return figures.groupBy("user_id").agg(
        *[max_by(name, "booking_no").alias(name) for name in value_columns]
    )


def booked_so_far(spark: SparkSession, output_uri: str) -> DataFrame:
    """Read all bookings that the stream has emitted, with their balances."""
    return read_loads(spark, files.join(output_uri, "bookings"), _BOOKINGS_SCHEMA)


def stream_user_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``user_transactions`` as a stream and return every booking with its user's running balance."""
    output_uri = create_scratch_folder(spark, "balances")
    replay(
        spark,
        data_dir,
        ["user_transactions"],
        lambda transactions: balances_stream(transactions, output_uri),
    )
    return booked_so_far(spark, output_uri)
