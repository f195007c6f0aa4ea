"""Join a checkout stream to a payment stream with bounded state."""

from datetime import timedelta
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from millrace.functions.clock import MICROSECOND, epoch_micros
from millrace.jobs.ledger.history import with_parsed_time
from millrace.operators.as_of import MATCH_COLUMN, as_of_join
from millrace.plans.reuse import shared
from millrace.storage.scratch import create_scratch_folder
from millrace.storage.snapshots import OpenClosedTable
from millrace.streaming.order import OutOfOrderInput
from millrace.streaming.replay import replay
from millrace.streaming.runner import (
    StreamJob,
    batch_writer,
    pin_parameters,
    get_observed_metrics,
)
from millrace.streaming.timeliness import MAX_LATE, is_timely

_CHECKOUT, _PAYMENT = "checkout", "payment"
_TIMES, _OLDEST = "times", "oldest"
_CHECKOUT_COLUMNS = ["event_id", "user_id", "event_ts"]
_PAYMENT_COLUMNS = ["user_id", "event_ts", "txn_id", "amount"]
_SCHEMA = "event_id bigint, user_id bigint, event_ts timestamp_ntz, txn_id bigint, amount bigint"


def _table(spark: SparkSession, output_uri: str) -> OpenClosedTable:
    """Return the table of finalized checkouts and open rows (provisionally matched checkouts and recent payments)."""
    return OpenClosedTable(spark, output_uri, f"side string, {_SCHEMA}", _SCHEMA)


def checkouts_stream(
    user_events: DataFrame,
    user_transactions: DataFrame,
    output_uri: str,
    pay_within: timedelta = timedelta(minutes=30),
) -> StreamJob:
    """Maintain a table of checkouts, each joined to the user's first payment within ``pay_within``, if any.

    Either stream may run ahead of the other. A checkout is finalized, and a payment evicted from state, once both
    streams have advanced far enough that no timely row can affect it. Spark's stream-stream join would pair every
    checkout of a hot user with every payment in range; an as-of join over the open rows avoids that row explosion.
    """
    pin_parameters(user_events.sparkSession, output_uri, pay_within=pay_within)
    events = user_events.select(
        *_CHECKOUT_COLUMNS,
        "received_at",
        (col("event_type") == _CHECKOUT).alias("counts"),
    )
    ledger = with_parsed_time(user_transactions).withColumnRenamed("ts", "event_ts")
    combined = _union_checkouts_and_payments(
        events,
        ledger.select(
            *_PAYMENT_COLUMNS, "received_at", (col("amount") > 0).alias("counts")
        ),
    )

    flagged = combined.withColumn(
        "counts", col("counts") & is_timely() & isnotnull("user_id")
    )
    # Observe before filtering, because ineligible rows still advance their stream's latest arrival time.
    eligible = (
        flagged.observe(_TIMES, *_build_time_aggregates())
        .filter("counts")
        .drop("received_at", "counts")
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        table = _table(batch_df.sparkSession, output_uri)
        base = table.base_for(load_id)
        if base is None:
            return
        with shared(table.read(base).unionByName(batch_df), eager=True) as open_rows:
            metrics = get_observed_metrics(eligible, output_uri, _TIMES)
            batch_times = {name: ts for name, ts in metrics.items() if ts is not None}
            if batch_times.pop(_OLDEST, inf) < _compute_watermark(base.notes):
                raise OutOfOrderInput(output_uri, load_id)
            max_arrivals = base.notes | {
                side: max(ts, base.notes.get(side, ts))
                for side, ts in batch_times.items()
            }
            is_final = epoch_micros(col("event_ts") + pay_within) < _compute_watermark(
                max_arrivals
            )
            with shared(
                _match_payments(open_rows, pay_within), eager=True
            ) as checkouts:
                pending = _union_checkouts_and_payments(
                    checkouts, _select_payments(open_rows)
                ).filter(~is_final)
                table.advance(
                    load_id, pending, checkouts.filter(is_final), max_arrivals
                )

    return StreamJob(
        user_events.sparkSession, [batch_writer(eligible, output_uri, process_batch)]
    )


def _build_time_aggregates() -> list[Column]:
    """Build aggregates for each side's latest arrival and the earliest eligible event time, in epoch microseconds."""
    aggregates = {
        side: F.max(when(col("side") == side, col("received_at")))
        for side in (_CHECKOUT, _PAYMENT)
    }
    aggregates[_OLDEST] = F.min(when(col("counts"), col("event_ts")))
    return [epoch_micros(ts).alias(name) for name, ts in aggregates.items()]


def _compute_watermark(max_arrivals: dict[str, int]) -> float:
    """Return the earliest event time a new timely row on either side can have, in epoch microseconds."""
    return (
        min(max_arrivals.get(side, -inf) for side in (_CHECKOUT, _PAYMENT))
        - MAX_LATE // MICROSECOND
    )


def _union_checkouts_and_payments(
    checkouts: DataFrame, payments: DataFrame
) -> DataFrame:
    tagged_payments = payments.withColumn("side", lit(_PAYMENT))
    return checkouts.withColumn("side", lit(_CHECKOUT)).unionByName(
        tagged_payments, allowMissingColumns=True
    )


def _select_checkouts(df: DataFrame) -> DataFrame:
    return df.filter(col("side") == _CHECKOUT).drop("side")


def _select_payments(df: DataFrame) -> DataFrame:
    return df.filter(col("side") == _PAYMENT).select(*_PAYMENT_COLUMNS)


def _match_payments(df: DataFrame, pay_within: timedelta) -> DataFrame:
    checkouts = _select_checkouts(df).select(*_CHECKOUT_COLUMNS)
    payments = _select_payments(df)
    matched = as_of_join(
        checkouts,
        payments,
        "user_id",
        "event_ts",
        "event_ts",
        ["txn_id"],
        pay_within,
        forward=True,
    )
    return matched.select(
        *_CHECKOUT_COLUMNS, f"{MATCH_COLUMN}.txn_id", f"{MATCH_COLUMN}.amount"
    ).distinct()


def checkouts_so_far(spark: SparkSession, output_uri: str) -> DataFrame:
    """Return all processed checkouts with their payments. ``txn_id`` and ``amount`` are null for unpaid checkouts."""
    open_rows, finalized = _table(spark, output_uri).open_and_settled()
    return finalized.unionByName(_select_checkouts(open_rows))


def stream_checkout_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event log and the ledger together and return the paid and unpaid checkouts."""
    table_names = ["user_events", "user_transactions"]
    output_uri = create_scratch_folder(spark, "checkouts")
    replay(
        spark,
        data_dir,
        table_names,
        lambda *streams: checkouts_stream(*streams, output_uri),
    )
    return checkouts_so_far(spark, output_uri)
