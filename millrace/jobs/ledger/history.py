"""Per-user transaction history: running totals, rankings, rolling spend and event attribution."""

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
)

from millrace.functions.columns import with_pushdown_barrier
from millrace.functions.parsing import parse_time
from millrace.operators.as_of import MATCH_COLUMN, as_of_join
from millrace.operators.folds import RowNumber, RunningSum
from millrace.operators.joins import enrich
from millrace.operators.sliced_window import SlicedWindow
from millrace.operators.windows import top_ranked
from millrace.sources.tables import load, read_tables
from millrace.storage.parquet import write_parquet


class WrittenHistory(NamedTuple):
    """The written outputs: the full transaction history and its top-ranked rows per user."""

    history: DataFrame
    top_ranked: DataFrame


def with_parsed_time(user_transactions: DataFrame) -> DataFrame:
    """Parse the ``ts`` string column as a timestamp, setting unparseable values to null."""
    return user_transactions.withColumn("ts", parse_time("ts"))


def get_timestamped_transactions(user_transactions: DataFrame) -> DataFrame:
    """Parse ``ts`` as a timestamp and drop transactions where it is null or unparseable."""
    other_columns = [name for name in user_transactions.columns if name != "ts"]
    return user_transactions.select(
        *other_columns, with_pushdown_barrier({"ts": parse_time("ts")})
    ).filter(isnotnull("ts"))


def transaction_history(
    user_transactions: DataFrame, ordered: bool = False
) -> DataFrame:
    """Add a per-user running total, chronological row number and dense rank by amount to each transaction.

    Unparseable timestamps sort first, and ties are broken by ``txn_id``. Rows with a null user form one group. If
    ``ordered`` is set, the result is sorted by user and timestamp.
    """
    transactions = with_parsed_time(user_transactions).select(
        "txn_id", "user_id", "ts", "amount"
    )
    window = SlicedWindow(transactions, ["user_id"], ["ts", "txn_id"])
    ranked = window.in_other_order(["amount", "txn_id"], descending=True).dense_rank(
        transactions, "dense_rank_by_amount"
    )
    running_aggs = {"running_amount": RunningSum("amount"), "row_number": RowNumber()}
    history = window.accumulate(ranked, running_aggs, contributing=transactions)
    history = history.select(
        *transactions.columns, *running_aggs, "dense_rank_by_amount"
    )
    return history.orderBy("user_id", "row_number") if ordered else history


def write_transaction_history(
    user_transactions: DataFrame, history_uri: str, top_ranked_uri: str
) -> WrittenHistory:
    """Overwrite ``history_uri`` with `transaction_history` and ``top_ranked_uri`` with each user's rank-1 rows."""
    history = write_parquet(transaction_history(user_transactions), history_uri)
    return WrittenHistory(
        history,
        write_parquet(history.filter(col("dense_rank_by_amount") == 1), top_ranked_uri),
    )


def user_transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its per-user running total, row number and rank."""
    return transaction_history(load(spark, data_dir, "user_transactions"))


def largest_transactions(
    user_transactions: DataFrame, ranks: int = 1, ordered: bool = False
) -> DataFrame:
    """Return the transactions with each user's top ``ranks`` distinct amounts, including ties.

    If ``ordered`` is set, the result is sorted by user and descending amount.
    """
    transactions = user_transactions.select("txn_id", "user_id", "ts", "amount")
    top_transactions = with_parsed_time(
        top_ranked(transactions, ["user_id"], "amount", "txn_id", ranks, "rank").drop(
            "rank"
        )
    )
    return (
        top_transactions.orderBy("user_id", desc("amount"), "txn_id")
        if ordered
        else top_transactions
    )


def top_transactions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's largest transactions."""
    return largest_transactions(load(spark, data_dir, "user_transactions"))


def trailing_spend(
    user_transactions: DataFrame, span: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute each transaction's per-user rolling count and sum over ``(ts - span, ts]``, for spending limits.

    Rows without a user or a valid timestamp are dropped. Each transaction is added to the running totals at ``ts``
    and subtracted at ``ts + span``; its result is read after all deltas at ``ts`` have been applied. Unlike a sliding
    window frame, this never buffers a full window of rows for a hot key.
    """
    transactions = get_timestamped_transactions(user_transactions).filter(
        isnotnull("user_id")
    )
    ts = col("ts")
    amount = coalesce("amount", lit(0))

    def build_delta(effective_ts: Column, sign: int) -> Column:
        delta_columns = [lit(sign).alias("txns"), (amount * sign).alias("amount")]
        return struct(
            effective_ts.alias("ts"), lit(sign == 0).alias("reads"), *delta_columns
        )

    deltas = transactions.select(
        "txn_id",
        "user_id",
        inline(
            array(build_delta(ts, 1), build_delta(ts, 0), build_delta(ts + span, -1))
        ),
    )
    running_aggs = {
        "week_txns": RunningSum("txns"),
        "week_amount": RunningSum("amount"),
    }
    window = SlicedWindow(deltas, ["user_id"], ["ts", "reads", "txn_id"])
    return (
        window.accumulate(deltas, running_aggs)
        .filter(col("reads"))
        .select("txn_id", "user_id", "ts", *running_aggs)
    )


def trailing_week_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped transaction with its user's rolling seven-day count and sum."""
    return trailing_spend(load(spark, data_dir, "user_transactions"))


def attribute_transactions(
    user_transactions: DataFrame,
    user_events: DataFrame,
    event_kinds: DataFrame,
    categories: Sequence[str] = ("browse", "find"),
    within: timedelta = timedelta(hours=24),
) -> DataFrame:
    """As-of join each transaction to the user's latest event in ``categories`` at most ``within`` earlier, if any."""
    event_types = event_kinds.filter(col("category").isin(*categories)).select(
        "event_type"
    )
    timestamped_events = user_events.select(
        "user_id", "event_id", "event_type", "event_ts"
    ).filter(isnotnull("event_ts"))
    candidates = enrich(
        timestamped_events, event_types, "event_type", "left_semi", small_lookup=True
    ).select(*timestamped_events.columns)
    transactions = with_parsed_time(user_transactions).select(
        "txn_id", "user_id", "amount", "ts"
    )
    matched = as_of_join(
        transactions,
        candidates,
        "user_id",
        "ts",
        "event_ts",
        ["event_id", "event_type"],
        within,
    )
    return matched.select("txn_id", "user_id", "amount", f"{MATCH_COLUMN}.*")


def last_event_before_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the browse or search event it is attributed to (last-touch attribution)."""
    return attribute_transactions(
        *read_tables(spark, data_dir, "user_transactions", "user_events", "event_kinds")
    )
