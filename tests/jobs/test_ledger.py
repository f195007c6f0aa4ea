from datetime import timedelta

from millrace.jobs.ledger.corrections import match_refunds
from millrace.jobs.ledger.exports import derive_and_checkpoint, export_transactions
from millrace.jobs.ledger.history import (
    largest_transactions,
    trailing_spend,
    transaction_history,
    write_transaction_history,
)
from millrace.sources.tables import load
from tests.support.frames import (
    time_at,
    to_multiset,
    list_parquet_files,
    get_query_plan,
    read_parquet_rows,
    create_table_df,
)


def make_transactions(spark, rows):
    """Build transactions from ``(user_id, minutes, amount)`` tuples, with IDs from 1."""
    timestamped_rows = [
        (user_id, None if minutes is None else str(time_at(minutes=minutes)), amount)
        for user_id, minutes, amount in rows
    ]
    transaction_rows = [
        (txn_id, *row) for txn_id, row in enumerate(timestamped_rows, 1)
    ]
    return create_table_df(
        spark, "user_transactions", "txn_id user_id ts amount", transaction_rows
    )


def test_ordered_history_has_running_totals_and_ranks(spark):
    transactions_df = make_transactions(
        spark, [(2, 0, 4), (1, 60, 8), (1, 0, 12), (1, 60, 12), (1, None, None)]
    )
    history_rows = transaction_history(transactions_df, ordered=True).collect()
    actual = [
        (row.txn_id, row.running_amount, row.row_number, row.dense_rank_by_amount)
        for row in history_rows
    ]
    assert actual == [
        (5, None, 1, 3),
        (3, 12, 2, 1),
        (2, 20, 3, 2),
        (4, 32, 4, 1),
        (1, 4, 1, 1),
    ]


def test_history_windows_share_one_shuffle_without_skew(spark, data_dirs):
    assert (
        get_query_plan(
            transaction_history(load(spark, data_dirs["sample"], "user_transactions"))
        ).count("Exchange")
        == 1
    )


def test_top_ranked_history_rows_match_largest_transactions(strained, data_dirs, at):
    transactions_df = load(strained, data_dirs["odd"], "user_transactions")
    largest_df = largest_transactions(transactions_df)
    outputs = write_transaction_history(transactions_df, at("history"), at("top"))
    assert to_multiset(outputs.top_ranked.select(*largest_df.columns)) == to_multiset(
        largest_df
    )


def test_largest_transactions_keep_ties_and_users_without_amounts(spark):
    transactions_df = make_transactions(
        spark, [(1, 0, 5), (1, 0, 9), (1, 0, 9), (1, 0, 1), (None, 0, None)]
    )
    assert [
        row.txn_id
        for row in largest_transactions(
            transactions_df, ranks=2, ordered=True
        ).collect()
    ] == [5, 2, 3, 1]


def test_trailing_window_includes_ties_and_excludes_lower_bound(spark):
    spend_df = trailing_spend(
        make_transactions(spark, [(1, 0, 1), (1, 59, 10), (1, 60, 100), (1, 60, None)]),
        timedelta(hours=1),
    )
    assert to_multiset(spend_df.drop("user_id", "ts")) == to_multiset(
        [(1, 1, 1), (2, 2, 11), (3, 3, 110), (4, 3, 110)]
    )


def test_payment_covers_at_most_one_refund(spark):
    refunds_df = match_refunds(
        make_transactions(spark, [(1, 5, -9), (1, 5, 9), (1, 6, -9), (2, 7, -9)])
    )
    expected = [(1, 2, True), (3, 2, False), (4, None, False)]
    assert to_multiset(
        refunds_df.select("txn_id", "payment_txn_id", "is_covered")
    ) == to_multiset(expected)


def test_unmatched_refunds_are_reported_and_do_not_consume_later_payments(spark):
    rows = [
        (1, 1, -9),
        (1, 2, 9),
        (1, 3, -9),
        (None, 1, 9),
        (None, 2, -9),
        (2, None, 9),
        (2, 1, 9),
        (2, None, -9),
    ]
    expected = [(1, None, False), (3, 2, True), (5, None, False), (8, None, False)]
    assert to_multiset(
        match_refunds(make_transactions(spark, rows)).select(
            "txn_id", "payment_txn_id", "is_covered"
        )
    ) == to_multiset(expected)


def test_export_is_globally_sorted_across_balanced_files(strained, data_dirs, at):
    strained.conf.set("spark.sql.adaptive.enabled", "false")
    strained.conf.set("spark.sql.shuffle.partitions", 10)
    export_transactions(
        load(strained, data_dirs["odd"], "user_transactions"), at("export")
    )
    rows = read_parquet_rows(list_parquet_files(at("export")))
    sort_keys = [
        (user_id is not None, user_id or 0, amount is None, -(amount or 0), txn_id)
        for txn_id, user_id, _, amount in rows
    ]
    assert sort_keys == sorted(sort_keys)
    assert (
        max(len(read_parquet_rows([path])) for path in list_parquet_files(at("export")))
        < len(rows) / 5
    )


def test_derived_columns_are_read_from_checkpoint_and_preserve_sign(spark, at):
    transactions_df = create_table_df(
        spark, "user_transactions", "txn_id", [(-9,), (-2,), (5,), (2**63 - 1,)]
    )
    derived_df = derive_and_checkpoint(transactions_df, at("checkpoints"), columns=3)
    assert to_multiset(derived_df) == to_multiset(
        [
            (-9, -2, -1, 0, 4),
            (-2, -2, -1, 0, 4),
            (5, 5, 6, 0, 4),
            (2**63 - 1, 0, 1, 2, 4),
        ]
    )
    assert "%" not in get_query_plan(derived_df) and all(
        at("checkpoints") in path for path in derived_df.inputFiles()
    )
