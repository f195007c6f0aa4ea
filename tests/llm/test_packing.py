from collections import defaultdict
from itertools import accumulate, chain
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from millrace.llm import corpus
from millrace.llm.bin_completion import best_fit_decreasing, lower_bound, pack_lengths
from millrace.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_to_sequences,
)
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset


def compute_optimal_bin_count(lengths, capacity):
    """Return the minimum bin count by dynamic programming, tracking (bin count, minimum last-bin load) per subset."""
    dp = [(1, 0)]
    for subset in range(1, 1 << len(lengths)):
        transitions = [
            (dp[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        ]
        dp.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in transitions
            )
        )
    return dp[-1][0]


def assert_valid_packing(bins, lengths, capacity):
    assert sorted(chain(*bins)) == sorted(lengths) and max(map(sum, bins)) <= capacity


def test_packs_small_inputs_optimally_even_when_best_fit_is_suboptimal():
    rng, num_improved = Random(4), 0
    for _ in range(400):
        capacity = rng.choice([1, 11, 20, 61, 100])
        low, high = rng.choice([(0, capacity), (capacity // 6, capacity // 2 + 1)])
        lengths = [rng.randint(low + 1, high) for _ in range(9)]
        if capacity > 20 and rng.random() < 0.5:
            pairs = [
                rng.choices(range(capacity // 5, capacity // 2), k=2) for _ in range(3)
            ]
            lengths = [
                length
                for pair in pairs
                for length in (*pair, capacity - sum(pair) - rng.randint(0, 1))
            ]
        bins = pack_lengths(lengths, capacity, max_steps=100_000)
        assert_valid_packing(bins, lengths, capacity)
        assert (
            lower_bound(lengths, capacity)
            <= len(bins)
            == compute_optimal_bin_count(lengths, capacity)
        )
        num_improved += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert num_improved >= 10


def test_search_improves_best_fit_worst_case_and_falls_back_at_step_limit():
    lengths = [1030] * 600 + [524] * 600 + [518] * 600 + [500] * 1200
    assert len(pack_lengths(lengths, 2048, max_steps=100_000)) == 900
    fallback_bins = pack_lengths(lengths, 2048, max_steps=50)
    assert_valid_packing(fallback_bins, lengths, 2048)
    assert len(fallback_bins) == len(best_fit_decreasing(lengths, 2048)) == 1100


def test_finds_bin_completion_late_in_search_order_with_many_distinct_lengths():
    lengths = [190, 194, 201, 204, 204, 206, 209, 212, 213, 215, 218, 219, 222, 224]
    lengths += [225, 227, 233, 236, 238, 240, 249, 251, 255, 256, 257, 258, 288]
    bins = pack_lengths(lengths, 2048, max_steps=200_000)
    assert_valid_packing(bins, lengths, 2048)
    assert len(bins) == 3


@pytest.mark.parametrize("shard_pieces", [10_000, 100])
def test_sequences_contain_every_token_once_without_gaps(spark, shard_pieces):
    vocabulary_uri = corpus.vocabulary_uri(corpus.WORD_VOCABULARY)
    capacity = 256
    pieces_df = split_into_pieces(
        with_conflicting_columns(create_df(spark, make_edge_case_documents())),
        vocabulary_uri,
        capacity,
    )
    assigned_df = assign_to_sequences(
        pieces_df.withColumns({"offset": lit("clash"), "key": lit(1)}),
        capacity,
        shard_pieces,
    )

    reference_tokenizer = Tokenizer.from_file(vocabulary_uri)
    expected = []
    for doc_id, text in make_edge_case_documents():
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        expected += [
            (doc_id, start // capacity, start, *ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        ]
    tokens = {
        row.sequence_id: np.frombuffer(row.tokens, "<u4")
        for row in assemble_sequences(assigned_df).collect()
    }
    rows = assigned_df.orderBy("offset").collect()
    lengths = defaultdict(list)
    actual = [
        (
            r.doc_id,
            r.piece,
            r.start,
            *tokens[r.sequence_id][r.offset : r.offset + r.length],
        )
        for r in rows
    ]
    assert to_multiset(actual) == to_multiset(expected)

    for row in rows:
        assert row.offset == sum(lengths[row.sequence_id])
        lengths[row.sequence_id].append(row.length)
    assert (
        max(map(len, tokens.values()))
        == capacity
        == max(max(accumulate(piece_lengths)) for piece_lengths in lengths.values())
    )
    assert (
        len(tokens)
        <= lower_bound([row.length for row in rows], capacity)
        + 1
        + len(rows) // shard_pieces
    )


def test_empty_input_returns_no_sequences(spark):
    pieces_df = split_into_pieces(
        create_df(spark, []), corpus.vocabulary_uri(corpus.WORD_VOCABULARY), 8
    )
    assert assemble_sequences(assign_to_sequences(pieces_df, 8)).collect() == []


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(PythonException, match="1 to 8 tokens"):
        assign_to_sequences(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "9 AS length"), 8
        )
