from math import floor, inf, nan

import numpy as np
import pytest

from millrace.llm.block_search import BlockIndex, quantise, top_inner_products
from tests.llm.support import VECTOR_SCHEMA, create_df, with_conflicting_columns
from tests.support.frames import to_multiset


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        )


def flatten_search_results(query_ids, top_k):
    ranks = range(1, top_k.ids.shape[1] + 1)
    query_results = zip(query_ids.tolist(), top_k.ids.tolist(), top_k.scores.tolist())
    return [
        (query_id, *hit)
        for query_id, ids, scores in query_results
        for hit in zip(ranks, ids, scores)
    ]


@pytest.mark.parametrize(
    "sizes", [{}, {"block_rows": 4, "shard_rows": 70, "batch_queries": 9}]
)
def test_ranking_matches_brute_force_with_ties_and_duplicates(spark, sizes):
    rng = np.random.default_rng(3)
    matrix = rng.permutation(
        np.concatenate([rng.integers(-5, 6, (300, 4)) / 128, np.full((150, 4), 1 / 32)])
    )
    rows = [(index - 40, vector) for index, vector in enumerate(matrix.tolist())]
    rows += [rows[0], (rows[1][0], [1, 1, 1, 1]), (1000, [0.5]), (1001, [])]
    vectors_df = quantise(
        with_conflicting_columns(create_df(spark, rows, VECTOR_SCHEMA)), 64
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, **sizes
    )
    candidates = [
        (vec_id, [floor(64 * value) for value in vector]) for vec_id, vector in rows
    ]
    assert to_multiset(result_df) == to_multiset(
        brute_force([row for row in candidates if row[0] % 20 == 0], candidates, 20)
    )


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(4)
    ids = np.arange(3200)
    vectors = np.repeat(rng.integers(-50, 50, (100, 16)), 32, axis=0) + rng.integers(
        -3, 4, (3200, 16)
    )
    top_k = BlockIndex(ids, vectors, 32).search(ids[::160], vectors[::160], 10)
    rows = list(enumerate(vectors.tolist()))
    assert flatten_search_results(ids[::160], top_k) == list(
        brute_force(rows[::160], rows, 10)
    )
    assert top_k.blocks_scored < 0.05 * 20 * 100


def test_scores_beyond_double_precision_stay_exact():
    ids = np.arange(60)
    vectors = 2**29 + np.random.default_rng(5).integers(-2, 3, (60, 4))
    rows = list(enumerate(vectors.tolist()))
    assert flatten_search_results(
        ids, BlockIndex(ids, vectors, 2).search(ids, vectors, 3)
    ) == list(brute_force(rows, rows, 3))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1, -0.01]),
        (1, [0, 0]),
        (2, None),
        (3, [nan, 1]),
        (4, [inf, 1]),
        (5, [None, 1]),
        (6, [1e30, 1]),
    ]
    vectors_df = quantise(
        create_df(spark, [*rows, (None, [1, 1]), (7, [-0.5, 1])], VECTOR_SCHEMA), 64
    )
    result_df = top_inner_products(vectors_df.filter("vec_id % 2 = 0"), vectors_df, 20)
    assert to_multiset(result_df) == to_multiset([(0, 1, 1, 0), (0, 2, 7, -2112)])


def test_returns_no_rows_for_empty_input_or_self_match(spark):
    single_row_df, empty_df = (
        quantise(create_df(spark, rows, VECTOR_SCHEMA), 64)
        for rows in ([(1, [1.0])], [])
    )
    for queries_df, candidates_df in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, candidates_df, 3).collect() == []
