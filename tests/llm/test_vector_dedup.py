from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.common.arrays import matrix_rows
from millrace.llm.projection_passes import (
    NO_CLUSTER,
    ProjectionPasses,
    estimate_required_passes,
)
from millrace.llm.vector_dedup import near_duplicate_vectors
from millrace.plans.lineage import Workspace
from tests.llm.support import (
    VECTOR_SCHEMA,
    create_df,
    compute_component_labels,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset


def l2_normalise(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_cosines(rng, centres, cosines):
    """Generate random vectors with the given cosine similarities to their centres."""
    orthogonal = rng.standard_normal((len(cosines), centres.shape[-1]))
    orthogonal = l2_normalise(
        orthogonal - (orthogonal * centres).sum(axis=1, keepdims=True) * centres
    )
    return cosines[:, None] * centres + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal


def brute_force(matrix):
    unit_vectors = l2_normalise(matrix.astype(np.float32).astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    labels = compute_component_labels(len(matrix), np.argwhere(adjacency))
    return [
        (vec_id, degree, labels[vec_id], vec_id == labels[vec_id])
        for vec_id, degree in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize("setting", ["plain", "strained"])
def test_duplicates_chains_and_clusters_larger_than_window_match_brute_force(
    spark, strained, setting
):
    session, block_rows = (spark, 1024) if setting == "plain" else (strained, 16)
    rng = np.random.default_rng(1)
    random_vectors = l2_normalise(rng.standard_normal((300, 32)))
    cluster = make_vectors_at_cosines(
        rng, random_vectors[0], rng.uniform(0.94, 0.999, 300)
    )
    angles = np.arange(12)[:, None] * 0.3
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    duplicates = [
        np.repeat(random_vectors[1:2], 200, axis=0),
        np.repeat(cluster[:5], 3, axis=0),
        8 * random_vectors[1:9],
    ]
    matrix = rng.permutation(
        np.concatenate([random_vectors, cluster, chain, *duplicates])
    )
    vectors = with_conflicting_columns(
        create_df(session, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    )
    assert to_multiset(
        near_duplicate_vectors(vectors, block_rows=block_rows)
    ) == to_multiset(brute_force(matrix))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalise(rng.standard_normal((3000, 64)))
    matrix = np.concatenate(
        [
            centres,
            make_vectors_at_cosines(rng, centres, np.repeat([0.9001, 0.8999], 1500)),
        ]
    )
    rows = (
        near_duplicate_vectors(
            create_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
        )
        .filter("n_links > 0")
        .collect()
    )
    assert all(row.vec_id % 3000 == row.component_id < 1500 for row in rows)
    assert len(rows) / 3000 >= 0.98


def test_high_recall_in_dense_region_where_non_matches_fill_windows(spark):
    rng = np.random.default_rng(4)
    matrix = make_vectors_at_cosines(
        rng, l2_normalise(rng.standard_normal(64)), np.full(3000, 0.82**0.5)
    )
    expected = brute_force(matrix)
    actual = sorted(
        near_duplicate_vectors(
            create_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA), block_rows=256
        ).collect()
    )
    assert all(
        row.n_links <= degree
        for row, (_, degree, _, _) in zip(actual, expected, strict=True)
    )
    assert (
        sum(row.n_links for row in actual)
        >= 0.99 * sum(degree for _, degree, _, _ in expected)
        > 500
    )


def test_cluster_boundary_and_adjacent_cluster_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centre = l2_normalise(rng.standard_normal(64))
    cluster = make_vectors_at_cosines(rng, centre, np.full(1500, 0.985))
    boundary = make_vectors_at_cosines(rng, centre, rng.uniform(0.88, 0.92, 150))
    adjacent_cluster = make_vectors_at_cosines(
        rng,
        make_vectors_at_cosines(rng, centre, np.array([0.88]))[0],
        np.full(100, 0.995),
    )
    matrix = rng.permutation(
        np.concatenate(
            [cluster, boundary, adjacent_cluster, cluster[:20], boundary[:20]]
        )
    )
    vectors = create_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    assert to_multiset(near_duplicate_vectors(vectors, block_rows=128)) == to_multiset(
        brute_force(matrix)
    )


def build_sorted_keys(passes, matrix, cluster_ids):
    keys = pa.RecordBatch.from_struct_array(
        passes.keys(range(1), matrix_rows(matrix)).values
    )
    indices = np.arange(len(matrix))
    batch = keys.append_column("node", pa.array(indices)).append_column(
        "crowd", pa.array(cluster_ids)
    )
    return batch.sort_by("high").append_column("position", pa.array(indices))


def collect_candidate_pairs(passes, keys, batch_rows):
    batches = (
        keys.slice(start, batch_rows) for start in range(0, len(keys), batch_rows)
    )
    return sorted(
        (row["node"], row["other"])
        for batch in passes.propose(batches)
        for row in batch.to_pylist()
    )


def test_projection_keys_prune_nearly_all_unrelated_neighbours():
    passes = ProjectionPasses(5000, 0.9, 32)
    matrix = np.random.default_rng(3).standard_normal((5000, 64))
    pairs = collect_candidate_pairs(
        passes, build_sorted_keys(passes, matrix, [NO_CLUSTER] * 5000), 5000
    )
    assert sum(a != b for a, b in pairs) < 50


@pytest.mark.parametrize("batch_rows", [1, 3, 4, 5, 100])
def test_windows_span_batches_and_skip_intra_cluster_pairs(batch_rows):
    passes = ProjectionPasses(20, 0.9, 4)
    cluster_ids = [NO_CLUSTER] * 6 + [7] * 7 + [8] * 7
    window_pairs = [
        (a, b)
        for a in range(20)
        for b in range(a + 1, min(a + 5, 20))
        if not NO_CLUSTER != cluster_ids[a] == cluster_ids[b]
    ]
    boundary_markers = [(a, a) for a in [*range(4), *range(16, 20)]]
    assert collect_candidate_pairs(
        passes, build_sorted_keys(passes, np.ones((20, 8)), cluster_ids), batch_rows
    ) == sorted(window_pairs + boundary_markers)


@pytest.mark.parametrize("ranges", [3, 25])
def test_windows_span_range_partitions_of_any_size(spark, ranges):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", ranges)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    columns = [
        "id AS node",
        "id AS digest",
        "array(id + 1d, 0d) AS embedding",
        f"{NO_CLUSTER}L AS crowd",
    ]
    with Workspace(session) as workspace:
        pairs = ProjectionPasses(100, 0.9, 8).linked_pairs(
            session.range(100).selectExpr(*columns), range(1), workspace
        )
        assert pairs.distinct().count() == sum(100 - gap for gap in range(1, 9))


@pytest.mark.parametrize("batch_rows", [1, 7, 2000])
def test_overflow_returns_boundary_runs_oversized_runs_and_similar_keys_beyond_window(
    batch_rows,
):
    pass_ids = np.repeat(range(5), [3, 20, 1100, 20, 2])
    high, low = np.random.default_rng(5).integers(-(2**63), 2**63, (2, len(pass_ids)))
    for a, b in [(4, 9), (10, 14), (22, 23), (1123, 1142)]:
        high[b], low[b] = high[a], low[a]
    columns = {
        "pass": pass_ids,
        "high": high,
        "low": low,
        "node": range(1145),
        "crowd": [NO_CLUSTER] * 1145,
    }
    batches = ProjectionPasses(7, 0.9, 4).overflow(
        pa.table(columns).to_batches(batch_rows)
    )
    actual = [node for batch in batches for node in batch["node"].to_pylist()]
    assert actual == [0, 1, 2, 4, 9, *range(23, 1123), 1123, 1142, 1143, 1144]


def test_larger_tables_require_more_passes():
    assert [
        estimate_required_passes(num_rows, 0.9, 32, 0.995)
        for num_rows in (0, 32, 10_000, 1_000_000)
    ] == [1, 1, 17, 52]


def test_edge_case_vectors_and_ids(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [inf, 1]] * 2
    rows = [
        (20, [1, 0]),
        (20, [1, 0]),
        (None, [3e38, 0]),
        (21, [1e-44, -0.0]),
        (22, [1, 0, 0]),
        (None, [0, 1]),
    ]
    expected = [(20, 3, 20, True)] * 2 + [
        (None, 3, 20, False),
        (21, 3, 20, False),
        (22, 0, 22, True),
    ]
    expected += [(None, 0, None, True)] + [
        (vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))
    ]
    assert to_multiset(
        near_duplicate_vectors(
            create_df(spark, [*enumerate(invalid_vectors), *rows], VECTOR_SCHEMA)
        )
    ) == to_multiset(expected)


def test_empty_input(spark):
    assert near_duplicate_vectors(create_df(spark, [], VECTOR_SCHEMA)).collect() == []
