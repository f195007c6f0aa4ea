"""Evaluate near-duplicate candidate pairs within tiles: filter on sketches, then verify on full shingle sets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from millrace.llm.common.arrays import padded_matrix
from millrace.llm.common.tiles import TILE
from millrace.llm.common.workers import Batches
from millrace.llm.shingles import Similarity


def with_plausible_partner(
    similarity: Similarity, members: pa.RecordBatch, bounds: np.ndarray
) -> Batches:
    """Yield the members whose sketches allow a match with a member of another component."""
    has_candidate = np.zeros(len(members), bool)
    for a, b in _iter_candidate_pairs(similarity, members, bounds):
        has_candidate[a] = has_candidate[b] = True
    yield members.filter(has_candidate)


def confirmed_edges(
    similarity: Similarity, members: pa.RecordBatch, bounds: np.ndarray
) -> Batches:
    """Yield edges between the components of matching members, using union-find to skip already connected pairs."""
    shingle_sets = similarity.sets(members["text"])
    component = members["component"].to_pylist()
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node)) is not None:
            parents[node] = node = parents.get(parent, parent)
        return node

    for left_rows, right_rows in _iter_candidate_pairs(similarity, members, bounds):
        for a, b in zip(left_rows.tolist(), right_rows.tolist()):
            root_a = find_root(component[a])
            root_b = find_root(component[b])
            if root_a != root_b and similarity.links(shingle_sets[a], shingle_sets[b]):
                parents[max(root_a, root_b)] = min(root_a, root_b)
    endpoints = [
        pa.array(nodes, pa.int64()) for nodes in (parents.keys(), parents.values())
    ]
    yield pa.record_batch(endpoints, names=["a", "b"])


def _iter_candidate_pairs(
    similarity: Similarity, members: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the pairs that are assigned to each tile and pass the sketch filter.

    Two nodes may collide in several LSH tables, so each pair is assigned to the first such table only.
    """
    table, component, block = (
        members[name].to_numpy() for name in ("table", "component", "block")
    )
    sizes = members["n_shingles"].to_numpy()
    is_diagonal_tile = np.equal(*[members[name].to_numpy() for name in TILE])
    half_keys = padded_matrix(members["halves"], np.int32).reshape(len(members), 2, -1)
    parity = padded_matrix(members["parity"], np.int64).view(np.uint64)
    rows = np.arange(len(members))
    rows_after = np.repeat(bounds[1:], np.diff(bounds)) - rows - 1
    for offset in range(1, rows_after.max() + 1):
        rows = rows[rows_after[rows] >= offset]
        a, b = rows, rows + offset
        needs_comparison = (component[a] != component[b]) & (
            is_diagonal_tile[a] | (block[a] != block[b])
        )
        a = a[
            needs_comparison
            & similarity.allows(np.abs(sizes[a] - sizes[b]), sizes[a] + sizes[b])
        ]
        hamming_distance = np.bitwise_count(parity[a] ^ parity[a + offset]).sum(
            axis=1, dtype=np.int64
        )
        a = a[similarity.allows(hamming_distance, sizes[a] + sizes[a + offset])]
        left, right = (half_keys[a] == half_keys[a + offset]).argmax(axis=2).T
        a = a[left * similarity.collection_size + right == table[a]]
        yield a, a + offset
