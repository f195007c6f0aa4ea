"""Connected components of verified edges, computed by iteratively contracting edge groups of bounded size."""

from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from millrace.llm.common.arrays import mix64
from millrace.llm.common.workers import Batches, map_groups
from millrace.operators.joins import enrich
from millrace.plans.lineage import Workspace
from millrace.sources.tables import empty_table

EDGES = "a bigint, b bigint"
EDGES_PER_GROUP = 250_000


def label_components(
    edges: DataFrame, workspace: Workspace, edges_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Map each ``node`` of the materialised edges ``(a, b)`` to its ``component``, identified by one of its nodes.

    Each iteration hash-partitions the edges into groups, so high-degree nodes do not cause skew. For each node, a
    group proposes the connected node with the lowest random rank, and the node merges into its lowest-ranked proposal.
    This shrinks any graph by a constant factor per iteration. Every iteration is materialised, so losing an executor
    recomputes at most one.
    """
    merges = []
    while num_edges := edges.count():
        num_groups = ceil(num_edges / edges_per_group)
        grouped_df = edges.withColumn(
            "group", pmod(xxhash64("a", "b"), lit(num_groups))
        )
        propose = partial(_propose_merges, seed=len(merges))
        proposals_df = map_groups(
            grouped_df, ["group"], propose, "node bigint, component bigint, rank bigint"
        )
        merges.append(
            workspace.materialise(
                proposals_df.groupBy("node").agg(
                    min_by("component", "rank").alias("component")
                )
            )
        )
        if num_groups == 1:
            break
        contracted_df = _relabel(
            _relabel(edges, "a", merges[-1], edges), "b", merges[-1], edges
        ).filter("a != b")
        edges = workspace.materialise(
            contracted_df.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
    labels_df = (
        merges.pop()
        if merges
        else empty_table(edges.sparkSession, "node bigint, component bigint")
    )
    for merge_df in reversed(merges):
        labels_df = workspace.materialise(
            _relabel(merge_df, "component", labels_df, merge_df)
        )
    return labels_df


def _relabel(
    df: DataFrame, column: str, mapping_df: DataFrame, like: DataFrame
) -> DataFrame:
    lookup_df = mapping_df.select(
        col("node").alias(column), col("component").alias("merged")
    )
    joined_df = enrich(df, lookup_df, column, like=like)
    return joined_df.withColumn(column, coalesce("merged", column)).select(*df.columns)


def _propose_merges(edges: pa.RecordBatch, bounds: np.ndarray, seed: int) -> Batches:
    endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
    for start, stop in pairwise(bounds):
        node_ids = endpoints[:, start:stop].ravel()
        hashes = mix64(mix64(node_ids.view(np.uint64)) + np.uint64(seed)).view(np.int64)
        ranks, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = node_ids[first_indices]
        roots = _find_component_roots(len(ranks), *inverse.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "component": nodes[roots], "rank": ranks[roots]}
        )


def _find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    parent = np.arange(num_nodes)
    while (unmerged := parent[a] != parent[b]).any():
        a, b = parent[a[unmerged]], parent[b[unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent
