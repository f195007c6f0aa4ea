"""Graph traversal to any depth, in a number of iterations that is logarithmic in the graph size.

Every iteration is materialised to shared storage. This truncates lineage, and a lost executor costs at most one
iteration.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from millrace.operators.joins import enrich
from millrace.plans.lineage import Workspace, materialise
from millrace.plans.sizing import is_auto_broadcastable


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node that an edge ``(a, b)`` connects to another node.

    Each component is labelled with one of its nodes. Each iteration merges nodes into randomly ranked neighbours, which
    contracts chains as fast as stars (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with Workspace(edges.sparkSession) as merge_workspace, Workspace(
        edges.sparkSession
    ) as edge_workspace:
        edges = edge_workspace.materialise(_deduplicate_edges(edges))
        merges = []
        for seed in count():
            targets = _select_merge_targets(edges, seed)
            if not is_auto_broadcastable(targets):
                targets = edge_workspace.materialise(targets)
            merges.append(
                merge_workspace.materialise(_apply_merges(targets, targets, "target"))
            )
            edges = edge_workspace.materialise(
                _deduplicate_edges(_apply_merges(edges, merges[-1], "a", "b"))
            )
            edge_workspace.keep_latest(1)
            if edges.isEmpty():
                break
        return materialise(
            _compose_merges(merges, merge_workspace).withColumnRenamed(
                "target", "component"
            )
        )


def _compose_merges(merges: Sequence[DataFrame], workspace: Workspace) -> DataFrame:
    """Map each node of the first iteration to its final merge target.

    Composing in reverse order joins each large mapping only once. Small mappings need no intermediate table.
    """

    def compose(mappings: Sequence[DataFrame]) -> DataFrame:
        return reduce(
            lambda acc, mapping: _apply_merges(acc, mapping, "target"), mappings
        )

    pending: list[DataFrame] = []
    for merge in reversed(merges[1:]):
        pending.insert(0, merge)
        if not is_auto_broadcastable(merge):
            pending = [workspace.materialise(compose(pending))]
    return compose([merges[0], *pending])


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Select each ``node``'s merge ``target``: the node with the lowest hash among itself and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("target")
    )
    return candidates.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("target")
    )


def _apply_merges(df: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in ``columns`` by its merge target, if it has one."""
    remapped_df = df
    for column in columns:
        lookup = merges.select(
            col("node").alias(column), col("target").alias("_merged")
        )
        joined_df = enrich(remapped_df, lookup, column, like=df)
        remapped_df = joined_df.withColumn(column, coalesce("_merged", column)).select(
            *df.columns
        )
    return remapped_df


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for every node whose parent chain ends at a root.

    ``links`` has one row per ``node`` with its ``parent``. A root is a node whose parent is null or not a known node.
    Nodes that are on a cycle, or lead into one, are excluded. Pointer jumping doubles the distance each unresolved
    node covers per iteration. Depths along a chain are contiguous, so once an iteration resolves no new node, the
    remaining nodes can never be resolved.
    """
    with Workspace(links.sparkSession) as workspace:
        parents = links.select(
            col("node").alias("parent"), lit(True).alias("_has_parent")
        )
        is_root = isnull("_has_parent")
        state = workspace.materialise(
            enrich(links, parents, "parent").select(
                "node",
                when(is_root, col("node")).otherwise(col("parent")).alias("ancestor"),
                when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
                is_root.alias("arrived"),
            )
        )
        previous_count = None
        while (unresolved_count := state.filter(~col("arrived")).count()) not in (
            0,
            previous_count,
        ):
            state, previous_count = (
                workspace.materialise(_jump_pointers(state)),
                unresolved_count,
            )
            workspace.keep_latest(1)
        return materialise(
            state.filter(col("arrived")).select(
                "node", col("ancestor").alias("root"), "depth"
            )
        )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Point every unresolved node at its ancestor's ancestor."""
    ancestor_lookup = state.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "arrived").alias("next"),
    )
    updated_df = enrich(
        state.filter(~col("arrived")), ancestor_lookup, "ancestor", "inner"
    ).select(
        "node",
        "next.ancestor",
        (col("depth") + col("next.depth")).alias("depth"),
        "next.arrived",
    )
    return state.filter(col("arrived")).unionByName(updated_df)
