"""Near-duplicate vector grouping using sorted projection passes.

The verified pairs from all passes of `millrace.llm.projection_passes` are unioned. Identical vectors are deduplicated
first. Key runs that overflow a window are compared in tiles, so the probability of finding a pair does not depend on
the surrounding vectors.

A vector with at least ``window`` edges may have more than the windows found. The edges of these high-degree vectors
are therefore counted exactly, without materialising them. The high-degree vectors of a component form a cluster: those
within half the threshold angle of its centre are all linked to each other, and the rest are compared in tiles. Each
cluster is also compared in tiles with its boundary (every other vector within the cluster radius plus the threshold
angle of the centre), and any components this connects are merged. The first few passes detect the large clusters, so
the many later passes can skip pairs inside them.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from math import acos, cos, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    first,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millrace.functions.columns import sum_or_zero
from millrace.llm.common.components import EDGES, label_components
from millrace.llm.common.frames import is_finite_vector
from millrace.llm.common.tiles import TILE, replicate_to_tiles, tiled
from millrace.llm.common.workers import Batches, make_arrow_udf, map_groups
from millrace.llm.projection_passes import (
    NO_CLUSTER,
    ROWS_PER_CHUNK,
    ScaledVectors,
    ProjectionPasses,
    estimate_required_passes,
)
from millrace.operators.joins import enrich, prefilter_by_keys
from millrace.plans.lineage import Workspace, materialise

_CLUSTER_DETECTION_PASSES = 3
_ROUNDING, _ANGLE_ROUNDING = 1e-9, 1e-6


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    window: int = 32,
    recall: float = 0.995,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at least
    ``min_cosine``. ``component_id`` is the smallest id in the row's connected component. The number of passes is
    derived from the table size and ``recall``.

    Vectors that are null, empty, zero or contain non-finite values are never linked, nor are vectors of different
    lengths. Every input row gets a result, including duplicates and rows with a null id. A component with only null
    ids has a null ``component_id``, and its rows are kept. Other columns are ignored, and empty input gives empty
    output.
    """
    embedding = col("embedding")
    digest = struct(
        xxhash64(embedding).alias("low"),
        xxhash64(size(embedding), embedding).alias("high"),
    )
    hashed_df = vectors.select("vec_id", "embedding", digest.alias("digest"))
    valid_df = hashed_df.filter(
        is_finite_vector(embedding) & exists(embedding, lambda value: value != 0)
    )
    distinct_df = valid_df.groupBy("digest").agg(
        first(embedding).alias("embedding"),
        F.min("vec_id").alias("first_id"),
        count("*").alias("copies"),
    )
    with Workspace(vectors.sparkSession) as workspace:
        nodes = workspace.materialise(
            distinct_df.withColumn("node", monotonically_increasing_id())
        )
        passes = ProjectionPasses(nodes.count(), min_cosine, window, seed)
        edges = _find_verified_edges(nodes, passes, recall, block_rows, workspace)
        results = nodes.filter("copies > 1").selectExpr(
            "digest", "copies - 1 AS n_links", "first_id AS component_id"
        )
        if not edges.isEmpty():
            linked_df = results.unionByName(
                _summarise_linked_nodes(
                    nodes, edges, min_cosine, window, block_rows, workspace
                )
            )
            results = linked_df.groupBy("digest").agg(
                F.sum("n_links").alias("n_links"),
                F.min("component_id").alias("component_id"),
            )
        component_id = coalesce("component_id", "vec_id")
        return materialise(
            enrich(hashed_df.drop("embedding"), results, "digest").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                col("vec_id").eqNullSafe(component_id).alias("kept"),
            )
        )


def _find_verified_edges(
    nodes: DataFrame,
    passes: ProjectionPasses,
    recall: float,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the distinct verified edges from all passes. Later passes skip edges within a known cluster."""
    pass_ids = range(
        estimate_required_passes(
            passes.vectors, passes.min_cosine, passes.window, recall
        )
    )
    initial_passes = pass_ids[:_CLUSTER_DETECTION_PASSES]
    later_passes = pass_ids[_CLUSTER_DETECTION_PASSES:]
    labelled_nodes = nodes.withColumn("crowd", lit(NO_CLUSTER).cast("bigint"))
    pass_edges, overflow = passes.search(labelled_nodes, initial_passes, workspace)
    edges = workspace.materialise(pass_edges.distinct())
    if later_passes:
        if not (
            high_degree_nodes := _find_high_degree_nodes(edges, passes.window)
        ).isEmpty():
            clusters = workspace.materialise(
                label_components(edges, workspace)
                .join(high_degree_nodes, "node")
                .toDF("node", "crowd")
            )
            labelled_nodes = nodes.join(clusters, "node", "left").fillna(
                {"crowd": NO_CLUSTER}
            )
        pass_edges, later_overflow = passes.search(
            labelled_nodes, later_passes, workspace
        )
        edges = workspace.materialise(edges.union(pass_edges).distinct())
        overflow = overflow.union(later_overflow)
    overflow = workspace.materialise(
        overflow.join(
            _find_high_degree_nodes(edges, passes.window), "node", "left_anti"
        )
    )
    return workspace.materialise(
        edges.union(
            _find_overflow_edges(nodes, overflow, passes, block_rows, workspace)
        ).distinct()
    )


def _find_overflow_edges(
    nodes: DataFrame,
    overflow: DataFrame,
    passes: ProjectionPasses,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Find the edges between the overflow nodes of each key run."""
    run_sizes = workspace.materialise(
        overflow.groupBy("run").agg(count("*").alias("n_open")).filter("n_open > 1")
    )
    vectors = prefilter_by_keys(
        nodes.select("node", "embedding"), overflow.select("node")
    )
    members = enrich(overflow, run_sizes, "run", "inner").join(vectors, "node")
    tiles = tiled(
        members.withColumns({"settled": lit(False), "n_settled": lit(0)}), block_rows
    )
    return map_groups(
        tiles, ["run", *TILE], partial(_find_edges_in_tiles, passes), EDGES
    )


def _find_edges_in_tiles(
    passes: ProjectionPasses, members: pa.RecordBatch, bounds: np.ndarray
) -> Batches:
    vectors = ScaledVectors(members["embedding"])
    edge_chunks = []
    nodes, block, low, high = (
        members[name].to_numpy() for name in ("node", "block", *TILE)
    )
    for chunk, tile in _iter_row_chunks(bounds):
        exclusion_ids = nodes if low[tile.start] == high[tile.start] else block
        adjacency = vectors.linked(chunk, tile, passes.min_cosine) & (
            exclusion_ids[chunk, None] != exclusion_ids[tile]
        )
        # `window` edges are enough to mark a vector as high-degree; its edges are then counted, not materialised.
        over_limit = np.flatnonzero(np.count_nonzero(adjacency, axis=1) > passes.window)
        adjacency[over_limit] &= adjacency[over_limit].cumsum(axis=1) <= passes.window
        edge_chunks.append(nodes[np.argwhere(adjacency) + (chunk.start, tile.start)])
    a, b = np.sort(np.concatenate(edge_chunks), axis=1).T
    yield pa.record_batch({"a": a, "b": b})


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "other").unionByName(edges.toDF("other", "node"))


def _find_high_degree_nodes(edges: DataFrame, window: int) -> DataFrame:
    """Return each ``node`` whose degree in ``edges`` is at least ``window``."""
    return (
        _symmetrise_edges(edges)
        .groupBy("node")
        .count()
        .filter(col("count") >= window)
        .select("node")
    )


def _summarise_linked_nodes(
    nodes: DataFrame,
    edges: DataFrame,
    min_cosine: float,
    window: int,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each linked node's ``digest``, ``component_id`` and ``n_links`` (its neighbours' total row count)."""
    labels = label_components(edges, workspace)
    cluster_nodes = workspace.materialise(
        labels.join(_find_high_degree_nodes(edges, window), "node")
    )
    row_counts = prefilter_by_keys(
        nodes.select("node", "copies"), labels.select("node")
    )
    explicit_edges, exact_counts = _symmetrise_edges(edges), []
    if not cluster_nodes.isEmpty():
        explicit_edges, row_counts = (
            df.join(cluster_nodes, "node", "left_anti")
            for df in (explicit_edges, row_counts)
        )
        members, caps = _compute_cluster_caps(
            nodes, cluster_nodes, min_cosine, workspace
        )
        exact_counts.append(_count_cluster_edges(members, min_cosine, block_rows))
        if not (
            boundary_nodes := _find_boundary_nodes(
                nodes, cluster_nodes, caps, block_rows, workspace
            )
        ).isEmpty():
            boundary_counts = workspace.materialise(
                _count_boundary_edges(
                    members, boundary_nodes, min_cosine, block_rows, workspace
                )
            )
            exact_counts.append(
                boundary_counts.filter("counted").select("node", "n_links")
            )
            component_edges = (
                labels.union(boundary_counts.select("node", "component"))
                .toDF("a", "b")
                .distinct()
            )
            labels = label_components(workspace.materialise(component_edges), workspace)
    explicit_edges = explicit_edges.join(
        row_counts.toDF("other", "n_links"), "other"
    ).select("node", "n_links")
    totals = (
        reduce(lambda acc, df: acc.union(df), exact_counts, explicit_edges)
        .groupBy("node")
        .agg(F.sum("n_links"))
    )

    ids = prefilter_by_keys(
        nodes.select("node", "digest", "first_id"), labels.select("node")
    )
    linked_nodes = workspace.materialise(ids.join(labels, "node"))
    component_ids = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_nodes = enrich(linked_nodes, component_ids, "component", "inner")
    return labelled_nodes.join(totals.toDF("node", "n_links"), "node", "left").select(
        "digest", "n_links", "component_id"
    )


def _compute_cluster_caps(
    nodes: DataFrame, cluster_nodes: DataFrame, min_cosine: float, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each cluster's members and the spherical cap that contains all of their possible neighbours.

    Members within half the threshold angle of the centre are flagged ``settled``. A cap is defined by the cluster
    centre (``embedding``) and the minimum cosine similarity to it (``least``).
    """
    vectors = prefilter_by_keys(
        nodes.select("node", "embedding", "copies"), cluster_nodes.select("node")
    )
    cluster_vectors = vectors.join(cluster_nodes, "node")
    by_axis = cluster_vectors.select(
        "component", posexplode("embedding").alias("axis", "value")
    ).groupBy("component", "axis")
    mean = avg("value").cast(nodes.schema["embedding"].dataType.elementType)
    means = by_axis.agg(mean.alias("mean")).groupBy("component")
    centre = sort_array(collect_list(struct("axis", "mean")))["mean"]
    centres = workspace.materialise(means.agg(centre.alias("centre")))
    cosine = make_arrow_udf(nodes.sparkSession, _compute_centre_cosines, "double")(
        "embedding", "centre"
    )
    with_centres = enrich(
        cluster_vectors, centres, "component", "inner", like=cluster_nodes
    )
    members = workspace.materialise(
        with_centres.withColumn("cosine", cosine).drop("centre")
    )

    cap_angle = least(
        F.acos(F.min("cosine")) + acos(min_cosine) + _ANGLE_ROUNDING, lit(pi)
    )
    caps = (
        members.groupBy("component")
        .agg((F.cos(cap_angle) - _ROUNDING).alias("least"))
        .join(centres, "component")
    )
    is_central = col("cosine") > cos(acos(min_cosine) / 2) + _ROUNDING
    return members.withColumn("settled", is_central).drop(
        "cosine"
    ), caps.withColumnRenamed("centre", "embedding")


def _find_boundary_nodes(
    nodes: DataFrame,
    cluster_nodes: DataFrame,
    caps: DataFrame,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Find the vectors in each ``component``'s cap but not its cluster. ``counted`` is false if in another cluster."""
    vectors = nodes.select("node", "embedding", "copies")
    cap_centres = caps.selectExpr(
        "component AS node", "embedding", "least", "false AS guest"
    )
    combined_df = cap_centres.unionByName(
        vectors.selectExpr("node", "embedding", "0d AS least", "true AS guest")
    )
    tiles = replicate_to_tiles(
        combined_df.withColumns(
            {"n_hosts": lit(caps.count()), "n_guests": lit(nodes.count())}
        ),
        block_rows,
    )
    nodes_in_caps = map_groups(
        tiles, TILE, _find_vectors_in_caps, "node long, component long"
    )
    non_members = nodes_in_caps.join(
        cluster_nodes.toDF("node", "home"), "node", "left"
    ).filter("NOT home <=> component")
    boundary_nodes = workspace.materialise(
        non_members.selectExpr("node", "component", "home IS NULL AS counted")
    )
    return boundary_nodes.join(
        prefilter_by_keys(vectors, boundary_nodes.select("node")), "node"
    )


def _count_boundary_edges(
    members: DataFrame,
    boundary_nodes: DataFrame,
    min_cosine: float,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Count cluster-to-boundary edges at both endpoints, as ``node``, ``component``, ``counted`` and ``n_links``."""
    cluster_nodes = members.drop("settled").withColumns(
        {"counted": lit(True), "guest": lit(False)}
    )
    combined_df = cluster_nodes.unionByName(
        boundary_nodes.withColumn("guest", lit(True))
    )
    is_boundary = col("guest")
    sizes = combined_df.groupBy("component").agg(
        count_if(~is_boundary).alias("n_hosts"), count_if(is_boundary).alias("n_guests")
    )
    tiles = replicate_to_tiles(
        enrich(
            combined_df,
            workspace.materialise(sizes.filter("n_guests > 0")),
            "component",
            "inner",
        ),
        block_rows,
    )
    schema = "node long, component long, counted boolean, n_links long"
    return map_groups(
        tiles, ["component", *TILE], partial(_count_bipartite_edges, min_cosine), schema
    )


def _count_cluster_edges(
    members: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return partial ``n_links`` counts that sum to each ``node``'s exact edge count within its cluster."""
    is_central = col("settled")
    sizes = members.groupBy("component").agg(
        count_if(is_central).alias("n_settled"),
        count_if(~is_central).alias("n_open"),
        sum_or_zero(when(is_central, col("copies"))).alias("central_rows"),
    )
    members = enrich(members, sizes, "component", "inner")
    central_counts = members.filter(is_central).select(
        "node", (col("central_rows") - col("copies")).alias("n_links")
    )
    count_edges = partial(_count_edges_in_tiles, min_cosine)
    return central_counts.union(
        map_groups(
            tiled(members, block_rows),
            ["component", *TILE],
            count_edges,
            "node long, n_links long",
        )
    )


def _compute_centre_cosines(embeddings: pa.Array, centres: pa.Array) -> pa.Array:
    """Return each vector's cosine similarity to its centre, or -1 if the centre is a zero vector."""
    vectors = ScaledVectors(embeddings)
    centre_vectors = ScaledVectors(centres)
    dot_products = (vectors.matrix * centre_vectors.matrix).sum(axis=1)
    norms = vectors.norms * centre_vectors.norms
    return pa.array(
        np.divide(
            dot_products, norms, out=np.full(len(norms), -1.0), where=norms > 0
        ).clip(-1, 1)
    )


def _find_vectors_in_caps(members: pa.RecordBatch, bounds: np.ndarray) -> Batches:
    vectors = ScaledVectors(members["embedding"])
    nodes = members["node"].to_numpy()
    min_cosines = members["least"].to_numpy()
    for cap_rows, vector_rows in _iter_tile_sides(members, bounds):
        dot_products = vectors.matrix[cap_rows] @ vectors.matrix[vector_rows].T
        cap_idx, vector_idx = np.nonzero(
            dot_products
            >= np.outer(
                min_cosines[cap_rows] * vectors.norms[cap_rows],
                vectors.norms[vector_rows],
            )
        )
        yield pa.record_batch(
            {
                "node": nodes[vector_rows[vector_idx]],
                "component": nodes[cap_rows[cap_idx]],
            }
        )


def _count_bipartite_edges(
    min_cosine: float, members: pa.RecordBatch, bounds: np.ndarray
) -> Batches:
    vectors = ScaledVectors(members["embedding"])
    copies = members["copies"].to_numpy()
    counts = np.zeros(len(members), np.int64)
    for cluster_rows, boundary_rows in _iter_tile_sides(members, bounds):
        adjacency = vectors.linked(cluster_rows, boundary_rows, min_cosine)
        counts[cluster_rows], counts[boundary_rows] = (
            adjacency @ copies[boundary_rows],
            copies[cluster_rows] @ adjacency,
        )
    yield members.select(["node", "component", "counted"]).append_column(
        "n_links", pa.array(counts)
    ).filter(counts > 0)


def _iter_tile_sides(
    members: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of each tile's two sides: first where ``guest`` is false, then where it is true."""
    is_guest = members["guest"].to_numpy(zero_copy_only=False)
    for start, stop in pairwise(bounds):
        yield start + np.flatnonzero(~is_guest[start:stop]), start + np.flatnonzero(
            is_guest[start:stop]
        )


def _count_edges_in_tiles(
    min_cosine: float, members: pa.RecordBatch, bounds: np.ndarray
) -> Batches:
    vectors = ScaledVectors(members["embedding"])
    nodes, copies, block, low, high = (
        members[name].to_numpy() for name in ("node", "copies", "block", *TILE)
    )
    is_central = members["settled"].to_numpy(zero_copy_only=False)
    counts = np.zeros(len(members), np.int64)
    for chunk, tile in _iter_row_chunks(bounds):
        exclusion_ids = nodes if low[tile.start] == high[tile.start] else block
        candidate_mask = (exclusion_ids[chunk, None] != exclusion_ids[tile]) & ~(
            is_central[chunk, None] & is_central[tile]
        )
        counts[chunk] = (
            vectors.linked(chunk, tile, min_cosine) & candidate_mask
        ) @ copies[tile]
    yield pa.record_batch({"node": nodes, "n_links": counts}).filter(counts > 0)


def _iter_row_chunks(bounds: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield ``(chunk, group)`` slices, splitting each group into chunks of at most `ROWS_PER_CHUNK` rows."""
    for start, stop in pairwise(bounds):
        for chunk_start in range(start, stop, ROWS_PER_CHUNK):
            yield slice(chunk_start, min(chunk_start + ROWS_PER_CHUNK, stop)), slice(
                start, stop
            )
