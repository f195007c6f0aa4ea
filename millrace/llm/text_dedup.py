"""Near-duplicate text detection using MinHash LSH with tensored banding.

1. Compute a sketch for every text in one pass, and collapse texts with identical shingle sets into a single node.
2. Build the hash table keys from pairs of half keys (Christiani, "Fast locality-sensitive hashing frameworks", 2019).
   Nodes that share a key are candidate duplicates.
3. Compare each node with the hub it shares the most buckets with. This connects a cluster of near-duplicates of any
   size with one comparison per member.
4. Split buckets that are still oversized (e.g. because many texts share boilerplate) by their members' rarest
   shingles. This never separates two matching nodes.
5. Compare all candidates that are still in different components, in tiles of bounded size. Buckets are never
   truncated, and candidate pairs are never materialised.

Sketches only prune pairs that cannot match. Every edge is verified against the full shingle sets, and only the texts
needed for verification are shuffled.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    xxhash64,
    zip_with,
)

from millrace.llm.common.components import EDGES, label_components
from millrace.llm.common.frames import (
    temp_column_name,
    repartition_if_small,
    with_fields,
)
from millrace.llm.common.tiles import TILE, tiled
from millrace.llm.common.workers import make_arrow_udf, map_groups
from millrace.llm.shingles import SKETCH_SCHEMA, Similarity
from millrace.llm.text_tiles import confirmed_edges, with_plausible_partner
from millrace.operators.joins import enrich, prefilter_by_keys
from millrace.plans.lineage import Workspace, materialise
from millrace.sources.tables import empty_table

BLOCK_ROWS = 256

# Above this many blocks, replicating a bucket's sketches across tiles costs more than counting its members' shingles.
_CROWDED_FROM_BLOCKS = 16


def find_near_duplicate_texts(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster near-duplicate texts and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component. If all ids in a component are null, it is
    null and the rows are kept. Texts that are null or contain no words never match, and long texts are not truncated.
    Every row is evaluated on its own text and appears in the output, even if its id is duplicated or null. Other
    columns are ignored, and empty input produces empty output.

    ``docs`` is scanned several times, so it must be deterministic. ``block_rows`` sets the tile size and does not
    affect the result.
    """
    with Workspace(docs.sparkSession) as work:
        return materialise(
            _flag_duplicates(docs, similarity, block_rows, work).drop("row")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the rows kept by `find_near_duplicate_texts`, with all columns, deduplicated by id and text."""
    key_col = temp_column_name()
    with Workspace(docs.sparkSession) as work:
        counts = (
            _flag_duplicates(docs, similarity, block_rows, work)
            .groupBy(col("row").alias(key_col), "kept")
            .count()
        )
        duplicates = materialise(counts.filter(~col("kept") | (col("count") > 1)))
    keyed_docs = docs.withColumn(key_col, _build_row_key())
    repeated_keys = duplicates.filter("kept").select(key_col)
    deduped = enrich(
        keyed_docs, duplicates.select(key_col), key_col, "left_anti", small_lookup=True
    )
    if not repeated_keys.isEmpty():
        deduped = deduped.unionByName(
            enrich(
                keyed_docs, repeated_keys, key_col, "left_semi", small_lookup=True
            ).dropDuplicates([key_col])
        )
    return deduped.drop(key_col)


def _build_row_key() -> Column:
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def _flag_duplicates(
    docs: DataFrame, similarity: Similarity, block_rows: int, work: Workspace
) -> DataFrame:
    texts = docs.select(_build_row_key().alias("row"), "text")
    sketch_udf = make_arrow_udf(docs.sparkSession, similarity.sketches, SKETCH_SCHEMA)
    sketches = work.materialise(
        with_fields(repartition_if_small(texts), sketch_udf("text")).drop("text")
    )
    nodes = work.materialise(_deduplicate_shingle_sets(sketches))
    component_ids = _assign_component_ids(
        nodes,
        _EdgeFinder(nodes, texts, similarity, block_rows, work).components(),
        work,
    )

    doc_id = col("row.doc_id")
    component_id = coalesce("component_id", doc_id)
    return enrich(
        sketches.select("row", "n_shingles", "fingerprint"),
        component_ids,
        "fingerprint",
    ).select(
        "row",
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per non-empty shingle set, with its sketch, a sample ``row``, row count and minimum id."""
    sample_cols = [
        first(name).alias(name) for name in ("row", "n_shingles", "halves", "parity")
    ]
    by_fingerprint = sketches.filter(col("n_shingles") > 0).groupBy("fingerprint")
    distinct_sets = by_fingerprint.agg(
        *sample_cols, F.min("row.doc_id").alias("first_id"), count("*").alias("copies")
    )
    return distinct_sets.withColumn("node", monotonically_increasing_id())


def _assign_component_ids(
    nodes: DataFrame, components: DataFrame, work: Workspace
) -> DataFrame:
    """Map ``fingerprint`` to ``component_id`` for shingle sets that have near or exact duplicates."""
    labelled = nodes.join(components, "node", "left").filter(
        col("component").isNotNull() | (col("copies") > 1)
    )
    component = coalesce("component", "node").alias("component")
    assignments = work.materialise(
        labelled.select("fingerprint", "first_id", component)
    )
    min_ids = assignments.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return enrich(assignments, min_ids, "component", "inner").select(
        "fingerprint", "component_id"
    )


@dataclass(frozen=True)
class _EdgeFinder:
    """Finds near-duplicate edges between ``nodes``.

    A ``members`` DataFrame has one row per ``node`` and bucket ``key`` in each hash ``table``.
    """

    nodes: DataFrame
    texts: DataFrame
    similarity: Similarity
    block_rows: int
    work: Workspace

    def components(self) -> DataFrame:
        """Return ``node`` and ``component`` for every node with at least one edge."""
        members = self._bucket_members()
        components = label_components(self._hub_links(members), self.work)
        members = self._undecided(members, components)

        is_oversized = col("n_open") > _CROWDED_FROM_BLOCKS * self.block_rows
        if not (oversized := members.filter(is_oversized)).isEmpty():
            anchors = self._rare_shingle_anchors(oversized)
            components = self._merged(components, self._hub_links(anchors))
            members = self._undecided(
                members.filter(~is_oversized).unionByName(
                    self._split(oversized, anchors)
                ),
                components,
            )
        return self._merged(components, self._tile_links(members))

    def _bucket_members(self) -> DataFrame:
        """Return the members of multi-node buckets, with each bucket's minimum node id as ``hub``."""
        size = self.similarity.collection_size
        table = col("table")
        left = col("halves")[floor(table / size)]
        right = col("halves")[size + table % size]
        exploded_nodes = self.nodes.withColumn(
            "table", explode(sequence(lit(0), lit(size * size - 1)))
        )
        keys = exploded_nodes.select(
            xxhash64(table, left, right).alias("key"), "table", "node"
        )
        buckets = keys.groupBy("key").agg(
            F.min("node").alias("hub"), count("*").alias("size")
        )
        shared = self.work.materialise(buckets.filter(col("size") > 1).drop("size"))
        return self.work.materialise(
            enrich(
                prefilter_by_keys(keys, shared.select("key")),
                shared,
                "key",
                "inner",
                like=keys,
            )
        )

    def _hub_links(self, node_hub_pairs: DataFrame) -> DataFrame:
        """Return the verified edges between each ``node`` and its most frequent ``hub``."""
        similarity = self.similarity

        def with_hub_prefix(df: DataFrame) -> DataFrame:
            return df.toDF(
                *["hub" if name == "node" else f"hub_{name}" for name in df.columns]
            )

        def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array(
                map(similarity.links, similarity.sets(left), similarity.sets(right)),
                pa.bool_(),
            )

        counts = node_hub_pairs.filter("node != hub").groupBy("node", "hub").count()
        most_frequent_hub = max_by("hub", struct("count", "hub")).alias("hub")
        top_hubs = self.work.materialise(counts.groupBy("node").agg(most_frequent_hub))

        sketches = self.nodes.select("node", "row", "n_shingles", "parity")
        size = col("n_shingles")
        hub_size = col("hub_n_shingles")
        hamming_distances = zip_with(
            "parity", "hub_parity", lambda x, y: bit_count(x.bitwiseXOR(y))
        )
        min_diff = greatest(
            aggregate(hamming_distances, lit(0), lambda acc, x: acc + x),
            F.abs(size - hub_size),
        )
        with_sketches = enrich(
            top_hubs.join(sketches, "node"),
            with_hub_prefix(sketches),
            "hub",
            "inner",
            like=top_hubs,
        )
        candidates = with_sketches.filter(similarity.allows(min_diff, size + hub_size))
        pairs = self.work.materialise(
            candidates.select("node", "hub", "row", "hub_row")
        )

        texts = self.work.materialise(
            self._texts_of(pairs.select(explode(array("row", "hub_row")).alias("row")))
        )
        with_texts = enrich(
            pairs.join(texts, "row"),
            with_hub_prefix(texts),
            "hub_row",
            "inner",
            like=pairs,
        )
        is_match = make_arrow_udf(pairs.sparkSession, verify_pairs, "boolean")(
            "text", "hub_text"
        )
        return self.work.materialise(
            with_texts.filter(is_match).selectExpr("node AS a", "hub AS b")
        )

    def _texts_of(self, row_keys: DataFrame) -> DataFrame:
        """Return the deduplicated ``row`` and ``text`` for the given keys. May include false positives."""
        return prefilter_by_keys(self.texts, row_keys.select("row")).dropDuplicates(
            ["row"]
        )

    def _merged(self, components: DataFrame, edges: DataFrame) -> DataFrame:
        return (
            components
            if edges.isEmpty()
            else label_components(edges.union(components), self.work)
        )

    def _undecided(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple components, in the schema `tiled` expects.

        Members of each bucket's largest component are flagged as ``settled``.
        """
        labelled = members.select("key", "table", "node").join(
            components, "node", "left"
        )
        labelled = labelled.withColumn("component", coalesce("component", "node"))
        sizes = labelled.groupBy("key", "component").count()
        buckets = sizes.groupBy("key").agg(
            max_by("component", struct("count", "component")).alias("largest"),
            F.max("count").alias("n_settled"),
            (F.sum("count") - F.max("count")).alias("n_open"),
        )
        unresolved = enrich(
            labelled, buckets.filter(col("n_open") > 0), "key", "inner", like=members
        )
        return self.work.materialise(
            unresolved.withColumn("settled", expr("component = largest")).drop(
                "largest"
            )
        )

    def _rare_shingle_anchors(self, crowd: DataFrame) -> DataFrame:
        """Return ``node`` and ``hub`` pairs such that any two matching nodes in the oversized buckets share a hub.

        Uses prefix filtering, with each set sorted by ascending shingle frequency. All shingles before the first
        common shingle of two sets are unshared, so for matching sets it must fall within a short prefix (Xiao, Wang,
        Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). A shingle's hub is the set in
        which it has the lowest position.
        """
        similarity = self.similarity

        def extract_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                [hashes.view(np.int64) for hashes in similarity.sets(texts)],
                pa.list_(pa.int64()),
            )

        def can_match(n_unshared: Column) -> Column:
            return similarity.allows(n_unshared, n_unshared + 2 * col("from_here"))

        nodes = self.nodes.select("node", "row", "n_shingles").join(
            crowd, "node", "left_semi"
        )
        nodes = self.work.materialise(nodes)
        shingle = explode(
            make_arrow_udf(crowd.sparkSession, extract_shingles, "array<bigint>")(
                "text"
            )
        ).alias("shingle")
        shingles = self.work.materialise(
            nodes.join(self._texts_of(nodes), "row").select(
                "node", "n_shingles", shingle
            )
        )
        shared = enrich(
            shingles,
            shingles.groupBy("shingle").count().filter(col("count") > 1),
            "shingle",
            "inner",
        )

        suffix_length = row_number().over(
            Window.partitionBy("node").orderBy(desc("count"), desc("shingle"))
        )
        ranked = shared.withColumns(
            {"from_here": suffix_length, "before": col("n_shingles") - suffix_length}
        )
        prefixes = self.work.materialise(ranked.filter(can_match(col("before"))))
        hubs = prefixes.groupBy("shingle").agg(
            F.min(struct("before", "node")).alias("first")
        )
        anchors = enrich(prefixes, hubs, "shingle", "inner").filter(
            can_match(col("before") + col("first.before"))
        )
        return self.work.materialise(
            anchors.select("node", col("first.node").alias("hub")).filter("node != hub")
        )

    def _split(self, crowd: DataFrame, anchors: DataFrame) -> DataFrame:
        """Split oversized buckets by connected component of the ``anchors`` graph, dropping isolated nodes."""
        components = label_components(
            self.work.materialise(anchors.toDF("a", "b").distinct()), self.work
        )
        return (
            crowd.join(components.toDF("node", "clan"), "node")
            .withColumn("key", xxhash64("key", "clan"))
            .drop("clan")
        )

    def _tile_links(self, members: DataFrame) -> DataFrame:
        """Return enough verified edges to connect all matching members.

        Text is joined only for members that have a candidate match after sketch filtering.
        """
        sketches = self.nodes.select("node", "row", "n_shingles", "halves", "parity")
        tiles = tiled(members.join(sketches, "node"), self.block_rows)
        tile_keys = ["key", *TILE]
        prefilter = partial(with_plausible_partner, self.similarity)
        schema = tiles.schema.toNullable().toDDL()
        candidates = self.work.materialise(
            map_groups(tiles, tile_keys, prefilter, schema)
        )
        if candidates.isEmpty():
            return empty_table(members.sparkSession, EDGES)
        with_texts = candidates.join(self._texts_of(candidates), "row").drop("row")
        return self.work.materialise(
            map_groups(
                with_texts, tile_keys, partial(confirmed_edges, self.similarity), EDGES
            )
        )
