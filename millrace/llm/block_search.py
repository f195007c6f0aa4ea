"""Exact top-k inner-product search with block-max pruning.

Rows are sorted by ID and split into blocks that store each term's minimum and maximum. These give a query an upper
bound on its score for every block. It visits blocks in descending bound order, scores them using their forward index,
and stops at the first whose bound is below its k-th score (Mallia, Suel and Tonellotto, "Faster learned sparse
retrieval with block-max pruning", 2024). Most blocks are pruned for sparse or clustered vectors; for uniformly random
vectors the bounds are loose, and the search costs about one matrix multiplication.

Neither side is broadcast. Each query batch is paired with each candidate shard in a tile of bounded size.
"""

from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    transform,
)

from millrace.functions.columns import integer_divide
from millrace.llm.common.arrays import padded_matrix, ragged_range
from millrace.llm.common.frames import is_finite_vector, with_global_position
from millrace.llm.common.workers import Batches, map_groups
from millrace.plans.lineage import Workspace, materialise
from millrace.sources.tables import empty_table

_MAX_SQUARED_LENGTH = 2.0**62
_MAX_EXACT_DOUBLE_INT = 2.0**53
_NO_SCORE = np.iinfo(np.int64).min
_QUERY_BATCH_SIZE = 2048
_WAVE_GROWTH = 4


def quantise(vectors: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``terms``, quantising each component ``x`` of ``embedding`` to ``floor(scale * x)``.

    Drops rows with a null ID, a null vector, a non-finite component, or a norm so large that scores could overflow
    64 bits. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite_vector("embedding")
        & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    terms = transform(scaled, lambda x: floor(x))
    return vectors.filter(is_valid).select(
        col("vec_id").cast("bigint"), terms.alias("terms")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 32,
    shard_rows: int = 16_384,
    batch_queries: int = 8_192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both inputs use the output format of `quantise`. Matches on a query's own ID are excluded, and ties go to the
    smaller ID. Shorter vectors are zero-padded. Duplicate candidates are ranked separately, and duplicate queries each
    get their own results. If either input is empty, so is the result. Reduce ``shard_rows`` and ``batch_queries`` for
    vectors with thousands of dimensions.
    """
    with Workspace(queries.sparkSession) as workspace:
        candidate_df, n_candidates = with_global_position(
            candidates.select("vec_id", "terms"), ["vec_id"], workspace
        )
        query_df, n_queries = with_global_position(
            queries.select("vec_id", "terms"), ["vec_id"], workspace
        )
        if not (n_candidates and n_queries):
            return empty_table(
                queries.sparkSession,
                "query_id bigint, rank int, vec_id bigint, score bigint",
            )
        candidate_tiles = _partition_and_replicate(
            candidate_df, "shard", shard_rows, "batch", ceil(n_queries / batch_queries)
        )
        query_tiles = _partition_and_replicate(
            query_df, "batch", batch_queries, "shard", ceil(n_candidates / shard_rows)
        )
        tiles = candidate_tiles.withColumn("is_query", lit(False)).unionByName(
            query_tiles.withColumn("is_query", lit(True))
        )
        search = partial(_search_tiles, k, block_rows)
        matches = map_groups(
            tiles,
            ["shard", "batch"],
            search,
            "query long, query_id long, vec_id long, score long",
        )
        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        return materialise(
            matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
                col("rank") <= k
            )
        )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    partition_rows: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Split consecutive rows into partitions of ``partition_rows``, replicated once per partition of the other side."""
    replica_id = explode(sequence(lit(0), lit(n_replicas - 1).cast("bigint")))
    return df.select(
        "*",
        integer_divide("position", partition_rows).alias(partition_col),
        replica_id.alias(replica_col),
    )


def _search_tiles(
    k: int, block_rows: int, tiles: pa.RecordBatch, bounds: np.ndarray
) -> Batches:
    for start, stop in pairwise(bounds):
        tile = tiles.slice(start, stop - start).sort_by("position")
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        ids = tile["vec_id"].to_numpy()
        positions = tile["position"].to_numpy()
        terms = padded_matrix(tile["terms"], np.int64)
        index = BlockIndex(ids[~is_query], terms[~is_query], block_rows)
        for batch_idx in np.array_split(
            np.flatnonzero(is_query), ceil(is_query.sum() / _QUERY_BATCH_SIZE)
        ):
            top_k = index.search(ids[batch_idx], terms[batch_idx], k)
            has_score = top_k.scores != _NO_SCORE
            query_idx = batch_idx[np.nonzero(has_score)[0]]
            columns = [
                positions[query_idx],
                ids[query_idx],
                top_k.ids[has_score],
                top_k.scores[has_score],
            ]
            yield pa.record_batch(
                columns, names=["query", "query_id", "vec_id", "score"]
            )


class TopKResult:
    """The running top ``k`` for each query in descending score order, and the number of blocks scored."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), _NO_SCORE)
        self.ids = np.zeros((n_queries, k), np.int64)
        self.blocks_scored = 0
        self._offers: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._offered = 0

    def offer(
        self,
        query_idx: np.ndarray,
        query_ids: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Buffer the candidates from one block that could enter the top k. ``scores`` has one row per query."""
        rows, columns = np.nonzero(scores >= self.scores[query_idx, -1:])
        is_not_self = query_ids[rows] != ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        self._offers.append(
            (query_idx[rows], ids[columns], scores[rows, columns].astype(np.int64))
        )
        self._offered += len(rows)
        self.blocks_scored += len(query_idx)
        if self._offered > _WAVE_GROWTH * self.scores.size:
            self.settle()

    def settle(self) -> None:
        """Merge the buffered candidates into each query's top k."""
        n_queries, k = self.scores.shape
        current = (
            np.repeat(np.arange(n_queries), k),
            self.ids.ravel(),
            self.scores.ravel(),
        )
        query_idx, ids, scores = map(np.concatenate, zip(current, *self._offers))
        top_idx = np.lexsort((ids, ~scores, query_idx))[
            ragged_range(0, np.bincount(query_idx)) < k
        ]
        self.ids, self.scores = ids[top_idx].reshape(-1, k), scores[top_idx].reshape(
            -1, k
        )
        self._offers, self._offered = [], 0


class BlockIndex:
    """An index of rows in blocks of consecutive IDs, each with a forward index and per-term minima and maxima."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, block_rows: int):
        starts = np.arange(0, len(ids), block_rows)
        self._ids = np.split(ids, starts[1:])
        self._forward = np.split(terms, starts[1:])
        self._maxima = np.maximum.reduceat(terms, starts).astype(np.float64)
        self._minima = np.minimum.reduceat(terms, starts).astype(np.float64)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> TopKResult:
        """Return each query's top ``k``, visiting its blocks by descending bound in waves of increasing size.

        Queries that need the same block in a wave share one matrix multiplication.
        """
        magnitude = np.abs(queries) @ np.maximum(
            self._maxima.max(axis=0), -self._minima.min(axis=0)
        )
        bounds = (
            np.maximum(queries, 0) @ self._maxima.T
            + np.minimum(queries, 0) @ self._minima.T
        )
        if magnitude.max() < _MAX_EXACT_DOUBLE_INT:
            queries = queries.astype(np.float64)
        else:
            bounds += magnitude[:, None] * (queries.shape[1] + 2) * np.finfo(float).eps
        block_order = np.argsort(-bounds, axis=1)
        top_k = TopKResult(len(queries), k)
        n_visited = 0
        while n_visited < len(self._ids):
            wave = block_order[:, n_visited : max(1, n_visited * _WAVE_GROWTH)]
            query_idx, wave_offsets = np.nonzero(
                np.take_along_axis(bounds, wave, axis=1) >= top_k.scores[:, -1:]
            )
            if not len(query_idx):
                break
            needs_scoring = np.zeros(bounds.T.shape, bool)
            needs_scoring[wave[query_idx, wave_offsets], query_idx] = True
            for block in np.flatnonzero(needs_scoring.any(axis=1)):
                query_idx = np.flatnonzero(needs_scoring[block])
                top_k.offer(
                    query_idx,
                    query_ids[query_idx],
                    self._ids[block],
                    queries[query_idx] @ self._forward[block].T,
                )
            top_k.settle()
            n_visited += wave.shape[1]
        return top_k
