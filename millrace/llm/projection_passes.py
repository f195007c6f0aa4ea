"""Find similar vector pairs with a sorted-neighbourhood search over locality-sensitive hash (LSH) keys.

Each pass hashes every vector to a key of random-hyperplane bits, sorts the keys, and compares each key with a
bounded window of successors (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Only the keys are sorted. The Hamming distance between two keys estimates the angle between their vectors, which prunes
nearly all neighbours. The remaining candidates are deduplicated across passes and verified against the full vectors.

The pass count assumes that each vector is compared with its entire run: all keys in the pass with the same prefix.
In dense regions a run is far longer than the window, so its members are reported as overflow for tiled comparison.
"""

from bisect import bisect_left
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, tee
from math import acos, ceil, comb, log, log2, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    min_by,
    struct,
)

from millrace.functions.columns import integer_divide
from millrace.llm.common.arrays import list_array, padded_matrix
from millrace.llm.common.components import EDGES
from millrace.llm.common.frames import gapless_position, sort_by_range
from millrace.llm.common.workers import Batches, make_arrow_udf, map_batches, map_groups
from millrace.operators.joins import prefilter_by_keys
from millrace.plans.lineage import Workspace

NO_CLUSTER = -1
ROWS_PER_CHUNK = 128

_KEY_BITS = 128
_SORT_KEYS_TYPE = "array<struct<pass int, high bigint, low bigint>>"
_CANDIDATES_SCHEMA = (
    "node bigint, position bigint, other bigint, other_position bigint, run bigint"
)
# Probability that two neighbours exactly at the similarity threshold pass the Hamming distance prefilter.
_PREFILTER_RECALL = 0.99
_WINDOWS_PER_SEGMENT = 16
_MAX_KEYS_PER_BATCH = 1 << 13
# Longer runs skip the Hamming distance prefilter, and all their members are reported as overflow.
_MAX_PREFILTER_RUN_LENGTH = 1 << 10


class ScaledVectors:
    """Double-precision vectors, each scaled by a power of two to avoid overflow when squaring."""

    def __init__(self, embeddings: pa.ListArray):
        matrix = padded_matrix(embeddings, np.float64)
        self.matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.matrix**2).sum(axis=1))
        self.lengths = pc.list_value_length(embeddings).to_numpy()

    def linked(
        self,
        rows: slice | np.ndarray,
        other_rows: slice | np.ndarray,
        min_cosine: float,
    ) -> np.ndarray:
        cosines = (
            self.matrix[rows]
            @ self.matrix[other_rows].T
            / np.outer(self.norms[rows], self.norms[other_rows])
        )
        return (cosines >= min_cosine) & (
            self.lengths[rows, None] == self.lengths[other_rows]
        )


def estimate_required_passes(
    num_vectors: int, min_cosine: float, window: int, recall: float
) -> int:
    """Estimate the passes needed for a pair exactly at ``min_cosine`` to be a candidate with probability ``recall``."""
    recall_per_pass = _PREFILTER_RECALL * (
        1 - acos(min_cosine) / pi
    ) ** _estimate_prefix_bits(num_vectors, window)
    return (
        1 if num_vectors <= window else ceil(log(1 - recall) / log(1 - recall_per_pass))
    )


def _estimate_prefix_bits(num_vectors: int, window: int) -> float:
    """Estimate how many leading bits two keys must share to fall in one window, given uniformly distributed vectors."""
    return log2(max(num_vectors / window, 1))


@dataclass(frozen=True)
class ProjectionPasses:
    """Multi-pass random projection search. ``vectors`` is the number of distinct vectors in the table."""

    vectors: int
    min_cosine: float
    window: int
    seed: int = 0

    def linked_pairs(
        self, nodes: DataFrame, pass_ids: range, workspace: Workspace
    ) -> DataFrame:
        """Return the verified edges found within the windows of the given passes. May contain duplicates."""
        return self.search(nodes, pass_ids, workspace)[0]

    def search(
        self, nodes: DataFrame, pass_ids: range, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Return the `linked_pairs` edges and the `overflow` rows (``node``, ``run``), computed from a single sort.

        ``nodes`` must have ``node``, ``digest``, ``embedding`` and ``crowd`` (cluster id) columns. Nodes in the same
        cluster are not paired as candidates.
        """
        keys = make_arrow_udf(
            nodes.sparkSession, partial(self.keys, pass_ids), _SORT_KEYS_TYPE
        )("embedding")
        keyed = nodes.select(
            "node", "crowd", F.hash("digest").alias("tie"), inline(keys)
        )
        sorted_keys = sort_by_range(
            keyed, ["pass", "high", "low", F.hash("pass", "tie")]
        )
        candidates = workspace.materialise(
            map_batches(sorted_keys.drop("tie"), self._scan, _CANDIDATES_SCHEMA)
        )
        overflow = candidates.filter("run IS NOT NULL").select("node", "run")

        endpoints = workspace.materialise(
            _select_candidates_to_verify(candidates.filter("run IS NULL").drop("run"))
        )
        vectors = prefilter_by_keys(
            nodes.select("node", "embedding"), endpoints.select("node")
        )
        # Segment by position to avoid skew from identical keys. Each segment overlaps the next by one window.
        position = col("position")
        segment_size = _WINDOWS_PER_SEGMENT * self.window
        segments = array(
            integer_divide(position, segment_size),
            integer_divide(position - self.window, segment_size),
        )
        segmented = endpoints.join(vectors, "node").withColumn(
            "segment", explode(array_distinct(segments))
        )
        return map_groups(segmented, ["segment"], self._verify, EDGES), overflow

    def keys(self, pass_ids: range, embeddings: pa.Array) -> pa.Array:
        """Compute an LSH key per vector and pass: one sign bit per random hyperplane, most significant bit first."""
        matrix = ScaledVectors(embeddings).matrix
        halves = np.empty((len(matrix), len(pass_ids), 2), np.int64)
        for index, pass_id in enumerate(pass_ids):
            hyperplanes = np.random.default_rng([self.seed, pass_id]).standard_normal(
                (matrix.shape[1], _KEY_BITS)
            )
            halves[:, index] = np.packbits(matrix @ hyperplanes > 0, axis=1).view(">i8")
        passes = np.tile(np.array(pass_ids, np.int32), len(matrix))
        keys = pa.record_batch(
            {
                "pass": passes,
                "high": halves[..., 0].ravel(),
                "low": halves[..., 1].ravel(),
            }
        )
        return list_array(
            keys.to_struct_array(), np.arange(len(matrix) + 1) * len(pass_ids)
        )

    def propose(self, sorted_keys: Batches) -> Batches:
        """Yield candidate pairs from one sorted partition that are within the window and the Hamming distance limit.

        Rows in the first and last window have neighbours in other partitions, so each is emitted as a self-pair.
        """
        max_hamming = self._max_unlike_bits()
        last_window = []
        for batch in _split_batches(sorted_keys):
            rows = pa.concat_batches([*last_window, batch])
            overlap = len(rows) - len(batch)
            high, low, cluster_ids = (
                rows[name].to_numpy() for name in ("high", "low", "crowd")
            )
            boundary_indices = np.arange(overlap, min(self.window, len(rows)))
            left_indices = [boundary_indices]
            right_indices = [boundary_indices]
            for lag in range(1, min(self.window + 1, len(rows))):
                right, left = slice(max(overlap, lag), None), slice(
                    max(overlap - lag, 0), -lag
                )
                hamming = sum(
                    np.bitwise_count((half[left] ^ half[right]).view(np.uint64))
                    for half in (high, low)
                )
                is_eligible = (cluster_ids[right] == NO_CLUSTER) | (
                    cluster_ids[right] != cluster_ids[left]
                )
                left_indices.append(
                    left.start + np.flatnonzero((hamming <= max_hamming) & is_eligible)
                )
                right_indices.append(left_indices[-1] + lag)
            yield _build_candidate_batch(
                rows, np.concatenate(left_indices), np.concatenate(right_indices)
            )
            last_window = [rows[-self.window :]]
        for rows in last_window:
            yield _build_candidate_batch(
                rows, np.arange(len(rows)), np.arange(len(rows))
            )

    def overflow(self, sorted_keys: Batches) -> Batches:
        """Yield ``node`` and ``run`` for keys in one sorted partition that may have a same-run match beyond the window.

        The first and last run may continue in other partitions, so all their members are reported. Nodes that already
        belong to a cluster are excluded.
        """
        max_hamming = self._max_unlike_bits()
        pending = []
        split_run = None
        for batch in _split_batches(sorted_keys):
            rows = pa.concat_batches(
                [*pending, batch.append_column("run", self._runs(batch))]
            )
            run_ids = rows["run"].to_numpy()
            bounds = np.concatenate(
                [[0], np.flatnonzero(np.diff(run_ids)) + 1, [len(rows)]]
            )
            lengths = np.diff(bounds)
            split_run = run_ids[0] if split_run is None else split_run
            skip_prefilter = (run_ids == split_run) | np.repeat(
                lengths > _MAX_PREFILTER_RUN_LENGTH, lengths
            )
            num_ready, split_run = (
                (len(rows), run_ids[-1])
                if skip_prefilter[-1]
                else (bounds[-2], split_run)
            )
            successor_counts = np.where(
                skip_prefilter,
                0,
                np.repeat(bounds[1:], lengths) - np.arange(len(rows)) - 1,
            )
            has_match = self._has_far_partner(
                rows[:num_ready], successor_counts[:num_ready], max_hamming
            )
            yield _build_overflow_batch(
                rows[:num_ready].filter(skip_prefilter[:num_ready] | has_match)
            )
            pending = [rows[num_ready:]]
        yield from map(_build_overflow_batch, pending)

    def _scan(self, sorted_keys: Batches) -> Batches:
        """Merge candidates and overflow into one stream. Both emit a batch per input slice, so they stay in lockstep."""
        candidate_input, overflow_input = tee(sorted_keys)
        for pairs, overflow in zip(
            self.propose(candidate_input), self.overflow(overflow_input), strict=True
        ):
            yield from pa.concat_tables(
                map(pa.table, (pairs, overflow)), promote_options="default"
            ).to_batches()

    def _runs(self, keys: pa.RecordBatch) -> pa.Array:
        """Pack each key's pass id and prefix into a single integer run id."""
        prefix_bits = int(_estimate_prefix_bits(self.vectors, self.window))
        prefixes = (keys["high"].to_numpy() >> (64 - prefix_bits)) & (
            (1 << prefix_bits) - 1
        )
        return pa.array(
            keys["pass"].to_numpy().astype(np.int64) << prefix_bits | prefixes
        )

    def _has_far_partner(
        self, rows: pa.RecordBatch, successor_counts: np.ndarray, max_hamming: int
    ) -> np.ndarray:
        """Flag both rows of each same-run pair that is within ``max_hamming`` bits but more than a window apart."""
        high, low = (rows[name].to_numpy().view(np.uint64) for name in ("high", "low"))
        has_match, left_indices = np.zeros(len(rows), bool), np.flatnonzero(
            rows["crowd"].to_numpy() == NO_CLUSTER
        )
        for lag in range(self.window + 1, successor_counts.max(initial=0) + 1):
            left_indices = left_indices[successor_counts[left_indices] >= lag]
            hamming = sum(
                np.bitwise_count(half[left_indices] ^ half[lag:][left_indices])
                for half in (high, low)
            )
            matched_indices = left_indices[hamming <= max_hamming]
            has_match[matched_indices] = has_match[matched_indices + lag] = True
        return has_match

    def _max_unlike_bits(self) -> int:
        """Return the Hamming distance limit: a binomial quantile for neighbours exactly at the similarity threshold."""
        bits = _KEY_BITS - int(_estimate_prefix_bits(self.vectors, self.window))
        flip_prob = acos(self.min_cosine) / pi
        pmf = (
            comb(bits, k) * flip_prob**k * (1 - flip_prob) ** (bits - k)
            for k in range(bits + 1)
        )
        return bisect_left(list(accumulate(pmf)), _PREFILTER_RECALL)

    def _verify(self, batch: pa.RecordBatch, _: np.ndarray) -> Batches:
        positions, sort_indices = np.unique(
            batch["position"].to_numpy(), return_index=True
        )
        nodes = batch["node"].to_numpy()[sort_indices]
        vectors = ScaledVectors(batch["embedding"].take(sort_indices))
        edges = []
        for start in range(0, len(nodes), ROWS_PER_CHUNK):
            stop = start + ROWS_PER_CHUNK
            is_similar = vectors.linked(
                slice(start, stop), slice(start, stop + self.window), self.min_cosine
            )
            pairs = start + np.argwhere(is_similar)
            distance = np.diff(positions[pairs]).ravel()
            edges.append(nodes[pairs[(distance > 0) & (distance <= self.window)]])
        a, b = np.sort(np.concatenate(edges), axis=1).T
        yield pa.record_batch({"a": a, "b": b}).filter(a != b)


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(start, _MAX_KEYS_PER_BATCH)
            for start in range(0, len(batch), _MAX_KEYS_PER_BATCH)
        )


def _build_candidate_batch(
    rows: pa.RecordBatch, left_indices: np.ndarray, right_indices: np.ndarray
) -> pa.RecordBatch:
    columns = [
        rows[name].take(indices)
        for indices in (left_indices, right_indices)
        for name in ("node", "position")
    ]
    return pa.record_batch(
        columns, names=["node", "position", "other", "other_position"]
    )


def _build_overflow_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.select(["node", "run"]).filter(pc.equal(rows["crowd"], NO_CLUSTER))


def _select_candidates_to_verify(candidates: DataFrame) -> DataFrame:
    """Return the ``node`` and gapless ``position`` of each row that needs verification.

    These are both endpoints of each candidate pair's earliest occurrence, plus the partition boundary rows.
    """
    by_pair = candidates.filter("node != other").groupBy(
        least("node", "other"), greatest("node", "other")
    )
    earliest = by_pair.agg(
        *[min_by(name, "position").alias(name) for name in candidates.columns]
    )
    endpoints = array(
        struct("node", "position"),
        expr("struct(other AS node, other_position AS position)"),
    )
    boundary_rows = candidates.filter("node = other").select("node", "position")
    position, _ = gapless_position(boundary_rows)
    return (
        earliest.select(inline(endpoints))
        .union(boundary_rows)
        .distinct()
        .withColumn("position", position)
    )
