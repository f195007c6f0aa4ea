"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

`split_into_pieces` tokenizes and splits documents, `assign_to_sequences` assigns each piece to a sequence, and
`assemble_sequences` concatenates the tokens. Tokens are stored in a binary column as little-endian unsigned 32-bit
integers, so a trainer can memory-map them directly.
"""

from functools import partial
from itertools import chain, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from millrace.llm.bin_completion import pack_lengths
from millrace.llm.common.arrays import lengths_to_offsets, ragged_range
from millrace.llm.common.frames import (
    with_global_position,
    temp_column_name,
    repartition_if_small,
)
from millrace.llm.common.tokenizer import broadcast_encoder
from millrace.llm.common.workers import Batches, map_batches, map_groups
from millrace.plans.lineage import Workspace, materialise

_TOKEN = np.dtype("<u4")
_MIN_STEPS = 200_000


def split_into_pieces(
    docs: DataFrame, tokenizer_uri: str, capacity: int, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``tokens``.

    ``eos_token_id`` is appended to the token ids of each ``text``, so null or empty text yields one token. Documents
    longer than ``capacity`` are split into full-length pieces plus a remainder. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_uri, eos_token_id)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in batches:
            ids, offsets = encoder.value.encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = ragged_range(0, piece_counts)
            bounds = np.append(
                offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            buffers = [
                None,
                pa.py_buffer(bounds * _TOKEN.itemsize),
                pa.py_buffer(ids.astype(_TOKEN)),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "tokens": pa.Array.from_buffers(
                        pa.large_binary(), len(row_indices), buffers
                    ).cast(pa.binary()),
                }
            )

    texts = repartition_if_small(docs.select(col("doc_id").cast("bigint"), "text"))
    return map_batches(
        texts,
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, tokens binary",
    )


def assign_to_sequences(
    pieces: DataFrame,
    capacity: int,
    max_shard_size: int = 32_768,
    steps_per_piece: int = 60,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps between pieces.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns. Pieces are sorted by length and distributed
    round-robin into shards of at most ``max_shard_size`` pieces, so all shards have a similar length distribution. Each
    shard is packed by bin completion with a search budget set by ``steps_per_piece``. Packing uses only the lengths;
    all other columns are joined back afterwards, and existing output columns are overwritten.

    Length ties are broken by ``doc_id`` and ``piece``, and duplicate rows are assigned separately. A length outside
    1 to ``capacity`` raises an error.
    """
    key = temp_column_name()
    with Workspace(pieces.sparkSession) as workspace:
        keyed = workspace.materialise(
            pieces.drop("sequence_id", "offset").withColumn(
                key, monotonically_increasing_id()
            )
        )
        sort_cols = ["length", "doc_id", "piece"]
        ranked, total = with_global_position(
            keyed.select(col(key).alias("key"), *sort_cols),
            [*sort_cols, "key"],
            workspace,
        )
        shard_id = col("position") % max(ceil(total / max_shard_size), 1)
        sharded = ranked.select(shard_id.alias("shard"), "position", "key", "length")
        pack = partial(_pack_shards, capacity, steps_per_piece)
        assignments = map_groups(
            sharded, ["shard"], pack, "key bigint, sequence_id bigint, offset bigint"
        )
        return materialise(
            keyed.join(assignments.withColumnRenamed("key", key), key).drop(key)
        )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``tokens``, and per-piece ``doc_ids`` and ``offsets``."""
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate(
            "parts.tokens", lit(b""), lambda acc, tokens: concat(acc, tokens)
        ).alias("tokens"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _pack_shards(
    capacity: int, steps_per_piece: int, shards: pa.RecordBatch, bounds: np.ndarray
) -> Batches:
    for start, stop in pairwise(bounds):
        shard = shards.slice(start, stop - start).sort_by("position")
        lengths = shard["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"pieces must be 1 to {capacity} tokens long")
        bins = pack_lengths(
            lengths.tolist(), capacity, max(steps_per_piece * len(lengths), _MIN_STEPS)
        )

        # Bins contain only lengths. The shard is sorted by length, so a slot's rank by length is its piece's row index.
        slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        counts = np.array([len(items) for items in bins])
        packed = shard.take(np.argsort(np.argsort(slot_lengths, kind="stable")))
        first_slots = np.repeat(lengths_to_offsets(counts)[:-1], counts)
        starts = lengths_to_offsets(slot_lengths)[:-1]
        sequence_ids = packed["position"].take(first_slots)
        offsets = starts - starts[first_slots]
        yield pa.record_batch(
            {"key": packed["key"], "sequence_id": sequence_ids, "offset": offsets}
        )
