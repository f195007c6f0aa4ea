"""SentencePiece encoding and decoding, with a word-level cache for encoding.

If no piece in a model crosses a word boundary, a text's token ids are the concatenated ids of its marker-prefixed
words. The corpus is therefore reduced to its distinct words, each is tokenized once, and the ids are reassembled by
position.

Words that occur in multiple batches go into a corpus-wide lookup table, which is broadcast up to a size limit, so the
texts are never shuffled. Each worker caches any other words locally. The ids are the same whichever cache is used.
"""

import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, floor, log2, octet_length
from sentencepiece import SentencePieceProcessor

from millrace.llm.common.arrays import byte_view, list_view
from millrace.llm.common.chunk_table import ENTRIES, ID_LIST, ChunkCache, split_chunks
from millrace.llm.common.frames import repartition_if_small, with_fields
from millrace.llm.common.workers import Batches, make_arrow_udf, map_batches
from millrace.plans.lineage import Workspace
from millrace.storage import files

WORD_BOUNDARY_MARKER = "\u2581"
WORD_CACHE_BYTES = 16 << 20

# A serialised model proto that sets only normalizer_spec: no character map, dummy prefix or whitespace removal.
# Concatenated protobuf messages are merged, so appending these bytes makes a model accept normalised text unchanged.
_WITHOUT_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")
_MAX_PENDING_BYTES = 16 << 20


class CachedSentencePieceModel:
    """A SentencePiece model that caches token ids by word."""

    def __init__(self, model_proto: bytes, shared_words: pa.Table | None = None):
        self._model = model_proto
        self._shared_words = shared_words
        self._keeps_words_apart = _keeps_words_apart(
            SentencePieceProcessor(model_proto=model_proto)
        )

    def marked_words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split it before each run of boundary markers, unless pieces can span words."""
        normalised = pa.array(
            [self._processor.normalize(text or "") for text in texts.to_pylist()],
            pa.string(),
        )
        data, offsets = byte_view(normalised)
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_run_start = np.diff(marker_offsets, prepend=-1) != len(
            WORD_BOUNDARY_MARKER.encode()
        )
        return split_chunks(
            data, offsets, marker_offsets[is_run_start & self._keeps_words_apart]
        )

    def segment(self, words: pa.Array) -> pa.ListArray:
        return pa.array(
            self._segmenter.encode(words.to_pylist(), num_threads=1), ID_LIST
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._table.encode(self.marked_words(texts))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = list_view(id_lists)
        texts = [
            self._processor.decode(ids[start:stop].tolist()) or ""
            for start, stop in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model + _WITHOUT_NORMALISER)

    @cached_property
    def _table(self) -> ChunkCache:
        return ChunkCache(self.segment, self._shared_words)


def _keeps_words_apart(processor: SentencePieceProcessor) -> bool:
    cross_word_pattern = re.compile(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}")
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    return WORD_BOUNDARY_MARKER in pieces and not any(
        map(cross_word_pattern.search, pieces)
    )


def encode_pieces(
    docs: DataFrame,
    model_uri: str,
    decoded: bool = False,
    table_bytes: int = WORD_CACHE_BYTES,
) -> DataFrame:
    """Add ``ids``, the SentencePiece encoding of ``text`` without BOS or EOS ids, and optionally the ``decoded`` text.

    Null or empty text yields no ids and decodes to an empty string, and long text is never truncated. All rows are
    preserved, including duplicates, and empty input produces empty output. Existing output columns are overwritten.
    ``table_bytes`` limits the size of the broadcast word lookup table.
    """
    spark = docs.sparkSession
    docs = repartition_if_small(docs)
    model_proto = files.read_bytes(spark, model_uri)
    word_table = _shared_words(
        docs,
        spark.sparkContext.broadcast(CachedSentencePieceModel(model_proto)),
        table_bytes,
    )
    model = spark.sparkContext.broadcast(
        CachedSentencePieceModel(model_proto, word_table)
    )

    def encode(texts: pa.Array) -> pa.Array:
        fields = {"ids": model.value.encode(texts)}
        if decoded:
            fields["decoded"] = model.value.decode(fields["ids"])
        return pa.record_batch(fields).to_struct_array()

    result_type = "ids array<int>, decoded string" if decoded else "ids array<int>"
    return with_fields(docs, make_arrow_udf(spark, encode, result_type)("text"))


def decode_pieces(rows: DataFrame, model_uri: str) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``ids``. Null ids are skipped, and a null list yields an empty string."""
    spark = rows.sparkSession
    model = spark.sparkContext.broadcast(
        CachedSentencePieceModel(files.read_bytes(spark, model_uri))
    )
    decode_udf = make_arrow_udf(spark, lambda ids: model.value.decode(ids), "string")
    return rows.withColumn("decoded", decode_udf(array_compact("ids")))


def _shared_words(
    docs: DataFrame, model: Broadcast[CachedSentencePieceModel], table_bytes: int
) -> pa.Table | None:
    """Build a word-to-ids lookup table of at most ``table_bytes`` for the words that occur in the most batches."""

    def extract_distinct_words(batches: Batches) -> Batches:
        pending = pa.array([], pa.string())
        for batch in batches:
            pending = pa.chunked_array(
                [pending, model.value.marked_words(batch["text"]).values]
            ).unique()
            if pending.nbytes > _MAX_PENDING_BYTES:
                yield pa.record_batch({"chunk": pending})
                pending = pending[:0]
        yield pa.record_batch({"chunk": pending})

    def segment(words: pa.Array) -> pa.Array:
        return model.value.segment(words)

    # Worst-case entry size: two offsets, the word's text, and one token id per byte of text.
    entry_bytes = 8 + 5 * octet_length("chunk").cast("bigint")
    frequency_tier = floor(4 * log2("count"))
    with Workspace(docs.sparkSession) as workspace:
        counts = (
            map_batches(docs.select("text"), extract_distinct_words, "chunk string")
            .groupBy("chunk")
            .count()
        )
        shared = workspace.materialise(
            counts.filter(col("count") > 1).select(
                "chunk", frequency_tier.alias("tier")
            )
        )
        tier_sizes = sorted(
            shared.groupBy("tier").agg(F.sum(entry_bytes)).collect(), reverse=True
        )
        num_cached_tiers = int(
            np.searchsorted(
                np.cumsum([size for _, size in tier_sizes]), table_bytes, "right"
            )
        )
        if not num_cached_tiers:
            return None
        top_words = shared.filter(col("tier") >= tier_sizes[num_cached_tiers - 1].tier)
        table = top_words.select(
            "chunk",
            make_arrow_udf(docs.sparkSession, segment, "array<int>")("chunk").alias(
                "ids"
            ),
        )
        return table.toArrow().cast(ENTRIES).combine_chunks()
