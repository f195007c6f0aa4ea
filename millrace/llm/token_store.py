"""Parquet storage for token ids that lets a trainer read only the documents, columns or token ranges it needs.

A store is a directory with two tables. ``tokens`` has one row per document, sorted by ``doc_id`` across one file per
shard, with the token ids in an array column. ``shards`` has one row per file with its start offset in the token
stream. Storing these offsets separately allows each file to be encoded and written in a single pass. ``shards`` is
written last, so its presence marks the store as complete.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, xxhash64

from millrace.llm.common.arrays import list_array
from millrace.llm.common.tokenizer import broadcast_encoder
from millrace.llm.common.workers import Batches, map_batches
from millrace.operators.joins import enrich
from millrace.storage import files

_TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, shard_end bigint, ids array<int>"
)
_SHARDS_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"
_ASCENDING_COLUMNS = ("doc_id", "shard_offset", "shard_end")


@dataclass(frozen=True)
class Layout:
    """Parquet sizing and encoding options. Readers prune row groups using statistics, and pages using the page index.

    ``id_encoding`` applies to the token ids. The ascending columns are always delta-encoded.
    """

    id_encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 64
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": self.id_encoding == "dictionary",
            **{
                f"parquet.enable.dictionary#{column}": False
                for column in _ASCENDING_COLUMNS
            },
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A single row can contain an entire book, so check page sizes far more often than the Parquet default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_token_store(
    docs: DataFrame,
    uri: str,
    tokenizer_uri: str,
    eos_id: int = 0,
    layout: Layout = Layout(),
) -> None:
    """Tokenize each row's ``text``, append ``eos_id``, and write a new store at ``uri``. Never overwrites a store.

    Null or empty texts are stored as just the EOS token, and long texts are never truncated. Null ids sort first. Rows
    with duplicate ids are all stored, ordered by text hash. Other columns are ignored, and empty input produces an
    empty store. One shard is written per shuffle partition.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_uri, eos_id)

    def encode_shard(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            ids, offsets = encoder.value.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "shard_offset": tokens_written + offsets[:-1],
                    "shard_end": tokens_written + offsets[1:],
                    "ids": list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    order = ["doc_id", xxhash64("text")]
    texts = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    tokens = map_batches(texts, encode_shard, _TOKENS_SCHEMA)
    tokens.write.options(**layout.writer_options()).parquet(files.join(uri, "tokens"))

    shard_sizes = (
        _read_tokens(spark, uri)
        .groupBy("shard")
        .agg(F.max("shard_end").alias("shard_tokens"))
    )
    start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col("shard_tokens")
    shard_sizes.select(
        "shard", start.alias("shard_start"), "shard_tokens"
    ).write.parquet(files.join(uri, "shards"))


def read_token_store(spark: SparkSession, uri: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the offset in the token stream), ``n_tokens`` and ``ids`` for each document.

    Filters on ``doc_id`` are pushed down to skip files and pages. Token data is only read if ``ids`` is selected.
    """
    return _with_global_offsets(_read_tokens(spark, uri), _read_shards(spark, uri))


def read_token_range(spark: SparkSession, uri: str, start: int, stop: int) -> DataFrame:
    """Return the `read_token_store` rows that overlap the token range ``[start, stop)``, clipped to that range."""
    shards = _read_shards(spark, uri).filter(
        (col("shard_start") < stop) & (col("shard_start") + col("shard_tokens") > start)
    )
    first, last = shards.agg(
        F.min(struct("shard", "shard_start")), F.max(struct("shard", "shard_start"))
    ).first()
    if first is None or start >= stop:
        return read_token_store(spark, uri).limit(0)
    shard = col("shard")
    tokens = _read_tokens(spark, uri).filter(
        shard.between(first.shard, last.shard)
        & ((shard > first.shard) | (col("shard_end") > start - first.shard_start))
        & ((shard < last.shard) | (col("shard_offset") < stop - last.shard_start))
    )
    clipped_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(stop)) - clipped_start
    ids = F.slice(
        "ids", (clipped_start - col("start") + 1).cast("int"), length.cast("int")
    )
    return _with_global_offsets(tokens, shards).withColumns(
        {"start": clipped_start, "n_tokens": length, "ids": ids}
    )


def _read_tokens(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).parquet(files.join(uri, "tokens"))


def _read_shards(spark: SparkSession, uri: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(files.join(uri, "shards"))


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    return enrich(tokens, shards, "shard", "inner", small_lookup=True).select(
        "doc_id",
        (col("shard_start") + col("shard_offset")).alias("start"),
        (col("shard_end") - col("shard_offset")).alias("n_tokens"),
        "ids",
    )
