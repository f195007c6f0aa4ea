"""A Bloom filter stored as a table, so it can be built and probed in parallel without one process holding all of it.

It is a split-block filter: a key maps to one block of eight 64-bit words and sets one bit in each (Putze, Sanders
and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Probing is a single join on the block index.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from millrace.functions.columns import all_of, key_hash
from millrace.storage import files
from millrace.storage.parquet import write_parquet

# 18 bits per key gives a false positive rate of about 1 in 2,000.
DEFAULT_BITS_PER_KEY = 18
# 16 MiB of filter data.
MAX_BROADCAST_BLOCKS = 1 << 18

_WORDS = 8
_WORD_BITS = 64
_BLOCKS_PER_FILE = 100_000
_SCHEMA = "block bigint, words array<bigint>"
_MARKER = "_FILTER"
# Random bits do not benefit from statistics or dictionary encoding.
_MINIMAL_PARQUET_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
}


def _get_block_index(key: Column, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count))


def _get_bit_masks(key: Column) -> list[Column]:
    """Return the key's single-bit mask for each word, selected by six bits of a second hash."""
    hash_value = xxhash64(lit("bits"), key)
    one = lit(1).cast("bigint")
    bit_offsets = [
        shiftright(hash_value, 6 * word_index).bitwiseAND(_WORD_BITS - 1).cast("int")
        for word_index in range(_WORDS)
    ]
    return [call_function("shiftleft", one, offset) for offset in bit_offsets]


def _compute_block_count(keys_df: DataFrame, bits_per_key: int) -> int:
    return max(1, ceil(keys_df.count() * bits_per_key / (_WORDS * _WORD_BITS)))


def _build_bloom_filter(keys_df: DataFrame, key: Column, block_count: int) -> DataFrame:
    words = array(*[bit_or(mask) for mask in _get_bit_masks(key)]).alias("words")
    return keys_df.groupBy(_get_block_index(key, block_count).alias("block")).agg(words)


def _all_bits_set(key: Column, words: Column) -> Column:
    return all_of(
        words[word_index].bitwiseAND(mask) != 0
        for word_index, mask in enumerate(_get_bit_masks(key))
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on its columns, plus some false positives, without shuffling ``df``.

    The filter is broadcast, so it is capped at `MAX_BROADCAST_BLOCKS`. Beyond seven million keys the false positive
    rate increases.
    """
    typed_keys = keys_df.select(
        [
            col(name).cast(df.schema.toNullable()[name].dataType)
            for name in keys_df.columns
        ]
    )
    key = key_hash(keys_df.columns)
    block_count = min(
        _compute_block_count(keys_df, DEFAULT_BITS_PER_KEY), MAX_BROADCAST_BLOCKS
    )
    filter_df = broadcast(
        _build_bloom_filter(typed_keys, key, block_count).toDF("_block", "_words")
    )
    might_contain = (
        _get_block_index(col("_key"), block_count) == col("_block")
    ) & _all_bits_set(col("_key"), col("_words"))
    return (
        df.withColumn("_key", key)
        .join(filter_df, might_contain, "left_semi")
        .drop("_key")
    )


def write_key_filter(
    df: DataFrame, key: str, uri: str, bits_per_key: int = DEFAULT_BITS_PER_KEY
) -> None:
    """Write a Bloom filter of the values of ``key``, sized for one distinct value per row."""
    keys_df = df.select(key).filter(col(key).isNotNull())
    block_count = _compute_block_count(keys_df, bits_per_key)
    filter_df = _build_bloom_filter(keys_df, col(key).cast("string"), block_count)
    coalesced_df = filter_df.coalesce(
        ceil(block_count / _BLOCKS_PER_FILE)
    ).sortWithinPartitions("block")
    write_parquet(coalesced_df, uri, options=_MINIMAL_PARQUET_OPTIONS)
    files.write_marker(
        df.sparkSession, files.join(uri, _MARKER), {"blocks": block_count}
    )


def find_definitely_absent(df: DataFrame, key: str, uri: str) -> DataFrame:
    """Return the rows whose key is definitely not in the filter at ``uri``. Pass one row per key to avoid join skew."""
    spark = df.sparkSession
    marker = files.read_marker(spark, files.join(uri, _MARKER))
    if marker is None:
        raise FileNotFoundError(f"no complete key filter at {uri}")
    filter_df = spark.read.schema(_SCHEMA).parquet(uri)
    string_key = col(key).cast("string")
    probed_df = df.withColumn(
        "block", _get_block_index(string_key, marker["blocks"])
    ).join(filter_df, "block", "left")
    return probed_df.filter(
        isnull("words") | ~_all_bits_set(string_key, col("words"))
    ).select(*df.columns)
