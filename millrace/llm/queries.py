"""Run each operator with production settings on a full data directory, replacing large outputs with digests."""

from collections.abc import Sequence
from itertools import pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from millrace.llm import corpus
from millrace.llm.block_search import quantise, top_inner_products
from millrace.llm.common.arrays import list_view
from millrace.llm.common.frames import repartition_if_small
from millrace.llm.common.workers import Batches, map_batches
from millrace.llm.credentials import STRONG_KINDS, with_secrets
from millrace.llm.language_id import with_language
from millrace.llm.packing import split_into_pieces, assign_to_sequences
from millrace.llm.personal_data import HIGH_CONFIDENCE_RECOGNISERS, with_personal_data
from millrace.llm.sentence_pieces import encode_pieces
from millrace.llm.text_dedup import find_near_duplicate_texts
from millrace.llm.token_store import read_token_store, write_token_store
from millrace.llm.toxicity import with_toxicity
from millrace.llm.vector_dedup import near_duplicate_vectors
from millrace.storage.scratch import create_scratch_folder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each document's offset, token count and checksum."""

    def with_checksums(batches: Batches) -> Batches:
        for batch in batches:
            ids, offsets = list_view(batch["ids"])
            checksums = [
                crc32(ids[start:stop].astype("<u4"))
                for start, stop in pairwise(offsets)
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    store_path = create_scratch_folder(spark, "tokens")
    write_token_store(
        _read_documents(spark, data_dir),
        store_path,
        corpus.vocabulary_uri(corpus.BYTE_VOCABULARY),
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return map_batches(read_token_store(spark, store_path), with_checksums, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label, using a model trained without the held-out labels."""
    scored = with_toxicity(
        _read_documents(spark, data_dir),
        corpus.train_corpus_toxicity_model(spark, data_dir),
    )
    predicted = (col("score") >= corpus.TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its duplicate group, and whether it is retained."""
    return near_duplicate_vectors(
        corpus.read_corpus_table(spark, data_dir, "embeddings")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest for high-confidence kinds, plus all spans and linked parts."""
    return _build_span_report(
        with_secrets(_read_documents(spark, data_dir)), "secrets", STRONG_KINDS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without the held-out documents."""
    predictions = with_language(
        _read_documents(spark, data_dir),
        corpus.train_corpus_language_model(spark, data_dir),
    )
    return predictions.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (75% overlap of five-word shingles) and whether it is retained."""
    return find_near_duplicate_texts(_read_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each vector whose id is divisible by 20.

    Vectors are first quantised in steps of 1/64.
    """
    vectors = quantise(
        corpus.read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data per document: counts and a digest for high-confidence kinds, plus spans for all kinds."""
    annotated_docs = with_personal_data(
        repartition_if_small(_read_documents(spark, data_dir))
    )
    return _build_span_report(
        annotated_docs,
        "personal_data",
        [recogniser.kind for recogniser in HIGH_CONFIDENCE_RECOGNISERS],
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents."""
    return build_packing_plan(_read_documents(spark, data_dir))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document piece to a 2,048-token sequence, replacing its tokens with a checksum."""
    pieces = split_into_pieces(
        docs, corpus.vocabulary_uri(corpus.WORD_VOCABULARY), corpus.SEQUENCE_TOKENS
    )
    return assign_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens"),
        corpus.SEQUENCE_TOKENS,
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = encode_pieces(
        _read_documents(spark, data_dir),
        corpus.vocabulary_uri(corpus.PIECE_MODEL),
        decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _build_span_report(
    docs: DataFrame, findings_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(findings_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(findings_col)).alias("spans"),
    )
