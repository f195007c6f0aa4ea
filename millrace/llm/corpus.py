"""Helpers for a training corpus: its tables, held-out split, models and vocabularies."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from millrace.llm.language_id import LanguageModel, train_language_model
from millrace.llm.toxicity import ToxicityModel, train_toxicity_model
from millrace.sources.tables import table_uri
from millrace.storage import files

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"
BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

TOXICITY_THRESHOLD = 0.7
SEQUENCE_TOKENS = 2048


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``embeddings`` from ``data_dir``, including any extra columns."""
    return spark.read.parquet(table_uri(data_dir, table_name))


def vocabulary_uri(name: str, folder: str | None = None) -> str:
    """Return the URI of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not folder:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_VARIABLE} to the folder that holds {name}"
        )
    return files.join(folder, name)


def is_held_out() -> Column:
    """Return a predicate for the third of document ids held out from training for evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_corpus_language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model on the documents outside the held-out split."""
    return train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~is_held_out())
    )


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels outside the held-out split."""
    labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), labels_df
    )
