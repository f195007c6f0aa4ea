"""Jobs exposed by ``python -m millrace.llm``. Each command name is derived from its function name."""

from typing import Literal

from pyspark.sql import DataFrame

from millrace.llm import (
    block_search,
    credentials,
    packing,
    personal_data,
    sentence_pieces,
    text_dedup,
    token_store,
)
from millrace.llm.corpus import SEQUENCE_TOKENS
from millrace.llm.language_id import LanguageModel, train_language_model, with_language
from millrace.llm.shingles import Similarity
from millrace.llm.toxicity import ToxicityModel, train_toxicity_model, with_toxicity
from millrace.llm.vector_dedup import near_duplicate_vectors


def learn_languages(docs: DataFrame, model_uri: str, max_rows: int = 8_000) -> None:
    """Train a classifier for ``lang`` on a sample of the documents and save it to a new file."""
    train_language_model(docs, max_rows).save(docs.sparkSession, model_uri)


def identify_languages(docs: DataFrame, model_uri: str) -> DataFrame:
    """Add each document's predicted language and score using a saved model."""
    return with_language(docs, LanguageModel.load(docs.sparkSession, model_uri))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, model_uri: str, max_rows: int = 6_000
) -> None:
    """Train a classifier for the ``toxic`` label on a sample of the documents and save it to a new file."""
    train_toxicity_model(docs, labels, max_rows).save(docs.sparkSession, model_uri)


def score_toxicity(docs: DataFrame, model_uri: str) -> DataFrame:
    """Add each document's toxicity score using a saved model."""
    return with_toxicity(docs, ToxicityModel.load(docs.sparkSession, model_uri))


def group_texts(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75, collection_size: int = 9
) -> DataFrame:
    """Assign each document to a near-duplicate group. A lower ``percent`` requires a larger ``collection_size``."""
    return text_dedup.find_near_duplicate_texts(
        docs, Similarity(shingle_words, percent, collection_size)
    )


def dedup_texts(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75, collection_size: int = 9
) -> DataFrame:
    """Keep one document per near-duplicate group. A lower ``percent`` requires a larger ``collection_size``."""
    return text_dedup.drop_near_duplicates(
        docs, Similarity(shingle_words, percent, collection_size)
    )


def search_vectors(
    queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = 64
) -> DataFrame:
    """Find the exact top ``k`` inner products per query, with components quantised to steps of 1 / ``scale``."""
    return block_search.top_inner_products(
        *[block_search.quantise(df, scale) for df in (queries, vectors)], k
    )


def find_personal_data(
    docs: DataFrame, min_score: float = personal_data.MIN_SCORE
) -> DataFrame:
    """Add the kind, span and score of the personal data (PII) detected in each document."""
    return personal_data.with_personal_data(docs, min_score=min_score)


def remove_personal_data(
    docs: DataFrame, min_score: float = personal_data.MIN_SCORE
) -> DataFrame:
    """Redact personal data (PII), replacing each match with the name of its kind."""
    return personal_data.redact_personal_data(docs, min_score=min_score)


def store_tokens(
    docs: DataFrame,
    store_uri: str,
    tokenizer_uri: str,
    end_id: int = 0,
    id_encoding: Literal["dictionary", "delta"] = "dictionary",
) -> None:
    """Tokenize all documents and write them to a new token store."""
    token_store.write_token_store(
        docs, store_uri, tokenizer_uri, end_id, token_store.Layout(id_encoding)
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_uri: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize all documents and bin-pack them into sequences of at most ``capacity`` tokens."""
    pieces_df = packing.split_into_pieces(docs, tokenizer_uri, capacity, end_id)
    return packing.assemble_sequences(packing.assign_to_sequences(pieces_df, capacity))


JOBS = (
    learn_languages,
    identify_languages,
    learn_toxicity,
    score_toxicity,
    group_texts,
    dedup_texts,
    near_duplicate_vectors,
    search_vectors,
    credentials.with_secrets,
    credentials.redact_secrets,
    find_personal_data,
    remove_personal_data,
    sentence_pieces.encode_pieces,
    sentence_pieces.decode_pieces,
    store_tokens,
    token_store.read_token_store,
    token_store.read_token_range,
    pack_sequences,
)
COMMANDS = {job.__name__.replace("_", "-"): job for job in JOBS}
