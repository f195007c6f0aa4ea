"""Validate queries on the sample tables against reference SQL, tokenizer libraries and held-out labels."""

from hashlib import sha256
from itertools import accumulate
from math import ceil
from zlib import crc32

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from millrace.llm import corpus, queries, sql
from tests.llm.test_credentials import strong_by_brute_force
from tests.llm.test_personal_data import certain_by_brute_force
from tests.support.frames import to_multiset


@pytest.fixture(scope="module")
def ask(data_dirs):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in "documents", "labels", "embeddings":
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dirs['sample']}/{name}.parquet'"
            )
        yield lambda query: connection.execute(query).fetchall()


@pytest.fixture(scope="module")
def texts(ask):
    return dict(ask("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"))


@pytest.fixture
def run(spark, data_dirs):
    return lambda query: query(spark, data_dirs["sample"])


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def encode_documents(texts, vocabulary):
    tokenizer = Tokenizer.from_file(corpus.vocabulary_uri(vocabulary))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize(
    "query",
    [queries.nearest_vectors, queries.embedding_duplicates, queries.minhash_duplicates],
)
def test_queries_match_reference_sql(run, ask, query):
    assert to_multiset(run(query)) == to_multiset(
        ask(getattr(sql, query.__name__.upper()))
    )


def test_stored_token_ids(run, texts):
    ids = encode_documents(texts, corpus.BYTE_VOCABULARY)
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(ids[doc_id]), crc32(ids[doc_id]))
        for doc_id, start in zip(ids, starts)
    ]
    assert to_multiset(run(queries.stored_token_ids)) == to_multiset(expected)


def test_packing_uses_minimum_number_of_sequences(run, texts):
    ids = encode_documents(texts, corpus.WORD_VOCABULARY)
    packed_df = run(queries.packed_sequences)
    chunks = [
        (doc_id, start, ids[doc_id][start : start + 2048])
        for doc_id in ids
        for start in range(0, len(ids[doc_id]), 2048)
    ]
    expected = [
        (doc_id, start // 2048, start, len(chunk), crc32(chunk))
        for doc_id, start, chunk in chunks
    ]
    assert to_multiset(packed_df.drop("sequence_id", "offset")) == to_multiset(expected)
    assert packed_df.select("sequence_id").distinct().count() == ceil(
        sum(map(len, ids.values())) / 2048
    )


def test_sentencepiece_round_trip(run, texts):
    tokenizer = SentencePieceProcessor(
        model_file=corpus.vocabulary_uri(corpus.PIECE_MODEL)
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values())))
    ]
    assert to_multiset(run(queries.sentencepiece_round_trip)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "kinds", "brute_force"),
    [
        (queries.secret_findings, ["assign", "access", "hex"], strong_by_brute_force),
        (
            queries.personal_data_findings,
            ["email", "ip", "card", "phone"],
            certain_by_brute_force,
        ),
    ],
)
def test_span_reports(run, texts, query, kinds, brute_force):
    report = run(query)
    assert report.columns == [
        "doc_id",
        *[f"n_{kind}" for kind in kinds],
        "base_sha256",
        "spans",
    ]
    for (doc_id, text), row in zip(
        texts.items(), sorted(report.collect()), strict=True
    ):
        spans = [":".join(map(str, span)) for span in brute_force(text)]
        counts = [sum(span.startswith(kind) for span in spans) for kind in kinds]
        assert row[:-1] == (doc_id, *counts, sha256_hex(",".join(spans))) and set(
            spans
        ) <= set(row.spans.split(","))


def test_language_accuracy_on_held_out_set(run, ask):
    languages = dict(ask("SELECT doc_id, lang FROM documents"))
    rows = run(queries.document_languages).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, crc32(str(doc_id).encode()) % 3 == 1) for doc_id in languages
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )


def test_toxicity_recall_and_precision_on_held_out_set(spark, data_dirs):
    labels = corpus.read_corpus_table(spark, data_dirs["large_sample"], "labels")
    held_out = (
        queries.toxicity_scores(spark, data_dirs["large_sample"])
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = to_multiset(held_out.select("toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.95
    )
