"""Tests for the corpus pipeline. All data, including insults and credentials, is synthetic."""

from random import Random
from zlib import crc32

import pyarrow as pa
import pytest

import corpus_pipeline
from millrace.llm import corpus
from millrace.llm.queries import build_packing_plan
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_df,
    prose,
    with_conflicting_columns,
    write_table,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, toxic_prose
from tests.support.frames import to_multiset

CORPUS_SCHEMA = pa.schema(
    [
        *DOCUMENTS_SCHEMA,
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
RANDOM = Random(18)
TOXIC_TEXTS = {doc_id: toxic_prose(RANDOM, 100) for doc_id in range(30)}
CLEAN_TEXTS = {doc_id: prose(RANDOM, 100) for doc_id in range(30, 120)} | {
    120: prose(RANDOM, 20_000)
}
# The last document has a held-out ID, so its script never appears in the training data.
UNKNOWN_LANGUAGE_TEXTS = {200: None, 201: "", 202: "12 + 34", 207: "жива донуле"}
DUPLICATE_DOCUMENTS = [
    (210, CLEAN_TEXTS[30]),
    (211, f"{CLEAN_TEXTS[31]} kalo"),
    (32, CLEAN_TEXTS[32]),
]
LEAKING = (220, "kalo mine password=tulips sutari")
REDACTED = (220, "kalo mine [SECRET] sutari")


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


def make_document_rows(rows):
    return [
        (
            doc_id,
            text,
            "unlearned" if is_held_out(doc_id) else "aa",
            None,
            len(text or ""),
        )
        for doc_id, text in rows
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write the test corpus. Held-out rows get a distinct language and flipped labels to expose data leakage."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *TOXIC_TEXTS.items(),
        *CLEAN_TEXTS.items(),
        *UNKNOWN_LANGUAGE_TEXTS.items(),
        *DUPLICATE_DOCUMENTS,
        LEAKING,
    ]
    write_table(corpus_dir, "documents", make_document_rows(rows), CORPUS_SCHEMA)
    write_table(
        corpus_dir,
        "labels",
        [
            (doc_id, int((doc_id in TOXIC_TEXTS) != is_held_out(doc_id)))
            for doc_id in TOXIC_TEXTS | CLEAN_TEXTS
        ],
        LABEL_SCHEMA,
    )
    return str(corpus_dir)


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, data_dir):
    expected_by_stage = [
        [*TOXIC_TEXTS.items(), *CLEAN_TEXTS.items(), *DUPLICATE_DOCUMENTS, LEAKING],
        [*CLEAN_TEXTS.items(), *DUPLICATE_DOCUMENTS, LEAKING],
        [*CLEAN_TEXTS.items(), LEAKING],
        [*CLEAN_TEXTS.items(), REDACTED],
    ]
    docs_df = with_conflicting_columns(
        corpus.read_corpus_table(spark, data_dir, "documents")
    )
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        result_df = stage(spark, docs_df, data_dir)
        docs_df = with_conflicting_columns(
            create_df(spark, make_document_rows(expected_rows), CORPUS_SCHEMA)
        )
        assert result_df.dtypes == docs_df.dtypes and to_multiset(
            result_df
        ) == to_multiset(docs_df)


def test_downstream_stages_preserve_null_and_empty_texts(spark, data_dir):
    docs_df = create_df(
        spark,
        [*make_document_rows([(1, None), (2, ""), (3, " ")]), (None,) * 5],
        CORPUS_SCHEMA,
    )
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert to_multiset(stage(spark, docs_df, data_dir)) == to_multiset(docs_df)
    assert to_multiset(
        corpus_pipeline.pack(spark, docs_df, data_dir).select("length")
    ) == {(1,): 4}


def test_pipeline_packs_cleaned_documents(spark, data_dir):
    expected_df = build_packing_plan(create_df(spark, [*CLEAN_TEXTS.items(), REDACTED]))
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(expected_df)


def test_training_excludes_held_out_rows(spark, data_dir):
    assert corpus.train_corpus_language_model(spark, data_dir).languages == ("aa",)
    assert (
        corpus.train_corpus_toxicity_model(spark, data_dir)
        .scores(pa.array(TOXIC_TEXTS.values()))
        .min()
        > 0.9
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "documents", [], CORPUS_SCHEMA)
    write_table(tmp_path, "labels", [], LABEL_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
