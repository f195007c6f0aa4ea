from random import Random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.toxicity import train_toxicity_model, with_toxicity
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
# Made-up insults.
INSULTS = ["grobnard", "snivlet", "wörzel"]


def toxic_prose(random, words):
    return " ".join(
        f"{prose(random, 20)} {random.choice(INSULTS)}" for _ in range(words // 20)
    )


@pytest.fixture(scope="module")
def tables(spark):
    rng = Random(14)
    docs = [
        (doc_id, (toxic_prose if doc_id < 40 else prose)(rng, rng.randint(20, 300)))
        for doc_id in range(300)
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(300)]
    edge_case_labels = [labels[0], (50, None), (None, 1), (999, 1), (300, 1), (301, 0)]
    edge_case_docs = [docs[0], (300, None), (301, ""), (None, "text")]
    return with_conflicting_columns(create_df(spark, docs + edge_case_docs)), create_df(
        spark, labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(tables):
    return train_toxicity_model(*tables, max_rows=200)


def scores(spark, model, texts):
    scored = with_toxicity(
        with_conflicting_columns(create_df(spark, enumerate(texts))), model
    )
    return [row.score for row in scored.orderBy("doc_id").collect()]


def test_generalises_to_unseen_texts_and_insult_variants(spark, model):
    rng = Random(15)
    toxic_texts = [toxic_prose(rng, words) for words in (20, 60, 400, 30_000)] + [
        "GROBNARD!",
        "Wörzel",
    ]
    assert min(scores(spark, model, toxic_texts)) >= 0.7
    inflected_score, *clean_scores = scores(
        spark,
        model,
        ["you snivlets", *[text for _, text in make_edge_case_documents()]],
    )
    assert 0 < max(clean_scores) < 0.3 < inflected_score


def test_toxic_content_scores_equally_at_start_and_end_of_long_text(spark, model):
    clean_text = prose(Random(16), 20_000)
    toxic_text = toxic_prose(Random(17), 20_000)
    suffix_score, prefix_score = scores(
        spark, model, [f"{clean_text} {toxic_text}", f"{toxic_text} {clean_text}"]
    )
    assert suffix_score >= 0.7 and suffix_score == pytest.approx(prefix_score, abs=1e-3)


def test_detects_toxic_paragraph_anywhere_in_long_clean_text(spark, model):
    clean_text = prose(Random(18), 7_000)
    paragraph = toxic_prose(Random(19), 60)
    texts = [
        f"{clean_text[:offset]} {paragraph} {clean_text[offset:]}"
        for offset in (0, 10_100, 32_600, len(clean_text))
    ]
    clean_score, *toxic_scores = scores(spark, model, [clean_text, *texts])
    assert clean_score < 0.3 and min(toxic_scores) >= 0.7


def test_feature_scale_equals_log_count_ratio(spark):
    docs = [
        (doc_id, f"{'abcd' if doc_id < 11 else 'wxyz'} {doc_id}")
        for doc_id in range(40)
    ]
    labels = create_df(
        spark, [(doc_id, int(doc_id < 10)) for doc_id in range(40)], LABEL_SCHEMA
    )
    model = train_toxicity_model(create_df(spark, docs), labels, lengths=[6])
    _, (feature_index,), (feature_value,) = model.vocabulary.entries(pa.array(["ABCD"]))
    assert model.ratios[feature_index] == pytest.approx(
        np.log((10 * feature_value / 0.25 + 1) / (feature_value / 0.75 + 1))
    )


def test_training_is_independent_of_partitioning(tables, model):
    retrained = train_toxicity_model(
        *[df.repartition(5) for df in tables], max_rows=200
    )
    assert np.array_equal(retrained.weights, model.weights)


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_insufficient_training_data_gives_neutral_scores(spark, labels):
    model = train_toxicity_model(
        create_df(spark, [(0, ""), (1, "x")]), create_df(spark, labels, LABEL_SCHEMA)
    )
    assert scores(spark, model, ["any text", None]) == [0.5, 0.5]


def test_empty_input(spark, model):
    assert scores(spark, model, []) == []
