from random import Random

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.byte_cnn import train_cnn
from millrace.llm.language_id import train_language_model, with_language
from tests.llm.support import (
    create_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = pa.schema({"text": pa.string(), "lang": pa.string()})
# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "aa": "kal lom mik nes sut tan",
    "bb": "lak mol kim sen tus nat",
    "cc": "жи ва до ну ле",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(10)
    rows = [
        (prose(rng, 60, SYLLABLES[lang]), lang)
        for lang in ["aa"] * 200 + ["bb"] * 20 + ["cc"] * 20
    ]
    return with_conflicting_columns(
        create_df(
            spark,
            [*rows, rows[0], (None, "dd"), ("123", "dd"), ("kal", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_rows=200, steps=150)


def collect_predictions(spark, model, texts):
    predictions_df = with_language(
        with_conflicting_columns(create_df(spark, enumerate(texts))), model
    )
    return [
        (row.lang_pred, row.score) for row in predictions_df.orderBy("doc_id").collect()
    ]


def test_classifies_unseen_texts_regardless_of_length_and_case(spark, model):
    rng = Random(11)
    cases = [
        (lang, prose(rng, num_words, SYLLABLES[lang]))
        for lang in SYLLABLES
        for num_words in (3, 8, 40, 500) * 5
    ]
    cases += [(lang, text.upper()) for lang, text in cases if lang != "cc"]
    assert [
        lang
        for lang, _ in collect_predictions(spark, model, [text for _, text in cases])
    ] == [lang for lang, _ in cases]
    assert model.languages == ("aa", "bb", "cc")


def test_prediction_aggregates_over_entire_text(spark, model):
    text = (
        prose(Random(12), 10_000, SYLLABLES["aa"])
        + " 1" * 50_000
        + prose(Random(13), 30_000, SYLLABLES["bb"])
    )
    assert collect_predictions(spark, model, [text]) == [
        ("bb", pytest.approx(0.75, abs=0.02))
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(
        collect_predictions(spark, model, [None, "", " \n", "12 + 3 = '15'", "😀 ① ٣"])
    ) == {("und", 0)}


def test_unknown_script_contributes_to_no_language_score(spark, model):
    unknown, partly_known = collect_predictions(
        spark, model, ["日本語", "lakmol kimsen 日本語 日本語"]
    )
    assert unknown == ("aa", 0) and partly_known == ("bb", pytest.approx(2 / 3, 0.05))


def test_batch_predictions_match_single_row_predictions(spark, model):
    rows = with_language(create_df(spark, make_edge_case_documents()), model).collect()
    single_row_predictions = [
        model.predict(pa.array([row.text], pa.string()))[0].as_py() for row in rows
    ]
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert single_row_predictions == [
        {"lang_pred": row.lang_pred, "score": pytest.approx(row.score)} for row in rows
    ]


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.repartition(5), max_rows=200, steps=150
    )
    assert np.array_equal(retrained_model.network.filters, model.network.filters)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    windows = rng.integers(97, 123, (6, 32)).astype(np.uint8)
    labels = np.arange(6) % 3
    network = train_cnn(windows, labels, widths=(3, 4, 5), filters_per_width=2, steps=1)

    def compute_loss():
        vars(network).pop("_pair_tables", None)
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for parameter, gradient in zip(
        [network.filters, network.weights, network.bias],
        network.gradients(windows, labels),
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        parameter[max_index] += 1e-4
        assert (compute_loss() - baseline_loss) / 1e-4 == pytest.approx(
            gradient[max_index], rel=0.02
        )


def test_prediction_and_training_handle_empty_input(spark, model):
    assert collect_predictions(spark, model, []) == []
    assert collect_predictions(
        spark, train_language_model(create_df(spark, [], LABELLED_SCHEMA)), ["text"]
    ) == [("und", 0)]
