"""The test languages are synthetic. Two share an alphabet and differ only in letter order."""

import random

import numpy as np
import pytest

from docflock.llm import language
from docflock.llm.gru import PAD, ByteGru
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

SYLLABLES = {
    "ab": ["kal", "mit", "ros"],
    "ba": ["lak", "tim", "sor"],
    "cy": ["да", "нет", "ок"],
}
SCHEMA = "doc_id long, text string, lang string"


def make_language_text(lang, count, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(count))


def make_labelled_rows(doc_ids):
    return [
        (n, make_language_text(lang, 8 + n % 50, n), lang)
        for n in doc_ids
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None, "xx"),
        (1, "12 34", "xx"),
        (2, "unlabelled", None),
        (3, "", "ab"),
    ]
    return language.fit_language_model(
        documents(spark, make_labelled_rows(range(60)) + invalid_rows, SCHEMA)
    )


def test_predicts_language_of_held_out_texts(spark, model):
    rows = [(n, *row[1:]) for n, row in enumerate(make_labelled_rows(range(100, 150)))]
    predictions_df = language.identify_languages(
        documents(spark, rows, SCHEMA), model
    ).where("score > 0.8")
    assert model.languages == ("ab", "ba", "cy")
    assert_same_rows(predictions_df.drop("score"), [(n, lang) for n, _, lang in rows])


def test_prediction_uses_full_text_and_spans_cover_every_byte(spark, model):
    ab_text = make_language_text("ab", 10_000, 1)
    ba_text = make_language_text("ba", 30_000, 2)
    docs = documents(spark, [(1, f"{ab_text} {ba_text}"), (2, None)])
    prediction = language.identify_languages(docs, model).first()
    assert prediction.lang_pred == "ba" and prediction.score == pytest.approx(
        0.75, abs=0.05
    )
    spans = language.find_language_spans(docs, model).collect()
    assert [span.start_byte for span in spans] == [
        0,
        *(span.end_byte for span in spans[:-1]),
    ]
    assert spans[-1].end_byte == len(ab_text) + 1 + len(ba_text)
    ab_byte_count = sum(
        span.end_byte - span.start_byte for span in spans if span.lang == "ab"
    )
    assert ab_byte_count == pytest.approx(len(ab_text), rel=0.02)


def test_edge_case_predictions_are_independent_of_batch_size(spark, model, configure):
    docs = documents(spark, [*make_edge_case_rows(), (1, "42 😀!"), (2, "я")])
    batched = language.identify_languages(docs, model).toPandas()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    unbatched = language.identify_languages(docs, model).toPandas()
    assert unbatched.score.tolist() == pytest.approx(batched.score.tolist(), abs=1e-5)
    assert np.flatnonzero(batched.lang_pred == "und").tolist() == [0, 1, 2, 4, 10]
    assert ((batched.score == 0) == (batched.lang_pred == "und")).all()
    assert batched.score.between(0, 1).all()


def test_filters_by_min_score_and_allowed_languages(spark, model):
    texts = [
        make_language_text("ab", 20, 1),
        make_language_text("cy", 20, 1),
        make_language_text("ab", 20, 1) + make_language_text("ba", 18, 1),
    ]
    docs = documents(spark, list(enumerate([*texts, None, "123"])))
    filtered_df = language.filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 1, 2]
    strict_df = language.filter_by_language(
        docs, model, min_score=0.8, languages=("ab", "ba")
    )
    assert [row.doc_id for row in strict_df.collect()] == [0]


def test_filter_drops_unknown_languages(spark, model):
    known_texts = [text for _, text, _ in make_labelled_rows(range(100, 150))]
    unknown_texts = [
        make_random_text(30, n, alphabet)
        for n in range(20)
        for alphabet in ("kalmitros", "αβγδεζ")
    ]
    filtered_df = language.filter_by_language(
        documents(spark, list(enumerate(known_texts + unknown_texts))), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == list(
        range(len(known_texts))
    )


@pytest.mark.parametrize(
    "rows, verdict", [([], ("und", 0)), ([(1, "x", "ab")], ("ab", 1))]
)
def test_model_supports_zero_or_one_language(spark, rows, verdict):
    small_model = language.fit_language_model(documents(spark, rows, SCHEMA))
    docs = documents(spark, [(1, "word")])
    assert language.identify_languages(docs, small_model).collect() == [(1, *verdict)]
    assert language.filter_by_language(docs, small_model).count() == 1
    assert (
        language.identify_languages(documents(spark, []), small_model).collect() == []
    )


def test_backpropagation_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    network = ByteGru(*(array.astype(float) for array in ByteGru.initial(3, 2, rng)))
    symbols = np.array([[1, 2], [2, 0], [0, PAD], [1, PAD]])
    labels = rng.integers(2, size=symbols.shape)

    def compute_loss():
        label_probs = np.take_along_axis(
            network.probabilities(symbols), labels[:, None], axis=1
        )
        return -np.log(label_probs[:, 0][symbols != PAD]).mean()

    gradients = network.gradients(symbols, labels)
    assert not gradients.inputs[:, :, PAD].any()
    for weights, gradient in zip(network, gradients):
        step = 1e-6 * rng.normal(size=weights.shape)
        if weights is network.inputs:
            step[:, :, PAD] = 0
        loss_before = compute_loss()
        weights += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_padding_does_not_affect_probabilities(model):
    symbols = np.frombuffer(b"kalmit", np.uint8).astype(int)[:, None]
    padded = np.vstack([symbols, np.full((9, 1), PAD)])
    unpadded_probs = model.network.probabilities(symbols)
    assert model.network.probabilities(padded)[:6] == pytest.approx(
        unpadded_probs, abs=1e-6
    )
