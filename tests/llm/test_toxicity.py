"""The toxic words in this module are synthetic test data."""

import random

import numpy as np
import pytest

from docflock.llm import ordinal
from docflock.llm.toxicity import fit_severity_model, score_severity
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

STEMS_BY_GRADE = {1: "bufv", 2: "gwyx", 3: "zückq"}


def make_graded_text(doc_id):
    """Generate text of grade ``doc_id % 4``. Suffixes vary per document, so only stems generalise."""
    rng = random.Random(doc_id)
    words = make_random_text(40, doc_id).split()
    if doc_id % 4:
        toxic_word = STEMS_BY_GRADE[doc_id % 4] + make_random_text(1, -doc_id)
        words.insert(
            rng.randrange(40),
            f"«{toxic_word.upper()}»!" if rng.random() < 0.3 else toxic_word,
        )
    return " ".join(words)


def labels(spark, rows):
    return documents(spark, rows, "doc_id long, severity int")


def test_predicts_grade_of_held_out_documents(spark):
    rows = [(n, make_graded_text(n)) for n in range(600)] + make_edge_case_rows()
    rows.append((1003, f"{make_random_text(30_000, 0)} {STEMS_BY_GRADE[3]}"))
    label_rows = [(n, 10 * (n % 4)) for n in range(400)]
    label_rows += [(None, 10), (0, None), (3, 0), (10**6, 99), (900, 0), (903, 0)]
    docs = documents(spark, rows)

    model = fit_severity_model(
        docs, labels(spark, label_rows), "severity", max_documents=350
    )
    scored = score_severity(docs, model).toPandas()

    assert (
        model.grades.tolist() == [0, 10, 20, 30]
        and (np.diff(model.thresholds) > 0).all()
    )
    held_out = scored[scored.doc_id.between(400, 599)]
    assert (held_out.grade == 10 * (held_out.doc_id % 4)).mean() >= 0.98
    assert (held_out.expected_severity - 10 * (held_out.doc_id % 4)).abs().mean() < 1
    assert len(scored) == len(rows) and (scored.toxic == (scored.grade > 0)).all()
    severity = scored.set_index("doc_id").expected_severity
    assert severity[900] == severity[901] == severity.min() and severity[1003] > 25


def test_cumulative_link_gradients_match_finite_differences():
    values = np.array([0.3, -1.0, 2.0, 0.7, 1.1, -0.5, 0.4, 1.9])
    grades = np.array([0, 1, 2, 3, 1])

    def compute_loss(params):
        exceedance_probs = ordinal.compute_exceedance_probabilities(
            params[:5], np.array([-np.inf, *params[5:], np.inf])
        )
        return -np.log(-np.diff(exceedance_probs)[np.arange(5), grades]).sum()

    numerical = [
        (compute_loss(values + step) - compute_loss(values - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    analytical = np.concatenate(
        ordinal.compute_gradients(values[:5], values[5:], grades)
    )
    assert analytical == pytest.approx(numerical, abs=1e-6)


@pytest.mark.parametrize(
    "known, severity", [([], 0), ([(1, 2)], 2), ([(1, 0), (2, 1)], 0.5)]
)
def test_predicts_mean_grade_when_training_data_has_no_signal(spark, known, severity):
    docs = documents(spark, [(1, None), (2, ""), (3, "some words")])
    model = fit_severity_model(docs, labels(spark, known), "severity")
    scored = score_severity(docs, model).collect()
    assert [row.expected_severity for row in scored] == pytest.approx(
        [severity] * 3, abs=1e-3
    )
    assert score_severity(documents(spark, []), model).collect() == []
