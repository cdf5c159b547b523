from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from fitmill.llm.language_model import KatzModel, fit_katz_model, good_turing_discounts
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_ROWS, make_random_text

TRAINING_TEXTS = [make_random_text(i, 10 + i, vocabulary=5 + 3 * i) for i in range(30)]
TRAINING_TEXTS += ["always together"] * 9 + [text for _, text in EDGE_CASE_ROWS]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(documents, order):
    texts = [
        *TRAINING_TEXTS[::4],
        make_random_text(99, 40, vocabulary=150),
        "ALWAYS apart",
        "wa we never wa we",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    model = fit_katz_model(documents(enumerate(TRAINING_TEXTS)), order)
    actual = model.score(documents(rows)).fillna(-1).collect()
    reference = brute_force.KatzBackoffModel(TRAINING_TEXTS, order)
    expected = [
        (-1 if doc_id is None else doc_id, *reference.scores(text))
        for doc_id, text in rows
    ]
    assert np.array(sorted(actual)) == approx(np.array(sorted(expected)), rel=1e-7)


def test_conditional_probabilities_sum_to_one():
    reference = brute_force.KatzBackoffModel(TRAINING_TEXTS, 3)
    vocabulary = [*reference.followers[()], "unseen"]
    for context in [
        ("start", "start"),
        ("start", b"always"),
        (b"wa", b"we"),
        (b"x", b"y"),
    ]:
        assert sum(reference.chance(context, token) for token in vocabulary) == approx(
            1
        )


def test_reloaded_model_scores_long_text_in_small_batches(
    spark, documents, tiny_parcels, out
):
    rows = [(1, "wa we " * 50_000), (2, "wa we"), (3, "wa we wa we")]
    fit_katz_model(documents(enumerate(TRAINING_TEXTS)), output_dir=out.root)
    model = KatzModel.load(spark, out.root)
    long_score, single_score, double_score = (
        row.score for row in sorted(model.score(documents(rows)).collect())
    )
    assert single_score == approx(
        brute_force.KatzBackoffModel(TRAINING_TEXTS, 2).scores("wa we")[-1]
    )
    assert long_score == approx(single_score + 49_999 * (double_score - single_score))


def test_good_turing_discounted_mass_equals_singleton_count():
    frequencies = np.array([0, 2000, 450, 190, 105, 68, 48, 900])
    discounts = good_turing_discounts(frequencies)
    assert discounts[1] == approx((2 * 450 - 6 * 48) / (2000 - 6 * 48))
    assert frequencies @ (np.arange(8) * (1 - discounts)) == approx(2000)


def test_empty_input(documents):
    model = fit_katz_model(documents([]))
    assert tuple(model.score(documents([(1, "two words")])).first()) == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
    assert model.score(documents([])).isEmpty()
