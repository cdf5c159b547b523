"""Tests for the toxicity tagger. Made-up nonsense words stand in for toxic terms."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pytest import approx

from fitmill.llm.chain import TaggedTokens, forward_backward
from fitmill.llm.toxicity import fit_tagger, label_tokens
from tests.llm.texts import EDGE_CASE_ROWS, make_random_text

EXAMPLE_SCHEMA = "doc_id long, text string, label int, toxic string"


@pytest.mark.parametrize("length", [1, 2, 7, 8])
def test_marginals_match_exhaustive_enumeration(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 2, length)
    transitions = rng.normal(0, 1, 3)
    is_first = np.isin(np.arange(length), [0, 3, 4])
    tags = np.array(list(product([0, 1], repeat=length)))
    prev_tags = np.roll(tags, 1, axis=1) * ~is_first
    transition_counts = np.array(
        [tags > prev_tags, tags & prev_tags, tags < prev_tags]
    ).sum(axis=2)
    weights = np.exp(tags @ scores + transitions @ transition_counts)
    posterior = forward_backward(scores, is_first, transitions)
    assert posterior.log_partition == approx(np.log(weights.sum()))
    assert posterior.marginals == approx(weights @ tags / weights.sum())
    assert posterior.continued == approx(weights @ (tags & prev_tags) / weights.sum())


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    tokens = TaggedTokens(
        rng.integers(5, size=(30, 2)),
        rng.integers(2, size=30) * 1.0,
        np.arange(30) % 7 == 0,
    )
    weights = rng.normal(size=8)
    loss, gradient = tokens.loss(weights, 0.5)
    numerical_gradient = [
        (tokens.loss(weights + step, 0.5)[0] - loss) / 1e-6 for step in np.eye(8) * 1e-6
    ]
    assert gradient == approx(numerical_gradient, abs=1e-4)


def test_learns_spans_from_document_labels(frame, documents):
    toxic_terms = ["Blorg!", "snarfle", "blorg snarfle"]
    rows = [(i, make_random_text(i, 60, 300), 0, None) for i in range(300)]
    rows += [
        (300 + i, f"{make_random_text(i, 30, 300)} {toxic_terms[i % 3]} wa we", 1, None)
        for i in range(45)
    ]
    rows += [
        (400 + i, f"grumbo{make_random_text(i, 40, 300)}", 1, None) for i in range(20)
    ]
    rows += [(None, None, 1, None), (500, "blorg", None, None), (501, "", 0, None)]
    tagger = fit_tagger(label_tokens(frame(EXAMPLE_SCHEMA, rows)))

    long_text = make_random_text(7, 200_000, 300)
    cases = {
        1: ("😀 İ wa, BLORG  snarfle. We blorg", [(8, 22), (27, 32)]),
        2: ("snarfle wa grumbolike", [(0, 7), (11, 21)]),
        3: (long_text, []),
        4: (f"{long_text} blorg", [(len(long_text) + 1, len(long_text) + 6)]),
    }
    expected = [(i, spans) for i, (_, spans) in cases.items()] + [
        (i, []) for i, _ in EDGE_CASE_ROWS
    ]
    docs = documents([(i, text) for i, (text, _) in cases.items()] + EDGE_CASE_ROWS)
    tagged = tagger.tag(docs).collect()
    actual = [
        (row.doc_id, [(span.start, span.end) for span in row.spans]) for row in tagged
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert all(
        0 <= row.score <= 1 and (row.score > 0.5) == bool(row.spans) for row in tagged
    )
    assert tagger.tag(documents([(1, None)])).first().score == 0
    assert tagger.tag(documents([])).isEmpty()


def test_calibration_distinguishes_isolated_term_from_toxic_document(frame, documents):
    sentences = [
        (["wa", "blorg", "we"], [False, True, False]),
        (["we", "wa"], [False, False]),
    ] * 50
    edge_cases = [(None, [True]), (["wa"], []), ([None], [True]), ([], [])]
    tagger = fit_tagger(
        frame("tokens array<string>, tags array<boolean>", sentences + edge_cases)
    )
    mostly_clean_text = "wa blorg " + "we wa " * 500
    toxic_text = "wa blorg we " * 4
    examples = frame(
        EXAMPLE_SCHEMA, [(1, mostly_clean_text, 0, None), (2, toxic_text, 1, None)] * 10
    )
    docs = documents([(1, mostly_clean_text), (2, toxic_text)])
    for model, expected in [
        (tagger, [True, True]),
        (tagger.calibrated(examples), [False, True]),
    ]:
        assert [
            row.score > 0.5 for row in sorted(model.tag(docs).collect())
        ] == expected


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_score_is_zero_with_empty_or_single_class_training_data(
    frame, documents, labels
):
    examples = frame(EXAMPLE_SCHEMA, [(1, "blorg", label, None) for label in labels])
    tagger = fit_tagger(label_tokens(examples)).calibrated(examples)
    assert tagger.tag(documents([(1, "blorg blorg")])).first().score == approx(0)
