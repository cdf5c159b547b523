"""The junk texts here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from fitmill.llm.quality import (
    STATISTICS,
    fit_quality_model,
    fourier_features,
    isotonic_regression,
    text_statistics,
)
from tests.llm.texts import EDGE_CASE_ROWS, make_random_text

EXAMPLE_SCHEMA = "text string, label int, features string"


def examples(seeds: range) -> list[tuple]:
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "## "),
        lambda text: text[:6] * 50,
    ]
    clean = [make_random_text(seed, 20 + seed % 200) for seed in seeds]
    low_quality = [corruptions[i % 3](text) for i, text in enumerate(clean)]
    return [(text, 1, None) for text in clean] + [
        (text, 0, None) for text in low_quality
    ]


def test_classifies_held_out_texts_and_scores_edge_cases(frame, documents):
    edge_case_examples = [
        (None, 0, None),
        ("no label", None, None),
        ("bad label", 7, None),
    ]
    model = fit_quality_model(
        frame(EXAMPLE_SCHEMA, examples(range(90)) + edge_case_examples)
    )
    held_out = (
        frame(EXAMPLE_SCHEMA, examples(range(1010, 1070)))
        .select("label", model.score())
        .collect()
    )
    assert all((score > 0.5) == label for label, score in held_out)
    edge_cases = (
        documents([*EDGE_CASE_ROWS, (1, make_random_text(1, 300_000))])
        .select("doc_id", model.score())
        .collect()
    )
    assert len(edge_cases) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in edge_cases
    )
    assert dict(edge_cases)[901] == approx(dict(edge_cases)[902])


def test_distributed_fit_matches_ridge_solution(frame):
    rows = examples(range(40))
    model = fit_quality_model(
        frame(EXAMPLE_SCHEMA, rows).repartition(5), frequencies=16, ridge=0.1
    )
    texts, labels, _ = zip(*rows)
    design = fourier_features(text_statistics(pa.array(texts)), model.frequencies)
    assert design.T @ (labels - design @ model.weights) == approx(
        0.1 * model.weights, abs=1e-9
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1, 1], 1.0), ([0, 1, 1, 1], 0.75)]
)
def test_handles_empty_single_class_and_tied_training_data(
    frame, documents, labels, score
):
    model = fit_quality_model(
        frame(EXAMPLE_SCHEMA, [("the same", label, None) for label in labels])
    )
    assert documents([(1, "anything")]).select(model.score()).first()[0] == approx(
        score
    )
    assert documents([]).select(model.score()).collect() == []


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.random((6, 4))
    features = fourier_features(points, rng.normal(0, 2, (4, 20_000)))[:, 1:]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == approx(np.exp(-2 * squared_distances), abs=0.02)


def test_isotonic_regression_pools_adjacent_violators():
    assert isotonic_regression((0.2, 0.9, 0.5, 0.0, 1.0), (1, 1, 2, 1, 1)) == approx(
        (0.2, *[0.475] * 3, 1)
    )


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(STATISTICS, text_statistics(pa.array(["go go go go AWAY 12!"]))[0] ** 2)
    )
    expected = {
        "upper": 4 / 20,
        "symbol": 1 / 20,
        "short_words": 4 / 6,
        "letterless_words": 1 / 6,
    }
    expected |= {
        "repeated_words": 3 / 6,
        "commonest_word": 3 / 6,
        "repeated_triples": 1 / 6,
    }
    assert {name: actual[name] for name in expected} == approx(expected)
