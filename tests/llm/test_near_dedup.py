from __future__ import annotations

import random

import numpy as np
import pytest

from fitmill.llm import near_dedup
from fitmill.llm.components import connected_components
from fitmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from fitmill.llm.sketches import SimilarityConfig
from fitmill.llm.staging import staging
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_ROWS, make_random_text, replace_random_words
from tests.support import assert_rows


def test_near_duplicates_match_all_pairs_comparison(documents):
    short_text = make_random_text(1, 9)
    long_text = make_random_text(2, 30_000)
    texts = [
        short_text,
        f"{short_text} at limit",
        make_random_text(3, 9),
        f"{make_random_text(3, 9)} just below it",
    ]
    texts += [
        "Word",
        "word ",
        "É",
        "é",
        "a b a b",
        "b a b",
        long_text,
        replace_random_words(long_text, 1, 900),
    ]
    texts += [
        replace_random_words(make_random_text(10 + i // 4, 150), i, 3 + i % 4)
        for i in range(80)
    ]
    texts += [
        f"{make_random_text(4, 60)} {make_random_text(100 + i, i)}" for i in range(20)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, short_text), (905, "word")]
    assert_rows(
        find_near_duplicates(documents(rows), SimilarityConfig(2)),
        brute_force.near_copies(rows, 2),
    )


def test_finds_all_matches_with_long_posting_lists_and_small_tiles(
    documents, monkeypatch
):
    monkeypatch.setattr(near_dedup, "LONGEST_GATHERED_LIST", 8)
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 10_000)
    base_text = make_random_text(1, 100)
    similar = [replace_random_words(base_text, i, 1) for i in range(60)]
    dissimilar = [replace_random_words(base_text, 100 + i, 13) for i in range(20)]
    texts = (
        similar
        + dissimilar
        + [replace_random_words(text, 200 + i, 2) for i, text in enumerate(dissimilar)]
    )
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows(
        find_near_duplicates(documents(rows), SimilarityConfig(2)),
        brute_force.near_copies(rows, 2),
    )


def test_drop_near_duplicates_keeps_full_row_with_lowest_id(documents):
    base_text = make_random_text(1, 300)
    rows = [
        (5, base_text),
        (3, replace_random_words(base_text, 1, 2)),
        (4, "a b"),
        (6, "a b c"),
        (7, None),
        (8, None),
    ]
    expected = documents(rows[1:]).collect()
    assert_rows(drop_near_duplicates(documents(rows)), map(tuple, expected))


def test_empty_input(documents):
    assert find_near_duplicates(documents([])).isEmpty()


def test_connected_components_of_path_and_star_graphs(spark, frame):
    path_nodes = random.Random(1).sample(range(20), 20)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((300, leaf) for leaf in range(100, 300)),
        (7, 7),
        (400, 400),
    ]
    with staging(spark) as stage:
        result = connected_components(frame("a long, b long", edges), stage)
        assert_rows(
            result, [(i, 0) for i in range(1, 20)] + [(i, 100) for i in range(101, 301)]
        )


def test_min_overlap_is_exact_for_small_sets_and_probabilistic_for_large_sets():
    sizes = np.array([1, 10, 64, 100, 10**6])
    assert SimilarityConfig().min_overlap(sizes).tolist() == [1, 8, 48, 39, 33]
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(percent=10, sketch_size=16)
