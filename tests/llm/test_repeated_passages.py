from __future__ import annotations

import numpy as np
import pytest

from fitmill.llm import parcels
from fitmill.llm.repeated_passages import (
    OCCURRENCE,
    _group_fingerprints,
    remove_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_ROWS, make_random_text
from tests.support import assert_rows


@pytest.mark.parametrize("window", [2, 13])
def test_passage_removal_matches_brute_force(documents, tiny_parcels, window):
    passage = make_random_text(0, 13)
    texts = [make_random_text(i, 120, vocabulary=2) for i in range(20)]
    texts += [
        f"{make_random_text(50 + i, 20)} {passage}\n{make_random_text(80 + i, i)}"
        for i in range(10)
    ]
    texts += [
        make_random_text(0, 12),
        passage.upper(),
        f"{make_random_text(7, 30)} {make_random_text(7, 30)}",
        "again " * 40,
    ]
    rows = [
        *zip(range(len(texts), 0, -1), texts),
        *EDGE_CASE_ROWS,
        (None, passage),
        (50, "again " * 13),
    ]
    cleaned = remove_repeated_passages(documents(rows), window, keep_spacing=False)
    assert_rows(cleaned, brute_force.remove_repeated_spans(rows, window))


def test_removes_passage_near_end_of_long_text_and_preserves_whitespace(documents):
    passage = make_random_text(1, 50)
    long_text = make_random_text(2, 200_000)
    rows = [(1, f" {passage}\n"), (2, f"{long_text}\n\n{passage} the\tend")]
    expected = [
        (1, 50, 0, f" {passage}\n"),
        (2, 200_052, 50, f"{long_text}\n\nthe\tend"),
    ]
    assert_rows(remove_repeated_passages(documents(rows)), expected)


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, make_random_text(1, 60)), (2, make_random_text(2, 60))]],
)
def test_handles_input_without_repeated_passages(documents, rows):
    assert_rows(
        remove_repeated_passages(documents(rows)),
        brute_force.remove_repeated_spans(rows, 50),
    )


def test_secondary_hash_separates_colliding_fingerprints():
    order, group_starts = _group_fingerprints(
        np.array([5, 5, 5], np.uint64), np.array([1, 2, 1], np.uint32)
    )
    assert [sorted(group) for group in np.split(order, group_starts[1:])] == [
        [0, 2],
        [1],
    ]


@pytest.mark.parametrize("size", [0, 1, 500])
def test_pack_unpack_round_trip(size):
    records = np.frombuffer(
        np.random.default_rng(0).bytes(size * OCCURRENCE.itemsize), OCCURRENCE
    )
    assert (parcels.unpack(OCCURRENCE, parcels.pack(records)) == records).all()
