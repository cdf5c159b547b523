"""All addresses, numbers and keys here are made up for the tests."""

from __future__ import annotations

import random

from fitmill.llm.personal_data import find_personal_data
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_ROWS

EDGE_CASE_TEXTS = [
    "😀 a@b.c_d@e.f and x@y, @z.org, u.v@w-x.example.org.",
    "1.2.3.4.5.6.7.8 256.1.1.1 0255.0.0.1 1.2.3",
    "4111 1111-1111 1111, 4111111111111112, 4111  1111 1111 1111, 4111111111111111 7",
    "+1 (202) 555-0100. +1234567 +1234567890123456 +1 10.0.0.100",
    "1 " * 100_000 + "1a@" + "b." * 100_000 + "c",
    "." * 3_000 + " the last is z@example.com",
]


def collect_spans_by_id(df):
    return {row.doc_id: row.spans for row in df.collect()}


def test_base_spans_match_reference_regexes(documents):
    rng = random.Random(0)
    fragments = [
        *"0123456789.. -+@a(é",
        "4111111111111111",
        "10.0.",
        "x@y.z",
        "+49 30 ",
    ]
    random_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + random_texts),
        *EDGE_CASE_ROWS,
        (0, EDGE_CASE_TEXTS[0]),
        (0, "q@r.s"),
        (None, "q@r.s"),
    ]
    actual = [
        (
            str(row.doc_id),
            sorted((s.kind, s.start, s.end) for s in row.spans if s.is_base),
        )
        for row in find_personal_data(documents(rows)).collect()
    ]
    expected = [
        (str(doc_id), sorted(brute_force.find_pii_spans(text))) for doc_id, text in rows
    ]
    assert sorted(actual) == sorted(expected)


def test_bootstraps_new_patterns_from_discovered_identifiers(documents, frame):
    texts = [f"Call me at +1 202 555 01{i:02}" for i in range(30)]
    texts += [
        f"{prefix} 555-020-00{i:02}"
        for prefix in ("Call me at", "Her fax:")
        for i in range(8)
    ]
    texts += [f"Write to user{i}@example.org" for i in range(8)]
    texts += [f"Badge number KX{i}9Q7" for i in range(9)]
    cases = {
        100: ("Her fax: 030/1234567", [("phone", 9, 20)]),
        101: ("No cue for 555-020-0003 here", [("phone", 11, 23)]),
        102: ("Write to jo (at) example (dot) org", [("email", 9, 34)]),
        103: ("Badge number ZZ12345", [("badge", 13, 20)]),
        104: ("Order 555-999-0000 of 2024, call me at noon", []),
    }
    rows = [*enumerate(texts), *((doc_id, text) for doc_id, (text, _) in cases.items())]
    badge_seeds = frame(
        "kind string, value string", [("badge", f"KX{i}9Q7") for i in range(8)]
    )
    spans_by_id = collect_spans_by_id(
        find_personal_data(documents(rows), extra_seeds=badge_seeds)
    )
    for doc_id, (_, expected) in cases.items():
        assert [
            (s.kind, s.start, s.end) for s in spans_by_id[doc_id] if not s.is_base
        ] == expected


def test_does_not_learn_patterns_from_duplicates_or_mixed_pii_types(documents):
    texts = ["ring +1 202 555 0100"] * 40 + [
        f"the +1 202 555 01{i:02}" for i in range(20)
    ]
    texts += [f"the 10.0.0.{i}" for i in range(20)]
    rows = [*enumerate(texts), (100, "ring 555-020-0001"), (101, "the 555-020-0002")]
    spans_by_id = collect_spans_by_id(find_personal_data(documents(rows)))
    assert spans_by_id[100] == spans_by_id[101] == []


def test_empty_input(documents):
    assert find_personal_data(documents([])).isEmpty()
