from __future__ import annotations

import random

import pyarrow as pa
import pytest

from fitmill.llm import decontamination
from fitmill.llm.decontamination import (
    MatchConfig,
    PassageIndex,
    find_benchmark_leaks,
    drop_contaminated,
    normalise,
)
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_ROWS, make_random_text
from tests.support import assert_rows

ITEM_SCHEMA = "item_id long, text string"


def add_typos(text: str, rng: random.Random, num_edits: int) -> str:
    """Corrupt ``text`` with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def find_leaks(
    item: str, texts: list[str], config: MatchConfig = MatchConfig()
) -> dict[str, list]:
    batch = pa.record_batch(
        {"id": range(len(texts)), "text_hash": [0] * len(texts), "text": texts}
    )
    return PassageIndex([(1, item)], config).leaks(batch).sort_by("id").to_pydict()


@pytest.mark.parametrize("hits_at_once", [20, 10**6])
def test_filtered_search_matches_brute_force_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    config = MatchConfig(passage_chars=40, min_chars=12, edit_share=0.15, q=4)
    items = [
        (i, make_random_text(i, num_words, vocabulary=30))
        for i, num_words in enumerate([4, 8, 11, 16])
    ]
    texts = [
        make_random_text(i, i % 5, 30)
        + add_typos(rng.choice(items)[1], rng, i % 12)
        + make_random_text(-i, i % 3, 30)
        for i in range(300)
    ]
    expected = set()
    for (doc_id, text), (item_id, item) in (
        (t, i) for t in enumerate(texts) for i in items
    ):
        passages = {
            item[start : start + 40] for start in range(max(len(item) - 40, 0) + 1)
        }
        distances = [
            (brute_force.substring_edit_distance(p, normalise(text)), p)
            for p in passages
        ]
        if match_distances := [
            n for n, passage in distances if n <= config.edit_budget(len(passage))
        ]:
            expected.add(
                (doc_id, 0, item_id, len(match_distances), min(match_distances))
            )
    batch = pa.record_batch({"id": range(300), "text_hash": [0] * 300, "text": texts})
    assert (
        set(zip(*PassageIndex(items, config).leaks(batch).to_pydict().values()))
        == expected
    )
    assert 100 < len(expected) < 290


@pytest.mark.parametrize("length", [48, 96])
def test_exact_quote_has_zero_edit_distance_at_any_offset(length):
    item = make_random_text(2, 60).replace(" ", "-")
    quotes = [item[start : start + length] for start in range(len(item) - length + 1)]
    assert find_leaks(item, quotes, MatchConfig(length))["edits"] == [0] * len(quotes)


def test_detects_every_13_word_quote():
    words = make_random_text(2, 60).split()
    quotes = [
        " ".join(
            [
                make_random_text(3, 20),
                *words[start : start + 13],
                make_random_text(4, 20),
            ]
        )
        for start in range(48)
    ]
    assert find_leaks(" ".join(words), quotes)["id"] == list(range(48))


def test_detects_item_with_middle_word_replaced():
    prefix = make_random_text(1, 20)[:46]
    suffix = make_random_text(2, 20)[:46]
    assert find_leaks(f"{prefix} unquestionably {suffix}", [f"{prefix} 0 {suffix}"])[
        "id"
    ] == [0]


def test_deduplicates_passages_within_item():
    assert find_leaks("ab" * 20_000, ["ab" * 20_000])["passages"] == [2]


def test_detects_leaks_in_all_benchmark_blocks(documents, frame, monkeypatch):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_CHARS", 300)
    short_text = make_random_text(1, 12)
    long_text = make_random_text(2, 60)
    items = [
        (1, short_text),
        (1, short_text),
        (2, short_text),
        (3, long_text),
        (4, None),
        (5, "said twice"),
    ]
    cases = {
        1: (f"{make_random_text(3, 200_000)} {short_text}", [1, 2]),
        2: (long_text.upper().replace(" ", "\n  "), [3]),
        3: (add_typos(long_text, random.Random(0), 15), [3]),
        4: (long_text[100:240], [3]),
        5: (long_text[100:160], [3]),
        6: ("wa " * 100_000, []),
        7: (long_text[100:140], []),
    }
    rows = [
        *((doc_id, text) for doc_id, (text, _) in cases.items()),
        *EDGE_CASE_ROWS,
        (None, short_text),
    ]
    expected = [
        (doc_id, bool(item_ids), item_ids) for doc_id, (_, item_ids) in cases.items()
    ]
    expected += [
        *((doc_id, False, []) for doc_id, _ in EDGE_CASE_ROWS),
        (None, True, [1, 2]),
    ]
    report_df = find_benchmark_leaks(documents(rows), frame(ITEM_SCHEMA, items))
    assert_rows(report_df.select("doc_id", "contaminated", "leaks.item_id"), expected)
    clean_rows = documents(
        row for row, expected_row in zip(rows, expected) if not expected_row[1]
    ).collect()
    assert_rows(
        drop_contaminated(documents(rows), frame(ITEM_SCHEMA, items)),
        map(tuple, clean_rows),
    )


def test_handles_empty_tables(documents, frame):
    assert_rows(
        find_benchmark_leaks(documents([(1, "text")]), frame(ITEM_SCHEMA, [])),
        [(1, False, [])],
    )
    assert find_benchmark_leaks(
        documents([]), frame(ITEM_SCHEMA, [(None, make_random_text(1, 30))])
    ).isEmpty()
