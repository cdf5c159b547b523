from __future__ import annotations

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from fitmill.llm.byte_pairs import SPLIT_PATTERN, merge_chunk_pretokens
from fitmill.llm.jobs import load_tokenizer
from tests.llm.brute_force import make_reference_encoder
from tests.llm.texts import EDGE_CASE_ROWS, make_random_text
from tests.support import assert_rows

PATTERN = regex.compile(SPLIT_PATTERN)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_tokenizer(spark)


@settings(max_examples=500, deadline=None)
@given(
    st.text("  \n''relsa1!é", min_size=1, max_size=60),
    st.integers(1, 12),
    st.integers(0, 8),
)
def test_merged_chunk_pretokens_match_full_text(text, chunk_size, overlap):
    chunks = [
        (
            start,
            np.array(
                [
                    len(pretoken)
                    for pretoken in PATTERN.findall(
                        text[start:][: chunk_size + overlap]
                    )
                ]
            ),
        )
        for start in range(0, len(text), chunk_size)
    ]
    assert merge_chunk_pretokens(text, chunks, PATTERN) == PATTERN.findall(text)


@pytest.mark.parametrize("chunk_chars", [37, 32_768])
def test_chunked_encoding_matches_reference_and_round_trips(
    documents, vocabulary, chunk_chars
):
    mixed_text = "We're  here\n\n they'll've 12345 <|endoftext|> 😀😀 漢字。\x1c  " * 30
    rows = [
        (1, mixed_text),
        (1, mixed_text),
        (None, mixed_text),
        (2, make_random_text(1, 20_000)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(3, "a" * 70_000 + " " * 500 + "b"), (4, "x" * 37), (5, "a😀" * 20_000)]
    reference_encode = make_reference_encoder(vocabulary.ranks.value)
    encoded_df = vocabulary.encode(
        documents(rows), chunk_chars=chunk_chars, overlap_chars=16
    )
    expected = [
        (i, reference_encode(text or ""), (text or "").encode()) for i, text in rows
    ]
    assert_rows(encoded_df.withColumn("bytes", vocabulary.decode()), expected)


def test_invalid_token_ids_decode_to_null(frame, vocabulary):
    partial_utf8_id = vocabulary.ranks.value[b"\xc3"]
    rows = [
        (1, None),
        (2, [-1]),
        (3, [10**6]),
        (4, [None]),
        (5, []),
        (6, [partial_utf8_id]),
    ]
    decoded_df = frame("n int, token_ids array<int>", rows).select(
        "n", vocabulary.decode()
    )
    assert_rows(
        decoded_df, [(1, None), (2, None), (3, None), (4, None), (5, b""), (6, b"\xc3")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_input_and_null_text(documents, vocabulary, rows):
    assert_rows(
        vocabulary.encode(documents(rows)), [(doc_id, []) for doc_id, _ in rows]
    )
