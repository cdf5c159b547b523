from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fitmill.llm.words import HashedWords, Words

TEXT_FRAGMENTS = st.sampled_from([*"ab é\x00\t\n\x0b\r\x1c\xa0", "seven77", "x" * 31])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_codes_and_hashes_map_one_to_one_to_words(texts):
    column = pa.array(["skipped", *texts])[1:]
    tokenized = [text.encode().split() for text in texts]
    encoded = Words.of(column)
    hashed = HashedWords.of(column)
    words = sum(tokenized, [])
    assert (
        encoded.counts.tolist() == hashed.counts.tolist() == list(map(len, tokenized))
    )
    assert encoded.vocabulary.take(encoded.codes).cast(pa.binary()).to_pylist() == words
    assert (
        len(set(words))
        == len(set(hashed.hashes))
        == len(set(zip(words, hashed.hashes)))
    )
