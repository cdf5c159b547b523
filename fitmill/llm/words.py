"""Splitting batches of texts into words inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.llm.arrays import batch_slices, sizes_to_offsets, pair_hashes

SLICE_BYTES = 1 << 20
_ROW_BYTES = 32
_LONG_WORD_BYTES = 32
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def sanitise_text(text: str | Column) -> Column:
    """A text column with null as empty and bytes that are not UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_id_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The two columns that an operator works on, as ``id`` and ``text``."""
    return docs.select(
        F.col(key).cast("long").alias("id"), sanitise_text(text).alias("text")
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Runs of whole rows with about ``limit`` bytes of ``text``, which bound a task's memory."""
    for batch in batches:
        yield from (batch[rows] for rows in _row_slices(batch["text"], limit))


def map_texts(
    compute: Callable[[pa.Array], pa.Array], schema: str, text: str | Column
) -> Column:
    """A column made by ``compute`` from slices of a text column."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in _row_slices(texts, SLICE_BYTES)]
        )

    return F.arrow_udf(apply, schema)(sanitise_text(text))


def _row_slices(texts: pa.Array, limit: int) -> list[slice]:
    return batch_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


@dataclass(frozen=True)
class _WordSequence:
    """The words of some texts, laid end to end; ``offsets`` says where each text begins."""

    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """For each word, the text that it is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(self.offsets[-1])


@dataclass(frozen=True)
class Words(_WordSequence):
    """Words as ``codes`` into the ``vocabulary`` of their own batch."""

    vocabulary: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split at ASCII white space."""
        return cls.of_pieces(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_pieces(cls, pieces: pa.ListArray) -> Words:
        """Take each text's pieces that are not empty."""
        is_word = pc.binary_length(pieces.values).to_numpy() > 0
        coded = pieces.values.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[pieces.offsets.to_numpy()]
        return cls(offsets, coded.dictionary, coded.indices.to_numpy())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        spellings = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashed = map(xxhash.xxh3_64_intdigest, spellings)
        return np.fromiter(hashed, np.uint64, len(spellings))[self.codes]


@dataclass(frozen=True)
class HashedWords(_WordSequence):
    """Words as 64-bit ``hashes``, which are the same in every task."""

    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, seed: int = 0) -> HashedWords:
        """Split at ASCII white space, and hash all words at once, eight bytes at a time."""
        content = b" ".join([*texts.cast(pa.binary()).to_pylist(), b" " * 8])
        octets = np.frombuffer(content, np.uint8)
        is_space = (octets == ord(" ")) | (
            (octets >= ord("\t")) & (octets <= ord("\r"))
        )
        edges = np.flatnonzero(np.diff(is_space, prepend=True))
        starts = edges[::2].copy()
        lengths = edges[1::2] - edges[::2]
        eight_bytes = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))

        hashes = (lengths + (seed << 32)).view(np.uint64)
        longer = slice(None)
        for done in range(0, _LONG_WORD_BYTES, 8):
            masks = _BYTE_MASKS.take(lengths[longer] - done, mode="clip")
            hashes[longer] = pair_hashes(
                hashes[longer], eight_bytes[starts[longer] + done] & masks
            )
            longer = np.flatnonzero(lengths > done + 8)
        for word in longer:
            spelling = content[starts[word] : starts[word] + lengths[word]]
            hashes[word] = xxhash.xxh3_64_intdigest(spelling, seed)
        text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(np.searchsorted(starts, text_starts), hashes)
