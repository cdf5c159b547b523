"""Deduplicate passages across documents by repeatedly doubling the window length.

A window can only repeat if every shorter window inside it does (Karp, Miller and Rosenberg 1972).
Each level therefore fingerprints only the windows whose subwindows were found in multiple documents
at the previous level. A text block emits each distinct window once, however often it occurs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.llm import parcels
from fitmill.llm.arrays import find, sizes_to_offsets, pair_hashes, run_starts
from fitmill.llm.parcels import Batches, Message, MessageRouter
from fitmill.llm.staging import staging
from fitmill.llm.words import HashedWords, select_id_and_text
from fitmill.sources.workspace import checkpoint_frame

# ``check`` widens the fingerprint to 96 bits. It and ``first_id`` are zero before the last level.
OCCURRENCE = np.dtype(
    [
        ("key", "u8"),
        ("first_id", "i8"),
        ("sender", "i8"),
        ("check", "u4"),
        ("is_shared", "u4"),
    ]
)
REPEAT = np.dtype([("key", "u8"), ("first_id", "i8"), ("sender", "i8")])
_CLEANED_SCHEMA = "id long, n_words long, n_removed long, kept_text string"
_WORD_WITH_TRAILING_SPACE = re.compile(rb"\S+\s*")
_FILTER_BITS = 22
_SPARE_KEY_BITS = 4


def remove_repeated_passages(
    docs: DataFrame,
    window_size: int = 50,
    key: str = "doc_id",
    text: str = "text",
    keep_spacing: bool = True,
    initial_window_size: int = 4,
) -> DataFrame:
    """Remove duplicate passages, returning ``key``, ``n_words``, ``n_removed`` and ``kept_text``.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it
    is in a run of ``window_size`` words that also occurs in an input document with a smaller id.
    Remaining words keep their trailing whitespace, or are joined by single spaces if
    ``keep_spacing`` is false. The search starts at ``initial_window_size`` words, since nearly all
    shorter windows repeat.

    Null text has no words, texts shorter than the window lose none, and long texts are searched in
    full. Rows with the same id are not deduplicated against each other, and null ids sort last.
    Each input row produces one output row, so empty input gives empty output. Other columns are
    ignored, regardless of their names.
    """
    if min(window_size, initial_window_size) < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    blocks_df = checkpoint_frame(
        parcels.pack_text_blocks(select_id_and_text(docs, key, text))
    )
    block_count, text_bytes = blocks_df.agg(F.count("*"), F.sum("text_bytes")).first()
    shard_router = MessageRouter.to_shards(
        OCCURRENCE, parcels.shard_count(spark, text_bytes or 0)
    )
    block_router = MessageRouter.to_senders(REPEAT, block_count)

    def find_repeats(
        messages_df: DataFrame, known: _WindowLevel | None, level: _WindowLevel
    ) -> DataFrame:
        occurrences_df = shard_router.send(
            messages_df,
            partial(_emit_candidate_windows, known, level, level == last_level),
        )
        return block_router.send(
            parcels.shuffle_by_address(occurrences_df), _find_repeated_windows
        )

    # Short keys suffice before the last level, since a collision only adds a false candidate.
    short_key_bits = min((text_bytes or 0).bit_length() + _SPARE_KEY_BITS, 64)
    messages_df, known, length, last_level = (
        blocks_df,
        None,
        initial_window_size,
        _WindowLevel(window_size, 64),
    )
    with staging(spark) as stage:
        while length < window_size:
            level = _WindowLevel(length, short_key_bits)
            repeats_df = stage(find_repeats(messages_df, known, level))
            if repeats_df.isEmpty():
                return _clean_blocks(blocks_df, last_level, keep_spacing, key)
            messages_df, known, length = (
                parcels.shuffle_by_address(blocks_df, repeats_df),
                level,
                2 * length,
            )
        repeats_df = checkpoint_frame(find_repeats(messages_df, known, last_level))
    return _clean_blocks(
        parcels.shuffle_by_address(blocks_df, repeats_df), last_level, keep_spacing, key
    )


@dataclass(frozen=True)
class _WindowLevel:
    """A search level: window ``length`` in words and fingerprint width in ``bits``."""

    length: int
    bits: int

    def keys(self, words: HashedWords) -> np.ndarray:
        """Fingerprint the window at each position by combining the hashes of its two halves."""
        keys, hashed_length = words.hashes, 1
        while hashed_length < self.length:
            step = min(hashed_length, self.length - hashed_length)
            keys = pair_hashes(keys[:-step], keys[step:])
            hashed_length = hashed_length + step
        return keys & np.uint64(2**64 - 2 ** (64 - self.bits))


@dataclass(frozen=True)
class _Block:
    """A block's texts, and its windows found in multiple documents at the most recent level."""

    rows: pa.RecordBatch
    words: HashedWords
    repeats: np.ndarray

    @classmethod
    def open(cls, messages: Iterator[Message]) -> _Block:
        rows = parcels.unpack_text_block(next(messages))
        words = HashedWords.of(rows["text"])
        repeats = parcels.unpack_all(REPEAT, messages)
        return cls(rows, words, repeats.take(np.argsort(repeats["key"])))

    def ids(self) -> np.ndarray:
        """Return the document id of each word."""
        ids = self.rows["id"].fill_null(np.iinfo(np.int64).max)
        return np.repeat(ids.to_numpy(), self.words.counts)

    def repeated(self, level: _WindowLevel) -> tuple[np.ndarray, np.ndarray]:
        """Return each repeated window's start and the id of the first document containing it."""
        keys = level.keys(self.words)
        shift = np.uint64(64 - _FILTER_BITS)
        repeat_keys = np.ascontiguousarray(self.repeats["key"])
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        prefix_filter[repeat_keys >> shift] = True
        in_bounds = self.words.remaining()[: len(keys)] >= level.length
        starts = np.flatnonzero(
            prefix_filter[(keys >> shift).view(np.int64)] & in_bounds
        )
        found, repeat_indices = find(repeat_keys, keys[starts])
        return starts[found], self.repeats["first_id"][repeat_indices]

    def candidates(self, known: _WindowLevel | None, level: _WindowLevel) -> np.ndarray:
        """Return the starts of windows whose subwindows at the ``known`` level all repeat."""
        starts = np.flatnonzero(self.words.remaining() >= level.length)
        if not known:
            return starts
        prefix_sums = sizes_to_offsets(
            np.bincount(self.repeated(known)[0], minlength=self.words.offsets[-1])
        )
        num_subwindows = level.length - known.length + 1
        return starts[
            prefix_sums[starts + num_subwindows] - prefix_sums[starts] == num_subwindows
        ]


def _group_fingerprints(
    keys: np.ndarray, checksums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the fingerprints, and the start of each run of equal ones."""
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    if checksums.any() and len(run_starts(keys[order], checksums[order])) > len(
        group_starts
    ):
        order = np.lexsort((checksums, keys))
        group_starts = run_starts(keys[order], checksums[order])
    return order, group_starts


def _emit_candidate_windows(
    known: _WindowLevel | None, level: _WindowLevel, is_last: bool, batches: Batches
) -> Iterator[np.ndarray]:
    """Yield each block's distinct candidate windows."""
    for address, messages in parcels.group_by_address(batches):
        block = _Block.open(messages)
        starts = block.candidates(known, level)
        keys = level.keys(block.words)[starts]
        checksums = np.zeros(len(starts), np.uint32)
        if is_last:
            rehashed = HashedWords.of(block.rows["text"], seed=1)
            checksums = level.keys(rehashed)[starts].astype(np.uint32)
        order, group_starts = _group_fingerprints(keys, checksums)
        ids = block.ids()[starts[order]]
        first_ids = np.minimum.reduceat(ids, group_starts)
        yield parcels.make_records(
            OCCURRENCE,
            len(group_starts),
            key=keys[order[group_starts]],
            first_id=first_ids if is_last else 0,
            sender=address,
            check=checksums[order[group_starts]],
            is_shared=np.maximum.reduceat(ids, group_starts) > first_ids,
        )


def _find_repeated_windows(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the windows that occur in multiple documents, addressed to their source blocks."""
    for _, messages in parcels.group_by_address(batches):
        occurrences = parcels.unpack_all(OCCURRENCE, messages)
        order, group_starts = _group_fingerprints(
            np.ascontiguousarray(occurrences["key"]), occurrences["check"]
        )
        group_sizes = np.diff(group_starts, append=len(order))
        first_ids = np.repeat(
            np.minimum.reduceat(occurrences["first_id"][order], group_starts),
            group_sizes,
        )
        is_repeat = np.repeat(group_sizes > 1, group_sizes) | (
            occurrences["is_shared"][order] > 0
        )
        repeated = occurrences.take(order[is_repeat])
        yield parcels.make_records(
            REPEAT,
            len(repeated),
            key=repeated["key"],
            first_id=first_ids[is_repeat],
            sender=repeated["sender"],
        )


def _clean_blocks(
    messages_df: DataFrame, last_level: _WindowLevel, keep_spacing: bool, key: str
) -> DataFrame:
    def clean_partition(batches: Batches) -> Batches:
        for _, messages in parcels.group_by_address(batches):
            block = _Block.open(messages)
            starts, first_ids = block.repeated(last_level)
            starts = starts[first_ids < block.ids()[starts]]
            window_ends = np.zeros(block.words.offsets[-1], np.int64)
            window_ends[starts] = starts + last_level.length
            keep_mask = np.maximum.accumulate(window_ends) <= np.arange(
                len(window_ends)
            )
            yield _build_cleaned_batch(block, keep_mask, keep_spacing)

    return messages_df.mapInArrow(clean_partition, _CLEANED_SCHEMA).withColumnRenamed(
        "id", key
    )


def _build_cleaned_batch(
    block: _Block, keep_mask: np.ndarray, keep_spacing: bool
) -> pa.RecordBatch:
    offsets = block.words.offsets
    texts = block.rows["text"].cast(pa.binary()).to_pylist()
    removed_counts = np.diff(sizes_to_offsets(~keep_mask)[offsets])
    for row, text in enumerate(texts):
        if removed_counts[row]:
            words = (
                _WORD_WITH_TRAILING_SPACE.findall(text)
                if keep_spacing
                else text.split()
            )
            kept_words = compress(
                words, keep_mask[offsets[row] : offsets[row + 1]].tolist()
            )
            texts[row] = (b"" if keep_spacing else b" ").join(kept_words)
        elif not keep_spacing:
            texts[row] = b" ".join(text.split())
    return pa.record_batch(
        {
            "id": block.rows["id"],
            "n_words": block.words.counts,
            "n_removed": removed_counts,
            "kept_text": pa.array(texts, pa.string()),
        }
    )
