"""Detect benchmark contamination with approximate string matching (Rasmussen et al. 2006).

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
m - q + 1 - k q of its q-grams with the text, all on k + 1 adjacent diagonals. Counting shared
q-grams in overlapping diagonal bands therefore filters out most of a text with no false negatives.
The bands span whole benchmark items, so a passage may start at any character. Each passage with
enough q-gram hits in a band is verified with a banded alignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.llm.arrays import distinct, sizes_to_offsets
from fitmill.llm.staging import broadcast_if_small
from fitmill.llm.words import select_id_and_text, sanitise_text, text_slices
from fitmill.session import repartition_small_scan
from fitmill.sources.workspace import checkpoint_frame

BENCHMARK_BLOCK_CHARS = 500_000
HITS_AT_ONCE = 1 << 20
BANDS_PER_BATCH = 4096
_LEAKS_SCHEMA = "id long, text_hash long, item_id long, passages long, edits long"
_SEPARATOR = "\U0010ffff"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark passages against documents.

    Every substring of ``passage_chars`` characters in an item is a passage. A shorter item is a
    single passage, and items below ``min_chars`` are too short to indicate contamination. The
    maximum edit distance is ``edit_share`` of the passage length, reduced if the q-gram lemma
    would otherwise guarantee fewer than ``q`` shared q-grams.
    """

    passage_chars: int = 48
    min_chars: int = 20
    edit_share: float = 0.1
    q: int = 8

    def __post_init__(self):
        if not 0 < self.q <= self.min_chars <= self.passage_chars:
            raise ValueError("expected 0 < q <= min_chars <= passage_chars")

    def passages(self, item: str) -> dict[str, int]:
        """Map each distinct passage of a normalised item to its first start offset."""
        starts = {}
        if len(item) >= self.min_chars:
            for offset in range(max(len(item) - self.passage_chars, 0) + 1):
                starts.setdefault(item[offset : offset + self.passage_chars], offset)
        return starts

    def edit_budget(self, length: int) -> int:
        return max(min(int(self.edit_share * length), (length + 1) // self.q - 2), 0)


def normalise(text: str) -> str:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    return " ".join(text.lower().split())


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``contaminated`` and ``leaks`` for every input row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each leak is a struct of (item_id,
    passages, edits), giving the number of the item's passages found in the text and their minimum
    edit distance. Case and whitespace are normalised before matching.

    Null and empty texts are never flagged, long texts are not truncated, and null items match
    nothing. Rows with duplicate or null ids are evaluated on their own text. Items with identical
    text are all reported, but duplicate benchmark rows are reported once. An empty benchmark flags
    nothing, and empty input gives empty output. Other columns are ignored, regardless of name.
    """
    rows = _with_text_hash(docs, key, text)
    join_key = F.struct("id", "text_hash").alias("row")
    sorted_leaks = F.sort_array(F.collect_set(F.struct("item_id", "passages", "edits")))
    leaks_df = (
        _search_benchmark_blocks(rows, benchmark, config)
        .groupBy(join_key)
        .agg(sorted_leaks.alias("leaks"))
    )
    joined_df = rows.select("id", join_key).join(leaks_df, "row", "left")
    return joined_df.select(
        F.col("id").alias(key),
        F.col("leaks").isNotNull().alias("contaminated"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_benchmark_leaks`` would flag, preserving all columns."""
    matches_df = _search_benchmark_blocks(
        _with_text_hash(docs, key, text), benchmark, config
    )
    leak_keys = broadcast_if_small(matches_df.select("id", "text_hash"))
    same_text = F.xxhash64(sanitise_text(docs[text])) == leak_keys["text_hash"]
    return docs.join(
        leak_keys, docs[key].eqNullSafe(leak_keys["id"]) & same_text, "left_anti"
    )


def _with_text_hash(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select id and text, adding a text hash to distinguish rows with duplicate or null ids."""
    return select_id_and_text(docs, key, text).withColumn(
        "text_hash", F.xxhash64("text")
    )


def _search_benchmark_blocks(
    rows: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Scan the documents once per benchmark block to bound the broadcast size."""
    items = select_id_and_text(benchmark, "item_id", "text").distinct()
    total_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_blocks = math.ceil(total_chars / BENCHMARK_BLOCK_CHARS)

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("id", "text"), num_blocks) == block_id
        )
        broadcast_items = rows.sparkSession.sparkContext.broadcast(
            list(map(tuple, block_items.collect()))
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(broadcast_items.value, config)
            for batch in text_slices(batches):
                yield from index.leaks(batch).to_batches()

        matches_df = checkpoint_frame(
            repartition_small_scan(rows).mapInArrow(search_partition, _LEAKS_SCHEMA)
        )
        broadcast_items.unpersist()
        return matches_df

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


class PassageIndex:
    """Inverted index of q-gram offsets in concatenated benchmark items.

    A passage is identified by its start offset.
    """

    def __init__(self, items: Sequence[tuple[int | None, str]], config: MatchConfig):
        texts = [normalise(text) for _, text in items]
        sizes = np.array([len(text) for text in texts], np.int64)
        self.q = config.q
        self.longest = config.passage_chars
        self.characters = _code_points("".join(texts))
        self.item_starts = sizes_to_offsets(sizes)
        self.item_at = np.repeat(np.arange(len(items)), sizes)
        self.item_ids = pa.array([item_id for item_id, _ in items], pa.int64())
        self.lengths = sizes.clip(max=self.longest)
        self.budgets = np.array(
            [config.edit_budget(size) for size in self.lengths], np.int64
        )
        self.needed = self.lengths + 1 - self.q * (self.budgets + 1)
        # A band spans two strips of diagonals, so any match's alignment path fits in one band.
        self.strip = config.edit_budget(self.longest) + 1

        self.is_passage = np.zeros(len(self.characters), bool)
        for start, text in zip(self.item_starts, texts):
            self.is_passage[
                start + np.fromiter(config.passages(text).values(), np.int64)
            ] = True
        offsets = np.arange(len(self.characters))
        passage_ends = (offsets + self.lengths[self.item_at]) * self.is_passage
        offsets = offsets[offsets + self.q <= np.maximum.accumulate(passage_ends)]
        self.least_needed = self.needed[self.item_at[offsets]].min(initial=self.longest)
        self.bits = min((32 * len(offsets) + 1).bit_length(), 23)
        slots = self._slots(self.characters)[offsets]
        self.places = offsets[np.argsort(slots)]
        self.starts = sizes_to_offsets(
            np.bincount(slots, minlength=1 << self.bits)
        ).astype(np.int32)
        self.is_used = np.diff(self.starts) > 0

    def leaks(self, rows: pa.RecordBatch) -> pa.Table:
        """Return the benchmark items matched by each text in the batch."""
        padding = _SEPARATOR * (self.longest + 4 * self.strip)
        texts = [normalise(text) + padding for text in rows["text"].to_pylist()]
        code_points = _code_points(padding + "".join(texts))
        text_starts = sizes_to_offsets([len(text) for text in texts]) + len(padding)
        passages, origins, edits = np.hstack(
            [np.empty((3, 0), int), *self._matches(code_points)]
        )
        row_indices = (
            np.searchsorted(text_starts, origins + self.longest + 2 * self.strip) - 1
        )
        matches = pa.table(
            {
                "id": rows["id"].take(row_indices),
                "text_hash": rows["text_hash"].take(row_indices),
                "item_id": self.item_ids.take(self.item_at[passages]),
                "passages": passages,
                "edits": edits,
            }
        )
        per_item = matches.group_by(["id", "text_hash", "item_id"], use_threads=False)
        totals = per_item.aggregate([("passages", "count_distinct"), ("edits", "min")])
        return totals.rename_columns(matches.column_names)

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions cause false positives, never false negatives."""
        hashes = np.zeros(max(len(code_points) - self.q + 1, 0), np.uint32)
        for offset in range(self.q):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> np.uint32(32 - self.bits)

    def _matches(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the passages, origins and edit distances of candidates within the edit budget."""
        slots = self._slots(text)
        positions = np.flatnonzero(self.is_used.take(slots))
        for candidates in self._candidates(positions, slots[positions]):
            for start in range(0, candidates.shape[1], BANDS_PER_BATCH):
                passages, origins = candidates[:, start : start + BANDS_PER_BATCH]
                edits = self._banded_edits(text, passages, origins)
                is_match = edits <= self.budgets[self.item_at[passages]]
                yield np.array([passages, origins, edits])[:, is_match]

    def _candidates(
        self, positions: np.ndarray, slots: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate passages and their origins (the text offsets where their bands start)."""
        if not len(positions):
            return
        hit_counts = self.starts[slots + 1] - self.starts[slots]
        band_width = 2 * self.strip
        overlap = self.longest + band_width
        if (
            hit_counts.sum() > HITS_AT_ONCE
            and positions[-1] - positions[0] > 4 * overlap
        ):
            midpoint = (positions[0] + positions[-1]) // 2
            for mask in (positions < midpoint + overlap, positions >= midpoint):
                yield from self._candidates(positions[mask], slots[mask])
            return
        offsets = self.places[_concat_ranges(self.starts[slots], hit_counts)]
        num_chars = len(self.characters)
        diagonals = np.repeat(positions, hit_counts) - offsets
        for shift in (0, self.strip):
            # Count each item q-gram once per band, even if the text repeats it.
            cells = distinct((diagonals + shift) // band_width * num_chars + offsets)
            bands, passages = np.divmod(self._full_windows(cells), num_chars)
            origins = bands * band_width - shift + passages
            yield np.array([passages, origins])[:, self.is_passage[passages]]

    def _full_windows(self, hits: np.ndarray) -> np.ndarray:
        """Return the start cells of item windows that meet the q-gram lemma's hit threshold.

        A cell is a flattened (band, offset) index. ``hits`` are the sorted cells of shared q-grams.
        """
        lookahead = hits[self.least_needed - 1 :]
        first_idx = np.flatnonzero(
            lookahead - hits[: len(lookahead)] <= self.longest - self.q
        )
        offsets = hits[first_idx] % len(self.characters)
        items = self.item_at[offsets]
        band_starts = hits[first_idx] - offsets
        last_idx = first_idx + self.needed[items] - 1
        lengths = self.lengths[items]
        ends = hits.take(last_idx, mode="clip") + self.q
        min_starts = np.maximum(ends - lengths, band_starts + self.item_starts[items])
        max_starts = np.minimum(
            hits[first_idx], band_starts + self.item_starts[items + 1] - lengths
        )
        has_enough_hits = (last_idx < len(hits)) & (min_starts <= max_starts)
        min_starts = min_starts[has_enough_hits]
        max_starts = max_starts[has_enough_hits]
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        return _concat_ranges(min_starts, max_starts + 1 - min_starts)

    def _banded_edits(
        self, text: np.ndarray, passages: np.ndarray, origins: np.ndarray
    ) -> np.ndarray:
        """Return each passage's minimum edit distance to a substring of the text in its band."""
        band_width = 2 * self.strip
        lengths = self.lengths[self.item_at[passages]]
        text_windows = text.take(
            np.arange(self.longest + band_width)[:, None] + origins, mode="clip"
        )
        costs = np.zeros((band_width, len(passages)), np.int32)
        # Any insertion length within the band is a sum of these powers of two.
        gap_sizes = [1 << power for power in range((band_width - 1).bit_length())]
        for offset in range(self.longest):
            passage_chars = self.characters.take(passages + offset, mode="clip")
            next_costs = costs + (
                text_windows[offset : offset + band_width] != passage_chars
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for gap in gap_sizes:
                np.minimum(
                    next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                )
            np.copyto(costs, next_costs, where=offset < lengths)
        return costs.min(axis=0)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
