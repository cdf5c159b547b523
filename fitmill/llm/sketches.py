"""Build bottom-k sketches of shingle sets (Broder 1997) and compare them in bounded batches."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fitmill.llm.arrays import to_list_array, distinct, sizes_to_offsets, pair_hashes
from fitmill.llm.words import Words

SKETCH_SCHEMA = """id long, text_bytes long, n_shingles long, min_overlap long, set_digest binary,
    sketch array<long>, bitmap binary"""
BITMAP_BITS = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is
    at least ``percent``. The sketches' false negative probability is below ``miss_chance`` for a
    pair exactly at the threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and percent must be above 0 and at most 100"
            )
        if self._likely_overlap() < 1:
            raise ValueError(
                "the sketch is too small for this similarity and miss chance"
            )

    def _likely_overlap(self) -> int:
        """Return a probabilistic lower bound on overlap in a linked pair's full union sketch."""
        k = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k + 1)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    def min_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap expected in the union sketch of a set and a near-duplicate."""
        min_shared = -(-sizes * self.percent // 100)
        max_unshared = sizes * (100 - self.percent) // self.percent
        full_sketch_overlap = np.maximum(
            self._likely_overlap(), self.sketch_size - max_unshared
        )
        return np.minimum(min_shared, full_sketch_overlap)

    def is_reached(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return 100 * numerator >= self.percent * denominator

    def allows_sizes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.is_reached(np.minimum(left, right), np.maximum(left, right))


def sketch_texts(batch: pa.RecordBatch, config: SimilarityConfig) -> pa.RecordBatch:
    """Build a ``SKETCH_SCHEMA`` row per text; ``bitmap`` has a bit set for each sketch value."""
    words = Words.of(pc.ascii_lower(batch["text"]))
    shingle_sets = _shingle_sets(
        words, words.hashes(), config.shingle_words, pair_hashes
    )
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    sketch_lengths = np.minimum(sizes, config.sketch_size)
    bottom_k = np.concatenate([hashes[: config.sketch_size] for hashes in shingle_sets])
    bits = np.zeros((len(shingle_sets), BITMAP_BITS), bool)
    bits[
        np.repeat(np.arange(len(shingle_sets)), sketch_lengths), bottom_k % BITMAP_BITS
    ] = True
    return pa.record_batch(
        {
            "id": batch["id"],
            "text_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_shingles": sizes,
            "min_overlap": config.min_overlap(sizes),
            "set_digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            "sketch": to_list_array(
                bottom_k.view(np.int64), sizes_to_offsets(sketch_lengths)
            ),
            "bitmap": [row.tobytes() for row in np.packbits(bits, axis=1)],
        }
    )


def find_candidate_groups(
    posting_lists: pa.ListArray, config: SimilarityConfig
) -> pa.RecordBatch:
    """Split posting lists, sorted by id, into groups whose sketches may meet the minimum overlap.

    Each bit that differs between two bitmaps implies a value present in only one sketch (Sandes et
    al. 2020), which prunes nearly all pairs that share a list by chance. A group is identified by
    its smallest id, the ``anchor``; singleton groups are dropped.
    """
    members = posting_lists.flatten()
    sizes, min_overlap = (
        members.field(name).to_numpy() for name in ("n_shingles", "min_overlap")
    )
    sketch_lengths = np.minimum(sizes, config.sketch_size)
    bitmaps = b"".join(members.field("bitmap").to_numpy(zero_copy_only=False))
    bitmaps = np.frombuffer(bitmaps, np.uint64).reshape(len(members), -1)
    list_sizes = pc.list_value_length(posting_lists).to_numpy()
    list_ends = np.repeat(np.cumsum(list_sizes), list_sizes)
    roots = pending = np.arange(len(members))
    for distance in count(1):
        pending = pending[pending + distance < list_ends[pending]]
        if not len(pending):
            break
        left = pending[roots[pending] != roots[pending + distance]]
        left = left[config.allows_sizes(sizes[left], sizes[left + distance])]
        right = left + distance
        hamming = np.bitwise_count(bitmaps[left] ^ bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = (sketch_lengths[left] + sketch_lengths[right] - hamming) // 2
        left = left[max_overlap >= np.maximum(min_overlap[left], min_overlap[right])]
        roots = _union_groups(roots, left, left + distance)
    grouped = np.flatnonzero(np.bincount(roots)[roots] > 1)
    return pa.record_batch(
        {
            "anchor": members.field("id").take(roots[grouped]),
            "id": members.field("id").take(grouped),
            "text_bytes": members.field("text_bytes").take(grouped),
        }
    )


def spanning_links(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return edges that connect the ``component`` values of all near-duplicates in a tile.

    A pair must pass the size filter, the overlap filter and the union-sketch estimate before its
    exact shingle sets are compared. Pairs that are already connected are skipped.
    """
    words = Words.of(pc.ascii_lower(tile["text"].combine_chunks()))
    width = config.shingle_words
    k = config.sketch_size
    shingle_sets = _shingle_sets(
        words, words.codes.astype(np.int64) + 1, width, _factorise_pairs
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    min_overlap = config.min_overlap(sizes)
    sketches, pad_rank = _ranked_sketches(
        _shingle_sets(words, words.hashes(), width, pair_hashes), k
    )
    in_sketch = np.zeros(pad_rank + 1, bool)
    in_set = np.zeros(len(words.codes) + 1, bool)
    components, roots = np.unique(tile["component"].to_numpy(), return_inverse=True)
    edges = []
    for row, query_set in enumerate(shingle_sets):
        candidates = row + np.flatnonzero(roots[row:] != roots[row])
        candidates = candidates[config.allows_sizes(sizes[candidates], sizes[row])]
        if not len(candidates):
            continue
        query_sketch = sketches[row, : sizes[row]]
        in_sketch[query_sketch] = in_set[query_set] = True
        candidates = candidates[
            in_sketch[sketches[candidates]].sum(axis=1) >= min_overlap[row]
        ]
        estimates = _shared_in_union_sketch(
            query_sketch, sketches[candidates], in_sketch
        )
        for candidate in candidates[
            estimates >= np.maximum(min_overlap[row], min_overlap[candidates])
        ]:
            if roots[candidate] == roots[row]:
                continue
            overlap = np.count_nonzero(in_set[shingle_sets[candidate]])
            if config.is_reached(overlap, sizes[row] + sizes[candidate] - overlap):
                low_root, high_root = sorted((roots[row], roots[candidate]))
                roots[roots == high_root] = low_root
                edges.append((high_root, row))
        in_sketch[query_sketch] = in_set[query_set] = False
    merged_roots, rows = np.array(edges, int).reshape(-1, 2).T
    return pa.table(
        {"id": components[merged_roots], "component": components[roots[rows]]}
    )


def _shingle_sets(
    words: Words, values: np.ndarray, width: int, combine: Callable
) -> list[np.ndarray]:
    """Return each text's sorted distinct shingles, built by combining per-word ``values``."""
    remaining = words.remaining()
    starts = np.flatnonzero(
        remaining >= np.repeat(np.minimum(words.counts, width), words.counts)
    )
    shingles = values[starts]
    words_left = remaining[starts]
    for step in range(1, width):
        shingles = combine(
            shingles, values.take(starts + step, mode="clip") * (words_left > step)
        )
    return list(
        map(distinct, np.split(shingles, np.searchsorted(starts, words.offsets[1:-1])))
    )


def _factorise_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Assign a code to each distinct pair of small integers; unlike hashes, codes never collide."""
    return np.unique(left << 32 | right, return_inverse=True)[1]


def _ranked_sketches(shingle_sets: list[np.ndarray], k: int) -> tuple[np.ndarray, int]:
    """Return the sketches as a matrix of value ranks, and the sentinel that pads short rows."""
    bottom_k = [hashes[:k] for hashes in shingle_sets]
    values, ranks = np.unique(np.concatenate(bottom_k), return_inverse=True)
    sketches = np.full((len(shingle_sets), k), len(values))
    sketches[np.arange(k) < np.array([[len(sketch)] for sketch in bottom_k])] = ranks
    return sketches, len(values)


def _shared_in_union_sketch(
    query: np.ndarray, candidates: np.ndarray, in_query: np.ndarray
) -> np.ndarray:
    """Count shared values among each union's k smallest, estimating k times Jaccard similarity."""
    k = candidates.shape[1]
    is_shared = in_query[candidates]
    union_rank = np.searchsorted(query, candidates, "right") + np.cumsum(
        ~is_shared, axis=1
    )
    return (is_shared & (union_rank <= k)).sum(axis=1)


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find and return the smallest index in each node's group."""
    while (roots[left] != roots[right]).any():
        root_pairs = np.sort([roots[left], roots[right]], axis=0)
        roots = roots.copy()
        np.minimum.at(roots, root_pairs[1], root_pairs[0])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
