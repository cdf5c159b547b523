"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import combinations

import numpy as np
import tiktoken

from fitmill.llm.byte_pairs import SPLIT_PATTERN
from fitmill.llm.language_model import MAX_DISCOUNTED_COUNT, good_turing_discounts

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    encoded = (text or "").encode()
    return (encoded.lower() if lower else encoded).split()


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def near_copies(
    rows: list[tuple], shingle_size: int, min_jaccard_pct: int = 80
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        (s for s in shingle_sets if s[0] is not None and s[1]), 2
    ):
        overlap = len(left & right)
        if 100 * overlap >= min_jaccard_pct * (len(left) + len(right) - overlap):
            low, high = sorted((component[a], component[b]))
            component = {
                node: low if label == high else label
                for node, label in component.items()
            }
    return [
        (i, len(shingle_set), component[i], component[i] == i)
        for i, shingle_set in shingle_sets
    ]


def remove_repeated_spans(rows: list[tuple], ngram_size: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]

    min_doc_id = defaultdict(lambda: math.inf)
    result = []
    for doc_id, text in rows:
        for ngram in get_ngrams(text):
            min_doc_id[ngram] = min(
                min_doc_id[ngram], math.inf if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        rank = math.inf if doc_id is None else doc_id
        duplicate_starts = (
            i for i, ngram in enumerate(get_ngrams(text)) if min_doc_id[ngram] < rank
        )
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        kept_words = [
            word for i, word in enumerate(split_words(text)) if i not in removed_indices
        ]
        result.append(
            (
                doc_id,
                len(kept_words) + len(removed_indices),
                len(removed_indices),
                b" ".join(kept_words).decode(),
            )
        )
    return result


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(char) for char in value if char.isdigit()]
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 8 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def make_reference_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("whole", **options).encode_ordinary


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum unbanded edit distance from ``passage`` to any substring of ``text``."""
    costs = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (text_char != passage_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


class KatzBackoffModel:
    """Katz backoff language model built on in-memory n-gram counts."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(order):
                    self.followers[context[start:]][token] += 1
        self.discounts = []
        count_cap = MAX_DISCOUNTED_COUNT + 2
        for context_size in range(order):
            contexts = (
                context for context in self.followers if len(context) == context_size
            )
            counts = [
                n for context in contexts for n in self.followers[context].values()
            ]
            counts_of_counts = np.bincount(
                np.minimum(counts, count_cap), minlength=count_cap + 1
            )
            self.discounts.append(
                dict(enumerate(good_turing_discounts(counts_of_counts)))
            )

    def events(self, text: str | None) -> list[tuple]:
        tokens = ["start"] * (self.order - 1) + split_words(text, lower=True) + ["end"]
        positions = range(self.order - 1, len(tokens))
        return [(tuple(tokens[i - self.order + 1 : i]), tokens[i]) for i in positions]

    def chance(self, context: tuple, token: object) -> float:
        counts = self.followers.get(context)
        if not counts:
            return self.chance(context[1:], token)
        discounted_counts = {
            word: n * self.discounts[len(context)].get(n, 1)
            for word, n in counts.items()
        }
        total = counts.total() + (min(counts.values()) > MAX_DISCOUNTED_COUNT)
        if token in counts:
            return discounted_counts[token] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass
        lower_order_mass = sum(self.chance(context[1:], word) for word in counts)
        return backoff_mass * self.chance(context[1:], token) / (1 - lower_order_mass)

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        ngrams = self.events(text)
        unigram_counts = self.followers[()]
        smoothed_total = unigram_counts.total() + len(unigram_counts) + 1
        return (
            len(ngrams),
            sum(token in unigram_counts for _, token in ngrams),
            sum(
                math.log10((unigram_counts[token] + 1) / smoothed_total)
                for _, token in ngrams
            ),
            sum(math.log10(self.chance(*ngram)) for ngram in ngrams),
        )
