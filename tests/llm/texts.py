"""Synthetic text data for tests."""

from __future__ import annotations

import random

# Null and blank texts, a duplicate row, a duplicate ID, a null ID and unusual characters.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "said twice"),
    (904, "said twice"),
    (905, "one id"),
    (905, "but two texts"),
    (None, "without an id"),
    (-906, "Ünï códe 😀 \x00 İß 漢字"),
]


def make_random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Return ``num_words`` random alphabetic words separated by spaces."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioutnsrl")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)
