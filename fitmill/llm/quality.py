"""A quality classifier: Gaussian-kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht 2007) approximate the kernel, so one pass that sums the
normal equations fits the model to every example. A second pass calibrates its scores.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.llm.arrays import to_list_array, pair_hashes, run_starts
from fitmill.llm.staging import staging
from fitmill.llm.words import Words, map_texts
from fitmill.models.shares import Block, map_features, reduce_rows

CHARACTER_CLASSES = ("lower", "upper", "digit", "stop", "symbol", "line_end", "space")
STATISTICS = (
    "length",
    "word_length",
    *CHARACTER_CLASSES,
    "short_words",
    "letterless_words",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
)
CALIBRATION_BINS = 200


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on random Fourier features, with an isotonic probability calibration."""

    frequencies: np.ndarray
    weights: np.ndarray
    knots: tuple[float, ...] = (0.0,)
    chances: tuple[float, ...] = (0.5,)

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability of label 1. Null text is scored as an empty string."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            scores = (
                fourier_features(text_statistics(texts), self.frequencies)
                @ self.weights
            )
            return pa.array(np.interp(scores, self.knots, self.chances).clip(0, 1))

        return map_texts(predict_proba, "double", text)


def fit_quality_model(
    examples: DataFrame,
    text: str = "text",
    label: str = "label",
    frequencies: int = 128,
    bandwidth: float = 0.8,
    ridge: float = 0.003,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on all examples labelled 0 or 1, of any length and including duplicate rows.

    With no examples every text scores 0.5, and with a single class every text scores that class.
    Examples with tied scores are pooled during calibration. Other columns are ignored, regardless
    of their names.
    """
    projection = np.random.default_rng(seed).normal(
        0, 1 / bandwidth, (len(STATISTICS), frequencies)
    )
    labelled_df = examples.filter(F.col(label).isin(0, 1))
    statistics = map_texts(_statistics_as_lists, "array<double>", text)

    def compute_normal_equations(block: Block) -> list[np.ndarray]:
        design = fourier_features(block["features"], projection)
        return [design.T @ design, design.T @ block["label"]]

    with staging(examples.sparkSession) as stage:
        target = F.col(label).cast("double").alias("label")
        train_df = stage(labelled_df.select(statistics.alias("features"), target))
        sums = reduce_rows(train_df, compute_normal_equations, "label")
        if sums is None:
            return QualityModel(projection, np.zeros(2 * frequencies + 1))
        gram, moments = sums
        gram_inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
        return _calibrate(
            QualityModel(projection, gram_inverse @ moments), train_df, gram_inverse
        )


def fourier_features(statistics: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Return an intercept and features whose dot products approximate the Gaussian kernel."""
    angles = statistics @ frequencies
    features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
        frequencies.shape[1]
    )
    return np.column_stack([np.ones(len(statistics)), features])


def _calibrate(
    model: QualityModel, train_df: DataFrame, gram_inverse: np.ndarray
) -> QualityModel:
    """Calibrate on leave-one-out scores, which ridge regression gives without refitting."""

    def score_leave_one_out(statistics: np.ndarray, labels: np.ndarray) -> np.ndarray:
        design = fourier_features(statistics, model.frequencies)
        leverage = np.einsum("ij,ij->i", design @ gram_inverse, design)
        return ((design @ model.weights - leverage * labels) / (1 - leverage))[:, None]

    scored_df = train_df.select(
        "label", map_features(train_df, score_leave_one_out, "label")[0].alias("score")
    )
    bin_number = F.width_bucket("score", F.lit(-0.5), F.lit(1.5), CALIBRATION_BINS)
    bins_df = scored_df.groupBy(bin_number).agg(
        F.avg("score"), F.avg("label"), F.count("*")
    )
    _, scores, positive_rates, bin_counts = zip(*sorted(bins_df.collect()))
    return replace(
        model, knots=scores, chances=isotonic_regression(positive_rates, bin_counts)
    )


def isotonic_regression(
    values: tuple[float, ...], weights: tuple[float, ...]
) -> tuple[float, ...]:
    """Return the closest non-decreasing sequence, using the pool adjacent violators algorithm."""
    pools = []
    for mean, weight in zip(values, weights, strict=True):
        size = 1
        while pools and pools[-1][0] > mean:
            prev_mean, prev_weight, prev_size = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight, size = weight + prev_weight, size + prev_size
        pools.append((mean, weight, size))
    return tuple(mean for mean, _, size in pools for _ in range(size))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` per text, scaled to roughly [0, 1] so they can share one bandwidth."""
    words = Words.of(texts)
    row_indices = words.rows()
    word_counts = np.maximum(words.counts, 1)

    def average_over_words(values: pa.Array) -> np.ndarray:
        values = values.to_numpy(zero_copy_only=False)[words.codes]
        return np.bincount(row_indices, values, len(texts)) / word_counts

    word_lengths = pc.utf8_length(words.vocabulary)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL")
    codes = words.codes.astype(np.uint64)
    starts = np.flatnonzero(words.remaining() >= 3)
    trigram_hashes = pair_hashes(
        pair_hashes(codes[starts], codes[starts + 1]), codes[starts + 2]
    )
    repeated_words, max_repeats = _count_repeats(row_indices, codes, len(texts))
    fractions = [
        *_character_class_fractions(texts).T,
        average_over_words(pc.and_(has_letter, pc.less_equal(word_lengths, 3))),
        average_over_words(pc.invert(has_letter)),
        repeated_words / word_counts,
        max_repeats / word_counts,
        _count_repeats(row_indices[starts], trigram_hashes, len(texts))[0]
        / word_counts,
    ]
    lengths = [
        np.log1p(words.counts) / 10,
        np.log1p(average_over_words(word_lengths)) / 3,
    ]
    return np.column_stack([*lengths, *np.sqrt(fractions)])


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        text_statistics(texts).ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
    )


def _count_repeats(
    row_indices: np.ndarray, values: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats of earlier values per text, in total and for the most frequent value."""
    keys = np.sort(
        row_indices << 44 | (values & np.uint64((1 << 44) - 1)).astype(np.int64)
    )
    starts = run_starts(keys)
    run_rows = keys[starts] >> 44
    repeats = np.diff(starts, append=len(keys)) - 1
    max_repeats = np.zeros(texts, np.int64)
    np.maximum.at(max_repeats, run_rows, repeats)
    return np.bincount(run_rows, repeats, texts), max_repeats


def _character_class(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "line_end" if character == "\n" else "space"
    if category[0] in "LM":
        return "upper" if category == "Lu" else "lower"
    if category[0] == "N":
        return "digit"
    return "stop" if character in ".,;:。，、" else "symbol"


# Code points above U+FFFF, mostly emoji, are clipped to the last entry and count as symbols.
_CHARACTER_CLASS_LOOKUP = np.array(
    [
        CHARACTER_CLASSES.index(_character_class(chr(code_point)))
        for code_point in range(1 << 16)
    ],
    np.uint8,
)


def _character_class_fractions(texts: pa.Array) -> np.ndarray:
    def compute_fractions(text: str) -> np.ndarray:
        classes = _CHARACTER_CLASS_LOOKUP.take(
            np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
        )
        return np.bincount(classes, minlength=len(CHARACTER_CLASSES)) / max(
            len(text), 1
        )

    return np.array([compute_fractions(text) for text in texts.to_pylist()])
