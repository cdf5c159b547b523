"""Tag toxic spans with a conditional random field and score documents from its marginals.

The tagger is trained on labelled tokens. When only documents are labelled, ``label_tokens`` derives
token labels from cues: words and prefixes found mostly in toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.llm.arrays import to_list_array, distinct, sizes_to_offsets
from fitmill.llm.chain import (
    NUM_TRANSITIONS,
    TaggedTokens,
    forward_backward,
    minimise_lbfgs,
)
from fitmill.llm.staging import Stage, staging
from fitmill.llm.words import Words, select_id_and_text, sanitise_text, text_slices
from fitmill.session import repartition_small_scan
from fitmill.sources.workspace import checkpoint_frame

PREFIX_LENGTHS = (4, 5, 6)
SUFFIX_LENGTH = 4
SNIPPET_TOKENS = 16
# Minimum toxic document rate for a cue, as a fraction of the gap between the base rate and 1.
MIN_CUE_PURITY = 0.5
# Minimum log-likelihood ratio for a cue: absolute, and relative to its document's strongest cue.
MIN_CUE_STRENGTH = 7.0
MIN_FRACTION_OF_BEST = 0.1

_DOCUMENT_MODEL_PENALTY = 0.1
_TAGGED_SCHEMA = """id long, score double, n_tokens long, toxic_tokens double,
    spans array<struct<start: long, end: long, probability: double>>"""

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF tagger storing feature names, and feature weights followed by transition weights.

    ``verdict`` holds the logistic regression coefficients for whether a document with spans is
    toxic: an intercept, and weights for the logs of its toxic and total token counts.
    """

    features: pa.Array
    weights: np.ndarray
    verdict: tuple[float, float, float] = (np.inf, 0.0, 0.0)

    def tag(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``key``, ``score``, ``n_tokens``, ``toxic_tokens`` and ``spans`` for each row.

        A span (start, end, probability) is a run of tokens with marginals above 0.5, given as
        end-exclusive code point offsets. ``toxic_tokens`` sums those marginals. ``score`` is the
        maximum marginal times the document-level probability from ``verdict``.

        Null texts and texts without tokens score 0, and long texts are tagged in full. Duplicate
        rows and rows with null ids are preserved. Empty input gives empty output. Other columns are
        ignored, regardless of their names.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            tuple(vars(self).values())
        )

        def tag_partition(batches: Batches) -> Batches:
            return (
                _tag_batch(batch, *broadcast_model.value)
                for batch in text_slices(batches)
            )

        input_df = repartition_small_scan(select_id_and_text(docs, key, text))
        return input_df.mapInArrow(tag_partition, _TAGGED_SCHEMA).withColumnRenamed(
            "id", key
        )

    def calibrated(
        self, examples: DataFrame, text: str = "text", label: str = "label"
    ) -> ToxicityTagger:
        """Fit the document-level model on toxic and total token counts of all labelled documents.

        This distinguishes an isolated word in a long text from abuse. If no spans are found, the
        tagger is returned unchanged.
        """
        tagged_df = self.tag(
            examples.filter(F.col(label).isin(0, 1)), key=label, text=text
        )
        bin_cols = (F.round(F.log1p(name), 1) for name in ("toxic_tokens", "n_tokens"))
        bins = (
            tagged_df.filter("toxic_tokens > 0")
            .groupBy(label, *bin_cols)
            .count()
            .collect()
        )
        if not bins:
            return self
        labels, *log_features, counts = np.array(sorted(bins), float).T
        design = np.column_stack([np.ones(len(bins)), *log_features])

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = design @ weights
            log_loss = counts @ (np.logaddexp(0, logits) - labels * logits)
            gradient = design.T @ (counts * (_sigmoid(logits) - labels))
            l2_gradient = _DOCUMENT_MODEL_PENALTY * weights
            return log_loss + l2_gradient @ weights / 2, gradient + l2_gradient

        return replace(
            self, verdict=tuple(minimise_lbfgs(loss, len(self.verdict), tolerance=1e-8))
        )


def fit_tagger(
    sequences: DataFrame, max_sequences: int = 20_000, penalty: float = 0.3
) -> ToxicityTagger:
    """Fit a tagger on sequences, such as sentences, of lower-case ``tokens`` and boolean ``tags``.

    At most ``max_sequences`` rows are sampled by hash. Rows with nulls or mismatched array lengths
    are dropped. If the sample has no toxic tokens, the tagger never predicts any.
    """
    has_no_nulls = F.forall("tokens", F.isnotnull) & F.forall("tags", F.isnotnull)
    is_aligned = F.size("tokens") == F.size("tags")
    valid_df = sequences.select("tokens", "tags").filter(has_no_nulls & is_aligned)
    sample = (
        valid_df.orderBy(F.xxhash64("tokens", "tags")).limit(max_sequences).toArrow()
    )
    tokens = sample["tokens"].combine_chunks()
    tags = (
        sample["tags"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .astype(float)
    )
    if not tags.any():
        return ToxicityTagger(
            pa.array(["bias"]), np.array([-np.inf, *[0.0] * NUM_TRANSITIONS])
        )
    encoded_tokens = tokens.flatten().dictionary_encode()
    features = _feature_names(encoded_tokens.dictionary).dictionary_encode()
    feature_ids = (
        features.indices.to_numpy().reshape(-1, len(encoded_tokens.dictionary)).T
    )
    is_first = _sequence_start_mask(
        sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
    )
    tagged = TaggedTokens(
        feature_ids[encoded_tokens.indices.to_numpy()], tags, is_first
    )
    weights = minimise_lbfgs(
        partial(tagged.loss, penalty=penalty), feature_ids.max() + 1 + NUM_TRANSITIONS
    )
    return ToxicityTagger(features.dictionary, weights)


def label_tokens(
    examples: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "label",
    snippets_per_class: int = 5_000,
    max_cues: int = 50_000,
) -> DataFrame:
    """Build snippets of ``tokens`` and ``tags`` for ``fit_tagger`` from documents labelled 0 or 1.

    Cues are counted over all examples, and the top ``max_cues`` are used to label tokens. The
    result is sampled by hash: up to ``snippets_per_class`` snippets containing cues from toxic
    documents, and up to the same number of snippets from non-toxic documents.
    """
    labelled_df = examples.filter(F.col(label).isin(0, 1)).select(
        F.xxhash64(key).alias("id"),
        sanitise_text(text).alias("text"),
        (F.col(label) == 1).alias("toxic"),
    )
    with staging(examples.sparkSession) as stage:
        staged_df = stage(labelled_df)
        cues = _select_top_cues(staged_df, max_cues, stage)

        def sample_snippets(is_toxic: bool) -> DataFrame:
            snippets_df = staged_df.filter(F.col("toxic") == is_toxic).mapInArrow(
                partial(_extract_snippets, cues if is_toxic else None),
                "id long, place long, words string, tags array<boolean>",
            )
            return snippets_df.orderBy(F.xxhash64("id", "place"), "words").limit(
                snippets_per_class
            )

        sampled_df = sample_snippets(True).union(sample_snippets(False))
        return checkpoint_frame(
            sampled_df.select(F.split("words", " ").alias("tokens"), "tags")
        )


def _select_top_cues(labelled_df: DataFrame, max_cues: int, stage: Stage) -> pa.Table:
    """Return the ``feature`` and ``strength`` of the ``max_cues`` strongest cues."""

    def count_documents(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            words = _tokenise(batch["text"])[0]
            doc_word_keys = distinct(words.rows() << 32 | words.codes)
            codes = doc_word_keys & 0xFFFFFFFF
            is_toxic = np.asarray(batch["toxic"])[doc_word_keys >> 32]
            toxic_counts = np.bincount(codes[is_toxic], minlength=len(words.vocabulary))
            counts = {
                "word": words.vocabulary,
                "toxic": toxic_counts,
                "n": np.bincount(codes),
            }
            yield pa.record_batch(counts)

    sum_exprs = F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    partial_counts_df = labelled_df.mapInArrow(
        count_documents, "word string, toxic long, n long"
    )
    doc_freq_df = stage(partial_counts_df.groupBy("word").agg(*sum_exprs))
    base_rate = (
        doc_freq_df.agg(F.try_divide(F.sum("toxic"), F.sum("n"))).first()[0] or 0.0
    )

    def compute_llr_term(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (F.col("n") * expected_rate))
        ).otherwise(0)

    word, toxic_count = F.col("word"), F.col("toxic")
    prefixes = (
        F.concat(F.lit(f"{size}:"), F.left(word, F.lit(size)))
        for size in PREFIX_LENGTHS
    )
    features_df = doc_freq_df.withColumn(
        "feature", F.explode(F.array(F.concat(F.lit("="), word), *prefixes))
    )
    min_toxic_rate = base_rate + MIN_CUE_PURITY * (1 - base_rate)
    candidates_df = (
        features_df.groupBy("feature")
        .agg(*sum_exprs)
        .filter(toxic_count >= min_toxic_rate * F.col("n"))
    )
    strength = compute_llr_term(toxic_count, base_rate) + compute_llr_term(
        F.col("n") - toxic_count, 1 - base_rate
    )
    cues_df = candidates_df.select("feature", strength.alias("strength"))
    strong_cues_df = cues_df.filter(F.col("strength") >= MIN_CUE_STRENGTH)
    return (
        strong_cues_df.orderBy(F.desc("strength"), "feature").limit(max_cues).toArrow()
    )


def _extract_snippets(cues: pa.Table | None, batches: Batches) -> Batches:
    """Yield snippets that contain one of their document's strongest cues.

    If ``cues`` is None, yield every snippet, tagged as non-toxic.
    """
    for batch in text_slices(batches):
        words = _tokenise(batch["text"])[0]
        row_indices = words.rows()
        tags = np.zeros(len(words.codes), bool)
        if cues is not None:
            cue_weights = _look_up_weights(
                words.vocabulary, cues["feature"], cues["strength"].to_numpy()
            )
            strengths = cue_weights.max(axis=0)[words.codes]
            max_strengths = np.zeros(len(batch))
            np.maximum.at(max_strengths, row_indices, strengths)
            tags = strengths > MIN_FRACTION_OF_BEST * max_strengths[row_indices]
        positions = np.arange(len(row_indices)) - words.offsets[row_indices]
        starts = np.flatnonzero(positions % SNIPPET_TOKENS == 0)
        offsets = np.append(starts, len(row_indices))
        tokens = words.vocabulary.take(words.codes)
        snippets = pa.record_batch(
            {
                "id": batch["id"].take(row_indices[starts]),
                "place": positions[starts],
                "words": pc.binary_join(to_list_array(tokens, offsets), " "),
                "tags": to_list_array(tags, offsets),
            }
        )
        yield (
            snippets
            if cues is None
            else snippets.filter(np.logical_or.reduceat(tags, starts))
        )


def _tokenise(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return lower-case alphanumeric tokens with their start and end offsets within each text."""
    normalised = pc.replace_substring_regex(
        texts.cast(pa.string()), r"[^\pL\pM\pN ]", " "
    )
    pieces = pc.split_pattern(pc.utf8_lower(normalised), " ")
    lengths = pc.utf8_length(pieces.values).to_numpy()
    text_offsets = pieces.offsets.to_numpy()
    char_offsets = sizes_to_offsets(lengths + 1)
    is_word = lengths > 0
    starts = (
        char_offsets[:-1]
        - np.repeat(char_offsets[text_offsets[:-1]], np.diff(text_offsets))
    )[is_word]
    return Words.of_pieces(pieces), starts, starts + lengths[is_word]


def _feature_names(words: pa.Array) -> pa.Array:
    """Return the feature names of every word, grouped by feature template."""
    templates = {
        "bias": pc.utf8_slice_codeunits(words, 0, 0),
        "=": words,
        **{
            f"{size}:": pc.utf8_slice_codeunits(words, 0, size)
            for size in PREFIX_LENGTHS
        },
        "-": pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH),
    }
    return pa.concat_arrays(
        [pc.binary_join_element_wise(*item, "") for item in templates.items()]
    )


def _look_up_weights(
    words: pa.Array, features: pa.Array, weights: np.ndarray
) -> np.ndarray:
    """Return a (feature template, word) weight matrix, with zeros for unknown features."""
    feature_ids = (
        pc.index_in(_feature_names(words), features).fill_null(len(features)).to_numpy()
    )
    padded_weights = np.append(weights[: len(features)], 0.0)
    return padded_weights[feature_ids].reshape(len(PREFIX_LENGTHS) + 3, len(words))


def _sequence_start_mask(offsets: np.ndarray) -> np.ndarray:
    return np.bincount(offsets)[:-1] > 0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _tag_batch(
    batch: pa.RecordBatch, features: pa.Array, weights: np.ndarray, doc_weights: tuple
) -> pa.RecordBatch:
    words, starts, ends = _tokenise(batch["text"])
    scores = _look_up_weights(words.vocabulary, features, weights).sum(axis=0)[
        words.codes
    ]
    row_indices = words.rows()
    is_first = _sequence_start_mask(words.offsets)
    marginals = forward_backward(scores, is_first, weights[-NUM_TRANSITIONS:]).marginals
    max_marginals = np.zeros(len(batch))
    np.maximum.at(max_marginals, row_indices, marginals)

    toxic_indices = np.flatnonzero(marginals > 0.5)
    is_span_start = (np.diff(toxic_indices, prepend=-2) > 1) | is_first[toxic_indices]
    first_tokens = toxic_indices[is_span_start]
    last_tokens = toxic_indices[np.roll(is_span_start, -1)]
    span_probs = np.maximum.reduceat(
        marginals[toxic_indices], np.flatnonzero(is_span_start)
    )
    spans = pa.record_batch(
        {
            "start": starts[first_tokens],
            "end": ends[last_tokens],
            "probability": span_probs,
        }
    )
    toxic_tokens = np.bincount(
        row_indices[toxic_indices], marginals[toxic_indices], len(batch)
    ).astype(float)
    doc_probs = _sigmoid(
        doc_weights[0] + doc_weights[1:] @ np.log1p([toxic_tokens, words.counts])
    )
    return pa.record_batch(
        {
            "id": batch["id"],
            "score": max_marginals * doc_probs,
            "n_tokens": words.counts,
            "toxic_tokens": toxic_tokens,
            "spans": to_list_array(
                spans.to_struct_array(), np.searchsorted(first_tokens, words.offsets)
            ),
        }
    )
