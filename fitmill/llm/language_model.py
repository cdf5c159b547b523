"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz 1987).

The model stores one table per order, sharded by a 64-bit hash of the n-gram. Frequent words do not
cause skew, because the whole n-gram is hashed and each text block emits or looks up each distinct
n-gram only once. No n-grams are pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm import parcels
from fitmill.llm.arrays import distinct, find, sizes_to_offsets, pair_hashes, run_starts
from fitmill.llm.parcels import (
    MESSAGE_SCHEMA,
    Batches,
    Message,
    MessageRouter,
    make_records,
)
from fitmill.llm.staging import Stage, staging
from fitmill.llm.words import (
    HashedWords,
    select_id_and_text,
    sanitise_text,
    text_slices,
)
from fitmill.session import create_local_dataframe, repartition_small_scan
from fitmill.sources.workspace import Workspace, checkpoint_frame

# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

# N-gram count record. The hashes omit the last token (context), first (suffix) or both (middle).
NGRAM = np.dtype(
    [("context", "u8"), ("suffix", "u8"), ("middle", "u8"), ("count", "i8")]
)
# Model statistics per n-gram. As a context, its continuation counts are divided by count + spare.
_STATS_FIELDS = [("count", "i8"), ("spare", "i4"), ("log_backoff", "f4")]
ENTRY = np.dtype([("key", "u8"), *_STATS_FIELDS])
LOOKUP_REQUEST = np.dtype([("key", "u8"), ("sender", "i8"), ("slot", "i8")])
LOOKUP_RESPONSE = np.dtype([("sender", "i8"), ("slot", "i8"), *_STATS_FIELDS])
# Sums over a context's continuations: count, count freed by discounting, lower-order probability.
CONTINUATION_STATS = np.dtype(
    [("key", "u8"), ("count", "i8"), ("freed", "f8"), ("lower", "f8")]
)

_START, _END = np.uint64(1), np.uint64(2)
_SUMMARY_SCHEMA = """tables array<string>, discounts array<array<double>>, root binary, shards long,
    vocabulary_size long"""
_SCORES_SCHEMA = "id long, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: per-order tables and discounts, plus the root (empty context) entry.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    All out-of-vocabulary words map to one unknown token, which receives the probability mass freed
    by unigram discounting.
    """

    tables: tuple[DataFrame, ...]
    discounts: tuple[np.ndarray, ...]
    root: np.ndarray
    shards: int
    vocabulary_size: int

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> KatzModel:
        """Load the latest complete model that ``fit_katz_model`` wrote to ``model_dir``."""
        summary = (
            Workspace.open(spark, model_dir).read("summary", _SUMMARY_SCHEMA).first()
        )
        if summary is None:
            raise LookupError(f"there is no language model in {model_dir}")
        tables = tuple(
            spark.read.schema(MESSAGE_SCHEMA).parquet(path) for path in summary.tables
        )
        discounts = tuple(np.array(summary.discounts))
        root = parcels.unpack(ENTRY, summary.root)
        return cls(tables, discounts, root, summary.shards, summary.vocabulary_size)

    @property
    def train_tokens(self) -> int:
        return int(self.root["count"][0])

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

        ``score`` is the text's log10 probability, and ``base_score`` is the same under an add-one
        smoothed unigram baseline. Null or empty text is scored as a single end-of-text token, and
        long texts are not truncated. Duplicate rows and rows with null ids are each scored. Empty
        input gives empty output. Other columns are ignored, regardless of name.
        """
        with staging(docs.sparkSession) as stage:
            blocks = stage(
                parcels.pack_text_blocks(select_id_and_text(docs, key, text))
            )
            num_blocks = blocks.count()
            responses = {
                n: stage(
                    _look_up_entries(
                        blocks,
                        num_blocks,
                        partial(_block_ngram_keys, n),
                        table,
                        self.shards,
                    )
                )
                for n, table in reversed(list(enumerate(self.tables, 1)))
            }
            shuffled_df = parcels.shuffle_by_address(
                blocks, *(responses[n] for n in sorted(responses))
            )
            score_fn = partial(
                _score_blocks, self.discounts, self.root, self.vocabulary_size
            )
            return checkpoint_frame(
                shuffled_df.mapInArrow(score_fn, _SCORES_SCHEMA).withColumnRenamed(
                    "id", key
                )
            )


def fit_katz_model(
    docs: DataFrame, order: int = 2, text: str = "text", output_dir: str | None = None
) -> KatzModel:
    """Count the n-grams of all texts up to ``order`` and write the model's tables.

    Duplicate rows are each counted, and null text is treated as empty. With empty input, every
    token maps to the unknown token, which then has probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    workspace = Workspace.open(spark, output_dir)
    texts = docs.select(sanitise_text(text).alias("text"))
    text_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    num_shards = parcels.shard_count(spark, text_bytes)
    with staging(spark) as stage:
        counts_df = stage(_count_ngrams(texts, 1, num_shards))
        frequencies, num_tokens = _counts_of_counts(counts_df)
        discounts = [good_turing_discounts(frequencies)]
        tables = []
        freed_count = frequencies @ (np.arange(len(frequencies)) * (1 - discounts[0]))
        root = _build_context_entries(
            make_records(CONTINUATION_STATS, 1, count=num_tokens, freed=freed_count)
        )
        for n in range(2, order + 1):
            context_table, counts_df = _build_entry_table(counts_df), stage(
                _count_ngrams(texts, n, num_shards)
            )
            discounts.append(good_turing_discounts(_counts_of_counts(counts_df)[0]))
            lower_tables = [context_table, *tables[-1:]]
            continuations = _aggregate_continuations(
                counts_df, lower_tables, discounts[-2:], root, num_shards, stage
            )
            backoff_table = parcels.shuffle_by_address(
                context_table, continuations
            ).mapInArrow(_add_backoffs, MESSAGE_SCHEMA)
            tables.append(workspace.write(f"order_{n - 1}", backoff_table))
        workspace.write(f"order_{order}", _build_entry_table(counts_df))
    paths = [workspace.latest(f"order_{n}") for n in range(1, order + 1)]
    summary = (paths, discounts, parcels.pack(root), num_shards, frequencies.sum())
    workspace.write(
        "summary", create_local_dataframe(spark, [summary], _SUMMARY_SCHEMA)
    )
    return KatzModel.load(spark, workspace.root)


def good_turing_discounts(frequencies: np.ndarray) -> np.ndarray:
    """Return the discount ratio for each count, given the number of n-grams with that count.

    Falls back to absolute discounting by 0.5 where sparse or duplicated data give no estimate
    between 0 and 1.
    """
    max_count = MAX_DISCOUNTED_COUNT
    counts = np.arange(1, max_count + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        turing = (counts + 1) * frequencies[counts + 1] / (counts * frequencies[counts])
        correction = (max_count + 1) * frequencies[max_count + 1] / frequencies[1]
        katz = (turing - correction) / (1 - correction)
    discounts = np.ones(len(frequencies))
    discounts[counts] = np.where(
        (correction < 1) & (katz > 0) & (katz < 1), katz, 1 - 0.5 / counts
    )
    return discounts


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts.take(counts, mode="clip")


@dataclass(frozen=True)
class _Tokens:
    """Concatenated token hashes for a batch of texts, with the start offset of each text."""

    hashes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Tokens:
        words = HashedWords.of(pc.ascii_lower(texts))
        hashes = np.insert(words.hashes, words.offsets[1:], _END)
        return cls(hashes, sizes_to_offsets(words.counts + 1)[:-1])

    def keys(self, n: int) -> np.ndarray:
        """Hash the n-gram ending at each token, appending the hash of the start-of-text n-gram."""
        if n == 0:
            return np.zeros(len(self.hashes) + 1, np.uint64)
        return pair_hashes(*self.parts(n))

    def parts(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and suffix hashes of each n-gram. A unigram is its own suffix."""
        lower_keys = self.keys(n - 1)
        return self.previous(lower_keys), (
            lower_keys if n > 1 else np.append(self.hashes, _START)
        )

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag values aligned with ``keys`` by one token, padding with the start-of-text value."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = shifted[-1] = values[-1]
        return shifted


def _block_ngram_keys(n: int, block: Message) -> np.ndarray:
    return _Tokens.of(parcels.unpack_text_block(block)["text"]).keys(n)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return pair_hashes(ngrams["context"], ngrams["suffix"])


def _sum_by_key(records: np.ndarray, keys: np.ndarray, *fields: str) -> np.ndarray:
    """Sum ``fields`` by key, returning one record per key in sorted order."""
    order = np.argsort(keys)
    group_starts = run_starts(keys[order])
    totals = records.take(order[group_starts])
    for name in fields:
        totals[name] = np.add.reduceat(records[name][order], group_starts)
    return totals


def _count_ngrams(texts: DataFrame, n: int, num_shards: int) -> DataFrame:
    """Return one message of n-gram counts per shard, with a counts-of-counts summary."""

    def count_blocks(batches: Batches) -> Iterator[np.ndarray]:
        for rows in text_slices(batches, parcels.BLOCK_BYTES):
            tokens = _Tokens.of(rows["text"])
            contexts, suffixes = tokens.parts(n)
            middles = tokens.previous(tokens.keys(max(n - 2, 0)))
            ngrams = make_records(
                NGRAM,
                len(contexts),
                context=contexts,
                suffix=suffixes,
                middle=middles,
                count=1,
            )[:-1]
            yield _sum_by_key(ngrams, _hash_ngrams(ngrams), "count")

    def merge_counts(batches: Batches) -> Batches:
        for shard, messages in parcels.group_by_address(batches):
            ngrams = np.empty(0, NGRAM)
            for partial_counts in parcels.loads(NGRAM, messages):
                ngrams = np.concatenate([ngrams, partial_counts])
                ngrams = _sum_by_key(ngrams, _hash_ngrams(ngrams), "count")
            overflow_bin = MAX_DISCOUNTED_COUNT + 2
            frequencies = np.bincount(
                ngrams["count"].clip(max=overflow_bin), minlength=overflow_bin + 1
            )
            summary = np.append(frequencies, ngrams["count"].sum())
            yield _shard_row(shard, ngrams).append_column(
                "summary", pa.array([summary])
            )

    router = MessageRouter(
        NGRAM,
        lambda ngrams: parcels.assign_shards(_hash_ngrams(ngrams), num_shards),
        num_shards,
    )
    messages_df = router.send(repartition_small_scan(texts), count_blocks)
    return parcels.shuffle_by_address(messages_df).mapInArrow(
        merge_counts, f"{MESSAGE_SCHEMA}, summary array<long>"
    )


def _counts_of_counts(counts_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return a histogram of n-gram counts (large counts share the last bin) and the total count."""
    indices = range(MAX_DISCOUNTED_COUNT + 4)
    sums = counts_df.agg(*(F.sum(F.col("summary")[i]) for i in indices)).first()
    *frequencies, total = (value or 0 for value in sums)
    return np.array(frequencies), total


def _shard_row(shard: int, records: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"address": [shard], "payload": [parcels.pack(records)]})


def _build_entry_table(counts_df: DataFrame) -> DataFrame:
    """Convert n-gram counts to a model table without backoff weights."""

    def to_entries(batches: Batches) -> Batches:
        for shard, messages in parcels.group_by_address(batches):
            ngrams = parcels.unpack_all(NGRAM, messages)
            entries = make_records(
                ENTRY, len(ngrams), key=_hash_ngrams(ngrams), count=ngrams["count"]
            )
            yield _shard_row(shard, entries)

    return counts_df.mapInArrow(to_entries, MESSAGE_SCHEMA)


def _look_up_entries(
    senders_df: DataFrame,
    num_senders: int,
    get_keys: Callable[[Message], np.ndarray],
    table: DataFrame,
    num_shards: int,
) -> DataFrame:
    """Look up each sender's distinct keys in ``table``; see ``_read_lookup_responses``."""

    def build_requests(batches: Batches) -> Iterator[np.ndarray]:
        for sender, messages in parcels.group_by_address(batches):
            keys = distinct(get_keys(next(messages)))
            slots = np.arange(len(keys))
            yield make_records(
                LOOKUP_REQUEST, len(keys), key=keys, sender=sender, slot=slots
            )

    def build_responses(batches: Batches) -> Iterator[np.ndarray]:
        for _, messages in parcels.group_by_address(batches):
            shard = next(messages)
            if shard.table > 0:
                continue
            entries = parcels.unpack(ENTRY, shard.payload)
            for requests in parcels.loads(LOOKUP_REQUEST, messages):
                request_idx, entry_idx = find(
                    np.ascontiguousarray(entries["key"]), requests["key"]
                )
                routing_fields = {
                    name: requests[name][request_idx] for name in ("sender", "slot")
                }
                stats = {name: entries[name][entry_idx] for name, _ in _STATS_FIELDS}
                yield make_records(
                    LOOKUP_RESPONSE, len(request_idx), **routing_fields, **stats
                )

    requests_df = MessageRouter.to_shards(LOOKUP_REQUEST, num_shards).send(
        senders_df, build_requests
    )
    return MessageRouter.to_senders(LOOKUP_RESPONSE, num_senders).send(
        parcels.shuffle_by_address(table, requests_df), build_responses
    )


def _read_lookup_responses(
    keys: np.ndarray, messages: Iterable[Message], table_index: int
) -> np.ndarray:
    """Return one table's statistics for each of ``keys``, with zeros for unseen n-grams."""
    unique_keys, slots = np.unique(keys, return_inverse=True)
    responses = parcels.unpack_all(
        LOOKUP_RESPONSE,
        (message for message in messages if message.table == table_index),
    )
    stats = np.zeros(len(unique_keys), _STATS_FIELDS)
    for name, _ in _STATS_FIELDS:
        stats[name][responses["slot"]] = responses[name]
    return stats.take(slots)


def _aggregate_continuations(
    counts_df: DataFrame,
    lower_tables: Sequence[DataFrame],
    discounts: Sequence[np.ndarray],
    root: np.ndarray,
    num_shards: int,
    stage: Stage,
) -> DataFrame:
    """Compute partial sums over each context's continuations and route them to its shard.

    For n-grams of order n, ``lower_tables`` holds the tables for order n - 1 and, if it exists,
    n - 2. ``discounts`` holds the discounts for orders n - 1 and n.
    """

    def get_ngram_field(name: str, shard: Message) -> np.ndarray:
        return parcels.unpack(NGRAM, shard.payload)[name]

    def sum_continuations(batches: Batches) -> Iterator[np.ndarray]:
        for _, (shard, *responses) in parcels.group_by_address(batches):
            ngrams = parcels.unpack(NGRAM, shard.payload)
            suffix_stats = _read_lookup_responses(ngrams["suffix"], responses, 1)
            middle_stats = (
                _read_lookup_responses(ngrams["middle"], responses, 2)
                if has_middles
                else root
            )
            middle_totals = middle_stats["count"] + middle_stats["spare"]
            continuations = make_records(
                CONTINUATION_STATS,
                len(ngrams),
                key=ngrams["context"],
                count=ngrams["count"],
                freed=ngrams["count"] - _apply_discounts(ngrams["count"], discounts[1]),
                lower=_apply_discounts(suffix_stats["count"], discounts[0])
                / middle_totals,
            )
            yield _sum_by_key(
                continuations, continuations["key"], "count", "freed", "lower"
            )

    has_middles = len(lower_tables) > 1
    responses = [
        stage(
            _look_up_entries(
                counts_df, num_shards, partial(get_ngram_field, name), table, num_shards
            )
        )
        for name, table in zip(("suffix", "middle"), lower_tables)
    ]
    return MessageRouter.to_shards(CONTINUATION_STATS, num_shards).send(
        parcels.shuffle_by_address(counts_df, *responses), sum_continuations
    )


def _build_context_entries(continuations: np.ndarray) -> np.ndarray:
    """Build entries whose backoff weights assign all freed probability to unseen continuations.

    If all of a context's continuations are too frequent to be discounted, it gets a pseudocount
    (``spare``) of one so that no token has zero probability after it.
    """
    pseudocount = continuations["freed"] == 0
    leftover_mass = (continuations["freed"] + pseudocount) / (
        continuations["count"] + pseudocount
    )
    return make_records(
        ENTRY,
        len(continuations),
        key=continuations["key"],
        count=continuations["count"],
        spare=pseudocount,
        log_backoff=np.log10(leftover_mass / (1 - continuations["lower"])),
    )


def _add_backoffs(batches: Batches) -> Batches:
    """Build context entries from the continuation sums and upsert them into each shard."""
    for shard, messages in parcels.group_by_address(batches):
        messages = list(messages)
        base_entries = parcels.unpack_all(
            ENTRY, (message for message in messages if message.table == 0)
        )
        sums = parcels.unpack_all(
            CONTINUATION_STATS, (message for message in messages if message.table == 1)
        )
        context_entries = _build_context_entries(
            _sum_by_key(sums, sums["key"], "count", "freed", "lower")
        )
        entries = np.concatenate([context_entries, base_entries])
        yield _shard_row(
            shard, entries.take(np.unique(entries["key"], return_index=True)[1])
        )


def _score_blocks(
    discounts: Sequence[np.ndarray],
    root: np.ndarray,
    vocabulary_size: int,
    batches: Batches,
) -> Batches:
    for _, (block, *responses) in parcels.group_by_address(batches):
        rows = parcels.unpack_text_block(block)
        tokens = _Tokens.of(rows["text"])
        stats = [
            _read_lookup_responses(tokens.keys(n), responses, n)
            for n in range(1, len(discounts) + 1)
        ]
        word_counts = stats[0]["count"][:-1]
        per_token = {
            "n_tokens": np.ones(len(word_counts), np.int64),
            "n_known": np.sign(word_counts),
            "base_score": np.log10(
                (word_counts + 1) / (root["count"] + vocabulary_size + 1)
            ),
            "score": _katz_log_probabilities(tokens, stats, discounts, root)[:-1],
        }
        sums = {
            name: np.add.reduceat(values, tokens.starts)
            for name, values in per_token.items()
        }
        yield pa.record_batch({"id": rows["id"], **sums})


def _katz_log_probabilities(
    tokens: _Tokens,
    stats: Sequence[np.ndarray],
    discounts: Sequence[np.ndarray],
    root: np.ndarray,
) -> np.ndarray:
    """Return discounted log10 probabilities, backing off recursively for unseen n-grams."""
    *lower_stats, ngram_stats = stats
    contexts = tokens.previous(lower_stats[-1]) if lower_stats else root
    lower_log_probs = (
        _katz_log_probabilities(tokens, lower_stats, discounts, root)
        if lower_stats
        else np.zeros(len(ngram_stats))
    )
    context_totals = np.maximum(contexts["count"] + contexts["spare"], 1)
    probs = (
        _apply_discounts(ngram_stats["count"], discounts[len(lower_stats)])
        / context_totals
    )
    return np.log10(
        probs, out=lower_log_probs + contexts["log_backoff"], where=probs > 0
    )
