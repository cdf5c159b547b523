"""Byte-level BPE encoding and decoding, with long texts pre-tokenised in overlapping chunks.

A chunk that starts in the middle of a pre-token is initially split incorrectly. Because the pattern
has no lookbehind, two chunks agree from their first shared boundary onwards. Joining them there
reproduces the pre-tokens of the full text exactly. BPE merges are then applied to each pre-token.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm.arrays import to_list_array, batch_slices, sizes_to_offsets
from fitmill.llm.words import select_id_and_text, text_slices
from fitmill.session import repartition_small_scan

# The published pre-tokenisation pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Truncating a text can change this many trailing pre-tokens, e.g. when "'re" is cut to "'r".
UNSTABLE_PRETOKENS = 2
MAX_CACHED_PRETOKENS = 300_000
_MAX_CACHED_PRETOKEN_LENGTH = 32
_TOKENS_PER_BATCH = 1 << 18
_ENCODED_SCHEMA = "id long, token_ids array<int>"

Batches = Iterator[pa.RecordBatch]


class BytePairTokenizer:
    """Byte-level BPE tokenizer defined by its merge ranks and pre-tokenisation pattern.

    The pattern must match every character and must not use lookbehind.
    """

    def __init__(
        self, spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        # The last entry is a null sentinel for out-of-vocabulary ids.
        token_bytes = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 2)), pa.binary()
        )
        self.ranks, self.spellings = map(
            spark.sparkContext.broadcast, (ranks, token_bytes)
        )
        self.pattern = pattern

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairTokenizer:
        """Load a tokenizer from a file with one Base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            spark,
            {base64.b64decode(token): int(rank) for token, rank in lines},
            pattern,
        )

    def encode(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        chunk_chars: int = 32_768,
        overlap_chars: int = 256,
    ) -> DataFrame:
        """Return ``id_col`` and ``token_ids`` for each row. Chunk sizes do not affect the result.

        Texts that fit in one chunk are encoded directly. Null or empty text produces no tokens, and
        special-token strings are treated as ordinary text. Duplicate rows and rows with a null id
        are all encoded and returned. Empty input produces empty output. Other columns are ignored,
        regardless of their names.
        """
        rows = select_id_and_text(docs, id_col, text_col)
        is_long = F.length(F.left("text", F.lit(chunk_chars + 1))) > chunk_chars
        encoded_short = repartition_small_scan(rows.filter(~is_long)).mapInArrow(
            self._encode_whole, _ENCODED_SCHEMA
        )

        # Without possessive quantifiers, Java's regex engine recurses at every emoji.
        chunk_pattern = (
            rf"(?s)(?=(.{{1,{chunk_chars + overlap_chars}}}+)).{{1,{chunk_chars}}}+"
        )
        indexed_chunks = F.posexplode(
            F.regexp_extract_all("text", F.lit(chunk_pattern), 1)
        )
        chunks = (
            rows.filter(is_long)
            .withColumn("text_hash", F.xxhash64("text"))
            .select("id", "text_hash", indexed_chunks.alias("number", "text"))
            .groupBy("id", "text_hash", "number", "text")
            .agg(F.count("*").alias("copies"))
        )
        pretokenised = chunks.withColumn("lengths", self._piece_lengths("text"))
        sorted_chunks = (
            pretokenised.withColumn("text", F.left("text", F.lit(chunk_chars)))
            .repartition("id", "text_hash")
            .sortWithinPartitions("id", "text_hash", "number")
        )
        encoded_long = sorted_chunks.mapInArrow(self._encode_chunked, _ENCODED_SCHEMA)
        return encoded_short.union(encoded_long).withColumnRenamed("id", id_col)

    def decode(self, token_ids: str | Column = "token_ids") -> Column:
        """Decode token ids to bytes; return null for null or out-of-vocabulary ids."""
        token_bytes = self.spellings

        def decode_slice(id_lists: pa.ListArray) -> pa.Array:
            unknown_id = len(token_bytes.value) - 1
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            tokens = token_bytes.value.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            decoded = pc.binary_join(
                to_list_array(tokens, sizes_to_offsets(_list_lengths(id_lists))), b""
            )
            return pc.if_else(id_lists.is_valid(), decoded, None)

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            slices = batch_slices(_list_lengths(id_lists), _TOKENS_PER_BATCH)
            return pa.concat_arrays(
                [decode_slice(id_lists[row_slice]) for row_slice in slices]
            )

        return F.arrow_udf(decode_batch, "binary")(token_ids)

    def _piece_lengths(self, text_col: str) -> Column:
        def pretoken_lengths(chunks: pa.Array) -> pa.Array:
            split = regex.compile(self.pattern).findall
            lengths = [
                np.fromiter(map(len, split(chunk.as_py())), np.int32)
                for chunk in chunks
            ]
            return pa.array(lengths, pa.list_(pa.int32()))

        return F.arrow_udf(pretoken_lengths, "array<int>")(text_col)

    def _encode_whole(self, batches: Batches) -> Batches:
        merge_cache = _MergeCache(self.ranks.value)
        split = regex.compile(self.pattern).findall
        for batch in text_slices(batches):
            token_ids = merge_cache.encode(map(split, batch["text"].to_pylist()))
            yield pa.record_batch({"id": batch["id"], "token_ids": token_ids})

    def _encode_chunked(self, batches: Batches) -> Batches:
        merge_cache = _MergeCache(self.ranks.value)
        pattern = regex.compile(self.pattern)
        rows = chain.from_iterable(batch.to_struct_array() for batch in batches)
        documents = groupby(
            rows, lambda row: (row["id"].as_py(), row["text_hash"].as_py())
        )
        for (doc_id, _), chunks in documents:
            chunks = list(chunks)
            chunk_texts = [chunk["text"].as_py() for chunk in chunks]
            offsets = sizes_to_offsets([len(chunk_text) for chunk_text in chunk_texts])
            lengths = (chunk["lengths"].values.to_numpy() for chunk in chunks)
            pretokens = merge_chunk_pretokens(
                "".join(chunk_texts), zip(offsets, lengths), pattern
            )
            ids = pa.array([doc_id], pa.int64())
            encoded = pa.record_batch(
                {"id": ids, "token_ids": merge_cache.encode([pretokens])}
            )
            yield from [encoded] * chunks[0]["copies"].as_py()


def merge_chunk_pretokens(
    text: str, chunks: Iterable[tuple[int, np.ndarray]], pattern: regex.Pattern
) -> list[str]:
    """Reconstruct a text's pre-tokens from each chunk's start offset and pre-token lengths.

    If a pre-token is longer than the overlap, adjacent chunks share no boundary, so the pattern is
    reapplied to the text until a match ends on a known boundary.
    """
    ends = [0]
    for start, lengths in chunks:
        boundaries = (start + sizes_to_offsets(lengths[:-UNSTABLE_PRETOKENS])).tolist()
        boundary_set = set(boundaries)
        while ends[-1] < boundaries[-1] and ends[-1] not in boundary_set:
            ends.append(pattern.match(text, ends[-1]).end())
        if ends[-1] in boundary_set:
            ends.extend(boundaries[boundaries.index(ends[-1]) + 1 :])
    return [
        *(text[a:b] for a, b in zip(ends, ends[1:])),
        *pattern.findall(text, ends[-1]),
    ]


class _MergeCache(dict):
    """Cache of packed token ids by pre-token. BPE merges are computed on a cache miss."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.merge = ranks, None

    def __missing__(self, pretoken: str) -> bytes:
        if self.merge is None:
            no_split_options = {"pat_str": "(?s).+", "special_tokens": {}}
            encoding = tiktoken.Encoding(
                "pieces", mergeable_ranks=self.ranks, **no_split_options
            )
            self.merge = encoding.encode_ordinary
        if len(self) >= MAX_CACHED_PRETOKENS:
            self.clear()
        packed = array("i", self.merge(pretoken)).tobytes()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH:
            self[pretoken] = packed
        return packed

    def encode(self, texts: Iterable[list[str]]) -> pa.ListArray:
        """Encode pre-tokenised texts as lists of token ids."""
        packed = [b"".join(map(self.__getitem__, pretokens)) for pretokens in texts]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            ids, sizes_to_offsets([len(buf) for buf in packed]) // ids.itemsize
        )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
