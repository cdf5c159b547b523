"""NumPy block processing over DataFrames, for training algorithms that MLlib does not provide.

Spark partitions and caches the rows, then tree-reduces the task results. Each task holds one
bounded-size block at a time, and only fixed-size results leave the executors.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.models.base import feature_array
from fitmill.operators.sampling import random_draw
from fitmill.session import cached, input_partition_count, target_partition_count

DRAW = "_draw"
MAX_SHARD_BYTES = 64 << 20
MAX_SHARE_ROWS = 500_000
# Aggregation and scoring gain nothing from large blocks, and their temporaries are several times larger.
SLICE_BYTES = 4 << 20
MERGE_FAN_IN = 32
_PICKLED_SCHEMA = "pickled binary"

Block = dict[str, np.ndarray]


def add(left: Any, right: Any) -> Any:
    """Add numbers, arrays, or nested lists of them element-wise."""
    if isinstance(left, (list, tuple)):
        return [add(a, b) for a, b in zip(left, right, strict=True)]
    return left + right


@dataclass(frozen=True)
class Shares:
    """A DataFrame's features and selected columns, cached as blocks of NumPy arrays."""

    packed: DataFrame
    partitions: int

    @classmethod
    @contextmanager
    def of(
        cls,
        df: DataFrame,
        key: str,
        *columns: str,
        seed: int = 0,
        mix_into: int | None = None,
    ) -> Iterator[Shares]:
        """Pack rows into cached blocks. Large tables are not shuffled unless ``mix_into`` is set.

        Each row gets a random value derived from its key, so lost blocks are recomputed identically.
        ``mix_into`` shuffles the rows into that many random partitions and uses large blocks, each
        meant to be iterated in a single call. Otherwise the blocks are small slices.
        """
        random_col = random_draw(key, ~seed).alias(DRAW)
        features_df = df.select(feature_array(df), *columns, random_col)
        num_partitions = mix_into or target_partition_count(features_df)
        if num_partitions:
            features_df = features_df.repartition(
                num_partitions, DRAW
            ).sortWithinPartitions(DRAW)
        pack = partial(
            _pack_blocks, max_bytes=MAX_SHARD_BYTES if mix_into else SLICE_BYTES
        )
        with cached(features_df.mapInArrow(pack, _PICKLED_SCHEMA)) as packed_df:
            yield cls(packed_df, num_partitions or input_partition_count(features_df))

    def reduce(self, map_fn: Callable[[Block], Any], combine: Callable = add) -> Any:
        """Apply ``map_fn`` to every block in one Spark job and combine the results."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator:
            return map(map_fn, _deserialize_batches(batches))

        result = _tree_reduce(self.packed, self.partitions, map_blocks, combine)
        if result is None:
            raise ValueError("there are no rows to fit on")
        return result

    def sample(self, count: int) -> Block:
        """Sample ``count`` random rows (or all, if there are fewer) to initialise a fit."""

        def take_lowest_draws(*blocks: Block) -> Block:
            indices = np.argsort(np.concatenate([block[DRAW] for block in blocks]))[
                :count
            ]
            return {
                name: np.concatenate([b[name] for b in blocks])[indices]
                for name in blocks[0]
            }

        return self.reduce(take_lowest_draws, combine=take_lowest_draws)


def reduce_rows(
    df: DataFrame,
    map_fn: Callable[[Block], Any],
    *columns: str,
    combine: Callable = add,
) -> Any:
    """Map-reduce the features and ``columns`` in one pass without shuffling rows; None if empty."""
    features_df = df.select(feature_array(df), *columns)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator:
        return (map_fn(to_block(batch)) for batch in filter(len, batches))

    return _tree_reduce(
        features_df, input_partition_count(features_df), map_batches, combine
    )


def map_features(
    df: DataFrame, map_fn: Callable[..., np.ndarray], *columns: str
) -> Column:
    """Build an array<double> column from ``map_fn(features, *columns)``, one matrix per row slice."""

    def apply(rows: pa.Array) -> pa.Array:
        outputs = [
            map_fn(*map(_to_numpy, chunk.flatten()))
            for chunk in _slice_batches([rows], SLICE_BYTES)
        ]
        result = np.concatenate(outputs, dtype=np.float64)
        offsets = np.arange(0, result.size + 1, result.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return F.arrow_udf(apply, "array<double>")(F.struct(feature_array(df), *columns))


def to_block(batch: pa.RecordBatch) -> Block:
    """Convert the columns of an Arrow batch to NumPy arrays."""
    return {name: _to_numpy(batch[name]) for name in batch.schema.names}


def _to_numpy(array: pa.Array) -> np.ndarray:
    """Convert numbers to a vector, and equal-length lists or byte strings to matrix rows."""
    if pa.types.is_list(array.type):
        return array.flatten().to_numpy().reshape(len(array), -1)
    if pa.types.is_binary(array.type) or pa.types.is_large_binary(array.type):
        return array.to_numpy(zero_copy_only=False)[:, None]
    return array.to_numpy(zero_copy_only=False)


def _slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Array], max_bytes: int
) -> Iterator:
    """Split each batch evenly into zero-copy slices of up to roughly ``max_bytes``."""
    for batch in filter(len, batches):
        rows_per_slice = math.ceil(len(batch) / math.ceil(batch.nbytes / max_bytes))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer batches into serialized blocks, flushing once the row or byte limit is reached."""
    buffer = []
    for batch in _slice_batches(batches, max_bytes):
        buffer.append(batch)
        num_rows = sum(map(len, buffer))
        num_bytes = sum(chunk.nbytes for chunk in buffer)
        if num_rows >= MAX_SHARE_ROWS or num_bytes >= max_bytes:
            yield _serialize_to_batch(to_block(pa.concat_batches(buffer)))
            buffer = []
    if buffer:
        yield _serialize_to_batch(to_block(pa.concat_batches(buffer)))


def _serialize_to_batch(value: Any) -> pa.RecordBatch:
    """Pickle a value into one LZ4-compressed cell. Sparse data like digit images shrinks tenfold."""
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "lz4") as stream:
        stream.write(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))
    return pa.record_batch({"pickled": [sink.getvalue().to_pybytes()]})


def _deserialize_cell(cell: bytes) -> Any:
    return pickle.loads(pa.CompressedInputStream(pa.BufferReader(cell), "lz4").read())


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        _deserialize_cell(cell.as_py())
        for batch in batches
        for cell in batch["pickled"]
    )


def _tree_reduce(
    df: DataFrame, num_partitions: int, partition_fn: Callable, combine: Callable
) -> Any:
    """Tree-reduce the results that ``partition_fn`` yields per partition, finishing on the driver.

    Results are combined in partition order, so floating-point rounding is deterministic.
    """

    def make_reducer(results_fn: Callable) -> Callable:
        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = iter(results_fn(batches))
            for first in results:
                yield _serialize_to_batch(reduce(combine, results, first))

        return reduce_partition

    partials_df = df.mapInArrow(make_reducer(partition_fn), _PICKLED_SCHEMA)
    while num_partitions > MERGE_FAN_IN:
        num_partitions = math.ceil(num_partitions / MERGE_FAN_IN)
        tagged_df = partials_df.withColumn("origin", F.spark_partition_id())
        sorted_df = tagged_df.repartitionById(
            num_partitions, "origin"
        ).sortWithinPartitions("origin")
        partials_df = sorted_df.mapInArrow(
            make_reducer(_deserialize_batches), _PICKLED_SCHEMA
        )
    results = [_deserialize_cell(row.pickled) for row in partials_df.collect()]
    return reduce(combine, results) if results else None
