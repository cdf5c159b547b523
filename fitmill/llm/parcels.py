"""Compressed shuffle for small per-word records, using only a few bytes per record.

As Spark rows, these records would be several times the size of the corpus. Instead, each task
packs its records for a destination into a compressed message, and Spark shuffles the messages. A
destination is either a shard, which covers a hash range, or a text block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.llm.arrays import pair_hashes, run_starts
from fitmill.llm.words import text_slices
from fitmill.session import repartition_small_scan, shuffle_partition_count

MESSAGE_SCHEMA = "address long, payload binary"
BLOCK_BYTES = 4 << 20
FAN_OUT = 1024
RELAY_RECORDS = 1 << 20

Batches = Iterable[pa.RecordBatch]


class Message(NamedTuple):
    """A received message; ``table`` is the index of its source among the shuffled tables."""

    address: int
    table: int
    payload: bytes


def make_records(dtype: np.dtype, size: int, **fields) -> np.ndarray:
    """Create a structured array with the given field values and zeros in all other fields."""
    records = np.zeros(size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def pack(records: np.ndarray) -> bytes:
    """Compress records in columnar form, delta-encoding ``key`` and byte-shuffling small numbers."""
    columns = []
    for name in records.dtype.names:
        column = np.ascontiguousarray(records[name])
        if name == "key":
            column = np.diff(column, prepend=np.uint64(0))
        column_bytes = column.view(np.uint8).reshape(len(column), column.itemsize)
        columns.append(
            (
                column_bytes.T if _is_small_field(records.dtype, name) else column_bytes
            ).tobytes()
        )
    return zstandard.compress(b"".join(columns))


def unpack(dtype: np.dtype, payload: bytes) -> np.ndarray:
    """Decode a payload produced by ``pack`` into the original records."""
    remaining = np.frombuffer(zstandard.decompress(payload), np.uint8)
    records = np.empty(len(remaining) // dtype.itemsize, dtype)
    for name in dtype.names:
        width = dtype[name].itemsize
        column_bytes = remaining[: width * len(records)]
        remaining = remaining[width * len(records) :]
        if _is_small_field(dtype, name):
            column_bytes = column_bytes.reshape(width, len(records)).T.ravel()
        column = column_bytes.view(dtype[name])
        records[name] = np.cumsum(column) if name == "key" else column
    return records


def unpack_all(dtype: np.dtype, messages: Iterable[Message]) -> np.ndarray:
    """Unpack zero or more messages and concatenate their records in order."""
    return np.concatenate(
        [np.empty(0, dtype), *(unpack(dtype, message.payload) for message in messages)]
    )


def _is_small_field(dtype: np.dtype, name: str) -> bool:
    return name == "key" or dtype[name] != np.uint64


def shard_count(spark: SparkSession, text_bytes: int) -> int:
    """Return the number of shards: at least one per text block and one per shuffle partition."""
    return max(shuffle_partition_count(spark), math.ceil(text_bytes / BLOCK_BYTES))


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each hash. Range partitioning preserves the order of sorted hashes."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_shards) >> np.uint64(32)).astype(
        np.int64
    )


@dataclass(frozen=True)
class MessageRouter:
    """Routes each record of a given dtype to one of ``destinations`` addresses."""

    layout: np.dtype
    address_of: Callable[[np.ndarray], np.ndarray]
    destinations: int

    @classmethod
    def to_shards(cls, dtype: np.dtype, num_shards: int) -> MessageRouter:
        return cls(
            dtype, lambda records: assign_shards(records["key"], num_shards), num_shards
        )

    @classmethod
    def to_senders(cls, dtype: np.dtype, num_senders: int) -> MessageRouter:
        return cls(dtype, lambda records: records["sender"], num_senders)

    def send(
        self, source: DataFrame, producer: Callable[[Batches], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Pack the records that ``producer`` yields for each partition into addressed messages.

        With more than ``FAN_OUT`` destinations, messages would be too small to compress well. They
        are then shuffled through intermediate relays, each of which regroups records from many
        senders for a few destinations.
        """
        fan_out = FAN_OUT
        while fan_out < self.destinations:
            source = shuffle_by_address(
                source.mapInArrow(
                    partial(self._post, producer, fan_out), MESSAGE_SCHEMA
                )
            )
            producer, fan_out = self._relay, fan_out * FAN_OUT
        return source.mapInArrow(partial(self._post, producer, None), MESSAGE_SCHEMA)

    def _post(
        self, producer: Callable, num_relays: int | None, batches: Batches
    ) -> Batches:
        for records in filter(len, producer(batches)):
            addresses = self.address_of(records)
            if num_relays:
                relay_group = TaskContext.get().partitionId() % math.ceil(
                    self.destinations / num_relays
                )
                address_hashes = pair_hashes(addresses.astype(np.uint64), np.uint64(0))
                addresses = (address_hashes % np.uint64(num_relays)).astype(
                    np.int64
                ) + relay_group * num_relays
            order = np.argsort(addresses, kind="stable")
            starts = run_starts(addresses[order])
            payloads = [
                pack(chunk) for chunk in np.split(records.take(order), starts[1:])
            ]
            yield pa.record_batch(
                {"address": addresses[order[starts]], "payload": payloads}
            )

    def _relay(self, batches: Batches) -> Iterator[np.ndarray]:
        for _, messages in group_by_address(batches):
            yield from loads(self.layout, messages)


def shuffle_by_address(*tables: DataFrame) -> DataFrame:
    """Union the message tables, repartition by address and sort partitions by address and table."""
    indexed_tables = (
        table.select("address", F.lit(index).alias("table"), "payload")
        for index, table in enumerate(tables)
    )
    messages = reduce(DataFrame.union, indexed_tables)
    return messages.repartition("address").sortWithinPartitions("address", "table")


def group_by_address(batches: Batches) -> Iterator[tuple[int, Iterator[Message]]]:
    """Lazily group consecutive messages in a partition by address."""

    def iter_messages() -> Iterator[Message]:
        for batch in batches:
            has_table_column = "table" in batch.schema.names
            table_indices = (
                batch["table"].to_pylist() if has_table_column else [0] * len(batch)
            )
            payloads = (scalar.as_py() for scalar in batch["payload"])
            yield from map(
                Message, batch["address"].to_pylist(), table_indices, payloads
            )

    return groupby(iter_messages(), lambda message: message.address)


def loads(dtype: np.dtype, messages: Iterable[Message]) -> Iterator[np.ndarray]:
    """Unpack messages and yield their records in chunks, flushing at ``RELAY_RECORDS`` or more."""
    buffer, size = [], 0
    for message in messages:
        buffer.append(unpack(dtype, message.payload))
        size += len(buffer[-1])
        if size >= RELAY_RECORDS:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def pack_text_blocks(rows: DataFrame) -> DataFrame:
    """Pack whole rows into messages of about ``BLOCK_BYTES`` of ``text``, each with a unique address.

    Addresses depend on task partitioning, so materialise the blocks before sending messages to them.
    """

    def serialise_blocks(batches: Batches) -> Batches:
        for block in text_slices(batches, BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_batch(block)
            payload = sink.getvalue().to_pybytes()
            yield pa.record_batch({"text_bytes": [block.nbytes], "payload": [payload]})

    blocks = repartition_small_scan(rows).mapInArrow(
        serialise_blocks, "text_bytes long, payload binary"
    )
    return blocks.withColumn("address", F.monotonically_increasing_id())


def unpack_text_block(block: Message) -> pa.RecordBatch:
    """Deserialise the rows in a message produced by ``pack_text_blocks``."""
    return pa.ipc.open_stream(block.payload).read_next_batch()
