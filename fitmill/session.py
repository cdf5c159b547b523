"""Utilities for creating a Spark session and sharing it between concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_TASKS_PER_SPLIT = 32

# These settings never affect results; they only improve performance and reduce clutter.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fitmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the core count, whichever is larger."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, core_count(spark))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
        return [future.result() for future in futures]


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within the context. Lineage is kept, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def input_partition_count(frame: DataFrame) -> int:
    """Return the number of partitions in a scan or checkpoint."""
    return frame.rdd.getNumPartitions()


def repartition_small_scan(frame: DataFrame) -> DataFrame:
    """Repartition a small scan to parallelize expensive per-row work. Large scans are unchanged."""
    num_partitions = target_partition_count(frame)
    return frame.repartition(num_partitions) if num_partitions else frame


def target_partition_count(frame: DataFrame) -> int | None:
    """Return a small scan's target partition count, or None if it has more splits than cores."""
    splits = input_partition_count(frame)
    cores = core_count(frame.sparkSession)
    return None if splits > cores else min(cores, MAX_TASKS_PER_SPLIT * max(splits, 1))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list:
    """Collect up to ``limit`` rows; raise ValueError rather than truncate if there are more."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
