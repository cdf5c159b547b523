"""Stage intermediate results in shared storage and filter documents without shuffling text."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.sources.workspace import get_hadoop_fs_and_path, get_checkpoint_dir

BROADCAST_ROWS = 1_000_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that writes a DataFrame and reads it back to truncate its lineage.

    Data is staged in a new directory under ``spark.checkpoint.dir``, so it survives executor loss.
    It is deleted when the context exits; checkpoint anything needed afterwards. Within the context,
    each action removes its shuffle files on completion, so the largest step determines disk usage.
    """
    staging_dir = f"{get_checkpoint_dir(spark)}/fitmill-staging-{uuid.uuid4().hex}"

    def stage(df: DataFrame) -> DataFrame:
        path = f"{staging_dir}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression="zstd")
        return spark.read.schema(df.schema).parquet(path)

    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield stage
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)
        if previous_cleanup is not None:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        fs, staging_path = get_hadoop_fs_and_path(spark, staging_dir)
        fs.delete(staging_path, True)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count ``df`` and add a broadcast hint if it is small. Assumes only a few numeric columns."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def exclude_ids(docs: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``key``, keeping all columns of ``docs``."""
    ids_df = broadcast_if_small(excluded_df.select(F.col(key).alias("unwanted")))
    return docs.join(ids_df, docs[key] == ids_df["unwanted"], "left_anti")
