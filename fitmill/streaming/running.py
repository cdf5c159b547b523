"""Helpers that run a streaming query over all available data and then stop.

Checkpoints are stored in the workspace, so rerunning a job from any scheduler resumes exactly
where it stopped or failed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fitmill.sources.workspace import Workspace


def append_to_table(stream_df: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Append new rows to a Parquet table exactly once and return the full table."""
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", workspace.path(name)),
        workspace,
        name,
    )
    return workspace.spark.read.schema(stream_df.schema).parquet(workspace.path(name))


def for_each_batch(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch(df, batch_id)`` per micro-batch. A restart replays a failed batch."""
    _run_available_now(
        stream_df.writeStream.foreachBatch(process_batch), workspace, name
    )


def _run_available_now(
    writer: DataStreamWriter, workspace: Workspace, name: str
) -> None:
    writer = writer.option("checkpointLocation", workspace.path(f"progress/{name}"))
    writer.trigger(availableNow=True).start().awaitTermination()
