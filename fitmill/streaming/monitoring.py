"""Streaming monitoring of training run metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitmill.operators.runs import RECENCY_ORDER, RUN_KEYS, get_latest_values
from fitmill.sources.merged_table import MergedTable
from fitmill.sources.tables import stream_table
from fitmill.sources.workspace import Workspace
from fitmill.streaming.running import for_each_batch

MONITOR_SCHEMA = """experiment string, run_id bigint, metric string, step int, value double,
    logged_at timestamp_ntz"""


def run_monitor_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest value per run and metric into ``monitor`` and return the table.

    State is stored in the table rather than on executors, so late data is never dropped. Each
    micro-batch writes one row per run and metric it contains, without reading the table.
    """
    workspace = Workspace.open(spark, output_dir)
    monitor_table = MergedTable(
        workspace,
        "monitor",
        MONITOR_SCHEMA,
        key=[*RUN_KEYS, "metric"],
        rank=RECENCY_ORDER,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        monitor_table.merge(get_latest_values(batch_df), batch_id)

    for_each_batch(
        stream_table(spark, data_dir, "run_metrics"), workspace, "monitor", upsert_batch
    )
    return monitor_table.read()
