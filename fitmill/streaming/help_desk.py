"""Streaming parcel status lookups for incoming email inquiries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitmill.operators.parcels import extract_inquiries, with_parcel_status
from fitmill.session import cached
from fitmill.sources.merged_table import MergedTable
from fitmill.sources.tables import read_table, stream_table
from fitmill.sources.workspace import Workspace
from fitmill.streaming.running import for_each_batch

RESULT_SCHEMA = (
    "message_id bigint, tracking_number string, is_found boolean, status string"
)


def parcel_inquiry_stream(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Append the current parcel status for each new inquiry to ``results`` and return the table.

    Each micro-batch is written once as a separate load, so restarts do not duplicate messages.
    """
    workspace = Workspace.open(spark, output_dir)
    results_table = MergedTable(workspace, "results", RESULT_SCHEMA)

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        status_df = read_table(batch_df.sparkSession, data_dir, "parcel_status")
        with cached(batch_df) as inquiries_df:
            results_table.merge(with_parcel_status(inquiries_df, status_df), batch_id)

    emails_df = stream_table(spark, data_dir, "mails")
    inquiries_df = extract_inquiries(emails_df).select("message_id", "tracking_number")
    for_each_batch(inquiries_df, workspace, "results", enrich_batch)
    return results_table.read()
