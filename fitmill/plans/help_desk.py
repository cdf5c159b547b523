"""Help desk jobs that extract parcel statuses and draft replies from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fitmill.operators.parcels import draft_replies, get_latest_activity
from fitmill.sources.tables import read_table
from fitmill.sources.workspace import Workspace


def parcel_latest_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the carrier's nested responses into one typed row per parcel."""
    return get_latest_activity(read_table(spark, data_dir, "parcel_status"))


def parcel_reply_drafts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a reply to ``drafts`` for each email that references a parcel; reruns replace them."""
    emails_df, responses_df = (
        read_table(spark, data_dir, name) for name in ("mails", "parcel_status")
    )
    return Workspace.open(spark, output_dir).write(
        "drafts", draft_replies(emails_df, responses_df)
    )
