"""Streaming retraining of the diabetes classifier as new screenings arrive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fitmill.models.linear import InsufficientClassesError
from fitmill.plans.workflows import COEFFICIENTS_SCHEMA, fit_coefficients
from fitmill.sources.merged_table import MergedTable
from fitmill.sources.tables import stream_table
from fitmill.sources.workspace import Workspace
from fitmill.streaming.running import for_each_batch
from fitmill.training_sets import filter_complete_screenings

logger = logging.getLogger(__name__)


def diabetes_retraining(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Retrain if the patients table has new files, and return the latest coefficients."""
    patients_df = stream_table(spark, data_dir, "patients")
    return retrain(patients_df, Workspace.open(spark, output_dir), rate)


def retrain(
    patients_df: DataFrame, workspace: Workspace, rate: float = 0.01
) -> DataFrame:
    """Retrain on all data so far after each micro-batch, and return the latest coefficients.

    Rows and models are stored once per batch ID, in ``received`` and ``models``, so restarts do
    not double-count rows or save duplicate models. ``coefficients`` reflects the latest model.
    """
    screenings_df = filter_complete_screenings(patients_df)
    received_table = MergedTable(workspace, "received", screenings_df.schema.toDDL())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        model_name = f"models/arrival-{batch_id}"
        if (
            workspace.latest(model_name)
            or received_table.merge(batch_df, batch_id).isEmpty()
        ):
            return
        try:
            model, coefficients_df = fit_coefficients(received_table.read(), rate)
        except InsufficientClassesError:
            logger.info("no model for arrival %d: a class is still absent", batch_id)
            return
        workspace.write("coefficients", coefficients_df.coalesce(1))
        workspace.save_model(model, model_name)

    for_each_batch(screenings_df, workspace, "received", process_batch)
    return workspace.read("coefficients", COEFFICIENTS_SCHEMA)
