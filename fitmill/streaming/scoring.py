"""Streaming inference for scoring requests and input files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.paths import join_pattern
from fitmill.functions.text import decode_utf8
from fitmill.functions.vectors import class_name
from fitmill.models.linear import linear_class
from fitmill.operators.requests import parse_requests
from fitmill.plans.scoring import get_diabetes_weights
from fitmill.sources.merged_table import MergedTable
from fitmill.sources.scoring_files import parse_feature_line
from fitmill.sources.tables import DIAGNOSES, read_table, stream_table
from fitmill.sources.workspace import Workspace
from fitmill.streaming.running import append_to_table, for_each_batch

RESULT_SCHEMA = "request_id bigint, row_index int, class_name string"
ID_RANGE_BITS = 20
MAX_LISTED_RANGES = 1000


def request_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    version: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each row of the requests received since the last run and return all results."""
    weights = get_diabetes_weights(
        read_table(spark, data_dir, "registrations"), version
    )
    requests_df = stream_table(spark, data_dir, "score_requests")
    return score_requests(
        requests_df, weights, DIAGNOSES, Workspace.open(spark, output_dir)
    )


def new_file_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "batch-data",
    version: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the files added to ``folder`` in the file store since the last run."""
    weights = get_diabetes_weights(
        read_table(spark, data_dir, "registrations"), version
    )
    files_df = stream_table(spark, data_dir, "stored_files")
    return score_new_files(files_df, folder, weights, Workspace.open(spark, output_dir))


def score_requests(
    requests_df: DataFrame,
    weights: Sequence[float],
    class_names: Sequence[str],
    workspace: Workspace,
) -> DataFrame:
    """Append one prediction per input row to ``results``, skipping invalid and duplicate requests.

    Duplicates can arrive arbitrarily late, so a watermark could never expire deduplication state.
    Seen IDs are stored in the ``answered`` table instead, which each micro-batch filters to its
    own ID ranges unless it spans more than ``MAX_LISTED_RANGES``.
    """
    results_table = MergedTable(workspace, "results", RESULT_SCHEMA)
    seen_ids_table = MergedTable(
        workspace, "answered", "id_range long, request_id long", cluster="id_range"
    )
    id_range = F.shiftright("request_id", ID_RANGE_BITS).alias("id_range")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        request_ids_df = batch_df.select(id_range, "request_id").distinct()
        id_ranges = (
            batch_df.select(id_range).distinct().limit(MAX_LISTED_RANGES + 1).collect()
        )
        seen_ids_df = seen_ids_table.read(loads=batch_id)
        if len(id_ranges) <= MAX_LISTED_RANGES:
            seen_ids_df = seen_ids_df.filter(
                F.col("id_range").isin([row.id_range for row in id_ranges])
            )
        new_requests_df = parse_requests(batch_df, len(weights) - 1).join(
            seen_ids_df, "request_id", "left_anti"
        )
        exploded_df = new_requests_df.select(
            "request_id", F.posexplode_outer("rows").alias("row_index", "row")
        )
        prediction = class_name(linear_class(weights, F.col("row")), class_names).alias(
            "class_name"
        )
        results_table.merge(
            exploded_df.filter(F.col("row_index").isNotNull()).select("*", prediction),
            batch_id,
        )
        seen_ids_table.merge(request_ids_df, batch_id)

    for_each_batch(requests_df, workspace, "results", score_batch)
    return results_table.read()


def score_new_files(
    files_df: DataFrame, folder: str, weights: Sequence[float], workspace: Workspace
) -> DataFrame:
    """Append a prediction to ``results`` for each new file under ``folder`` (null if malformed)."""
    features = parse_feature_line(decode_utf8(F.col("content")), len(weights) - 1)
    features_df = files_df.filter(
        F.col("path").startswith(join_pattern(folder))
    ).withColumn("features", features)
    prediction = linear_class(weights, F.col("features")).alias("prediction")
    return append_to_table(features_df.select("path", prediction), workspace, "results")
