"""Batch scoring of files with user-supplied model code and a threshold for invalid inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from fitmill.functions.paths import file_name, folder_name
from fitmill.functions.text import decode_utf8
from fitmill.operators.cleaning import expand_array
from fitmill.operators.joins import lookup_join
from fitmill.session import shuffle_partition_count
from fitmill.sources.scoring_files import (
    parse_feature_line,
    read_feature_files,
    read_result_lines,
    write_result_lines,
)
from fitmill.sources.workspace import Workspace, checkpoint_frame

ERROR_THRESHOLD = 10
LINES_PER_RESULT_FILE = 100_000

LoadModel = Callable[[], Any]
ScoreBatch = Callable[[Any, np.ndarray], Sequence]


class ErrorThresholdExceeded(RuntimeError):
    """Raised when a scoring run has more invalid inputs than its error threshold allows."""


def score_in_batches(
    df: DataFrame,
    load_model: LoadModel,
    score_batch: ScoreBatch,
    data_type: str = "int",
) -> DataFrame:
    """Replace the ``features`` arrays, which must be non-null, with a ``prediction`` column.

    Each task calls ``load_model()`` once and ``score_batch(model, matrix)`` per batch of rows.
    """
    prediction_field = StructField("prediction", DataType.fromDDL(data_type))
    arrow_type = to_arrow_type(prediction_field.dataType)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in filter(len, batches):
            matrix = batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            predictions = pa.array(score_batch(model, matrix)).cast(arrow_type)
            yield batch.drop_columns("features").append_column(
                "prediction", predictions
            )

    return df.mapInArrow(
        score_partition, StructType([*df.drop("features").schema, prediction_field])
    )


def score_uploads(
    files_df: DataFrame,
    num_features: int,
    load_model: LoadModel,
    score_batch: ScoreBatch,
    workspace: Workspace,
    error_threshold: int = ERROR_THRESHOLD,
) -> DataFrame:
    """Score single-row files, treating each folder as an upload that succeeds or fails independently.

    Writes a folder under ``results`` for each upload with at most ``error_threshold`` invalid files
    and records all invalid files in ``bad_files``. Returns every file with its prediction read back
    from the results, or null if it was not scored.
    """
    inputs_df = checkpoint_frame(
        files_df.select(
            folder_name("path").alias("upload"),
            file_name("path").alias("name"),
            parse_feature_line(decode_utf8(F.col("content")), num_features).alias(
                "features"
            ),
        )
    )
    is_invalid = F.col("features").isNull()
    uploads_df = inputs_df.groupBy("upload").agg(
        (F.count_if(is_invalid) <= error_threshold).alias("upload_ok"),
        F.ceil(F.count("*") / LINES_PER_RESULT_FILE).alias("result_files"),
    )
    joined_df = lookup_join(inputs_df, checkpoint_frame(uploads_df), "upload", "name")
    bad_files_df = inputs_df.where(is_invalid).select(
        "upload", F.col("name").alias("file_name")
    )
    workspace.write("bad_files", bad_files_df)

    should_score = F.col("upload_ok") & ~is_invalid
    # A small upload gets a single result file; a large one is written by many tasks.
    file_bucket = F.pmod(F.xxhash64("name"), "result_files")
    scored_df = score_in_batches(joined_df.where(should_score), load_model, score_batch)
    results_df = scored_df.repartition(
        shuffle_partition_count(workspace.spark), "upload", file_bucket
    )
    with workspace.new_version("results") as results_folder:
        write_result_lines(results_df, results_folder, ["upload"])

    written_df = read_result_lines(workspace.spark, results_folder, ["upload"])
    unscored_df = joined_df.where(~should_score).select("upload", "name", "upload_ok")
    return (
        written_df.withColumn("upload_ok", F.lit(True))
        .unionByName(unscored_df, allowMissingColumns=True)
        .withColumnRenamed("name", "file_name")
    )


def score_folder(
    folder: str,
    model: Transformer,
    feature_cols: Sequence[str],
    workspace: Workspace,
    error_threshold: int = ERROR_THRESHOLD,
) -> DataFrame:
    """Score the named feature lines in ``folder`` as one run, using a fitted pipeline.

    Writes ``results`` and returns the (name, prediction) rows read back from it.
    """
    lines_df = read_feature_files(
        workspace.spark, folder, len(feature_cols), named=True
    )
    inputs_df = checkpoint_frame(lines_df.select("name", "features"))
    num_invalid = inputs_df.where(F.col("features").isNull()).count()
    if num_invalid > error_threshold:
        raise ErrorThresholdExceeded(
            f"{num_invalid} bad inputs in {folder}, {error_threshold} allowed"
        )
    valid_df = expand_array(
        inputs_df.where(F.col("features").isNotNull()), "features", feature_cols
    )
    results_df = model.transform(valid_df).select(
        "name", F.col("prediction").cast("int")
    )
    with workspace.new_version("results") as results_folder:
        write_result_lines(results_df, results_folder)
    return read_result_lines(workspace.spark, results_folder)
