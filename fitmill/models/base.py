"""Base classes and shared helpers for estimators and models.

They follow the conventions of ``pyspark.ml``: an estimator reads a ``features`` column, and a
classifier adds ``prediction`` and a ``probability`` vector.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.vectors import arg_max, array_to_columns
from fitmill.sources.saved_models import DataclassModelReader, DataclassModelWriter

FEATURES = "features"


@dataclass(eq=False)
class Learner(Estimator):
    """Base class for estimators that declare their parameters as dataclass fields."""

    def __post_init__(self) -> None:
        super().__init__()


@dataclass(eq=False)
class Fitted(Model, MLWritable, MLReadable):
    """Base class for models that keep all state in dataclass fields (JSON values or NumPy arrays).

    Models are serialised without pickle, either standalone or as a ``PipelineModel`` stage.
    """

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return DataclassModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DataclassModelReader(cls)


def feature_array(df: DataFrame) -> Column:
    """Return the features (vector, array or binary) as an Arrow-compatible column."""
    is_vector = isinstance(df.schema[FEATURES].dataType, VectorUDT)
    return (
        vector_to_array(F.col(FEATURES)).alias(FEATURES)
        if is_vector
        else F.col(FEATURES)
    )


def feature_vector(df: DataFrame) -> Column:
    """Return the features (vector or array) as an MLlib vector column."""
    is_vector = isinstance(df.schema[FEATURES].dataType, VectorUDT)
    return (
        F.col(FEATURES)
        if is_vector
        else array_to_vector(F.col(FEATURES)).alias(FEATURES)
    )


def with_softmax(df: DataFrame, scores: Column, num_classes: int) -> DataFrame:
    """Add ``probabilities``, ``log_probabilities`` and the ``predicted`` class from a score array.

    Uses log-sum-exp so large score differences keep finite log probabilities. Nulls propagate.
    """
    shifted_scores = [
        score - F.col("_top") for score in array_to_columns("_scores", num_classes)
    ]
    log_probs = [score - F.col("_log_total") for score in shifted_scores]
    has_scores = F.col("_top").isNotNull()
    output_cols = {
        "probabilities": F.when(has_scores, F.array(*map(F.exp, log_probs))),
        "log_probabilities": F.when(has_scores, F.array(*log_probs)),
        "predicted": arg_max("_scores"),
    }
    return (
        df.withColumn("_scores", scores)
        .withColumn("_top", F.array_max("_scores"))
        .withColumn("_log_total", F.log(sum(map(F.exp, shifted_scores))))
        .withColumns(output_cols)
        .drop("_scores", "_top", "_log_total")
    )


def with_scored_classes(df: DataFrame, scores: Sequence[Column]) -> DataFrame:
    """Add ``prediction`` and ``probability`` columns from one log-scale score per class."""
    scored_df = with_softmax(df, F.array(*scores), len(scores))
    output_df = with_class_outputs(scored_df, F.col("probabilities"))
    return output_df.drop("probabilities", "log_probabilities", "predicted")


def with_class_outputs(df: DataFrame, probabilities: Column) -> DataFrame:
    """Add ``prediction`` and ``probability`` columns from an array of class probabilities."""
    return df.withColumn("probability", probabilities).withColumns(
        {
            "prediction": arg_max("probability").cast("double"),
            "probability": array_to_vector(F.col("probability")),
        }
    )


def binary_outputs() -> list[Column]:
    """Extract the class 1 ``probability`` and the ``predicted`` class from classifier output."""
    positive_prob = F.zeroifnull(F.get(vector_to_array(F.col("probability")), 1))
    return [
        positive_prob.alias("probability"),
        (positive_prob > 0.5).cast("int").alias("predicted"),
    ]


def class_outputs(num_classes: int) -> list[Column]:
    """Extract the ``probabilities`` array and the ``predicted`` class from classifier output.

    Classes above the highest label seen in training get probability 0.
    """
    padded = F.concat(
        vector_to_array(F.col("probability")), F.array_repeat(F.lit(0.0), num_classes)
    )
    probabilities = F.slice(padded, 1, num_classes)
    return [
        probabilities.alias("probabilities"),
        arg_max(probabilities).alias("predicted"),
    ]
