"""Load registered models by name and score with them, without fitting or registering anything."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.functions.vectors import class_name
from fitmill.models.base import class_outputs
from fitmill.models.linear import LinearWeights
from fitmill.operators.registry import find_version
from fitmill.sources.saved_models import load_model


class ModelLoadError(RuntimeError):
    """Raised when a model version is registered but cannot be loaded."""


class Signature(NamedTuple):
    """Input features and class names (empty for regression) shared by all versions of a model."""

    features: Sequence[str]
    class_names: Sequence[str] = ()


def load_registered_model(
    registry_df: DataFrame, name: str, signature: Signature, version: int | None = None
) -> Transformer:
    """Load a pinned version, or the latest with weights or a saved model, including preprocessing.

    Uses the version's linear weights if present, and otherwise loads the model from its path.
    """
    if version is None:
        registry_df = registry_df.filter(
            F.col("path").isNotNull() | F.col("weights").isNotNull()
        )
    record = find_version(registry_df, "model", name, version)
    description = f"{'the latest version' if version is None else f'version {version}'} of {name!r}"
    if record.weights is not None:
        if not _weights_match_signature(record.weights, signature):
            raise ModelLoadError(
                f"the weights of {description} do not fit its features and classes"
            )
        return LinearWeights(
            list(signature.features), record.weights, bool(signature.class_names)
        )
    if record.path is None:
        raise ModelLoadError(f"{description} has neither weights nor a saved model")
    try:
        return load_model(registry_df.sparkSession, record.path)
    except (PySparkException, Py4JJavaError) as error:
        raise ModelLoadError(
            f"{description} cannot be loaded from {record.path}"
        ) from error


def predict(model: Transformer, df: DataFrame, signature: Signature) -> DataFrame:
    """Score ``df``, replacing its feature columns with ``prediction``.

    Classifiers also add ``probabilities`` and ``class_name``. All outputs are null for rows with
    a null or non-finite feature.
    """
    passthrough_cols = df.drop(*signature.features).columns
    is_complete = is_finite(*signature.features)
    filled_features = {
        name: F.when(is_complete, F.col(name)).otherwise(0)
        for name in signature.features
    }
    scored_df = model.transform(
        df.withColumns({"_is_complete": is_complete, **filled_features})
    )
    outputs = {"prediction": F.col("prediction")}
    if signature.class_names:
        probabilities, predicted = class_outputs(len(signature.class_names))
        predicted_name = class_name(predicted, signature.class_names)
        outputs = {
            "prediction": predicted,
            "probabilities": probabilities,
            "class_name": predicted_name,
        }
    masked_outputs = (
        F.when(F.col("_is_complete"), value).alias(name)
        for name, value in outputs.items()
    )
    return scored_df.select(*passthrough_cols, *masked_outputs)


def _weights_match_signature(weights: list, signature: Signature) -> bool:
    num_classes = len(signature.class_names)
    row_length = len(signature.features) + 1
    has_all_outputs = len(weights) == num_classes > 0 or (
        len(weights) == 1 and num_classes <= 2
    )
    has_valid_shape = has_all_outputs and all(
        row and len(row) == row_length for row in weights
    )
    return has_valid_shape and bool(np.isfinite(np.array(weights, float)).all())
