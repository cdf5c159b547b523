"""Jobs that score tables, files and requests with registered linear models.

Each job uses the latest usable version of its model unless ``version`` pins another.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.paths import join_pattern
from fitmill.functions.vectors import class_name
from fitmill.models.base import with_softmax
from fitmill.models.linear import linear_class, linear_scores
from fitmill.operators.batch_scoring import (
    ERROR_THRESHOLD,
    LoadModel,
    ScoreBatch,
    score_uploads,
)
from fitmill.operators.registry import get_linear_weights
from fitmill.operators.requests import (
    score_requests_with_expression,
    explode_feature_rows,
    parse_requests,
)
from fitmill.sources.files import find_files
from fitmill.sources.tables import (
    DIABETES_FEATURES,
    DIAGNOSES,
    HOME_FEATURES,
    PENGUIN_MEASURES,
    PENGUIN_SPECIES,
    read_table,
)
from fitmill.sources.workspace import Workspace
from fitmill.training_sets import DIABETES_MODEL


def get_diabetes_weights(
    registrations: DataFrame, version: int | None = None
) -> list[float]:
    """Return the registered diabetes model's intercept and per-feature weights, in log-odds."""
    return get_linear_weights(
        registrations, DIABETES_MODEL, 1, len(DIABETES_FEATURES), version
    )[0]


def predicted_unit_price(
    registrations: DataFrame, version: int | None = None
) -> Column:
    """Return a column expression that applies the registered price model to the home features."""
    weights = get_linear_weights(
        registrations, "real_estate_model", 1, len(HOME_FEATURES), version
    )
    return F.get(linear_scores(weights, HOME_FEATURES), 0)


def classify_by_log_odds(weights: list[float], rows: np.ndarray) -> np.ndarray:
    """Return 1 for each row whose log-odds exceed 0, otherwise 0."""
    return (weights[0] + rows @ weights[1:] > 0).astype(np.int32)


def batch_file_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "batch-data",
    load_model: LoadModel | None = None,
    score_batch: ScoreBatch = classify_by_log_odds,
    error_threshold: int = ERROR_THRESHOLD,
    version: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score the single-row files at FOLDER/UPLOAD/NAME.

    An upload with too many invalid files fails without affecting the others. Pass ``load_model``
    and ``score_batch`` to use custom scoring code instead of the registered diabetes model.
    """
    if load_model is None:
        load_model = get_diabetes_weights(
            read_table(spark, data_dir, "registrations"), version
        ).copy
    files = find_files(spark, data_dir, [join_pattern(folder, "?*/?*")])
    workspace = Workspace.open(spark, output_dir)
    num_features = len(DIABETES_FEATURES)
    return score_uploads(
        files, num_features, load_model, score_batch, workspace, error_threshold
    )


def request_scoring(
    spark: SparkSession, data_dir: str, *, version: int | None = None
) -> DataFrame:
    """Return one response per JSON request, listing the predicted diagnoses for its rows."""
    weights = get_diabetes_weights(
        read_table(spark, data_dir, "registrations"), version
    )
    requests = _read_parsed_requests(spark, data_dir)
    return score_requests_with_expression(
        requests, lambda row: linear_class(weights, row), DIAGNOSES
    )


def request_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the rows of all valid requests into a table with one named column per feature."""
    features_df = explode_feature_rows(
        _read_parsed_requests(spark, data_dir), DIABETES_FEATURES
    )
    return features_df.filter(F.col("row_index").isNotNull())


def penguin_species_scoring(
    spark: SparkSession, data_dir: str, *, version: int | None = None
) -> DataFrame:
    """Predict the species and class probabilities of each penguin with complete measurements."""
    registrations = read_table(spark, data_dir, "registrations")
    num_classes = len(PENGUIN_SPECIES)
    num_features = len(PENGUIN_MEASURES)
    weights = get_linear_weights(
        registrations, "penguin_model", num_classes, num_features, version
    )
    scores = linear_scores(weights, PENGUIN_MEASURES)
    return with_softmax(
        read_table(spark, data_dir, "penguins"), scores, num_classes
    ).select(
        "penguin_id",
        "probabilities",
        "log_probabilities",
        "predicted",
        class_name("predicted", PENGUIN_SPECIES).alias("species_name"),
    )


def home_unit_price_scoring(
    spark: SparkSession, data_dir: str, *, version: int | None = None
) -> DataFrame:
    """Predict each home's unit price, both unrounded and rounded half to even at two decimals."""
    predicted = predicted_unit_price(
        read_table(spark, data_dir, "registrations"), version
    )
    homes = read_table(spark, data_dir, "homes").select(
        "sale_id", predicted.alias("predicted")
    )
    return homes.withColumn("rounded", F.bround("predicted", 2))


def _read_parsed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_requests(
        read_table(spark, data_dir, "score_requests"), len(DIABETES_FEATURES)
    )
