"""Jobs that transform raw columns into model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.models.preparation import Preparation
from fitmill.operators import encoding
from fitmill.plans.diabetes import build_screening_preprocessor
from fitmill.session import repartition_small_scan
from fitmill.sources.tables import (
    DIABETES_FEATURES,
    HOME_FEATURES,
    WINE_MEASURES,
    read_table,
)
from fitmill.sources.workspace import Workspace
from fitmill.training_sets import normalize_pixels, is_complete_digit_image


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all wine features using the mean and standard deviation of the labelled rows."""
    wines_df = read_table(spark, data_dir, "wines")
    scaler = Preparation(standardize=WINE_MEASURES).fit(
        wines_df.filter(F.col("variety").isNotNull())
    )
    return wines_df.select("wine_id", scaler.values().alias("scaled"))


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each home feature to [0, 1]."""
    homes_df = read_table(spark, data_dir, "homes")
    scaler = Preparation(min_max=HOME_FEATURES).fit(homes_df)
    return homes_df.select(
        "sale_id", *(scaler.scaled(name).alias(name) for name in HOME_FEATURES)
    )


def fitted_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    remainder: str = "drop",
    unseen: str = "zeros",
) -> DataFrame:
    """Build feature vectors for complete screenings with a preprocessor fitted on labelled rows.

    ``remainder`` and ``unseen`` are passed to ``Preparation``.
    """
    patients_df = read_table(spark, data_dir, "patients").filter(
        is_finite(*DIABETES_FEATURES)
    )
    preprocessor = build_screening_preprocessor(
        remainder=remainder, unseen=unseen, ignore=("row_id", "diabetic", "calories")
    ).fit(patients_df.filter(F.col("diabetic").isNotNull()))
    return patients_df.select("row_id", preprocessor.values().alias("features"))


def town_encodings(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Label-encode each home's town in sorted order and dummy-encode it, dropping ``baseline``.

    Writes the dummy variables to ``town_dummies`` as named columns alongside area and price.
    """
    homes_df = read_table(spark, data_dir, "homes")
    towns = encoding.vocabulary(homes_df, "town")
    town_code = F.col("town_code")
    encoded_df = encoding.with_label_codes(homes_df, "town", "town_code", "sale_id")
    dummy_cols = encoding.dummy_columns("town", town_code, towns, baseline)
    workspace = Workspace.open(spark, output_dir)
    workspace.write(
        "town_dummies", encoded_df.select("sale_id", "area", "price", *dummy_cols)
    )
    dummies = encoding.dummy_array(town_code, towns, baseline)
    return encoded_df.select("sale_id", "town", town_code, dummies.alias("dummies"))


def digit_flatten_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each digit image and scale its pixels to [0, 1]; malformed images yield null."""
    features = F.when(is_complete_digit_image(), normalize_pixels())
    images_df = repartition_small_scan(read_table(spark, data_dir, "digit_images"))
    return images_df.select("image_id", "label", features.alias("features"))
