"""Training datasets and helpers shared by the training jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.functions.vectors import divide_all, is_matrix
from fitmill.operators.cleaning import filter_valid_labelled_rows
from fitmill.operators.sampling import random_holdout
from fitmill.session import repartition_small_scan
from fitmill.sources.tables import (
    DIABETES_FEATURES,
    PENGUIN_MEASURES,
    WINE_MEASURES,
    read_table,
)

DIABETES_MODEL = "diabetes_model"
# Divisors that put the four penguin features on a similar scale.
PENGUIN_DIVISORS = {"flipper_length": 10, "body_mass": 100}
# Unit prices at or above this threshold are treated as outliers.
PRICE_CEILING = 70
DIGIT_SIDE = 28
DIGITS = 10


def screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete, labelled screenings and flag a random 30% as ``is_test``."""
    patients_df = read_table(spark, data_dir, "patients")
    return random_holdout(filter_complete_screenings(patients_df), "row_id")


def filter_complete_screenings(patients_df: DataFrame) -> DataFrame:
    """Keep screenings with all features and a diagnosis. Accepts batch or streaming input."""
    return filter_valid_labelled_rows(
        patients_df, "row_id", DIABETES_FEATURES, "diabetic", classes=2
    )


def penguins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read penguins with complete measurements and a valid species label."""
    penguins_df = read_table(spark, data_dir, "penguins")
    return filter_valid_labelled_rows(
        penguins_df, "penguin_id", PENGUIN_MEASURES, "species", classes=3
    )


def wines(
    spark: SparkSession, data_dir: str, feature_cols: Sequence[str] = WINE_MEASURES
) -> DataFrame:
    """Read wines with a valid variety label and finite values in ``feature_cols``."""
    return filter_valid_labelled_rows(
        read_table(spark, data_dir, "wines"), "wine_id", feature_cols, "variety", 3
    )


def read_homes_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read homes with a finite unit price below the outlier threshold."""
    homes_df = read_table(spark, data_dir, "homes")
    return homes_df.filter(
        is_finite("price_per_unit") & (F.col("price_per_unit") < PRICE_CEILING)
    )


def read_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read complete, labelled digit images with pixels scaled to [0, 1] as ``features``."""
    images_df = repartition_small_scan(read_table(spark, data_dir, "digit_images"))
    valid_df = images_df.filter(
        F.col("label").between(0, DIGITS - 1) & is_complete_digit_image()
    )
    return valid_df.select(
        "image_id", "image_set", "label", normalize_pixels().alias("features")
    )


def is_complete_digit_image() -> Column:
    return is_matrix("pixels", DIGIT_SIDE, DIGIT_SIDE)


def normalize_pixels() -> Column:
    """Flatten the pixels in row-major order and scale them from [0, 255] to [0, 1]."""
    return divide_all(F.flatten("pixels"), 255, "float")


def get_training_split(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_test"))


def get_test_split(df: DataFrame) -> DataFrame:
    return df.filter("is_test")


def fit_on_training_split(df: DataFrame, *stages) -> PipelineModel:
    """Fit the preprocessing and model stages as one pipeline on the training split."""
    return Pipeline(stages=list(stages)).fit(get_training_split(df))
