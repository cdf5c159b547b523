"""Jobs that deterministically sample, split and batch training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.operators.cleaning import rescale
from fitmill.operators.sampling import (
    Folds,
    assign_batches,
    exact_holdout,
    sample_rows,
    with_folds,
)
from fitmill.sources.tables import PENGUIN_MEASURES, read_table
from fitmill.training_sets import PENGUIN_DIVISORS


def random_row_sample(
    spark: SparkSession, data_dir: str, *, count: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``count`` screenings without replacement."""
    patients = read_table(spark, data_dir, "patients").select(
        "row_id", "patient_id", "diabetic"
    )
    return sample_rows(patients, count, "row_id", seed)


def holdout_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.3, seed: int = 0
) -> DataFrame:
    """Mark exactly ``test_share`` of all screenings, rounded up, as test rows."""
    patients = read_table(spark, data_dir, "patients").select("row_id")
    return exact_holdout(patients, "row_id", test_share, seed)


def stratified_holdout_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.3, seed: int = 0
) -> DataFrame:
    """Split the labeled screenings into training and test sets, stratified by diagnosis."""
    patients = read_table(spark, data_dir, "patients").select("row_id", "diabetic")
    return exact_holdout(patients, "row_id", test_share, seed, stratify="diabetic")


def fold_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    plain_folds: int = 10,
    stratified_folds: int = 5,
) -> DataFrame:
    """Assign each screening a plain and a stratified cross-validation fold, without shuffling."""
    patients = read_table(spark, data_dir, "patients").select("row_id", "diabetic")
    plain = Folds(plain_folds)
    stratified = Folds(stratified_folds, stratify="diabetic")
    fold_specs = {"plain_fold": plain, "stratified_fold": stratified}
    return with_folds(patients, "row_id", fold_specs).drop("diabetic")


def oversampled_minibatches(
    spark: SparkSession, data_dir: str, *, copies: int = 4, batch_size: int = 20
) -> DataFrame:
    """Rescale and oversample complete penguin rows into mini-batches for a neural network."""
    is_complete = is_finite(*PENGUIN_MEASURES) & F.col("species").isNotNull()
    scaled = rescale(
        read_table(spark, data_dir, "penguins").filter(is_complete), PENGUIN_DIVISORS
    )
    return assign_batches(scaled, "penguin_id", batch_size, copies).select(
        "penguin_id",
        "copy_index",
        "batch",
        F.array(*PENGUIN_MEASURES).alias("features"),
        "species",
    )
