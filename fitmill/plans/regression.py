"""Jobs that train and evaluate home price regression models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.models.linear import GroupedLeastSquares
from fitmill.models.preparation import Preparation
from fitmill.models.trees import RegressionForest
from fitmill.operators.metrics import regression_metrics
from fitmill.operators.sampling import random_holdout
from fitmill.plans.scoring import predicted_unit_price
from fitmill.session import repartition_small_scan
from fitmill.sources.tables import HOME_FEATURES, read_table
from fitmill.sources.workspace import Workspace
from fitmill.training_sets import (
    fit_on_training_split,
    get_test_split,
    read_homes_without_outliers,
)

FOREST_FEATURES = ("house_age", "transit_distance", "latitude", "longitude")


def home_unit_price_forest(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 100,
    max_depth: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a unit price random forest, excluding outliers, and predict with the saved model."""
    workspace = Workspace.open(spark, output_dir)
    homes = read_homes_without_outliers(spark, data_dir).filter(
        is_finite(*FOREST_FEATURES)
    )
    df = random_holdout(
        homes.select("sale_id", "price_per_unit", *FOREST_FEATURES), "sale_id"
    )
    forest = RegressionForest("price_per_unit", "sale_id", trees, max_depth)
    scaler = Preparation(standardize=FOREST_FEATURES)
    model = workspace.save_and_reload(fit_on_training_split(df, scaler, forest))
    predicted = F.bround("prediction", 2).alias("predicted")
    scored = model.transform(repartition_small_scan(df)).select(
        "sale_id", "price_per_unit", "is_test", predicted
    )
    scored = workspace.write("predictions", scored)
    workspace.write(
        "summary", regression_metrics(get_test_split(scored), "price_per_unit")
    )
    return scored


def town_price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on area and town by least squares; return the fitted prices and R squared."""
    homes = read_table(spark, data_dir, "homes")
    valid_df = homes.filter(F.col("town").isNotNull() & is_finite("area", "price"))
    model = GroupedLeastSquares.fit(valid_df, ["area"], "town", "price")
    r2 = F.lit(model.r2).cast("double").alias("r2")
    return model.predict(valid_df, "sale_id").select("sale_id", "predicted", r2)


def missing_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing home prices from area and town; the estimate is null for an unseen town."""
    homes = read_table(spark, data_dir, "homes")
    valid_df = homes.filter(F.col("town").isNotNull() & is_finite("area"))
    model = GroupedLeastSquares.fit(
        valid_df.filter(is_finite("price")), ["area"], "town", "price"
    )
    estimates = model.predict(valid_df.filter(~is_finite("price")), "sale_id")
    return estimates.select("sale_id", "town", "area", "predicted")


def regression_fit_metrics(
    spark: SparkSession, data_dir: str, *, version: int | None = None
) -> DataFrame:
    """Evaluate the registered unit price model on all priced homes, excluding outliers."""
    predicted = predicted_unit_price(
        read_table(spark, data_dir, "registrations"), version
    )
    homes = read_homes_without_outliers(spark, data_dir).filter(
        is_finite(*HOME_FEATURES)
    )
    return regression_metrics(
        homes.withColumn("predicted", predicted), "price_per_unit"
    )
