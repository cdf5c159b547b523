"""Jobs that train and evaluate classifiers of penguin species and wine variety.

Each returns all train and test rows with ``is_test``, class probabilities and the predicted class.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.vectors import class_name
from fitmill.models.base import class_outputs
from fitmill.models.bayes import GaussianBayes, MultinomialBayes
from fitmill.models.linear import Logistic
from fitmill.models.preparation import Preparation, assembler
from fitmill.models.svm import MAX_PASSES, CalibratedSvm, Svm
from fitmill.operators.metrics import accuracy
from fitmill.operators.reports import write_multiclass_report
from fitmill.operators.sampling import exact_holdout, random_holdout
from fitmill.sources.tables import (
    PENGUIN_MEASURES,
    PENGUIN_SPECIES,
    WINE_MEASURES,
    WINE_VARIETIES,
)
from fitmill.sources.workspace import Workspace
from fitmill.training_sets import fit_on_training_split, get_test_split, penguins, wines


def predict_penguin_species(model: Transformer, df: DataFrame) -> DataFrame:
    """Return the class probabilities and predicted species for each penguin."""
    outputs = class_outputs(len(PENGUIN_SPECIES))
    scored_df = model.transform(df).select("penguin_id", "species", "is_test", *outputs)
    return scored_df.withColumn(
        "species_name", class_name("predicted", PENGUIN_SPECIES)
    )


def penguin_species_logistic(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and evaluate multinomial logistic regression on a 70/30 split stratified by species."""
    workspace = Workspace.open(spark, output_dir)
    split_df = exact_holdout(
        penguins(spark, data_dir), "penguin_id", stratify="species"
    )
    logistic = Logistic("species", rate, multinomial=True)
    model = fit_on_training_split(split_df, assembler(PENGUIN_MEASURES), logistic)
    scored_df = workspace.write("predictions", predict_penguin_species(model, split_df))
    write_multiclass_report(workspace, get_test_split(scored_df), "species")
    return scored_df


def penguin_species_svm(
    spark: SparkSession,
    data_dir: str,
    *,
    cost: float = 1.0,
    gamma: float = 0.25,
    max_passes: int = MAX_PASSES,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save a kernel SVM with calibrated probabilities on standardised features."""
    workspace = Workspace.open(spark, output_dir)
    split_df = exact_holdout(
        penguins(spark, data_dir), "penguin_id", stratify="species"
    )
    svm_params = {"cost": cost, "gamma": gamma, "max_passes": max_passes}
    svm = Svm("species", "penguin_id", len(PENGUIN_SPECIES), **svm_params)
    scaler = Preparation(standardize=PENGUIN_MEASURES)
    model = workspace.save_and_reload(
        fit_on_training_split(split_df, scaler, CalibratedSvm(svm))
    )
    scored_df = workspace.write("predictions", predict_penguin_species(model, split_df))
    write_multiclass_report(workspace, get_test_split(scored_df), "species")
    return scored_df


def wine_variety_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = 1.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Standardise the first seven features, then fit and save a multinomial logistic model."""
    workspace = Workspace.open(spark, output_dir)
    feature_cols = WINE_MEASURES[:7]
    split_df = random_holdout(wines(spark, data_dir, feature_cols), "wine_id")
    stages = Preparation(standardize=feature_cols), Logistic(
        "variety", rate, multinomial=True
    )
    scored_df = _predict_wine_varieties(
        workspace.save_and_reload(fit_on_training_split(split_df, *stages)), split_df
    )
    variety_name = class_name("predicted", WINE_VARIETIES)
    scored_df = workspace.write(
        "predictions", scored_df.withColumn("variety_name", variety_name)
    )
    write_multiclass_report(workspace, get_test_split(scored_df), "variety")
    return scored_df


def wine_gaussian_bayes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Classify wines with Gaussian naive Bayes and report accuracy on a 25% test split."""
    estimator = GaussianBayes(WINE_MEASURES, "variety", len(WINE_VARIETIES))
    return _evaluate_naive_bayes(
        estimator, wines(spark, data_dir), Workspace.open(spark, output_dir)
    )


def wine_multinomial_bayes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Classify wines with multinomial naive Bayes and report accuracy on a 25% test split.

    Rows with a negative feature value are excluded.
    """
    estimator = MultinomialBayes(WINE_MEASURES, "variety", len(WINE_VARIETIES))
    non_negative_df = wines(spark, data_dir).filter(F.least(*WINE_MEASURES) >= 0)
    return _evaluate_naive_bayes(
        estimator, non_negative_df, Workspace.open(spark, output_dir)
    )


def _evaluate_naive_bayes(
    estimator: Estimator, df: DataFrame, workspace: Workspace
) -> DataFrame:
    split_df = random_holdout(df, "wine_id", test_share=0.25)
    scored_df = _predict_wine_varieties(
        fit_on_training_split(split_df, estimator), split_df
    )
    workspace.write(
        "summary", get_test_split(scored_df).agg(accuracy("variety").alias("accuracy"))
    )
    return scored_df


def _predict_wine_varieties(model: Transformer, df: DataFrame) -> DataFrame:
    outputs = class_outputs(len(WINE_VARIETIES))
    return model.transform(df).select("wine_id", "variety", "is_test", *outputs)
