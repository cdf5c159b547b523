"""Multi-step jobs in which each step reads only the persisted output of the previous step."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.models.linear import Logistic, refine_weights
from fitmill.models.preparation import assembler
from fitmill.models.trees import Tree
from fitmill.operators.batch_scoring import score_folder
from fitmill.operators.registry import Registry
from fitmill.operators.reports import headline_metrics
from fitmill.operators.requests import score_requests_with_model, parse_requests
from fitmill.operators.runs import RunLog
from fitmill.operators.sampling import random_holdout
from fitmill.operators.serving import load_registered_model
from fitmill.plans.diabetes import predict_diabetes
from fitmill.plans.serving import SIGNATURES
from fitmill.session import create_local_dataframe
from fitmill.sources.csv_files import read_csv, write_csv
from fitmill.sources.scoring_files import write_feature_files
from fitmill.sources.tables import DIABETES_FEATURES, DIAGNOSES, read_table
from fitmill.sources.workspace import Workspace, checkpoint_frame
from fitmill.training_sets import (
    DIABETES_MODEL,
    fit_on_training_split,
    get_test_split,
    screenings,
    filter_complete_screenings,
)

COEFFICIENTS_SCHEMA = "term string, coefficient double, training_rows bigint"


class TrainingRun(NamedTuple):
    """Output of a training step, consumed by the registration step."""

    run_id: int
    model_path: str
    quality: dict[str, float | None]


def diabetes_prepare_then_train(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = 0.1,
    force: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage the training columns as CSV, fit a logistic model and return its coefficients."""
    patients = read_table(spark, data_dir, "patients")
    return prepare_then_train(
        patients, Workspace.open(spark, output_dir).root, rate, force
    )


def prepare_then_train(
    patients: DataFrame, staging_dir: str, rate: float = 0.01, force: bool = False
) -> DataFrame:
    """Write ``prepared`` to the staging directory, train only on that data and save ``model``.

    Output from a previously completed preparation step is reused unless ``force`` is set.
    """
    workspace = Workspace.open(patients.sparkSession, staging_dir)
    training_df = patients.select("row_id", *DIABETES_FEATURES, "diabetic")
    if force or not workspace.latest("prepared"):
        with workspace.new_version("prepared") as prepared_dir:
            write_csv(training_df, prepared_dir)
    prepared = read_csv(
        workspace.spark, workspace.latest("prepared"), training_df.schema
    )
    model, terms = fit_coefficients(
        checkpoint_frame(filter_complete_screenings(prepared)), rate
    )
    workspace.save_model(model)
    return terms


def fit_coefficients(df: DataFrame, rate: float) -> tuple[PipelineModel, DataFrame]:
    """Fit the logistic model on all given screenings; return it and one row per term."""
    feature_assembler = assembler(DIABETES_FEATURES)
    model = Pipeline(stages=[feature_assembler, Logistic("diabetic", rate)]).fit(df)
    weights, row_count = refine_weights(
        model.stages[-1], feature_assembler.transform(df), "diabetic", rate
    )
    terms = [
        (term, w, row_count)
        for term, w in zip(["intercept", *DIABETES_FEATURES], weights)
    ]
    return model, create_local_dataframe(df.sparkSession, terms, COEFFICIENTS_SCHEMA)


def diabetes_tree_train_register(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = 10,
    force: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a decision tree, save it to ``model`` and register that path as the next version.

    Reruns with the same ``output_dir`` repeat neither step unless ``force`` is set.
    """
    workspace = Workspace.open(spark, output_dir)
    df = screenings(spark, data_dir)
    if force or not workspace.latest("training_run"):
        schema = "run_id bigint, model_path string, quality map<string, double>"
        workspace.write(
            "training_run",
            create_local_dataframe(
                spark, [_train_tree(workspace, df, max_depth)], schema
            ),
        )

    run = TrainingRun(*workspace.read("training_run").first())
    model = PipelineModel.load(run.model_path)
    version = _register_tree(
        Registry(workspace, read_table(spark, data_dir, "registrations")), run
    )
    return predict_diabetes(model, df).withColumn(
        "model_version", F.lit(version).cast("bigint")
    )


def train_register_batch_score(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Register a new tree, export the screenings not used in training, and score those files."""
    workspace = Workspace.open(spark, output_dir)
    model = _train_and_register_tree(workspace, data_dir, max_depth)
    complete = read_table(spark, data_dir, "patients").filter(
        is_finite(*DIABETES_FEATURES)
    )
    is_labeled = F.col("diabetic").isin(0, 1).eqNullSafe(True)
    unseen = random_holdout(complete, "row_id").filter(F.col("is_test") | ~is_labeled)
    with workspace.new_version("batch-data") as input_dir:
        write_feature_files(unseen, DIABETES_FEATURES, input_dir, name="row_id")

    results = score_folder(input_dir, model, DIABETES_FEATURES, workspace)
    predictions = results.select(
        F.col("name").cast("bigint").alias("row_id"), "prediction"
    )
    return unseen.select("row_id", "diabetic").join(predictions, "row_id")


def train_register_serve(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Register a new tree, then score all requests with the latest registered version."""
    model = _train_and_register_tree(
        Workspace.open(spark, output_dir), data_dir, max_depth
    )
    requests = parse_requests(
        read_table(spark, data_dir, "score_requests"), len(DIABETES_FEATURES)
    )
    return score_requests_with_model(requests, model, DIABETES_FEATURES, DIAGNOSES)


def _train_and_register_tree(
    workspace: Workspace, data_dir: str, max_depth: int
) -> Transformer:
    """Train and register a tree, and return the model loaded from the registry."""
    registry = Registry(
        workspace, read_table(workspace.spark, data_dir, "registrations")
    )
    _register_tree(
        registry,
        _train_tree(workspace, screenings(workspace.spark, data_dir), max_depth),
    )
    return load_registered_model(
        registry.records(), DIABETES_MODEL, SIGNATURES[DIABETES_MODEL]
    )


def _train_tree(workspace: Workspace, df: DataFrame, max_depth: int) -> TrainingRun:
    """Fit and save a tree, and log its holdout metrics as a new run."""
    tree = Tree("diabetic", "row_id", max_depth=max_depth)
    model = fit_on_training_split(df, assembler(DIABETES_FEATURES), tree)
    metrics = headline_metrics(
        checkpoint_frame(predict_diabetes(model, get_test_split(df))), "diabetic"
    )
    return TrainingRun(
        RunLog(workspace, "diabetes-tree").log(metrics),
        workspace.save_model(model),
        metrics,
    )


def _register_tree(registry: Registry, run: TrainingRun) -> int:
    metadata = {
        "run_id": run.run_id,
        "tags": {"family": "tree"},
        "properties": run.quality,
    }
    return registry.register("model", DIABETES_MODEL, run.model_path, **metadata)
