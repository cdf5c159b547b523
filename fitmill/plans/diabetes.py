"""Jobs that train and evaluate diabetes classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.functions.paths import join_pattern
from fitmill.models.base import binary_outputs
from fitmill.models.linear import Logistic, logistic_weights
from fitmill.models.preparation import Preparation, assembler
from fitmill.models.trees import Forest
from fitmill.models.validation import (
    explode_by_candidate,
    best_score_index,
    lookup_by_candidate,
    score_with_models,
)
from fitmill.operators.cleaning import filter_valid_labelled_rows
from fitmill.operators.registry import Registry, find_version, get_latest_version
from fitmill.operators.reports import headline_metrics, write_binary_report
from fitmill.operators.roc import binary_examples, roc_auc, count_labels_by_score
from fitmill.operators.runs import ACCURACY, AUC, REGULARIZATION_RATE, RunLog
from fitmill.operators.sampling import random_holdout
from fitmill.plans.datasets import (
    SCREENING_DATASET,
    SCREENING_NAMES,
    diabetes_dataset_ingest,
)
from fitmill.session import (
    cached,
    run_concurrently,
    create_local_dataframe,
    repartition_small_scan,
)
from fitmill.sources.csv_files import parse_csv_files
from fitmill.sources.files import find_files
from fitmill.sources.tables import DIABETES_FEATURES, read_table
from fitmill.sources.workspace import Workspace, checkpoint_frame, is_folder
from fitmill.training_sets import (
    DIABETES_MODEL,
    fit_on_training_split,
    get_test_split,
    screenings,
    get_training_split,
)

SWEEP_RATES = (0.001, 0.005, 0.01, 0.05, 0.1, 1.0)
_TRIAL_MODEL_PATH = "trial_models/trial-{}"


def build_screening_preprocessor(**options) -> Preparation:
    """Build a preprocessor that one-hot encodes age and standardises the other features."""
    numeric_cols = [name for name in DIABETES_FEATURES if name != "age"]
    return Preparation(standardize=numeric_cols, one_hot=["age"], **options)


def predict_diabetes(model: Transformer, df: DataFrame) -> DataFrame:
    """Return the diabetes probability and predicted label for each screening."""
    return model.transform(df).select(
        "row_id", "diabetic", "is_test", *binary_outputs()
    )


def diabetes_logistic_training(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Train, save, evaluate, log and register a logistic regression model on unscaled features.

    Returns each screening used, with its ``is_test`` flag and the saved model's prediction. The
    registered version includes its weights, so scoring jobs can use it immediately.
    """
    workspace = Workspace.open(spark, output_dir)
    screenings_df = screenings(spark, data_dir)
    model = workspace.save_and_reload(_fit_logistic(screenings_df, rate))
    scored_df = workspace.write("predictions", predict_diabetes(model, screenings_df))
    metrics = write_binary_report(workspace, get_test_split(scored_df), "diabetic")
    run_id = RunLog(workspace, "diabetes-logistic").log(
        {REGULARIZATION_RATE: rate, **metrics}
    )
    _register_logistic(workspace, data_dir, model, "model", run_id, metrics)
    return scored_df


def diabetes_prepared_logistic(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = 0.01,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and evaluate a pipeline of scaling, one-hot age encoding and logistic regression."""
    workspace = Workspace.open(spark, output_dir)
    screenings_df = screenings(spark, data_dir)
    # Loosen the tolerance: the coefficients of rare ages would take hundreds of iterations to
    # converge, with no noticeable effect on the results.
    logistic = Logistic("diabetic", rate, tolerance=1e-4)
    model = fit_on_training_split(
        screenings_df, build_screening_preprocessor(), logistic
    )
    scored_df = workspace.write("predictions", predict_diabetes(model, screenings_df))
    write_binary_report(workspace, get_test_split(scored_df), "diabetic")
    return scored_df


def diabetes_forest_training(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 100,
    max_depth: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a random forest on preprocessed features, save it, and evaluate the reloaded model."""
    workspace = Workspace.open(spark, output_dir)
    screenings_df = screenings(spark, data_dir)
    forest = Forest("diabetic", "row_id", trees, max_depth)
    model = workspace.save_and_reload(
        fit_on_training_split(screenings_df, build_screening_preprocessor(), forest)
    )
    scored_df = workspace.write(
        "predictions", predict_diabetes(model, repartition_small_scan(screenings_df))
    )
    write_binary_report(workspace, get_test_split(scored_df), "diabetic")
    return scored_df


def diabetes_training_from_files(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "diabetes-data",
    rate: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Train, log and save the logistic model directly from the CSV files in ``folder``."""
    workspace = Workspace.open(spark, output_dir)
    required_headers = [
        header for header, name in SCREENING_NAMES.items() if name != "patient_id"
    ]
    files_df = find_files(spark, data_dir, [join_pattern(folder, "*.csv")])
    parsed_df = parse_csv_files(
        files_df, ", ".join(f"{header} double" for header in required_headers)
    )
    records_df = checkpoint_frame(
        parsed_df.drop("record").withColumnsRenamed(SCREENING_NAMES)
    )
    valid_df = records_df.filter(
        F.col("problem").isNull()
        & is_finite(*DIABETES_FEATURES)
        & F.col("diabetic").isin(0, 1)
    ).withColumn("diabetic", F.col("diabetic").cast("int"))
    split_df = random_holdout(valid_df, ["path", "record_index"])

    model = _fit_logistic(split_df, rate)
    workspace.save_model(model)
    features = F.array(*DIABETES_FEATURES).alias("features")
    probability, _ = binary_outputs()
    scored_df = model.transform(split_df).select(
        "path", features, "diabetic", "is_test", probability
    )
    metrics = headline_metrics(get_test_split(scored_df), "diabetic")
    RunLog(workspace, "diabetes-from-files").log({REGULARIZATION_RATE: rate, **metrics})
    return scored_df


def diabetes_training_from_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    dataset_version: int | None = None,
    rate: float = 0.1,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the logistic model on a registered dataset and register it with its data lineage.

    Uses the latest version unless ``dataset_version`` pins one. When unpinned, the screening files
    are ingested as a new version only if none exists or the latest version's path is not a
    directory accessible to Spark. Returns one row describing the new model version.
    """
    workspace = Workspace.open(spark, output_dir)
    registry = Registry(workspace, read_table(spark, data_dir, "registrations"))
    if dataset_version is None:
        latest = get_latest_version(registry.records(), "dataset", SCREENING_DATASET)
        if not (latest and is_folder(spark, latest.path)):
            diabetes_dataset_ingest(spark, data_dir, output_dir=workspace.root)
    dataset = find_version(
        registry.records(), "dataset", SCREENING_DATASET, dataset_version
    )
    dataset_df = spark.read.parquet(dataset.path)
    valid_df = filter_valid_labelled_rows(
        dataset_df, "path", DIABETES_FEATURES, "diabetic", classes=2
    )
    # Split on feature values so duplicate records cannot leak between the train and test sets.
    split_df = random_holdout(valid_df, DIABETES_FEATURES)

    model = workspace.save_and_reload(_fit_logistic(split_df, rate))
    scored_test_df = model.transform(get_test_split(split_df)).select(
        "diabetic", *binary_outputs()
    )
    metrics = headline_metrics(scored_test_df, "diabetic")
    run_id = RunLog(workspace, "diabetes-from-dataset").log(
        {REGULARIZATION_RATE: rate, **metrics}
    )
    version = _register_logistic(
        workspace, data_dir, model, "model", run_id, metrics, data=dataset.path
    )
    return create_local_dataframe(
        spark,
        [(version, dataset.record_id, rate, metrics[ACCURACY], metrics[AUC])],
        "model_version bigint, dataset_record_id bigint, rate double, accuracy double, auc double",
    )


def regularization_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    rates: Sequence[float] = SWEEP_RATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate regularisation rates on the same test split and register the best trial by AUC.

    Every trial is saved and logged as a run. Returns each trial's test set probabilities.
    """
    workspace = Workspace.open(spark, output_dir)
    with cached(screenings(spark, data_dir)) as screenings_df:
        train_count = Logistic("diabetic").count_training_rows(
            get_training_split(screenings_df)
        )

        def run_trial(trial: int, rate: float) -> PipelineModel:
            model = _fit_logistic(screenings_df, rate, train_count)
            workspace.save_model(model, _TRIAL_MODEL_PATH.format(trial))
            return model

        models = run_concurrently(
            spark, (partial(run_trial, *args) for args in enumerate(rates, 1))
        )
        probability, _ = binary_outputs()
        outputs_df = score_with_models(
            models, get_test_split(screenings_df), probability, ["row_id", "diabetic"]
        )

    scored_df = explode_by_candidate(outputs_df, "probability")
    group_cols = ["candidate"]
    score_counts_df = count_labels_by_score(
        binary_examples(scored_df, "diabetic", "probability", group_cols), group_cols
    )
    trial_metrics = [{ACCURACY: None, AUC: None} for _ in rates]
    for row in roc_auc(score_counts_df, group_cols, threshold=0.5).collect():
        trial_metrics[row.candidate] = {ACCURACY: row.accuracy, AUC: row.auc}
    accuracies, aucs = (
        [trial[metric] for trial in trial_metrics] for metric in (ACCURACY, AUC)
    )

    run_ids = RunLog(workspace, "diabetes-sweep").log_each(
        [
            {REGULARIZATION_RATE: rate, **metrics}
            for rate, metrics in zip(rates, trial_metrics)
        ]
    )
    ranked_indices = sorted(range(len(rates)), key=lambda i: -(aucs[i] or 0.0))
    ranking_df = create_local_dataframe(
        spark,
        [
            (rank, i + 1, run_ids[i], rates[i], aucs[i])
            for rank, i in enumerate(ranked_indices, 1)
        ],
        "trial_rank int, trial int, run_id bigint, rate double, auc double",
    )
    workspace.write("ranked_trials", ranking_df.coalesce(1))
    best_idx = best_score_index(aucs)
    artifact_name = _TRIAL_MODEL_PATH.format(best_idx + 1)
    _register_logistic(
        workspace,
        data_dir,
        models[best_idx],
        artifact_name,
        run_ids[best_idx],
        trial_metrics[best_idx],
    )
    return scored_df.select(
        (F.col("candidate") + 1).alias("trial"),
        lookup_by_candidate(rates, "double").alias("rate"),
        "row_id",
        "diabetic",
        "probability",
        lookup_by_candidate(accuracies, "double").alias("accuracy"),
        lookup_by_candidate(aucs, "double").alias("auc"),
        (F.col("candidate") == best_idx).alias("is_best"),
    )


def _fit_logistic(
    df: DataFrame, rate: float, train_count: int | None = None
) -> PipelineModel:
    logistic = Logistic("diabetic", rate, rows=train_count)
    return fit_on_training_split(df, assembler(DIABETES_FEATURES), logistic)


def _register_logistic(
    workspace: Workspace,
    data_dir: str,
    model: PipelineModel,
    artifact_name: str,
    run_id: int,
    metrics: dict,
    **tags: str,
) -> int:
    return Registry(
        workspace, read_table(workspace.spark, data_dir, "registrations")
    ).register(
        "model",
        DIABETES_MODEL,
        workspace.latest(artifact_name),
        run_id=run_id,
        tags={"family": "logistic", **tags},
        properties=metrics,
        weights=logistic_weights(model.stages[-1]),
    )
