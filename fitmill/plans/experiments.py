"""Jobs for experiment tracking and the model and dataset registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.operators import early_stopping, registry, runs
from fitmill.operators.cleaning import union_tables
from fitmill.operators.early_stopping import EvaluationSchedule
from fitmill.sources.tables import read_table
from fitmill.sources.workspace import Workspace
from fitmill.training_sets import DIABETES_MODEL

HEADLINE_METRICS = {
    "accuracy": runs.ACCURACY,
    "loss": runs.LOSS,
    "auc": runs.AUC,
    "regularization_rate": runs.REGULARIZATION_RATE,
    "observations": runs.OBSERVATIONS,
}


def run_history_report(
    spark: SparkSession, data_dir: str, *, experiment: str | None = None
) -> DataFrame:
    """Aggregate the metric log into one row per run, optionally filtered by ``experiment``."""
    log_df = read_table(spark, data_dir, "run_metrics")
    return runs.run_history(log_df, HEADLINE_METRICS, experiment)


def experiment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each experiment's run count, time range and run durations."""
    return runs.experiment_activity(
        read_table(spark, data_dir, "run_metrics"), runs.AUC
    )


def runs_ranked_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each experiment's runs by final AUC, including accuracy and regularisation rate."""
    metric_cols = ("auc", "accuracy", "regularization_rate")
    final_metrics_df = runs.pivot_final_values(
        read_table(spark, data_dir, "run_metrics"),
        _select_headline_metrics(*metric_cols),
    )
    return runs.rank_runs(final_metrics_df, "auc").select(
        *runs.RUN_KEYS, "run_rank", *metric_cols
    )


def bandit_early_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    slack: float = 0.2,
    delay: int = 5,
    interval: int = 1,
) -> DataFrame:
    """Find the first step where each run trails its experiment's best run by over ``slack``."""
    log_df = read_table(spark, data_dir, "run_metrics")
    return early_stopping.bandit_stops(
        EvaluationSchedule(delay=delay, interval=interval).progress(log_df), slack
    )


def median_early_stops(
    spark: SparkSession, data_dir: str, *, delay: int = 5, interval: int = 1
) -> DataFrame:
    """Find the first step where each run performs worse than its experiment's median."""
    log_df = read_table(spark, data_dir, "run_metrics")
    return early_stopping.median_stops(
        EvaluationSchedule(delay=delay, interval=interval).progress(log_df)
    )


def truncation_early_stops(
    spark: SparkSession,
    data_dir: str,
    *,
    percent: int = 10,
    delay: int = 5,
    interval: int = 1,
) -> DataFrame:
    """Find the first step where each run ranks in the bottom ``percent`` of its experiment."""
    log_df = read_table(spark, data_dir, "run_metrics")
    values_df = EvaluationSchedule(delay=delay, interval=interval).values(log_df)
    return early_stopping.truncation_stops(values_df, percent)


def early_stopping_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    slack: float = 0.2,
    percent: int = 10,
    delay: int = 5,
) -> DataFrame:
    """Compare early stopping policies by steps saved and final accuracy lost per experiment."""
    progress_df = EvaluationSchedule(delay=delay).progress(
        read_table(spark, data_dir, "run_metrics")
    )
    stops_by_policy = {
        "bandit": early_stopping.bandit_stops(progress_df, slack),
        "median": early_stopping.median_stops(progress_df),
        "truncation": early_stopping.truncation_stops(progress_df, percent),
    }
    return union_tables(
        early_stopping.evaluate_stopping_policy(progress_df, stops_df).select(
            F.lit(policy).alias("policy"), "*"
        )
        for policy, stops_df in stops_by_policy.items()
    )


def best_run_registration(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = DIABETES_MODEL,
    model_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Register each experiment's best run by AUC and return the new versions.

    Runs that are already registered are skipped. Set ``model_path`` to a template such as
    "s3a://runs/{run_id}/model" to make the new versions servable.
    """
    metrics = _select_headline_metrics("auc", "accuracy")
    final_metrics_df = runs.pivot_final_values(
        read_table(spark, data_dir, "run_metrics"), metrics
    )
    workspace = Workspace.open(spark, output_dir)
    model_registry = registry.Registry(
        workspace, read_table(spark, data_dir, "registrations")
    )
    best_runs_df = runs.best_runs(final_metrics_df, "auc")
    new_versions_df = model_registry.register_runs(
        model, best_runs_df, "experiment", metrics, model_path
    )
    return new_versions_df.select(*runs.RUN_KEYS, "version", *metrics)


def registry_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge registrations into the ``versions`` table, assigning version numbers per name."""
    table = registry.version_table(Workspace.open(spark, output_dir))
    registry.merge_versions(table, read_table(spark, data_dir, "registrations"))
    return table.read().select(
        "record_id", "kind", "name", "path", "version", "is_latest"
    )


def registry_tag_listing(
    spark: SparkSession, data_dir: str, *, pinned: int = 2
) -> DataFrame:
    """List tags and properties for the latest and ``pinned`` versions of each registered name."""
    versions_df = registry.assign_versions(read_table(spark, data_dir, "registrations"))
    selectors = F.when(F.col("is_latest"), "latest"), F.when(
        F.col("version") == pinned, "pinned"
    )
    selected_df = versions_df.withColumn(
        "selector", F.explode(F.array_compact(F.array(*selectors)))
    )
    return registry.explode_tags_and_properties(
        selected_df, ["kind", "name", "selector", "version"]
    )


def model_parameter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the weights of all registered models into rows for joins and comparisons."""
    models_df = read_table(spark, data_dir, "registrations").filter(
        F.col("kind") == "model"
    )
    return registry.explode_weights(models_df, ["record_id", "name"])


def _select_headline_metrics(*columns: str) -> dict[str, str]:
    return {column: HEADLINE_METRICS[column] for column in columns}
