"""Experiment tracking: log and deduplicate metrics, then rank and summarise training runs."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.operators.ordering import Ordering
from fitmill.session import create_local_dataframe
from fitmill.sources.workspace import Workspace, checkpoint_frame

RUN_KEYS = ("experiment", "run_id")
RECENCY_ORDER = ("step", "logged_at", "value")

# Metric names logged by training jobs.
ACCURACY = "Accuracy"
AUC = "AUC"
LOSS = "Loss"
OBSERVATIONS = "observations"
REGULARIZATION_RATE = "Regularization Rate"


class RunLog:
    """Appends an experiment's runs to the workspace's ``run_metrics`` table."""

    def __init__(self, workspace: Workspace, experiment: str):
        self.workspace = workspace
        self.experiment = experiment

    def log(self, metrics: Mapping[str, float | Sequence[float] | None]) -> int:
        """Log a new run and return its id. Sequences are logged as one value per step."""
        return self.log_each([metrics])[0]

    def log_each(
        self, runs: Sequence[Mapping[str, float | Sequence[float] | None]]
    ) -> list[int]:
        """Log several new runs in one write and return their ids."""
        run_ids = _generate_run_ids(len(runs))
        rows = [
            (run_id, metric, step, value)
            for run_id, metrics in zip(run_ids, runs)
            for metric, values in metrics.items()
            for step, value in enumerate(
                values if isinstance(values, Sequence) else [values], 1
            )
        ]
        schema = "run_id bigint, metric string, step int, value double"
        self._append(
            create_local_dataframe(self.workspace.spark, rows, schema).coalesce(1)
        )
        return run_ids

    def log_table(self, metrics_df: DataFrame) -> int:
        """Log a (metric, step, value) DataFrame of any size as a new run and return its id."""
        (run_id,) = _generate_run_ids(1)
        self._append(metrics_df.withColumn("run_id", F.lit(run_id).cast("bigint")))
        return run_id

    def _append(self, metrics_df: DataFrame) -> None:
        experiment = F.lit(self.experiment)
        now = F.localtimestamp()
        log_df = metrics_df.withColumns({"experiment": experiment, "logged_at": now})
        log_df = log_df.select(
            "run_id", "experiment", "metric", "step", "value", "logged_at"
        )
        if log_path := self.workspace.latest("run_metrics"):
            log_df.write.mode("append").parquet(log_path)
        else:
            self.workspace.write("run_metrics", log_df)


def deduplicate_step_values(log_df: DataFrame) -> DataFrame:
    """Keep the latest finite value per run, metric and step, breaking ties by largest value."""
    return (
        log_df.filter(is_finite("value"))
        .groupBy(*RUN_KEYS, "metric", "step")
        .agg(F.max(F.struct("logged_at", "value"))["value"].alias("value"))
    )


def get_latest_values(log_df: DataFrame) -> DataFrame:
    """Return the finite-valued row with the highest step for each run and metric.

    Ties are broken as in ``deduplicate_step_values``. Can be applied incrementally: running it on
    its own output plus new log rows gives the same result as running it on the full log.
    """
    return (
        log_df.filter(is_finite("value"))
        .groupBy(*RUN_KEYS, "metric")
        .agg(F.max(_recency_key()).alias("newest"))
        .select(*RUN_KEYS, "metric", "newest.*")
    )


def pivot_final_values(log_df: DataFrame, metrics: Mapping[str, str]) -> DataFrame:
    """Pivot the log to one row per run with the latest finite value of each metric.

    ``metrics`` maps output column names to metric names.
    """
    filtered_df = log_df.filter(
        is_finite("value") & F.col("metric").isin(*metrics.values())
    )
    return filtered_df.groupBy(*RUN_KEYS).agg(
        *(
            F.max(F.when(F.col("metric") == metric, _recency_key()))["value"].alias(
                column
            )
            for column, metric in metrics.items()
        )
    )


def rank_runs(runs_df: DataFrame, metric_col: str, maximize: bool = True) -> DataFrame:
    """Add ``run_rank`` within each experiment (1 is best), breaking ties by lowest run id."""
    candidates_df = checkpoint_frame(runs_df.filter(F.col(metric_col).isNotNull()))
    return Ordering(["experiment"], _ranking_order(metric_col, maximize)).number(
        candidates_df, "run_rank"
    )


def best_runs(runs_df: DataFrame, metric_col: str, maximize: bool = True) -> DataFrame:
    """Return each experiment's top run in ``rank_runs`` order, without computing a full ranking."""
    best_run = F.min_by(
        F.struct(*runs_df.columns), F.struct(*_ranking_order(metric_col, maximize))
    )
    candidates_df = runs_df.filter(F.col(metric_col).isNotNull())
    return (
        candidates_df.groupBy("experiment").agg(best_run.alias("best")).select("best.*")
    )


def run_history(
    log_df: DataFrame, summary_metrics: Mapping[str, str], experiment: str | None = None
) -> DataFrame:
    """Return one row per run with each summary metric's last value and a full ``history`` map."""
    if experiment is not None:
        log_df = log_df.filter(F.col("experiment") == experiment)
    ordered_values = F.sort_array(F.collect_list(F.struct("step", "value")))["value"]
    # Deduplicate first, so a task buffers no more data per run than the output row contains.
    runs_df = (
        deduplicate_step_values(log_df)
        .repartition(*RUN_KEYS)
        .groupBy(*RUN_KEYS, "metric")
        .agg(ordered_values.alias("values"))
        .groupBy(*RUN_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("metric", "values"))).alias("history")
        )
        .withColumn("history", F.map_from_entries("history"))
    )
    last_values = (
        F.try_element_at(F.try_element_at("history", F.lit(metric)), F.lit(-1)).alias(
            column
        )
        for column, metric in summary_metrics.items()
    )
    return runs_df.select(*RUN_KEYS, *last_values, "history")


def experiment_activity(log_df: DataFrame, final_metric: str) -> DataFrame:
    """Summarise run counts, time range and total run duration for each experiment.

    A run's duration spans its first to last log entry, regardless of their values. A run counts
    as finished once it has logged a finite ``final_metric``.
    """
    runs_df = log_df.groupBy(*RUN_KEYS).agg(
        F.min("logged_at").alias("start"),
        F.max("logged_at").alias("end"),
        F.bool_or((F.col("metric") == final_metric) & is_finite("value")).alias(
            "is_finished"
        ),
    )
    return runs_df.groupBy("experiment").agg(
        F.count("*").alias("runs"),
        F.count_if("is_finished").alias("finished_runs"),
        F.min("start").alias("first_logged_at"),
        F.max("end").alias("last_logged_at"),
        F.sum((F.col("end") - F.col("start")).cast("bigint")).alias("run_seconds"),
    )


def _recency_key() -> Column:
    return F.struct(*RECENCY_ORDER)


def _ranking_order(metric_col: str, maximize: bool) -> list[Column]:
    return [-F.col(metric_col) if maximize else F.col(metric_col), F.col("run_id")]


def _generate_run_ids(count: int) -> list[int]:
    """Generate consecutive ids from a random start, so concurrent jobs need no shared counter."""
    first_id = secrets.randbits(62)
    return list(range(first_id, first_id + count))
