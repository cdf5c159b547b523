"""Replay early-stopping policies on a metric log to find when each run would have been stopped.

At each evaluation step, a run is compared with all runs in its experiment that logged a value for
that step. Each policy returns (experiment, run_id, stop_step) for the runs it flags. Higher values
are better. Large experiments and long runs are both spread across multiple tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.operators.joins import full_outer_join, salt, with_group_aggregates
from fitmill.operators.ordering import SLICE, Ordering
from fitmill.operators.quantiles import quantile
from fitmill.operators.runs import ACCURACY, RUN_KEYS, deduplicate_step_values
from fitmill.sources.workspace import checkpoint_frame

TOLERANCE = 1e-9
_STEP_GROUP_KEYS = ("experiment", "step")


@dataclass(frozen=True)
class EvaluationSchedule:
    """A schedule that evaluates runs on ``metric`` every ``interval`` steps from step ``delay`` on."""

    metric: str = ACCURACY
    delay: int = 5
    interval: int = 1

    def values(self, log_df: DataFrame) -> DataFrame:
        """Return each run's ``value`` at every evaluation step."""
        return checkpoint_frame(self._all_values(log_df).filter(self._is_due()))

    def progress(self, log_df: DataFrame) -> DataFrame:
        """Return each run's ``value`` and running ``best`` and ``average`` at every evaluation step."""
        by_step = Ordering(RUN_KEYS, ["step"])
        cumulative_df = by_step.scan(
            by_step.cut(checkpoint_frame(self._all_values(log_df))),
            sums={"sum": "value", "steps": F.lit(1)},
            maxima={"best": "value"},
        )
        average = (F.col("sum") / F.col("steps")).alias("average")
        evaluated_df = cumulative_df.filter(self._is_due())
        return checkpoint_frame(
            evaluated_df.select(*RUN_KEYS, "step", "value", "best", average)
        )

    def _all_values(self, log_df: DataFrame) -> DataFrame:
        return deduplicate_step_values(
            log_df.filter(F.col("metric") == self.metric)
        ).drop("metric")

    def _is_due(self) -> Column:
        return (F.col("step") >= self.delay) & (F.col("step") % self.interval == 0)


def bandit_stops(progress_df: DataFrame, slack: float = 0.2) -> DataFrame:
    """Flag runs whose best value so far trails the best run's by more than ``slack``."""
    salted_df = progress_df.withColumn("part", salt(progress_df, "run_id"))
    with_leader_df = with_group_aggregates(
        salted_df, _STEP_GROUP_KEYS, "part", F.max("best").alias("leader")
    )
    return _first_stop_steps(
        with_leader_df, F.col("leader") - F.col("best") > slack + TOLERANCE
    )


def median_stops(progress_df: DataFrame) -> DataFrame:
    """Flag runs whose best value so far is below the median of all runs' running averages."""
    ordering = Ordering(_STEP_GROUP_KEYS, ["average", "run_id"])
    ranked_df = ordering.scan(ordering.cut(progress_df), sums={"rank": F.lit(1)})
    with_median_df = with_group_aggregates(
        ranked_df, _STEP_GROUP_KEYS, SLICE, quantile(0.5, "average").alias("median")
    )
    return _first_stop_steps(
        with_median_df, F.col("median") - F.col("best") > TOLERANCE
    )


def truncation_stops(values_df: DataFrame, percent: int = 10) -> DataFrame:
    """Flag the worst ``percent`` of runs at each step, rounded down. On ties, flag newer runs first."""
    worst_first = Ordering(_STEP_GROUP_KEYS, ["value", F.bitwise_not("run_id")])
    ranked_df = worst_first.number(values_df, "rank", size="runs")
    return _first_stop_steps(ranked_df, F.col("rank") * 100 <= F.col("runs") * percent)


def evaluate_stopping_policy(values_df: DataFrame, stops_df: DataFrame) -> DataFrame:
    """Compute the steps a policy saves and the best final value of surviving runs, per experiment.

    Only runs that reach an evaluation step are included.
    """
    final_df = values_df.groupBy(*RUN_KEYS).agg(
        F.max("step").alias("last_step"), F.max_by("value", "step").alias("final")
    )
    is_stopped_early = F.coalesce(F.col("stop_step") < F.col("last_step"), F.lit(False))
    by_experiment = full_outer_join(final_df, stops_df, RUN_KEYS).groupBy("experiment")
    return by_experiment.agg(
        F.count("*").alias("runs"),
        F.count_if(is_stopped_early).alias("stopped_runs"),
        F.sum("last_step").alias("steps"),
        F.zeroifnull(F.sum(F.col("last_step") - F.col("stop_step"))).alias(
            "saved_steps"
        ),
        F.max("final").alias("best_final"),
        F.max(F.when(~is_stopped_early, F.col("final"))).alias("best_surviving_final"),
    )


def _first_stop_steps(steps_df: DataFrame, should_stop: Column) -> DataFrame:
    return (
        steps_df.filter(should_stop)
        .groupBy(*RUN_KEYS)
        .agg(F.min("step").alias("stop_step"))
    )
