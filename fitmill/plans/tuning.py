"""Jobs that tune the batch size and learning rate of a softmax classifier of penguin species.

All trials share one 30% holdout set. Each job writes a ``trials`` table, logs one run per trial,
and returns every trial's holdout predictions with the most accurate trial flagged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.models.layers import Dense
from fitmill.models.networks import Recipe, Training
from fitmill.models.preparation import Preparation
from fitmill.models.search import (
    Choice,
    Normal,
    SearchSpace,
    Trial,
    Uniform,
    bayesian_trials,
    grid_trials,
    random_trials,
)
from fitmill.models.validation import (
    compare_on_holdout,
    best_score_index,
    lookup_by_candidate,
)
from fitmill.operators.cleaning import union_tables
from fitmill.operators.runs import ACCURACY, RunLog
from fitmill.operators.sampling import random_holdout
from fitmill.session import create_local_dataframe
from fitmill.sources.tables import PENGUIN_MEASURES, PENGUIN_SPECIES
from fitmill.sources.workspace import Workspace
from fitmill.training_sets import get_test_split, penguins, get_training_split

BATCH_SIZES = (16, 32, 64)
RANDOM_SPACE = {
    "batch_size": Choice(BATCH_SIZES),
    "learning_rate": Normal(10, 3, above=0),
}
BAYESIAN_SPACE = {"batch_size": Choice(BATCH_SIZES), "learning_rate": Uniform(0.1, 0.5)}
EPOCHS = 3

Evaluate = Callable[[list[Trial]], Sequence[float | None]]


def batch_and_rate_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_sizes: Sequence[int] = BATCH_SIZES,
    learning_rates: Sequence[float] = (0.01, 0.1, 1.0),
    epochs: int = EPOCHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate every combination of the given batch sizes and learning rates."""
    grid = grid_trials({"batch_size": batch_sizes, "learning_rate": learning_rates})
    return _run_search(
        spark, data_dir, lambda evaluate: evaluate(grid), epochs, output_dir
    )


def random_parameter_search(
    spark: SparkSession,
    data_dir: str,
    *,
    space: SearchSpace = RANDOM_SPACE,
    trials: int = 6,
    seed: int = 0,
    epochs: int = EPOCHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate hyperparameters sampled at random from ``space``."""
    candidates = random_trials(space, trials, seed)
    return _run_search(
        spark, data_dir, lambda evaluate: evaluate(candidates), epochs, output_dir
    )


def bayesian_parameter_search(
    spark: SparkSession,
    data_dir: str,
    *,
    space: SearchSpace = BAYESIAN_SPACE,
    trials: int = 9,
    wave: int = 3,
    seed: int = 0,
    epochs: int = EPOCHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a Bayesian search in rounds of ``wave`` trials, each guided by earlier accuracies."""

    def search(evaluate: Evaluate) -> None:
        bayesian_trials(space, evaluate, trials, wave, seed)

    return _run_search(spark, data_dir, search, epochs, output_dir)


def _run_search(
    spark: SparkSession,
    data_dir: str,
    search: Callable[[Evaluate], object],
    epochs: int,
    output_dir: str | None,
) -> DataFrame:
    """Run ``search`` with an evaluation callback; trials in one round share training passes."""
    df = random_holdout(penguins(spark, data_dir), "penguin_id")
    scaled = (
        Preparation(standardize=PENGUIN_MEASURES)
        .fit(get_training_split(df))
        .transform(df)
    )
    classifier = Dense((len(PENGUIN_MEASURES), len(PENGUIN_SPECIES)))
    trainer = Training("species", "penguin_id", epochs)
    test_df = get_test_split(scaled)
    trials, accuracies, scored_dfs = [], [], []
    with trainer.deal(get_training_split(scaled), max(BATCH_SIZES)) as shards:

        def evaluate(round_trials: list[Trial]) -> list[float | None]:
            configs = [
                Recipe(classifier, optimizer="sgd", **trial) for trial in round_trials
            ]
            models = trainer.fit_shares(configs, shards)
            scored, scores = compare_on_holdout(
                models, test_df, "penguin_id", "species"
            )
            scored_dfs.append(
                scored.withColumn("candidate", F.col("candidate") + len(trials))
            )
            trials.extend(configs)
            accuracies.extend(scores)
            return scores

        search(evaluate)

    workspace = Workspace.open(spark, output_dir)
    run_ids = RunLog(workspace, "penguin-tuning").log_each(
        [{ACCURACY: score} for score in accuracies]
    )
    batch_sizes, learning_rates = zip(
        *((trial.batch_size, trial.learning_rate) for trial in trials)
    )
    trials_df = create_local_dataframe(
        spark,
        zip(
            range(1, len(trials) + 1), run_ids, batch_sizes, learning_rates, accuracies
        ),
        "trial int, run_id bigint, batch_size int, learning_rate double, accuracy double",
    )
    workspace.write("trials", trials_df.coalesce(1))
    return union_tables(scored_dfs).select(
        (F.col("candidate") + 1).alias("trial"),
        lookup_by_candidate(batch_sizes, "int").alias("batch_size"),
        lookup_by_candidate(learning_rates, "double").alias("learning_rate"),
        "penguin_id",
        "species",
        "predicted",
        lookup_by_candidate(accuracies, "double").alias("accuracy"),
        (F.col("candidate") == best_score_index(accuracies)).alias("is_best"),
    )
