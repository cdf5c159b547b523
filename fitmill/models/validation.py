"""Classifier comparison on a holdout set or by cross-validation."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import chain, product
from statistics import fmean

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fitmill.functions.vectors import array_to_columns
from fitmill.models.bayes import GaussianBayes, MultinomialBayes
from fitmill.models.svm import Svm, fit_svms_by_fold
from fitmill.models.trees import Forest, truncate_forest
from fitmill.operators.metrics import accuracy
from fitmill.session import run_concurrently
from fitmill.sources.workspace import checkpoint_frame

# Fitted models keyed by (candidate index, held-out fold).
ModelsByFold = dict[tuple[int, int], Transformer]


@dataclass(frozen=True)
class FoldScores:
    """Per-fold counts of test rows and correct predictions for one candidate."""

    test_rows: Sequence[int]
    correct: Sequence[int]

    @property
    def accuracies(self) -> list[float | None]:
        return [
            correct / total if total else None
            for correct, total in zip(self.correct, self.test_rows)
        ]

    @property
    def mean_accuracy(self) -> float | None:
        valid_accuracies = [value for value in self.accuracies if value is not None]
        return fmean(valid_accuracies) if valid_accuracies else None


def best_score_index(scores: Sequence[float | None]) -> int:
    """Return the index of the highest score, taking the first on ties. None ranks lowest."""
    return max(
        range(len(scores)),
        key=lambda i: float("-inf") if scores[i] is None else scores[i],
    )


def score_with_models(
    models: Sequence[Transformer],
    df: DataFrame,
    output: Column,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Score all models in one scan and checkpoint; ``outputs`` lists each model's ``output``."""
    scored_df, output_cols = _add_model_outputs(models, df, output)
    return checkpoint_frame(
        scored_df.select(*keep_cols, F.array(*output_cols).alias("outputs"))
    )


def explode_by_candidate(scored_df: DataFrame, output_col: str) -> DataFrame:
    """Explode ``outputs`` into one row per model, with its 0-based index as ``candidate``."""
    return scored_df.select(
        "*", F.posexplode("outputs").alias("candidate", output_col)
    ).drop("outputs")


def compare_on_holdout(
    models: Sequence[Transformer], holdout_df: DataFrame, key: str, label: str
) -> tuple[DataFrame, list[float | None]]:
    """Return the ``predicted`` class per ``candidate`` and holdout row, and each model's accuracy."""
    scored_df = score_with_models(
        models, holdout_df, F.col("prediction").cast("int"), [key, label]
    )
    accuracy_df = scored_df.agg(
        *(accuracy(label, col) for col in array_to_columns("outputs", len(models)))
    )
    return explode_by_candidate(scored_df, "predicted"), list(accuracy_df.first())


def lookup_by_candidate(values: Sequence, data_type: str) -> Column:
    """Look up the entry of ``values`` at the row's ``candidate`` index."""
    return F.get(F.lit(list(values)), "candidate").cast(data_type)


def cross_validate(
    candidates: Sequence[Estimator],
    df: DataFrame,
    label: str,
    folds: int,
    fold_col: str = "fold",
    parallelism: int = 8,
) -> list[FoldScores]:
    """Score every candidate on each fold after fitting it on the remaining folds.

    ``fold_col`` holds values from 0 to ``folds`` - 1. Up to ``parallelism`` fits run concurrently
    and share work where possible: SVMs share passes over the data, naive Bayes uses one aggregation
    for all folds, and forests that differ only in size reuse the trees of the largest. Scoring then
    reads each fold once.
    """
    spark = df.sparkSession
    checkpointed_df = checkpoint_frame(df)
    train_filters = [F.col(fold_col) != fold for fold in range(folds)]

    def fit_candidate(index: int, fold: int) -> ModelsByFold:
        return {
            (index, fold): candidates[index].fit(
                checkpointed_df.filter(train_filters[fold])
            )
        }

    def fit_bayes(index: int) -> ModelsByFold:
        fitted = candidates[index].fit_subsets(checkpointed_df, train_filters)
        return {(index, fold): model for fold, model in enumerate(fitted)}

    def fit_forest_group(indices: list[int], fold: int) -> ModelsByFold:
        *smaller, largest = sorted(indices, key=lambda index: candidates[index].trees)
        fitted = fit_candidate(largest, fold)
        forest = fitted[largest, fold]
        return fitted | {
            (i, fold): truncate_forest(forest, candidates[i].trees) for i in smaller
        }

    def fit_svm_group(indices: list[int]) -> ModelsByFold:
        fitted = fit_svms_by_fold(
            [candidates[i] for i in indices], checkpointed_df, fold_col, range(folds)
        )
        return dict(zip(product(indices, range(folds)), chain(*fitted)))

    fit_tasks = []
    svm_indices = []
    forest_groups = defaultdict(list)
    for index, candidate in enumerate(candidates):
        if isinstance(candidate, Svm):
            svm_indices.append(index)
        elif isinstance(candidate, Forest):
            forest_groups[astuple(replace(candidate, trees=1))].append(index)
        elif isinstance(candidate, (GaussianBayes, MultinomialBayes)):
            fit_tasks.append(partial(fit_bayes, index))
        else:
            fit_tasks += [partial(fit_candidate, index, fold) for fold in range(folds)]
    fit_tasks[:0] = [
        partial(fit_forest_group, *args)
        for args in product(forest_groups.values(), range(folds))
    ]
    if svm_indices:
        fit_tasks.insert(0, partial(fit_svm_group, svm_indices))
    models = ChainMap(*run_concurrently(spark, fit_tasks, parallelism))

    def score_fold(fold: int) -> Row:
        fold_models = [models[index, fold] for index in range(len(candidates))]
        is_correct = F.col("prediction") == F.col(label)
        scored_df, cols = _add_model_outputs(
            fold_models, checkpointed_df.filter(F.col(fold_col) == fold), is_correct
        )
        return scored_df.agg(F.count("*"), *map(F.count_if, cols)).first()

    fold_sizes, *correct_counts = zip(
        *run_concurrently(spark, (partial(score_fold, i) for i in range(folds)))
    )
    return [FoldScores(list(fold_sizes), list(counts)) for counts in correct_counts]


def _add_model_outputs(
    models: Sequence[Transformer], df: DataFrame, output: Column
) -> tuple[DataFrame, list[str]]:
    """Add one ``output`` column per model and return the DataFrame and the new column names."""
    output_cols = [f"_output_{i}" for i in range(len(models))]
    for model, name in zip(models, output_cols):
        df = model.transform(df).select(*df.columns, output.alias(name))
    return df, output_cols
