"""Naive Bayes, fitted with a single aggregation by class and scored with column expressions.

MLlib's implementation smooths the priors and reindexes the classes when one has no rows. Here the
priors are unsmoothed class frequencies, and an empty class keeps its index with probability 0.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.vectors import linear_score
from fitmill.models.base import Fitted, Learner, with_scored_classes


@dataclass(eq=False)
class _BayesEstimator(Learner):
    """Base estimator that reads the named feature columns and a label in ``[0, classes)``."""

    features: Sequence[str]
    label: str
    classes: int

    @abstractmethod
    def _from_statistics(
        self, labels: np.ndarray, priors: np.ndarray, *stats
    ) -> Fitted:
        """Build a model from the observed labels, priors and one matrix per ``statistics`` entry."""

    def _fit(self, df: DataFrame) -> Fitted:
        return self.fit_subsets(df, [F.lit(True)])[0]

    def fit_subsets(self, df: DataFrame, conditions: Sequence[Column]) -> list[Fitted]:
        """Fit one model per filter condition using a single aggregation."""

        def build_stats_expr(condition: Column) -> Column:
            values = [F.when(condition, F.col(name)) for name in self.features]
            arrays = (F.array(*map(agg_func, values)) for agg_func in self.statistics)
            return F.struct(F.count_if(condition), *arrays)

        labelled_df = df.filter(F.col(self.label).between(0, self.classes - 1))
        class_stats = sorted(
            labelled_df.groupBy(self.label)
            .agg(*map(build_stats_expr, conditions))
            .collect()
        )
        models = []
        for col_idx in range(1, len(conditions) + 1):
            subset_stats = [
                (row[0], *row[col_idx]) for row in class_stats if row[col_idx][0]
            ]
            if not subset_stats:
                raise ValueError("there are no rows to fit on")
            labels, counts, *stats = map(np.array, zip(*subset_stats))
            models.append(self._from_statistics(labels, counts / counts.sum(), *stats))
        return models


@dataclass(eq=False)
class GaussianBayes(_BayesEstimator):
    """Gaussian naive Bayes. Adds ``smoothing`` times the largest feature variance to all variances."""

    smoothing: float = 1e-9

    statistics = (F.avg, F.var_pop)

    def _from_statistics(self, labels, priors, means, variances) -> GaussianBayesModel:
        total_variances = priors @ (variances + (means - priors @ means) ** 2)
        variances += self.smoothing * (total_variances.max() or 1.0)
        intercepts = np.log(priors) - np.log(variances).sum(axis=1) / 2
        weights = np.column_stack([intercepts, -0.5 / variances])
        return GaussianBayesModel(
            list(self.features),
            self.classes,
            labels.tolist(),
            weights.tolist(),
            means.tolist(),
        )


@dataclass(eq=False)
class MultinomialBayes(_BayesEstimator):
    """Multinomial naive Bayes with additive ``smoothing``. Features must be non-negative counts."""

    smoothing: float = 1.0

    statistics = (F.sum, F.min)

    def _from_statistics(self, labels, priors, sums, mins) -> MultinomialBayesModel:
        if mins.min() < 0:
            raise ValueError(
                "multinomial naive Bayes needs features that are not negative"
            )
        counts = sums + self.smoothing
        weights = np.log(
            np.column_stack([priors, counts / counts.sum(axis=1, keepdims=True)])
        )
        return MultinomialBayesModel(
            list(self.features), self.classes, labels.tolist(), weights.tolist()
        )


@dataclass(eq=False)
class _BayesModel(Fitted):
    """Base model where each class's unnormalised log posterior is linear in its ``_terms``."""

    features: list[str]
    classes: int
    labels: list[int]
    weights: list[list[float]]

    @abstractmethod
    def _terms(self, label_idx: int) -> Sequence[Column | str]: ...

    def _transform(self, df: DataFrame) -> DataFrame:
        scores = [F.lit(float("-inf"))] * self.classes
        for label_idx, label in enumerate(self.labels):
            scores[label] = linear_score(
                self.weights[label_idx], self._terms(label_idx)
            )
        return with_scored_classes(df, scores)


@dataclass(eq=False)
class GaussianBayesModel(_BayesModel):
    means: list[list[float]]

    def _terms(self, label_idx: int) -> Sequence[Column]:
        feature_means = zip(self.features, self.means[label_idx])
        return [F.pow(F.col(name) - mean, 2) for name, mean in feature_means]


@dataclass(eq=False)
class MultinomialBayesModel(_BayesModel):
    def _terms(self, label_idx: int) -> Sequence[str]:
        return self.features
