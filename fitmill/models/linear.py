"""Logistic regression, least squares, and scoring with raw linear weights."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.functions.vectors import array_to_columns, linear_score
from fitmill.models.base import (
    FEATURES,
    Fitted,
    Learner,
    feature_vector,
    with_scored_classes,
)
from fitmill.models.shares import Block, reduce_rows
from fitmill.operators.joins import lookup_join
from fitmill.sources.workspace import checkpoint_frame

logger = logging.getLogger(__name__)


class InsufficientClassesError(ValueError):
    """Raised when the training data has too few distinct classes to fit a classifier."""


@dataclass(eq=False)
class Logistic(Learner):
    """Logistic regression minimising summed log loss plus ``rate`` / 2 times the squared L2 norm.

    ``rate`` is the inverse of the usual C. Intercepts are not penalised, and features are not
    standardised for the penalty. MLlib averages the loss, so the rate is divided by the row count.
    To reuse that count across fits on the same data, set ``rows`` from ``count_training_rows``.
    """

    label: str
    rate: float = 1.0
    multinomial: bool = False
    max_iterations: int = 1000
    tolerance: float = 1e-6
    rows: int | None = None

    def count_training_rows(self, df: DataFrame) -> int:
        """Return the row count, raising if the data is empty or a binary fit has only one class."""
        row_count, low, high = df.agg(
            F.count("*"), F.min(self.label), F.max(self.label)
        ).first()
        if not row_count or (low == high and not self.multinomial):
            raise InsufficientClassesError(
                f"a class of {self.label} is absent from the training rows"
            )
        return row_count

    def _fit(self, df: DataFrame) -> LogisticRegressionModel:
        row_count = self.rows or self.count_training_rows(df)
        model = LogisticRegression(
            labelCol=self.label,
            family="multinomial" if self.multinomial else "binomial",
            regParam=self.rate / row_count,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(df.select(feature_vector(df), self.label))
        if model.summary.totalIterations >= self.max_iterations:
            logger.warning(
                "the fit of %s had not converged when it was stopped", self.label
            )
        return model


def logistic_weights(model: LogisticRegressionModel) -> list[list[float]]:
    """Return the weights in registry format: ``[intercept, *coefficients]`` for each output."""
    intercepts = model.interceptVector.toArray()
    coefficients = model.coefficientMatrix.toArray()
    return np.column_stack([intercepts, coefficients]).tolist()


def refine_weights(
    model: LogisticRegressionModel, df: DataFrame, label_col: str, reg_strength: float
) -> tuple[list[float], int]:
    """Refine a binary model with one Newton step; return the weights and training row count.

    L-BFGS converges to about six digits. That is enough for predictions, but reported coefficients
    should not depend on partitioning. The Newton step doubles the number of accurate digits.
    """
    weights = np.array(logistic_weights(model)[0])

    def compute_derivatives(block: Block) -> list:
        inputs = np.column_stack([np.ones(len(block[label_col])), block[FEATURES]])
        probs = 0.5 + 0.5 * np.tanh(inputs @ weights / 2)
        block_hessian = (inputs.T * (probs * (1 - probs))) @ inputs
        return [inputs.T @ (probs - block[label_col]), block_hessian, len(inputs)]

    gradient, hessian, row_count = reduce_rows(df, compute_derivatives, label_col)
    penalty = np.diag([0.0] + [reg_strength] * (len(weights) - 1))
    step = np.linalg.lstsq(hessian + penalty, gradient + penalty @ weights)[0]
    return (weights - step).tolist(), row_count


def linear_scores(
    weights: Sequence[Sequence[float]], feature_cols: Sequence[str]
) -> Column:
    """Return an array with one score per output, or null unless all features are finite."""
    scores = F.array(
        *(linear_score(output_weights, feature_cols) for output_weights in weights)
    )
    return F.when(is_finite(*feature_cols), scores)


def linear_class(weights: Sequence[float], features: Column) -> Column:
    """Classify a feature array as 1 if its log-odds are positive, else 0; null for a null array."""
    return (
        linear_score(weights, array_to_columns(features, len(weights) - 1)) > 0
    ).cast("int")


@dataclass(eq=False)
class LinearWeights(Fitted):
    """Linear model built from raw weights. A single-output classifier scores class 1 log-odds."""

    features: list[str]
    weights: list[list[float]]
    is_classifier: bool

    def _transform(self, df: DataFrame) -> DataFrame:
        scores = [
            linear_score(output_weights, self.features)
            for output_weights in self.weights
        ]
        if not self.is_classifier:
            return df.withColumn("prediction", scores[0])
        return with_scored_classes(
            df, scores if len(scores) > 1 else [F.lit(0.0), *scores]
        )


@dataclass(frozen=True)
class GroupedLeastSquares:
    """Least squares regression on numeric features with a fixed effect per category.

    Indicator columns are never materialised. By the Frisch-Waugh theorem, the slopes can be fitted
    on features centred within each category, and each intercept derived from the category's means.
    One aggregation therefore fits the model, for any number of categories.
    """

    features: Sequence[str]
    category: str
    slopes: list[float]
    intercepts: DataFrame
    r2: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        category_col: str,
        label_col: str,
    ) -> GroupedLeastSquares:
        """Fit the model. Features and labels must be finite, and categories must be non-null."""
        columns = [*feature_cols, label_col]
        pairs = list(combinations_with_replacement(columns, 2))
        stats_df = checkpoint_frame(
            df.groupBy(category_col).agg(
                F.array(*map(F.avg, columns)).alias("means"),
                F.array(*(F.regr_sxy(a, b) for a, b in pairs)).alias("products"),
            )
        )
        within_scatter = np.zeros((len(columns), len(columns)))
        pooled = (
            stats_df.agg(*map(F.sum, array_to_columns("products", len(pairs))))
            .fillna(0.0)
            .first()
        )
        within_scatter[np.triu_indices(len(columns))] = pooled
        within_scatter += np.triu(within_scatter, 1).T
        slopes = np.linalg.lstsq(within_scatter[:-1, :-1], within_scatter[:-1, -1])[0]
        residual_ss = float(within_scatter[-1, -1] - slopes @ within_scatter[:-1, -1])

        ss_expr = F.when(
            F.min(label_col) < F.max(label_col), F.regr_sxx(label_col, label_col)
        )
        total_ss = df.agg(ss_expr).first()[0]
        intercept = linear_score(
            [0.0, *-slopes, 1.0], array_to_columns("means", len(columns))
        )
        intercepts_df = stats_df.select(category_col, intercept.alias("_intercept"))
        r2 = 1 - residual_ss / total_ss if total_ss else None
        return cls(feature_cols, category_col, slopes.tolist(), intercepts_df, r2)

    def predict(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add a ``predicted`` column, which is null for categories not seen during training."""
        predicted = F.col("_intercept") + linear_score(
            [0.0, *self.slopes], self.features
        )
        joined_df = lookup_join(df, self.intercepts, self.category, key_col)
        return joined_df.withColumn("predicted", predicted).drop("_intercept")
