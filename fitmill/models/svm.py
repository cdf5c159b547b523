"""Support vector classifiers with a linear or Gaussian (RBF) kernel.

An exact kernel solver compares all pairs of rows. This module restricts the decision function to a
fixed number of randomly sampled *landmark* rows (the Nystroem method, Williams and Seeger 2001) and
trains one-vs-rest on a slightly smoothed hinge loss (Chapelle 2007). The loss covers every row.

All classes, hyperparameter settings and folds are optimised together, with one gradient each per
pass, so a model comparison scans the table as many times as a single fit. MLlib's ``LinearSVC``
needs a separate series of passes for each of them.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.vectors import arg_max, array_to_columns, linear_score
from fitmill.models.base import FEATURES, Fitted, Learner, with_scored_classes
from fitmill.models.descent import BatchedLBFGS
from fitmill.models.linear import Logistic, logistic_weights
from fitmill.models.preparation import assembler
from fitmill.models.shares import Block, Shares, add, map_features
from fitmill.operators.cleaning import expand_array
from fitmill.sources.workspace import checkpoint_frame

logger = logging.getLogger(__name__)

NO_FOLD = -1
MAX_PASSES = 200
HINGE_SMOOTHING = 0.5
_CURVATURE = 1 / (2 * HINGE_SMOOTHING)
_CHUNK_ROWS = 2048
_LABEL, _FOLD = "_label", "_fold"


@dataclass(eq=False)
class SvmModel(Fitted):
    """A fitted SVM that adds per-class ``margins``, ``prediction`` and, if calibrated, ``probability``.

    ``gamma`` is None for a linear kernel. ``weights`` has one column per class, with the
    intercepts in the first row.
    """

    gamma: float | None
    landmarks: np.ndarray | None
    weights: np.ndarray
    calibration: list[list[float]] | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        gamma = self.gamma
        landmarks = self.landmarks
        weights = self.weights
        margins = map_features(
            df,
            lambda features: _build_design_matrix(features, gamma, landmarks) @ weights,
        )
        scored_df = df.withColumn("margins", margins)
        if self.calibration is None:
            return scored_df.withColumn("prediction", arg_max("margins").cast("double"))
        margin_cols = array_to_columns("margins", weights.shape[1])
        scores = [
            linear_score(coefficients, margin_cols) for coefficients in self.calibration
        ]
        return with_scored_classes(scored_df, scores)


@dataclass(eq=False)
class Svm(Learner):
    """An SVM that minimises half of each decision function's squared norm plus ``cost`` * its loss.

    ``kernel`` is 'linear' or 'rbf', exp(-gamma * squared distance). ``gamma`` defaults to
    1 / (number of features * variance of all training inputs). Logs a warning if the fit has not
    converged to ``tolerance`` after ``max_passes``.
    """

    label: str
    key: str
    classes: int
    kernel: str = "rbf"
    cost: float = 1.0
    gamma: float | None = None
    landmarks: int = 96
    max_passes: int = MAX_PASSES
    tolerance: float = 3e-3
    seed: int = 0

    def _fit(self, df: DataFrame) -> SvmModel:
        return fit_svms([self], df)[0]


@dataclass(eq=False)
class CalibratedSvm(Learner):
    """An SVM that converts margins to probabilities with Platt scaling (Platt 1999).

    The logistic calibration model is trained on out-of-fold margins.
    """

    machine: Svm
    folds: int = 3

    def _fit(self, df: DataFrame) -> SvmModel:
        svm = self.machine
        folds_df = df.withColumn(_FOLD, F.pmod(F.hash(svm.key), F.lit(self.folds)))
        holdout_folds = [*range(self.folds), NO_FOLD]
        *fold_models, model = fit_svms_by_fold([svm], folds_df, _FOLD, holdout_folds)[0]
        margins = _out_of_fold_margins(fold_models, folds_df, _FOLD).alias("margins")
        margin_cols = [f"margin_{i}" for i in range(svm.classes)]
        margins_df = expand_array(
            checkpoint_frame(folds_df.select(svm.label, margins)),
            "margins",
            margin_cols,
        )
        # An absent class has a constant margin, and rounding noise in it would stall the solver.
        margins_df = margins_df.withColumns(
            {name: F.rint(F.col(name) * 100) / 100 for name in margin_cols}
        )
        calibrator = Logistic(svm.label, multinomial=True, tolerance=1e-4)
        model.calibration = logistic_weights(
            calibrator.fit(assembler(margin_cols).transform(margins_df))
        )
        return model


def fit_svms(svms: Sequence[Svm], df: DataFrame) -> list[SvmModel]:
    """Fit SVMs that differ only in kernel, cost and gamma, sharing each pass over the data."""
    single_fold_df = df.withColumn(_FOLD, F.lit(0))
    return [
        model for (model,) in fit_svms_by_fold(svms, single_fold_df, _FOLD, [NO_FOLD])
    ]


def fit_svms_by_fold(
    svms: Sequence[Svm], df: DataFrame, fold_col: str, holdout_folds: Sequence[int]
) -> list[list[SvmModel]]:
    """Fit one model per SVM and fold in ``holdout_folds``, excluding that fold from training."""
    base_svm = svms[0]
    if any(svm.kernel not in ("linear", "rbf") for svm in svms):
        raise ValueError("the kernel must be 'linear' or 'rbf'")
    train_df = df.withColumns({_LABEL: F.col(base_svm.label), _FOLD: F.col(fold_col)})
    with Shares.of(
        train_df, base_svm.key, _LABEL, _FOLD, seed=base_svm.seed
    ) as dataset:
        bases = _choose_bases(svms, dataset, holdout_folds)
        unique_bases = list(dict.fromkeys(bases))
        grams = dict(
            zip(
                unique_bases,
                dataset.reduce(lambda block: [b.gram(block) for b in unique_bases]),
            )
        )
        costs = [svm.cost for svm in svms for _ in holdout_folds]
        fits = [
            (
                basis,
                BatchedLBFGS(
                    basis.penalty(), grams[basis] * _CURVATURE, cost, base_svm.classes
                ),
            )
            for basis, cost in zip(bases, costs)
        ]
        for _ in range(base_svm.max_passes):
            unconverged = [
                fit for fit in fits if not fit[1].has_converged(base_svm.tolerance)
            ]
            if not unconverged:
                break
            _step_optimizers(dataset, unconverged)
    if not all(optimizer.has_converged(base_svm.tolerance) for _, optimizer in fits):
        logger.warning(
            "the fit of %s had not converged in %d passes",
            base_svm.label,
            base_svm.max_passes,
        )
    models = (
        SvmModel(basis.gamma, basis.landmarks, optimizer.weights)
        for basis, optimizer in fits
    )
    return [[next(models) for _ in holdout_folds] for _ in svms]


def _out_of_fold_margins(
    fold_models: Sequence[SvmModel], df: DataFrame, fold_col: str
) -> Column:
    """Compute each row's margins with the model that was fitted without its fold."""
    model_params = [
        (model.gamma, model.landmarks, model.weights) for model in fold_models
    ]

    def compute_margins(features: np.ndarray, folds: np.ndarray) -> np.ndarray:
        result = np.empty((len(features), model_params[0][2].shape[1]))
        for fold, (gamma, landmarks, weights) in enumerate(model_params):
            result[folds == fold] = (
                _build_design_matrix(features[folds == fold], gamma, landmarks)
                @ weights
            )
        return result

    return map_features(df, compute_margins, fold_col)


@dataclass(eq=False)
class _Basis:
    """The feature basis of a decision function and the fold held out from its training."""

    held_out: int
    gamma: float | None
    landmarks: np.ndarray | None
    width: int

    def penalty(self) -> np.ndarray:
        """Return the matrix for the decision function's squared norm, excluding the intercept."""
        if self.gamma is None:
            return np.pad(np.eye(self.width), (1, 0))
        return np.pad(
            _build_design_matrix(self.landmarks, self.gamma, self.landmarks)[:, 1:],
            (1, 0),
        )

    def gram(self, block: Block) -> np.ndarray:
        return sum(inputs.T @ inputs for inputs, _ in self._training_rows(block))

    def losses(self, block: Block, trial_weights: Sequence[np.ndarray]) -> list:
        """Compute the total loss per class and its gradient for each trial weight matrix."""
        totals = [[0.0, 0.0]] * len(trial_weights)
        for inputs, labels in self._training_rows(block):
            signs = np.where(
                labels[:, None] == np.arange(trial_weights[0].shape[1]), 1.0, -1.0
            )
            for i, weights in enumerate(trial_weights):
                margin_violation = 1 + HINGE_SMOOTHING - signs * (inputs @ weights)
                slope = np.clip(margin_violation * _CURVATURE, 0, 1)
                loss = (slope * (margin_violation - slope * HINGE_SMOOTHING)).sum(
                    axis=0
                )
                totals[i] = add(totals[i], [loss, -(inputs.T @ (signs * slope))])
        return totals

    def _training_rows(self, block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        train_indices = np.flatnonzero(block[_FOLD] != self.held_out)
        for chunk in np.array_split(
            train_indices, len(train_indices) // _CHUNK_ROWS + 1
        ):
            yield _build_design_matrix(
                block[FEATURES][chunk], self.gamma, self.landmarks
            ), block[_LABEL][chunk]


def _step_optimizers(
    dataset: Shares, fits: Sequence[tuple[_Basis, BatchedLBFGS]]
) -> None:
    """Advance every optimizer by one step, in a single pass that computes each basis only once."""
    by_basis = defaultdict(list)
    for basis, optimizer in fits:
        by_basis[basis].append(optimizer)
    trials = [
        (basis, [optimizer.trial for optimizer in group])
        for basis, group in by_basis.items()
    ]
    results = dataset.reduce(
        lambda block: [basis.losses(block, weights) for basis, weights in trials]
    )
    for optimizer, (loss, gradient) in zip(chain(*by_basis.values()), chain(*results)):
        optimizer.advance(loss, gradient)


def _choose_bases(
    svms: Sequence[Svm], dataset: Shares, holdout_folds: Sequence[int]
) -> list[_Basis]:
    """Build a basis per SVM and fold from training rows only. Identical bases share one instance."""

    def compute_moments(block: Block) -> np.ndarray:
        train_splits = (
            block[FEATURES][block[_FOLD] != fold].astype(float)
            for fold in holdout_folds
        )
        return np.array(
            [(split.size, split.sum(), np.vdot(split, split)) for split in train_splits]
        )

    counts, sums, sums_of_squares = dataset.reduce(compute_moments).T
    if not counts.all():
        raise ValueError("a fold leaves no rows to fit on")
    variances = sums_of_squares / counts - (sums / counts) ** 2
    num_landmarks = svms[0].landmarks
    sample = dataset.sample(
        num_landmarks if list(holdout_folds) == [NO_FOLD] else 3 * num_landmarks
    )
    num_features = sample[FEATURES].shape[1]

    basis_cache, bases = {}, []
    for svm in svms:
        for fold, variance in zip(holdout_folds, variances):
            gamma = landmarks = None
            if svm.kernel == "rbf":
                gamma = svm.gamma or float(
                    1 / (num_features * variance) if variance > 0 else 1
                )
                landmarks = np.unique(
                    sample[FEATURES][sample[_FOLD] != fold][:num_landmarks], axis=0
                )
            bases.append(
                basis_cache.setdefault(
                    (fold, gamma), _Basis(fold, gamma, landmarks, num_features)
                )
            )
    return bases


def _build_design_matrix(
    features: np.ndarray, gamma: float | None, landmarks: np.ndarray | None
) -> np.ndarray:
    """Prepend an intercept column to the raw features or to their kernel values with the landmarks."""
    values = features
    if gamma is not None:
        centroid = landmarks.mean(axis=0, dtype=float)
        features = features - centroid
        landmarks = landmarks - centroid
        values = features @ (2 * gamma * landmarks.T)
        values -= gamma * np.einsum("ij,ij->i", features, features)[:, None]
        values -= gamma * np.einsum("ij,ij->i", landmarks, landmarks)
        # Clamp the exponent to keep tiny kernel values out of the slow subnormal range.
        np.exp(np.maximum(values, -100.0, out=values), out=values)
    return np.column_stack([np.ones(len(values)), values])
