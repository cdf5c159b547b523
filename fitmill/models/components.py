"""Principal component analysis (PCA)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.functions.vectors import linear_score
from fitmill.models.base import FEATURES, Fitted, Learner
from fitmill.models.shares import Block, reduce_rows


@dataclass(eq=False)
class PrincipalComponents(Learner):
    """PCA estimator for finite-valued columns, with optional min-max scaling to [0, 1].

    Computes ranges, means and covariances in one pass; MLlib's PCA would need separate passes to
    scale and centre. Each component's sign is chosen so its largest-magnitude loading is positive.
    """

    columns: Sequence[str]
    count: int = 2
    min_max: bool = False

    def _fit(self, df: DataFrame) -> Projection:
        features_df = df.withColumn(
            FEATURES, F.array(*self.columns).cast("array<double>")
        )
        moments = reduce_rows(features_df, _compute_moments, combine=_merge_moments)
        if moments is None:
            raise ValueError("there are no rows to fit on")
        _, means, scatter, mins, maxs = moments
        scales = np.where(mins < maxs, maxs - mins if self.min_max else 1.0, np.inf)
        _, eigenvectors = np.linalg.eigh(scatter / np.outer(scales, scales))
        loadings = eigenvectors.T[::-1][: self.count]
        signs = np.sign([row[np.argmax(np.abs(row).round(12))] for row in loadings])
        weights = loadings * signs[:, None] / scales
        return Projection(list(self.columns), means.tolist(), weights.tolist())


@dataclass(eq=False)
class Projection(Fitted):
    """PCA model that adds the centred component scores ``pc1``, ``pc2`` and so on."""

    columns: list[str]
    means: list[float]
    weights: list[list[float]]

    def _transform(self, df: DataFrame) -> DataFrame:
        centred = [F.col(name) - mean for name, mean in zip(self.columns, self.means)]
        scores = (
            linear_score([0.0, *component], centred) for component in self.weights
        )
        return df.withColumns({f"pc{i}": score for i, score in enumerate(scores, 1)})


def _compute_moments(block: Block) -> tuple:
    """Return a block's row count, means, scatter matrix, minima and maxima."""
    points = block[FEATURES]
    means = points.mean(axis=0)
    centred = points - means
    return (
        len(points),
        means,
        centred.T @ centred,
        points.min(axis=0),
        points.max(axis=0),
    )


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge two partial aggregates, avoiding catastrophic cancellation (Chan et al. 1979)."""
    counts, means, scatters, mins, maxs = zip(left, right)
    delta = means[1] - means[0]
    right_weight = counts[1] / sum(counts)
    scatter = sum(scatters) + np.outer(delta, delta) * (counts[0] * right_weight)
    return (
        sum(counts),
        means[0] + right_weight * delta,
        scatter,
        np.minimum(*mins),
        np.maximum(*maxs),
    )
