"""Hyperparameter search spaces and trial generation for grid, random and Bayesian search."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from random import Random
from statistics import NormalDist

import numpy as np

Trial = dict[str, object]

_NUM_CANDIDATES = 500
_LENGTH_SCALE = 0.3
_NOISE = 0.05


@dataclass(frozen=True)
class Choice:
    """Uniform choice. ``at`` maps a quantile in [0, 1) to a value, and ``position`` maps back."""

    values: Sequence

    def at(self, quantile: float) -> object:
        return self.values[int(quantile * len(self.values))]

    def position(self, value: object) -> float:
        return (self.values.index(value) + 0.5) / len(self.values)


@dataclass(frozen=True)
class Uniform:
    """Continuous uniform distribution over ``[low, high)``."""

    low: float
    high: float

    def __post_init__(self) -> None:
        if not self.low < self.high:
            raise ValueError(f"the range from {self.low} to {self.high} is empty")

    def at(self, quantile: float) -> float:
        return self.low + quantile * (self.high - self.low)

    def position(self, value: float) -> float:
        return (value - self.low) / (self.high - self.low)


@dataclass(frozen=True)
class Normal:
    """Normal distribution truncated to values greater than ``above`` when sampled."""

    mean: float
    deviation: float
    above: float = float("-inf")

    def at(self, quantile: float) -> float:
        cutoff = self.position(self.above)
        return NormalDist(self.mean, self.deviation).inv_cdf(
            cutoff + quantile * (1 - cutoff)
        )

    def position(self, value: float) -> float:
        return NormalDist(self.mean, self.deviation).cdf(value)


SearchSpace = Mapping[str, Choice | Uniform | Normal]


def grid_trials(param_grid: Mapping[str, Sequence]) -> list[Trial]:
    """Return every parameter combination, with the last parameter varying fastest."""
    return [
        dict(zip(param_grid, values))
        for values in itertools.product(*param_grid.values())
    ]


def random_trials(space: SearchSpace, num_trials: int, seed: int = 0) -> list[Trial]:
    """Sample independent trials from the search space, reproducibly for a given seed."""
    rng = Random(seed)
    return [
        {name: dist.at(rng.random()) for name, dist in space.items()}
        for _ in range(num_trials)
    ]


def bayesian_trials(
    space: SearchSpace,
    evaluate: Callable[[list[Trial]], Sequence[float | None]],
    num_trials: int,
    wave: int = 4,
    seed: int = 0,
) -> list[Trial]:
    """Maximise the ``evaluate`` score in batches of ``wave`` trials and return all trials run.

    The first batch is random. Later trials maximise expected improvement under a Gaussian process
    fitted to the observed scores. Pending trials are assigned the mean score to diversify each
    batch (the constant liar strategy; Ginsbourger et al. 2010).
    """
    trials = random_trials(space, min(wave, num_trials), seed)
    scores = [score or 0.0 for score in evaluate(trials)]
    while len(trials) < num_trials:
        candidates, batch = (
            random_trials(space, _NUM_CANDIDATES, seed + len(trials)),
            [],
        )
        for _ in range(min(wave, num_trials - len(trials))):
            y_train = scores + [float(np.mean(scores))] * len(batch)
            x_train = _encode_trials(space, trials + batch)
            x_new = _encode_trials(space, candidates)
            batch.append(
                candidates.pop(_expected_improvement(x_train, y_train, x_new).argmax())
            )
        scores += [score or 0.0 for score in evaluate(batch)]
        trials = trials + batch
    return trials


def _encode_trials(space: SearchSpace, trials: Sequence[Trial]) -> np.ndarray:
    return np.array(
        [[dist.position(t[name]) for name, dist in space.items()] for t in trials]
    )


def _expected_improvement(
    x_train: np.ndarray, y_train: Sequence[float], x_new: np.ndarray
) -> np.ndarray:
    def rbf_kernel(x: np.ndarray) -> np.ndarray:
        return np.exp(
            -((x[:, None] - x_train) ** 2).sum(axis=2) / (2 * _LENGTH_SCALE**2)
        )

    y_scaled = (y_train - np.mean(y_train)) / (np.std(y_train) or 1.0)
    kernel_inv = np.linalg.inv(rbf_kernel(x_train) + _NOISE * np.eye(len(x_train)))
    weights = rbf_kernel(x_new) @ kernel_inv
    posterior_std = np.sqrt(
        np.maximum(1 - (weights * rbf_kernel(x_new)).sum(axis=1), 1e-12)
    )
    # Scores are noisy, so compare against the best posterior mean, not the best observed score.
    best_mean = (rbf_kernel(x_train) @ kernel_inv @ y_scaled).max()
    z_scores = (weights @ y_scaled - best_mean) / posterior_std
    normal = NormalDist()
    return posterior_std * [z * normal.cdf(z) + normal.pdf(z) for z in z_scores]
