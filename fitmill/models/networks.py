"""Data-parallel training of neural networks.

Each shard runs mini-batch updates from the same weights, and Spark averages the results weighted
by row count (McMahan et al. 2017). The cluster synchronises at most once per epoch rather than
once per batch. Networks that use the same data are trained in the same passes. Sharding depends
only on the row count and keys, so the weights are reproducible across file layouts and clusters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitmill.models import layers
from fitmill.models.base import FEATURES, Fitted, Learner, with_class_outputs
from fitmill.models.layers import Architecture, Convolutional, Dense
from fitmill.models.shares import DRAW, Block, Shares, map_features, reduce_rows
from fitmill.operators.metrics import MIN_PROBABILITY
from fitmill.operators.registry import explode_weights
from fitmill.session import create_local_dataframe

INITIALISATION_ROWS = 32

# Adam's decay rates and the epsilon that prevents division by zero (Kingma and Ba 2015).
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8
_ARCHITECTURES = {cls.__name__: cls for cls in (Dense, Convolutional)}


@dataclass(frozen=True)
class Recipe:
    """Network architecture and training hyperparameters; ``optimizer`` is 'adam' or 'sgd'."""

    architecture: Architecture
    batch_size: int = 32
    learning_rate: float = 0.001
    optimizer: str = "adam"

    def __post_init__(self) -> None:
        if self.optimizer not in ("adam", "sgd"):
            raise ValueError(
                f"the optimizer must be 'adam' or 'sgd', not {self.optimizer!r}"
            )


@dataclass(eq=False)
class NetworkModel(Fitted):
    """A trained softmax classifier, with its weights and mean training loss after every epoch."""

    kind: str
    layout: dict
    weights_by_epoch: np.ndarray
    training_losses: list[float]

    @property
    def architecture(self) -> Architecture:
        return _ARCHITECTURES[self.kind](**self.layout)

    def _transform(self, df: DataFrame) -> DataFrame:
        predict = partial(
            layers.probabilities, self.architecture, self.weights_by_epoch[-1]
        )
        return with_class_outputs(df, map_features(df, predict))

    def learning_curve(self, held_out_df: DataFrame, label: str) -> DataFrame:
        """Return training loss, held-out loss and held-out accuracy per epoch in a single pass."""
        architecture = self.architecture
        weights_by_epoch = self.weights_by_epoch

        def evaluate_block(block: Block) -> np.ndarray:
            labels, totals = block[label], []
            for weights in weights_by_epoch:
                probs = layers.probabilities(architecture, weights, block[FEATURES])
                label_probs = (
                    probs * (labels[:, None] == np.arange(probs.shape[1]))
                ).sum(axis=1)
                loss = -np.log(np.maximum(label_probs, MIN_PROBABILITY)).sum()
                totals.append(
                    (loss, (probs.argmax(axis=1) == labels).sum(), len(labels))
                )
            return np.array(totals)

        totals = reduce_rows(held_out_df, evaluate_block, label)
        epochs = range(1, len(weights_by_epoch) + 1)
        means = (
            [(None, None)] * len(epochs)
            if totals is None
            else totals[:, :2] / totals[:, 2:]
        )
        rows = [
            (e, loss, *mean)
            for e, loss, mean in zip(epochs, self.training_losses, means)
        ]
        schema = "epoch int, training_loss double, held_out_loss double, held_out_accuracy double"
        return create_local_dataframe(held_out_df.sparkSession, rows, schema).coalesce(
            1
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the weights as (layer, output_index, input_index, weight); input 0 is the bias."""
        matrices = layers.split_layers(self.architecture, self.weights_by_epoch[-1])
        rows = [(depth, matrix.tolist()) for depth, matrix in enumerate(matrices)]
        weights_df = create_local_dataframe(
            spark, rows, "layer int, weights array<array<double>>"
        )
        return explode_weights(weights_df.coalesce(1), ["layer"])


@dataclass(frozen=True)
class Training:
    """Trains a group of networks in shared passes over the data.

    Each row is used ``repeats`` times per epoch. Every ``epochs_per_merge`` epochs, shard weights
    are averaged and training resumes from the average. Averaging many short runs converges poorly,
    so shard size grows with shard count: the count is ``breadth`` times the number of batches per
    shard, until shards reach ``max_share_rows`` rows.
    """

    label: str
    key: str
    epochs: int
    epochs_per_merge: int = 1
    repeats: int = 1
    breadth: float = 1 / 16
    max_share_rows: int = 16_000
    seed: int = 0

    def fit(self, configs: Sequence[Recipe], df: DataFrame) -> list[NetworkModel]:
        """Train one network per config on the features and 0-based labels of ``df``."""
        with self.deal(df, max(config.batch_size for config in configs)) as shards:
            return self.fit_shares(configs, shards)

    def deal(self, df: DataFrame, batch_size: int) -> AbstractContextManager[Shares]:
        """Shuffle the rows, which may be ordered by class, into cached shards for ``fit_shares``."""
        num_shards = self.share_count(df.count(), batch_size)
        return Shares.of(df, self.key, self.label, seed=self.seed, mix_into=num_shards)

    def share_count(self, row_count: int, batch_size: int) -> int:
        target_shards = math.sqrt(self.breadth * row_count * self.repeats / batch_size)
        return max(round(target_shards), math.ceil(row_count / self.max_share_rows), 2)

    def fit_shares(
        self, configs: Sequence[Recipe], shards: Shares
    ) -> list[NetworkModel]:
        """Train one network per config on the shards cached by ``deal``."""
        sample = shards.sample(INITIALISATION_ROWS)[FEATURES]
        histories = [
            [layers.initial_weights(c.architecture, sample, self.seed)] for c in configs
        ]
        moments = [
            np.zeros((2, history[0].size), history[0].dtype) for history in histories
        ]
        losses = [[] for _ in configs]
        for start_epoch in range(0, self.epochs, self.epochs_per_merge):
            epochs = range(
                start_epoch, min(start_epoch + self.epochs_per_merge, self.epochs)
            )
            states = [
                (c, history[-1], m)
                for c, history, m in zip(configs, histories, moments)
            ]
            train = partial(_train_share, states, epochs, self.label, self.repeats)
            row_count, weighted_sums = shards.reduce(train)
            for i, (weights, new_moments, loss) in enumerate(weighted_sums):
                histories[i].extend(weights / row_count)
                moments[i] = new_moments / row_count
                losses[i] += (loss / row_count).tolist()
        architectures = (config.architecture for config in configs)
        return [
            NetworkModel(type(arch).__name__, asdict(arch), np.array(history[1:]), loss)
            for arch, history, loss in zip(architectures, histories, losses)
        ]


@dataclass(eq=False)
class Network(Learner):
    """Pipeline estimator that trains a single network."""

    recipe: Recipe
    training: Training

    def _fit(self, df: DataFrame) -> NetworkModel:
        return self.training.fit([self.recipe], df)[0]


def _train_share(
    starts: list, epochs: range, label: str, repeats: int, block: Block
) -> list:
    """Train each network on a shard; return the row count and count-weighted results to sum."""
    features = block[FEATURES]
    labels = block[label]
    seed = block[DRAW][0]
    results = (
        _run_epochs(*state, features, labels, epochs, repeats, seed) for state in starts
    )
    return [
        len(features),
        [[value * len(features) for value in result] for result in results],
    ]


def _run_epochs(
    config: Recipe,
    weights: np.ndarray,
    moments: np.ndarray,
    rows: np.ndarray,
    labels: np.ndarray,
    epochs: range,
    repeats: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run mini-batch training; return per-epoch weights, final moments and per-epoch losses."""
    arch = config.architecture
    batch_size = config.batch_size
    num_samples = len(rows) * repeats
    weights, moments = weights.copy(), moments.copy()
    matrices = layers.split_layers(arch, weights)
    targets = np.eye(len(matrices[-1]), dtype=weights.dtype)[labels]
    batch_starts = range(0, num_samples, batch_size)
    history, losses = [], np.zeros(len(epochs))
    for i, epoch in enumerate(epochs):
        rng = np.random.default_rng([seed, epoch])
        indices = rng.permutation(num_samples) % len(rows)
        for step, start in enumerate(batch_starts, epoch * len(batch_starts) + 1):
            batch = indices[start : start + batch_size]
            loss, grad = layers.loss_and_gradient(
                arch, matrices, rows[batch], targets[batch], rng
            )
            losses[i] += loss / num_samples
            grad /= len(batch)
            update = (
                _adam_update(grad, moments, step)
                if config.optimizer == "adam"
                else grad
            )
            weights -= config.learning_rate * update
        history.append(weights.copy())
    return np.array(history), moments, losses


def _adam_update(grad: np.ndarray, moments: np.ndarray, step: int) -> np.ndarray:
    """Update the moment estimates in place and return the bias-corrected update to subtract."""
    mean, mean_sq = moments
    mean += (1 - _BETA_1) * (grad - mean)
    mean_sq += (1 - _BETA_2) * (grad * grad - mean_sq)
    correction = math.sqrt(1 - _BETA_2**step)
    return (
        mean
        * (correction / (1 - _BETA_1**step))
        / (np.sqrt(mean_sq) + _EPSILON * correction)
    )
