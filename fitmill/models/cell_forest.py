"""Random forests for tall, narrow tables, trained on pre-aggregated row counts.

A *cell* groups rows with the same label and the same bin for every feature. Trees split only on
bin edges, so these rows are indistinguishable. Bootstrapping samples each row Poisson(1) times,
so a cell of n rows gets a Poisson(n) weight. Spark aggregates the rows into cells once. Training
passes scan only the cells, whose number is bounded by the binning regardless of the row count.

Nodes use binary heap indexing: the root is 1, and the children of node n are 2n and 2n + 1.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.models.base import (
    FEATURES,
    Fitted,
    Learner,
    feature_array,
    with_class_outputs,
)
from fitmill.models.shares import DRAW, Block, Shares, map_features
from fitmill.operators.sampling import sample_rows
from fitmill.sources.workspace import checkpoint_frame

# Sample size for estimating quantile bin edges; matches MLlib.
EDGE_SAMPLE_ROWS = 10_000
CELLS_PER_TASK = 40_000
# Histogram entry budget, which determines how many trees are batched into one pass.
COUNTS_PER_PASS = 1 << 19


@dataclass(eq=False)
class CellForestModel(Fitted):
    """Random forest model that adds ``probability``, averaged over trees, and ``prediction``.

    ``columns`` and ``thresholds`` hold the split per tree and node; values >= threshold go right.
    ``chances`` holds the class probabilities per tree and last-level node.
    """

    columns: np.ndarray
    thresholds: np.ndarray
    chances: np.ndarray

    def leading(self, trees: int) -> CellForestModel:
        return CellForestModel(
            self.columns[:trees], self.thresholds[:trees], self.chances[:trees]
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        trees = list(zip(self.chances, self.columns, self.thresholds))

        def predict_proba(points: np.ndarray) -> np.ndarray:
            tree_probs = (
                leaf_probs.take(_traverse_tree(points, *splits), axis=0)
                for leaf_probs, *splits in trees
            )
            return sum(tree_probs) / len(trees)

        return with_class_outputs(df, map_features(df, predict_proba))


@dataclass(eq=False)
class CellForest(Learner):
    """Random forest using Gini impurity and sqrt(num_features) candidate features per split.

    Sampling depends on the keys and cells, so any partitioning or cluster gives the same trees.
    """

    label: str
    key: str
    trees: int
    max_depth: int
    bins: int
    seed: int

    def _fit(self, df: DataFrame) -> CellForestModel:
        sample_df = sample_rows(
            df, max(EDGE_SAMPLE_ROWS, self.bins**2), self.key, ~self.seed
        )
        points = np.array(
            [row[0] for row in sample_df.select(feature_array(df)).collect()], float
        )
        edges = [_bin_edges(values, self.bins) for values in points.T]
        cells_df = checkpoint_frame(_count_cells(df, self.label, edges))
        is_valid_label = (F.col("label") >= 0) & (F.col("label") % 1 == 0)
        num_cells, num_valid, max_label = cells_df.agg(
            F.count("*"), F.count_if(is_valid_label), F.max("label")
        ).first()
        if num_valid < num_cells:
            raise ValueError(f"{self.label} must hold class numbers from 0 up")

        keyed_df = cells_df.withColumn("cell", F.struct(FEATURES, "label"))
        num_tasks = math.ceil(num_cells / CELLS_PER_TASK)
        with Shares.of(
            keyed_df, "cell", "label", "count", seed=self.seed, mix_into=num_tasks
        ) as dataset:
            columns, split_bins, class_counts = self._grow(
                dataset, len(edges), int(max_label) + 1
            )
        lower_edges = np.full((len(edges), self.bins + 1), np.inf)
        for feature_edges, inner_edges in zip(lower_edges, edges):
            feature_edges[1 : len(inner_edges) + 1] = inner_edges
        return CellForestModel(
            columns, lower_edges[columns, split_bins], _leaf_probabilities(class_counts)
        )

    def _grow(
        self, dataset: Shares, width: int, classes: int
    ) -> tuple[np.ndarray, ...]:
        """Grow the trees and return each node's split column, first right bin and class counts.

        A node with no positive-gain split is a leaf. Its rows are routed left to the last level.
        """
        rng = np.random.default_rng(self.seed % 2**64)
        num_leaves = 2**self.max_depth
        columns = np.zeros((self.trees, num_leaves), int)
        split_bins = np.full((self.trees, num_leaves), self.bins)
        class_counts = np.zeros((self.trees, 2 * num_leaves, classes))
        is_active = np.ones((self.trees, 1), bool)
        for level_size in 2 ** np.arange(self.max_depth):
            level = slice(level_size, 2 * level_size)
            next_level = slice(2 * level_size, 4 * level_size)
            candidate_cols = rng.random((self.trees, level_size, width)).argsort()
            candidate_cols = candidate_cols[..., : math.ceil(math.sqrt(width))]
            trees_per_pass = max(
                COUNTS_PER_PASS // (candidate_cols[0].size * self.bins * classes), 1
            )
            for start in range(0, self.trees, trees_per_pass):
                batch = range(self.trees)[start : start + trees_per_pass]
                partial_trees = zip(
                    batch,
                    columns[batch, :level_size],
                    split_bins[batch, :level_size],
                    candidate_cols[batch],
                )
                histograms = _compute_histograms(
                    dataset, list(partial_trees), self.bins, classes
                )
                best_candidate, best_bin, gain, split_counts = _find_best_splits(
                    histograms
                )
                should_split = is_active[batch] & (gain > 0)
                parent_counts = split_counts.sum(axis=2, keepdims=True)
                child_counts = np.where(
                    should_split[..., None, None],
                    split_counts,
                    parent_counts * [[1], [0]],
                )
                columns[batch, level] = np.choose(
                    best_candidate, np.moveaxis(candidate_cols[batch], 2, 0)
                )
                split_bins[batch, level] = np.where(should_split, best_bin, self.bins)
                class_counts[batch, level] = parent_counts[:, :, 0]
                class_counts[batch, next_level] = child_counts.reshape(
                    len(batch), -1, classes
                )
            is_active = (split_bins[:, level] < self.bins).repeat(2, axis=1)
        return columns, split_bins, class_counts


def _bin_edges(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return edges for at most ``max_bins`` quantile bins, midway between adjacent values."""
    values, counts = np.unique(sample, return_counts=True)
    if len(values) == 1:
        return values
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) > max_bins:
        target_ranks = np.arange(1, max_bins) * len(sample) / max_bins
        midpoints = midpoints[
            np.abs(counts.cumsum()[:-1, None] - target_ranks).argmin(axis=0)
        ]
    return np.unique(midpoints)


def _count_cells(df: DataFrame, label: str, edges: Sequence[np.ndarray]) -> DataFrame:
    """Return the binned ``features``, ``label`` and row ``count`` of each non-empty cell."""
    value_cols, bin_cols = (
        [f"{prefix}_{i}" for i in range(len(edges))] for prefix in ("value", "bin")
    )
    input_df = df.select(feature_array(df), F.col(label).cast("double").alias("label"))
    input_df = input_df.withColumns(
        {name: F.col(FEATURES)[i] for i, name in enumerate(value_cols)}
    )
    splits = [[-math.inf, *inner_edges.tolist(), math.inf] for inner_edges in edges]
    binned_df = Bucketizer(
        splitsArray=splits, inputCols=value_cols, outputCols=bin_cols
    ).transform(input_df)
    cells_df = binned_df.groupBy(*bin_cols, "label").count()
    return cells_df.select(
        F.array(*bin_cols).cast("array<int>").alias(FEATURES), "label", "count"
    )


def _traverse_tree(
    points: np.ndarray, columns: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Route points through a tree's splits and return their 0-based index in the level below."""
    values = points.ravel()
    row_offsets = np.arange(0, points.size, points.shape[1])
    nodes = np.ones(len(points), int)
    for _ in range(len(columns).bit_length() - 1):
        nodes += nodes + (
            values.take(row_offsets + columns.take(nodes)) >= thresholds.take(nodes)
        )
    return nodes - len(columns)


def _bootstrap_counts(cells: Block, tree: int) -> np.ndarray:
    """Return each cell's bootstrap weight for a tree. The weights are identical on every pass."""
    return np.random.default_rng([cells[DRAW][0], tree]).poisson(cells["count"])


def _compute_histograms(
    dataset: Shares, trees: Sequence[tuple], num_bins: int, classes: int
) -> np.ndarray:
    """Count bootstrapped rows by tree, next-level node, candidate column, bin and class in one pass.

    Each tree is a tuple of its index, split columns and bins so far, and candidate columns per node.
    """

    def compute_block_histograms(cells: Block) -> np.ndarray:
        binned = cells[FEATURES]
        labels = cells["label"].astype(int)
        row_offsets = np.arange(0, binned.size, binned.shape[1])
        num_nodes, num_candidates = trees[0][-1].shape
        histograms = np.empty(
            (len(trees), num_candidates, num_nodes * num_bins * classes)
        )
        for tree_histograms, (tree, columns, split_bins, candidate_cols) in zip(
            histograms, trees
        ):
            node_indices = _traverse_tree(binned, columns, split_bins)
            weights = _bootstrap_counts(cells, tree)
            for histogram, column in zip(tree_histograms, candidate_cols.T):
                flat_bins = node_indices * num_bins + binned.take(
                    row_offsets + column.take(node_indices)
                )
                histogram[:] = np.bincount(
                    flat_bins * classes + labels, weights, len(histogram)
                )
        return histograms.reshape(
            len(trees), num_candidates, num_nodes, num_bins, classes
        )

    return dataset.reduce(compute_block_histograms).swapaxes(1, 2)


def _find_best_splits(histograms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the best candidate index, split bin, Gini gain and child class counts for each node."""
    num_trees, num_nodes, _, num_bins, num_classes = histograms.shape
    left_counts = histograms.cumsum(axis=3)
    split_counts = np.stack(
        [left_counts, left_counts[..., -1:, :] - left_counts], axis=4
    ).reshape(num_trees, num_nodes, -1, 2, num_classes)
    child_sizes = split_counts.sum(axis=4)
    squared_diffs = (np.diff(_normalise_counts(split_counts), axis=3) ** 2).sum(
        axis=(3, 4)
    )
    gains = _normalise_counts(child_sizes).prod(axis=3) * squared_diffs
    best_split = gains.argmax(axis=2)
    best_idx = (*np.indices(best_split.shape), best_split)
    return (
        best_split // num_bins,
        best_split % num_bins + 1,
        gains[best_idx],
        split_counts[best_idx],
    )


def _leaf_probabilities(class_counts: np.ndarray) -> np.ndarray:
    """Return last-level class probabilities, pruning subtrees that predict a single class."""
    num_trees, num_nodes, num_classes = class_counts.shape
    leaf_counts = class_counts[:, num_nodes // 2 :]
    votes = (leaf_counts.argmax(axis=2, keepdims=True) == np.arange(num_classes)) & (
        leaf_counts > 0
    )
    leaf_probs = _normalise_counts(leaf_counts)
    level_size = num_nodes // 4
    while level_size:
        is_prunable = (
            votes.reshape(num_trees, level_size, -1, num_classes)
            .any(axis=2)
            .sum(axis=2)
            == 1
        )
        subtree_probs = _normalise_counts(class_counts[:, level_size : 2 * level_size])[
            is_prunable
        ]
        leaf_probs.reshape(num_trees, level_size, -1, num_classes)[is_prunable] = (
            subtree_probs[:, None]
        )
        level_size //= 2
    return leaf_probs


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
