"""Histogram-based decision trees and random forests.

Training uses MLlib, except for classification forests on tables with many rows and few features.
"""

from __future__ import annotations

import math
import operator
from abc import abstractmethod
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.models.base import (
    Learner,
    feature_array,
    feature_vector,
    with_class_outputs,
)
from fitmill.models.cell_forest import CellForest, CellForestModel

CHECKPOINT_INTERVAL = 20
MAX_TASK_ROWS = 1_000_000
# Measured in rows * trees.
UNIT_OF_WORK = 60_000
# Aggregating rows by cell pays off with many rows and few bin combinations. Trees trained on cells
# allocate space for every possible node, which limits their depth.
MIN_ROWS_FOR_CELLS = 500_000
MAX_BIN_COMBINATIONS = 1 << 25
MAX_DEPTH_FOR_CELLS = 12


@dataclass(eq=False)
class _TreeLearner(Learner):
    """Base tree estimator. Each depth level costs one pass and doubles the statistics to shuffle.

    MLlib samples rows by position, so rows are partitioned and sorted by ``key``, with a partition
    count derived from the row count. This gives the same trees for any input layout and cluster.
    """

    label: str
    key: str
    trees: int = 1
    max_depth: int = 10
    bins: int = 32
    seed: int = 0

    @abstractmethod
    def _estimator(self, **params) -> Estimator: ...

    def _fit(self, df: DataFrame) -> Model:
        rows = df.count()
        if not rows:
            raise ValueError("there are no rows to fit on")
        return self._grow(df, rows)

    def _grow(self, df: DataFrame, rows: int) -> Model:
        # More partitions mean fewer rows per task, but each task shuffles statistics for every node.
        balanced_partitions = round(math.sqrt(rows * self.trees / UNIT_OF_WORK))
        num_partitions = max(balanced_partitions, math.ceil(rows / MAX_TASK_ROWS), 2)
        df = df.repartition(num_partitions, self.key).sortWithinPartitions(self.key)
        estimator = self._estimator(
            labelCol=self.label,
            maxDepth=self.max_depth,
            maxBins=self.bins,
            seed=self.seed,
            # Caching each row's node IDs is faster than traversing every tree again at each level.
            cacheNodeIds=self.trees > 1,
            checkpointInterval=CHECKPOINT_INTERVAL,
        )
        return estimator.fit(df.select(feature_vector(df), self.label))


@dataclass(eq=False)
class Tree(_TreeLearner):
    """A decision tree classifier; ``criterion`` is 'gini' or 'entropy'."""

    bins: int = 64
    criterion: str = "gini"

    def _estimator(self, **params) -> Estimator:
        return DecisionTreeClassifier(impurity=self.criterion, **params)


@dataclass(eq=False)
class Forest(_TreeLearner):
    """A random forest classifier that considers sqrt(number of features) features at each split.

    MLlib visits every row once per tree and level. Tables with many rows and few features use
    ``CellForest`` instead, which implements the same algorithm with its own random sampling.
    """

    trees: int = 100

    def _estimator(self, **params) -> Estimator:
        return RandomForestClassifier(
            numTrees=self.trees, featureSubsetStrategy="sqrt", **params
        )

    def _grow(self, df: DataFrame, rows: int) -> Model:
        if rows >= MIN_ROWS_FOR_CELLS and 0 < self.max_depth <= MAX_DEPTH_FOR_CELLS:
            num_features = len(df.select(feature_array(df)).first()[0])
            if self.bins**num_features <= MAX_BIN_COMBINATIONS:
                return CellForest(**asdict(self)).fit(df)
        return super()._grow(df, rows)


def truncate_forest(forest: Model, trees: int) -> Transformer:
    """Return a model of the first ``trees`` trees of a fitted ``Forest``, for either backend."""
    if isinstance(forest, CellForestModel):
        return forest.leading(trees)
    return TruncatedForestModel(forest, trees)


class TruncatedForestModel(Transformer):
    """A forest limited to its first ``trees`` trees, valid because trees are trained independently."""

    def __init__(self, forest: RandomForestClassificationModel, trees: int):
        super().__init__()
        self.trees = forest.trees[:trees]
        self.classes = forest.numClasses

    def _transform(self, df: DataFrame) -> DataFrame:
        tree_cols = [f"_tree_{i}" for i in range(len(self.trees))]
        for tree, name in zip(self.trees, tree_cols):
            param_map = {
                tree.probabilityCol: name,
                tree.rawPredictionCol: "",
                tree.predictionCol: "",
            }
            df = tree.transform(df, param_map)
        df = df.withColumns({name: vector_to_array(F.col(name)) for name in tree_cols})
        mean_probabilities = (
            reduce(operator.add, (F.col(name)[class_index] for name in tree_cols))
            / len(tree_cols)
            for class_index in range(self.classes)
        )
        return with_class_outputs(df, F.array(*mean_probabilities)).drop(*tree_cols)


@dataclass(eq=False)
class RegressionForest(_TreeLearner):
    """A random forest regressor that averages bagged trees and considers all features at each split."""

    trees: int = 100
    max_depth: int = 8

    def _estimator(self, **params) -> Estimator:
        return RandomForestRegressor(
            numTrees=self.trees, featureSubsetStrategy="all", **params
        )
