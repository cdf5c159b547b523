from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import functions as F
from pytest import approx

from fitmill.models import cell_forest, trees
from fitmill.models.base import class_outputs
from fitmill.models.cell_forest import CellForest, CellForestModel
from fitmill.models.preparation import assembler
from fitmill.models.shares import DRAW, Shares
from fitmill.models.trees import Forest
from fitmill.models.validation import cross_validate
from tests.support import assert_same_rows


@pytest.fixture
def on_cells(monkeypatch):
    """Lower the row threshold so that even small tables use cell-based training."""
    monkeypatch.setattr(trees, "MIN_ROWS_FOR_CELLS", 1)


@pytest.fixture
def bands(frame):
    """Return a dataset whose three classes form overlapping diagonal bands on a 20x20 grid."""
    rng = np.random.default_rng(0)
    x, y = rng.integers(0, 20, (2, 3000)) / 1
    labels = np.digitize(x + y + rng.normal(0, 1.5, 3000), [14, 24])
    rows = zip(range(3000), x, y, labels, np.arange(3000) % 2)
    return assembler("xy").transform(
        frame("id long, x double, y double, z long, fold long", rows)
    )


def test_large_table_is_fully_aggregated_instead_of_scanned_per_tree(
    spark, monkeypatch
):
    def fail_if_called(*_):
        pytest.fail("every row would be visited once per tree and level")

    observed_counts = set()
    original_reduce = Shares.reduce

    def spy_reduce(dataset, map_func):
        observed_counts.add(
            tuple(
                original_reduce(
                    dataset, lambda cells: [len(cells["count"]), cells["count"].sum()]
                )
            )
        )
        return original_reduce(dataset, map_func)

    monkeypatch.setattr(RandomForestClassifier, "fit", fail_if_called)
    monkeypatch.setattr(Shares, "reduce", spy_reduce)
    df = spark.range(500_000).selectExpr(
        "id", "array(id / 1) features", "int(id > 2e5) z"
    )
    model = Forest("z", "id", trees=3, max_depth=2).fit(df)
    assert observed_counts == {(33, 500_000)}
    assert model.transform(df).filter("prediction = z").count() > 490_000


def test_cell_tree_matches_mllib_tree_on_same_bootstrap_sample(bands, frame):
    grid = np.array(bands.select("x", "y", "z").collect(), int)
    cells, counts = np.unique(grid, axis=0, return_counts=True)
    block = {"features": cells[:, :2], "label": cells[:, 2], "count": counts, DRAW: [7]}

    class SingleBlockDataset:
        def reduce(self, map_func):
            return map_func(block)

    split_features, thresholds, class_counts = CellForest("z", "id", 1, 4, 32, 0)._grow(
        SingleBlockDataset(), 2, 3
    )
    actual = CellForestModel(
        split_features, thresholds, cell_forest._leaf_probabilities(class_counts)
    )
    bootstrap_sample = cells.repeat(cell_forest._bootstrap_counts(block, 0), axis=0)
    df = assembler("xy").transform(frame("x long, y long, z long", bootstrap_sample))
    expected = DecisionTreeClassifier(labelCol="z", maxDepth=4).fit(df)
    results = (model.transform(df) for model in (actual, expected))
    assert_same_rows(
        *(result.select("x", "y", *class_outputs(3)).distinct() for result in results)
    )


def test_bootstrap_samples_rows_rather_than_cells():
    cells = {"count": np.full(20_000, 50), DRAW: [7]}
    first, second = (cell_forest._bootstrap_counts(cells, tree) for tree in range(2))
    assert [first.mean(), first.var()] == approx([50, 50], rel=0.05)
    assert np.corrcoef(first, second)[0, 1] == approx(0, abs=0.03)


def test_trees_are_identical_across_partitionings_and_after_reload(
    bands, on_cells, other_cluster, monkeypatch, out
):
    monkeypatch.setattr(cell_forest, "CELLS_PER_TASK", 200)
    forest = Forest("z", "id", trees=3, max_depth=2)
    first = forest.fit(bands.coalesce(1))
    monkeypatch.setattr(cell_forest, "COUNTS_PER_PASS", 800)
    with other_cluster():
        second = out.save_and_reload(forest.fit(bands.repartition(11)))
    for name in ("columns", "thresholds", "chances"):
        assert np.array_equal(getattr(first, name), getattr(second, name))


def test_cell_based_accuracy_matches_row_based_across_forest_sizes(bands, monkeypatch):
    forests = [Forest("z", "id", trees=num_trees, max_depth=5) for num_trees in (3, 12)]
    expected = [
        score.mean_accuracy for score in cross_validate(forests, bands, "z", folds=2)
    ]
    monkeypatch.setattr(trees, "MIN_ROWS_FOR_CELLS", 1)
    actual = [
        score.mean_accuracy for score in cross_validate(forests, bands, "z", folds=2)
    ]
    assert actual == approx(expected, abs=0.015)


def test_handles_constant_features_missing_classes_and_null_keys(frame, on_cells):
    rows = [(None, [1.0, i % 2 / 1], 2 * (i % 2)) for i in range(200)]
    df = frame("id long, features array<double>, z int", rows)
    forest = Forest("z", "id", trees=2, max_depth=2)
    for row in (
        forest.fit(df).transform(df).select("z", *class_outputs(3)).distinct().collect()
    ):
        assert row.probabilities == approx(np.eye(3)[row.z])
    with pytest.raises(ValueError, match="class numbers"):
        forest.fit(df.withColumn("z", F.nullif("z", F.lit(0))))
