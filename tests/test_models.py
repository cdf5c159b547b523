from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from pytest import approx

from fitmill.models import search, shares, trees
from fitmill.models.base import class_outputs
from fitmill.models.bayes import GaussianBayes, MultinomialBayes
from fitmill.models.linear import GroupedLeastSquares, Logistic
from fitmill.models.preparation import Preparation, assembler
from fitmill.models.svm import CalibratedSvm, Svm, fit_svms, fit_svms_by_fold
from fitmill.models.trees import Forest, TruncatedForestModel, RegressionForest, Tree
from fitmill.models.validation import cross_validate
from fitmill.operators.encoding import category_code, vocabulary, with_label_codes
from fitmill.plans.features import town_encodings
from tests.brute_force import add_intercept
from tests.support import add_rows, assert_rows, assert_same_rows


@pytest.fixture
def rings(frame):
    """Three classes arranged in concentric rings, so they are not linearly separable."""
    rng = np.random.default_rng(0)
    angles = rng.uniform(0, 7, 900)
    labels = np.arange(900) % 3
    x, y = (1 + labels + rng.normal(0, 0.1, 900)) * [np.cos(angles), np.sin(angles)]
    rows = zip(range(900), x, y, labels, np.arange(900) % 2)
    return assembler("xy").transform(
        frame("id long, x double, y double, z long, fold long", rows)
    )


def test_preparation_with_constant_missing_and_unseen_values(frame):
    schema = "id int, flat double, gone double, x double, size int, extra int"
    train_df = frame(schema, [(1, 0.1, nan, 1.0, 10, 5), (2, 0.1, None, 3.0, 2, 6)] * 3)
    test_df = frame(schema, [(3, 1.1, 7.0, 4.0, 10, 8), (4, 0.1, 7.0, inf, 3, 9)])
    columns = {"standardize": ["flat", "gone"], "min_max": ["x"], "one_hot": ["size"]}

    def preprocess(**options):
        return test_df.select(Preparation(**columns, **options).fit(train_df).values())

    expected = [[1.0, None, 1.5, 0.0, 1.0], [0.0, None, None, 0.0, 0.0]]
    assert_rows(preprocess(), zip(expected))
    passthrough_df = preprocess(remainder="passthrough", ignore=["id"])
    assert_rows(passthrough_df, zip([expected[0] + [8.0], expected[1] + [9.0]]))
    with pytest.raises(PySparkException, match="unseen category of size: 3"):
        preprocess(unseen="error").collect()
    with pytest.raises(ValueError, match="no training rows"):
        Preparation(**columns).fit(train_df.limit(0))


def test_vocabulary_over_limit_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 10 distinct values of id"):
        vocabulary(spark.range(11), "id", limit=10)


def test_label_encoding_has_no_cardinality_limit(spark):
    labels_df = spark.range(60_000).withColumn(
        "label", F.nullif(F.col("id") * 2, F.lit(0))
    )
    encoded_df = with_label_codes(labels_df, "label", "code", "id")
    assert encoded_df.filter("code <=> nullif(id - 1, -1)").count() == 60_000


def test_category_code_binary_search_on_large_vocabulary(spark):
    codes_df = spark.range(-1, 1001).select(
        "id", category_code("id", range(0, 1000, 2))
    )
    assert_rows(
        codes_df, [(i, None if i % 2 or i == 1000 else i // 2) for i in range(-1, 1001)]
    )


def test_dummy_columns_have_unique_names_and_configurable_baseline(
    spark, tmp_path, out
):
    homes = [
        {"sale_id": i, "town": town} for i, town in enumerate(["A.b", "a b", "c", None])
    ]
    data_dir = add_rows(tmp_path, "homes", homes)
    result = town_encodings(spark, data_dir, baseline="c", output_dir=out.root)
    assert [row.dummies for row in result.collect()] == [[1, 0], [0, 1], [0, 0], [0, 0]]
    dummies_df = out.read("town_dummies").select("town_0_a_b", "town_1_a_b")
    assert_rows(dummies_df, [(1, 0), (0, 1), (0, 0), (0, 0)])


def test_grouped_least_squares_matches_dummy_variable_regression(frame):
    rng = np.random.default_rng(0)
    (a, b, noise), group = rng.normal(size=(3, 200)), np.append(
        rng.integers(0, 9, 199), 9
    )
    label = 2 * a - b + group**2 + noise
    schema = "id long, a double, b double, g long, y double"
    df = frame(schema, zip(range(200), a, b, group, label))
    model = GroupedLeastSquares.fit(df, ["a", "b"], "g", "y")
    design = np.column_stack([a, b, np.eye(10)[group]])
    fitted = design @ np.linalg.lstsq(design, label)[0]
    assert_rows(model.predict(df, "id").select("id", "predicted"), enumerate(fitted))
    assert model.r2 == approx(1 - ((label - fitted) ** 2).mean() / label.var())


@pytest.mark.parametrize(
    "estimator",
    [
        GaussianBayes("xy", "z", 4),
        MultinomialBayes("xy", "z", 4),
        Logistic("z", multinomial=True),
        Tree("z", "id"),
        CalibratedSvm(Svm("z", "id", 4)),
    ],
    ids=lambda estimator: type(estimator).__name__,
)
def test_empty_classes_keep_their_index_after_save_and_reload(frame, out, estimator):
    data = [(i, 9.0 * (i % 2), 9.0 - 9 * (i % 2), 2 * (i % 2)) for i in range(40)]
    df = frame("id long, x double, y double, z int", data)
    model = Pipeline(stages=[assembler("xy"), estimator]).fit(df)
    reloaded = out.save_and_reload(model)
    scored, rescored = (
        m.transform(df).select("z", *class_outputs(4)) for m in (model, reloaded)
    )
    assert_same_rows(scored, rescored)
    for row in scored.distinct().collect():
        assert row.probabilities == approx(np.eye(4)[row.z], abs=0.05)


def test_logistic_logs_non_convergence(rings, caplog):
    Logistic("z", multinomial=True).fit(rings)
    assert "not converged" not in caplog.text
    Logistic("z", multinomial=True, max_iterations=1).fit(rings)
    assert "not converged" in caplog.text


def test_svm_logs_non_convergence(rings, caplog):
    Svm("z", "id", 3, "linear").fit(rings)
    assert "not converged" not in caplog.text
    Svm("z", "id", 3, max_passes=2).fit(rings)
    assert "not converged in 2 passes" in caplog.text


def test_only_kernel_svm_separates_rings(rings):
    kernel, linear = fit_svms(
        [Svm("z", "id", 3, cost=10), Svm("z", "id", 3, "linear")], rings
    )
    assert kernel.transform(rings).filter("prediction = z").count() > 880
    assert linear.transform(rings).filter("prediction = z").count() < 600


def test_linear_svm_converges_to_optimum(frame):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(300, 2)) * [1, 100]
    labels = (points[:, 0] + rng.normal(size=300) > 0.5).astype(int)
    df = frame(
        "id long, features array<double>, z long", zip(range(300), points, labels)
    )
    svm = Svm("z", "id", 2, "linear", cost=0.1, tolerance=1e-12)
    weights = svm.fit(df).weights[:, 1]
    signs = 2 * labels - 1
    alphas = np.clip(1.5 - signs * (add_intercept(points) @ weights), 0, 1)
    assert 0.1 * add_intercept(points).T @ (signs * alphas) == approx(
        [0, *weights[1:]], abs=1e-4
    )


def test_svm_excludes_held_out_fold_from_training(rings):
    svm = Svm("z", "id", 3, landmarks=20, tolerance=1e-9, max_passes=60)
    ((fold_model,),) = fit_svms_by_fold([svm], rings, "fold", [1])
    reference_model = svm.fit(rings.filter("fold = 0"))
    assert fold_model.gamma == approx(reference_model.gamma)
    assert np.array_equal(fold_model.landmarks, reference_model.landmarks)
    assert fold_model.weights == approx(reference_model.weights, abs=1e-3)


def test_cross_validation_excludes_empty_fold_from_mean(rings):
    for score in cross_validate(
        [Tree("z", "id"), Svm("z", "id", 3)], rings, "z", folds=3
    ):
        assert score.test_rows == [450, 450, 0] and score.accuracies[2] is None
        assert score.mean_accuracy == approx(sum(score.correct) / 900)
        assert score.mean_accuracy > 0.85


@pytest.mark.parametrize("kind", [Forest, RegressionForest])
def test_forest_is_independent_of_partitioning_and_cluster(
    rings, other_cluster, monkeypatch, kind
):
    monkeypatch.setattr(trees, "MAX_TASK_ROWS", 200)
    forest = kind("z", "id", trees=5, max_depth=4)
    first = forest.fit(rings.coalesce(1))
    with other_cluster():
        second = forest.fit(rings.repartition(40))
    assert first.toDebugString.split("\n")[1:] == second.toDebugString.split("\n")[1:]


def test_truncated_forest_matches_first_tree_and_full_forest(rings):
    forest = Forest("z", "id", trees=3, max_depth=4).fit(rings)
    for num_trees, model in [(1, forest.trees[0]), (3, forest)]:
        scored = TruncatedForestModel(forest, num_trees).transform(
            rings
        ), model.transform(rings)
        assert_same_rows(*(df.select("id", *class_outputs(3)) for df in scored))


def test_bayes_fit_subsets_matches_separate_fits(rings):
    bayes = GaussianBayes("xy", "z", 3)
    subsets = [F.col("fold") == 0, F.col("z") > 0]
    for subset, model in zip(subsets, bayes.fit_subsets(rings, subsets)):
        assert np.array(model.weights) == approx(
            np.array(bayes.fit(rings.filter(subset)).weights)
        )


@pytest.mark.parametrize("mix_into", [None, 12])
def test_block_dataset_supports_tree_reduce_and_recomputation(
    spark, monkeypatch, mix_into
):
    monkeypatch.setattr(shares, "MAX_SHARE_ROWS", 10_000)
    monkeypatch.setattr(shares, "MERGE_FAN_IN", 3)
    df = spark.range(300_000, numPartitions=20).withColumn(
        "features", F.array(F.col("id") / 1)
    )
    with shares.Shares.of(df, "id", mix_into=mix_into) as dataset:

        def collect_blocks() -> list:
            blocks = dataset.reduce(
                lambda block: [block["features"][:, 0].tolist()], list.__add__
            )
            return sorted(blocks)

        before = collect_blocks()
        dataset.packed.unpersist(blocking=True)
        assert collect_blocks() == before
    assert max(map(len, before)) <= 10_000 and sorted(sum(before, [])) == list(
        range(300_000)
    )


@pytest.fixture
def wide_rows(spark):
    """64 MB of features in each of three partitions."""
    df = spark.range(24_000, numPartitions=3)
    return df.withColumn("features", F.array_repeat(F.col("id") / 1, 1000))


def test_reduce_covers_all_wide_rows_in_bounded_blocks(wide_rows, other_cluster):
    def describe_block(block: shares.Block) -> list:
        return [(block["features"].nbytes, block["features"][:, -1].tolist())]

    with other_cluster(), shares.Shares.of(wide_rows, "id") as dataset:
        sizes, values = zip(*dataset.reduce(describe_block, list.__add__))
    assert max(sizes) <= 8 << 20 and sorted(sum(values, [])) == list(range(24_000))


def test_shuffled_blocks_of_wide_rows_are_not_split(wide_rows):
    with shares.Shares.of(wide_rows.filter("id < 6000"), "id", mix_into=2) as dataset:
        assert dataset.reduce(lambda block: [1, len(block["features"])]) == [2, 6000]


def test_wide_rows_are_scored_in_bounded_batches(wide_rows):
    def describe_batch(features: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [features[:, -1], ids, np.full(len(ids), features.nbytes)]
        )

    df = wide_rows.withColumn(
        "seen", shares.map_features(wide_rows, describe_batch, "id")
    )
    count, nbytes = df.selectExpr(
        "count_if(seen[0] = id and seen[1] = id)", "max(seen[2])"
    ).head()
    assert count == 24_000 and nbytes <= 8 << 20


def test_random_trials_follow_their_distributions():
    space = {"size": search.Choice((16, 32, 64)), "rate": search.Normal(0, 3, above=0)}
    trials = search.random_trials(space, 3000)
    assert (
        trials[:6]
        == search.random_trials(space, 6)
        != search.random_trials(space, 6, seed=1)
    )
    sizes, rates = np.array([list(trial.values()) for trial in trials]).T
    assert np.unique(sizes, return_counts=True)[1] == approx([1000] * 3, rel=0.1)
    assert rates.min() > 0 and rates.mean() == approx(3 * np.sqrt(2 / np.pi), rel=0.05)
    with pytest.raises(ValueError, match="is empty"):
        search.Uniform(0.5, 0.1)


def test_bayesian_trials_converge_to_maximum():
    def objective(trials):
        return [-abs(trial["x"] - 0.7) - (trial["size"] != 16) / 4 for trial in trials]

    space = {"size": search.Choice((16, 32, 64)), "x": search.Uniform(0, 1)}
    scores = objective(search.bayesian_trials(space, objective, 14, wave=2))
    assert len(scores) == 14 and max(scores) > -0.03
    assert (
        np.mean(scores[8:]) > np.mean(objective(search.random_trials(space, 100))) / 2
    )
