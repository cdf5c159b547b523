"""Jobs that compare model families and hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.models.bayes import GaussianBayes, MultinomialBayes
from fitmill.models.linear import Logistic
from fitmill.models.preparation import assembler
from fitmill.models.svm import MAX_PASSES, Svm, fit_svms
from fitmill.models.trees import Forest, Tree
from fitmill.models.validation import (
    FoldScores,
    compare_on_holdout,
    cross_validate,
    best_score_index,
    lookup_by_candidate,
)
from fitmill.operators.cleaning import rescale
from fitmill.operators.sampling import assign_folds, random_holdout
from fitmill.session import run_concurrently, create_local_dataframe
from fitmill.sources.tables import PENGUIN_MEASURES, PENGUIN_SPECIES
from fitmill.training_sets import (
    DIGITS,
    PENGUIN_DIVISORS,
    read_digits,
    get_test_split,
    penguins,
    get_training_split,
)

SVM_SETTINGS = {
    "linear": {"kernel": "linear"},
    "rbf": {},
    "rbf_c10": {"cost": 10.0},
    "rbf_gamma1": {"gamma": 1.0},
    "rbf_gamma10": {"gamma": 10.0},
}

_NUM_CLASSES = len(PENGUIN_SPECIES)
_svm = partial(Svm, "species", "penguin_id", _NUM_CLASSES)
_forest = partial(Forest, "species", "penguin_id")
_tree = partial(Tree, "species", "penguin_id")
_logistic = partial(Logistic, "species", multinomial=True, tolerance=1e-5)


def digit_svm_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    landmarks: int = 256,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Compare five SVM classifiers of handwritten digits on the same 20% holdout set."""
    df = random_holdout(read_digits(spark, data_dir), "image_id", test_share=0.2)
    estimators = [
        Svm(
            "label",
            "image_id",
            DIGITS,
            landmarks=landmarks,
            max_passes=max_passes,
            **params,
        )
        for params in SVM_SETTINGS.values()
    ]
    models = fit_svms(estimators, get_training_split(df))
    scored, accuracies = compare_on_holdout(
        models, get_test_split(df), "image_id", "label"
    )
    return scored.select(
        lookup_by_candidate(SVM_SETTINGS, "string").alias("setting"),
        "image_id",
        "label",
        "predicted",
        lookup_by_candidate(accuracies, "double").alias("accuracy"),
    )


def forest_size_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    sizes: Sequence[int] = (10, 40),
    max_depth: int = 8,
) -> DataFrame:
    """Compare random forests with different tree counts on the same 20% penguin holdout set."""
    features_df = assembler(PENGUIN_MEASURES).transform(penguins(spark, data_dir))
    df = random_holdout(features_df, "penguin_id", test_share=0.2)
    forests = [_forest(trees=size, max_depth=max_depth) for size in sizes]
    models = run_concurrently(
        spark, [partial(forest.fit, get_training_split(df)) for forest in forests]
    )
    scored, accuracies = compare_on_holdout(
        models, get_test_split(df), "penguin_id", "species"
    )
    return scored.select(
        lookup_by_candidate(sizes, "int").alias("tree_count"),
        "penguin_id",
        "species",
        "predicted",
        lookup_by_candidate(accuracies, "double").alias("accuracy"),
    )


def model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    max_depth: int = 8,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Evaluate four classifier families on each stratified fold of the penguin dataset."""
    families = {
        "forest": _forest(max_depth=max_depth),
        "logistic": _logistic(),
        "tree": _tree(max_depth=max_depth),
        "svm": _svm(max_passes=max_passes),
    }
    scores = _cross_validate(list(families.values()), penguins(spark, data_dir), folds)
    rows = [
        (family, fold, *fold_metrics, score.mean_accuracy)
        for family, score in zip(families, scores)
        for fold, fold_metrics in enumerate(
            zip(score.test_rows, score.correct, score.accuracies)
        )
    ]
    schema = """family string, fold int, test_rows bigint, correct bigint, accuracy double,
        mean_accuracy double"""
    return create_local_dataframe(spark, rows, schema)


def model_family_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    folds: int = 5,
    max_depth: int = 8,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Cross-validate parameter grids for six model families and flag each family's best result."""
    svm = partial(_svm, gamma=0.25, max_passes=max_passes)
    forest, tree = (partial(family, max_depth=max_depth) for family in (_forest, _tree))
    grids = {
        "svm": {
            f"C={cost},kernel={kernel}": svm(kernel=kernel, cost=cost)
            for cost in (1, 10, 20)
            for kernel in ("rbf", "linear")
        },
        "forest": {f"trees={trees}": forest(trees=trees) for trees in (2, 10, 20)},
        "logistic": {f"C={cost}": _logistic(rate=1 / cost) for cost in (1, 8, 40)},
        "tree": {
            f"criterion={name}": tree(criterion=name) for name in ("gini", "entropy")
        },
        "gaussian_bayes": {
            "": GaussianBayes(PENGUIN_MEASURES, "species", _NUM_CLASSES)
        },
        "multinomial_bayes": {
            "": MultinomialBayes(PENGUIN_MEASURES, "species", _NUM_CLASSES)
        },
    }
    candidates = [candidate for grid in grids.values() for candidate in grid.values()]
    non_negative_df = penguins(spark, data_dir).filter(F.least(*PENGUIN_MEASURES) >= 0)
    results = iter(_cross_validate(candidates, non_negative_df, folds))
    rows = []
    for family, grid in grids.items():
        scores = [next(results) for _ in grid]
        best_index = best_score_index([score.mean_accuracy for score in scores])
        rows += [
            (family, params, score.accuracies, score.mean_accuracy, i == best_index)
            for i, (params, score) in enumerate(zip(grid, scores))
        ]
    schema = """family string, params string, fold_accuracies array<double>, mean_accuracy double,
        is_best boolean"""
    return create_local_dataframe(spark, rows, schema)


def _cross_validate(
    candidates: Sequence[Estimator], df: DataFrame, folds: int
) -> list[FoldScores]:
    folds_df = assign_folds(
        rescale(df, PENGUIN_DIVISORS), "penguin_id", folds, stratify="species"
    )
    features_df = assembler(PENGUIN_MEASURES).transform(folds_df)
    return cross_validate(candidates, features_df, "species", folds)
