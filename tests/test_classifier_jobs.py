from __future__ import annotations

import numpy as np
import pandas as pd
from pytest import approx

from fitmill.plans import classification, regression, selection, tuning
from fitmill.sources.tables import PENGUIN_MEASURES, PENGUIN_SPECIES, WINE_MEASURES
from tests import brute_force
from tests.support import get_validated_probabilities, read_pandas, join_input_columns

BIRD = list(PENGUIN_MEASURES)
WINE = list(WINE_MEASURES)


def accuracies(result, candidate_col: str, label_col: str) -> pd.Series:
    """Return each candidate's reported accuracy after validating it against its predictions."""
    rows = result.toPandas()
    groups = rows.assign(is_right=rows[label_col] == rows.predicted).groupby(
        candidate_col
    )
    assert groups.size().nunique() == 1
    assert groups.accuracy.max().to_numpy() == approx(groups.is_right.mean().to_numpy())
    if "is_best" in rows:
        assert set(rows[rows.is_best][candidate_col]) == {
            groups.accuracy.max().idxmax()
        }
    return groups.accuracy.max()


def test_penguin_logistic_is_stratified_and_optimal(spark, tables, out):
    result = classification.penguin_species_logistic(spark, tables, output_dir=out.root)
    rows = join_input_columns(result, tables, "penguins", BIRD)
    by_species = rows.groupby("species").is_test
    assert (by_species.sum() - 0.3 * by_species.size()).abs().max() < 2
    expected = brute_force.multinomial_probabilities(
        rows[BIRD], rows.species, ~rows.is_test, 0.1
    )
    assert get_validated_probabilities(rows) == approx(expected, abs=2e-3)
    assert list(rows.species_name) == [
        PENGUIN_SPECIES[label] for label in rows.predicted
    ]

    test = rows[rows.is_test]
    aucs = [
        brute_force.pairwise_auc(
            test.species == k, get_validated_probabilities(test)[:, k]
        )
        for k in range(3)
    ]
    assert out.read("auc").first().mean_auc == approx(np.mean(aucs))
    assert out.read("summary").first().accuracy == approx(
        (test.species == test.predicted).mean()
    )


def test_penguin_svm_returns_calibrated_probabilities(spark, tables):
    rows = classification.penguin_species_svm(spark, tables).toPandas()
    test = rows[rows.is_test]
    assert (test.predicted == test.species).mean() >= 0.95
    assert (
        -np.log(
            get_validated_probabilities(test)[np.arange(len(test)), test.species]
        ).mean()
        <= 0.2
    )


def test_wine_classifier_matches_reference_on_seven_standardized_features(
    spark, tables
):
    rows = join_input_columns(
        classification.wine_variety_classifier(spark, tables), tables, "wines", WINE
    )
    assert len(rows) == len(
        read_pandas(tables, "wines").dropna(subset=[*WINE[:7], "variety"])
    )
    scaled = brute_force.standardize(rows[WINE[:7]], ~rows.is_test)
    expected = brute_force.multinomial_probabilities(
        scaled, rows.variety, ~rows.is_test, 1.0
    )
    assert get_validated_probabilities(rows) == approx(expected, abs=1e-3)


def test_gaussian_bayes_posteriors(spark, tables, out):
    result = classification.wine_gaussian_bayes(spark, tables, output_dir=out.root)
    rows = join_input_columns(result, tables, "wines", WINE)
    train = rows[~rows.is_test]
    test = rows[rows.is_test]
    scores = []
    for _, group in train.groupby("variety")[WINE]:
        variance = group.var(ddof=0) + 1e-9 * train[WINE].var(ddof=0).max()
        deviance = ((rows[WINE] - group.mean()) ** 2 / variance + np.log(variance)).sum(
            axis=1
        )
        scores.append(np.log(len(group)) - deviance / 2)
    assert get_validated_probabilities(rows) == approx(
        brute_force.softmax(np.column_stack(scores)), abs=1e-9
    )
    assert rows.is_test.mean() == approx(0.25, abs=0.03)
    assert out.read("summary").first().accuracy == approx(
        (test.variety == test.predicted).mean()
    )


def test_multinomial_bayes_posteriors(spark, tables):
    rows = join_input_columns(
        classification.wine_multinomial_bayes(spark, tables), tables, "wines", WINE
    )
    assert (rows[WINE] >= 0).all(axis=None)
    scores = [
        np.log(len(group))
        + rows[WINE] @ np.log((group.sum() + 1) / (group.sum().sum() + 13))
        for _, group in rows[~rows.is_test].groupby("variety")[WINE]
    ]
    assert get_validated_probabilities(rows) == approx(
        brute_force.softmax(np.column_stack(scores)), abs=1e-9
    )


def test_price_forest_meets_holdout_r2_threshold(spark, tables, out):
    rows = regression.home_unit_price_forest(
        spark, tables, output_dir=out.root
    ).toPandas()
    assert rows.price_per_unit.max() < 70
    assert rows.predicted.to_numpy() == approx(rows.predicted.round(2).to_numpy())
    test = rows[rows.is_test]
    r2 = 1 - (
        (test.predicted - test.price_per_unit) ** 2
    ).mean() / test.price_per_unit.var(ddof=0)
    assert out.read("summary").first().r2 == approx(r2) and r2 >= 0.8


def test_digit_svm_accuracy_drops_with_large_gamma(spark, tables):
    scores = accuracies(
        selection.digit_svm_comparison(spark, tables), "setting", "label"
    )
    assert scores[["linear", "rbf", "rbf_c10"]].min() >= 0.8
    assert scores[["rbf_gamma1", "rbf_gamma10"]].max() < 0.5


def test_both_forest_sizes_are_accurate(spark, tables):
    scores = accuracies(
        selection.forest_size_comparison(spark, tables), "tree_count", "species"
    )
    assert list(scores.index) == [10, 40] and scores.min() >= 0.93


def test_cross_validation_scores_every_fold_of_every_model_family(spark, tables):
    rows = (
        selection.model_cross_validation(spark, tables).toPandas().sort_values("fold")
    )
    class_counts = (
        read_pandas(tables, "penguins")
        .dropna()
        .query("species <= 2")
        .species.value_counts()
    )
    fold_sizes = [
        sum(n // 5 + (fold < n % 5) for n in class_counts) for fold in range(5)
    ]
    min_accuracies = {"logistic": 0.95, "tree": 0.9, "forest": 0.9, "svm": 0.9}
    for family, min_accuracy in min_accuracies.items():
        folds = rows[rows.family == family]
        assert list(folds.test_rows) == fold_sizes
        assert folds.mean_accuracy.to_numpy() == approx(
            (folds.correct / folds.test_rows).mean()
        )
        assert folds.mean_accuracy.min() >= min_accuracy


def test_grid_search_flags_best_params_per_model_family(spark, tables):
    rows = selection.model_family_grid_search(spark, tables).toPandas()
    assert len(rows) == 16
    assert rows.mean_accuracy.to_numpy() == approx(
        np.stack(rows.fold_accuracies).mean(axis=1)
    )
    assert sorted(rows.groupby("family").mean_accuracy.idxmax()) == list(
        rows.index[rows.is_best]
    )
    best_scores = rows[rows.is_best].set_index("family").mean_accuracy
    assert best_scores.pop("multinomial_bayes") >= 0.7 and best_scores.min() >= 0.9


def test_grid_search_over_batch_size_and_learning_rate(spark, tables, out):
    result = tuning.batch_and_rate_grid_search(spark, tables, output_dir=out.root)
    scores = accuracies(result, "trial", "species")
    assert scores.max() >= 0.93
    trials = out.read("trials").orderBy("trial").collect()
    grid = [(size, rate) for size in (16, 32, 64) for rate in (0.01, 0.1, 1.0)]
    assert [(trial.batch_size, trial.learning_rate) for trial in trials] == grid
    accuracy_by_run = {
        row.run_id: row.value for row in out.read("run_metrics").collect()
    }
    assert [accuracy_by_run[trial.run_id] for trial in trials] == list(scores)


def test_random_search_handles_large_learning_rates(spark, tables):
    scores = accuracies(
        tuning.random_parameter_search(spark, tables), "trial", "species"
    )
    assert list(scores.index) == [1, 2, 3, 4, 5, 6] and scores.max() >= 0.9


def test_bayesian_search_respects_search_space_bounds(spark, tables):
    result = tuning.bayesian_parameter_search(spark, tables, trials=5)
    scores = accuracies(result, "trial", "species")
    assert list(scores.index) == [1, 2, 3, 4, 5] and scores.max() >= 0.93
    assert result.where("learning_rate not between 0.1 and 0.5").isEmpty()
