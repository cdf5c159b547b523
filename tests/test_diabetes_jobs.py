from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from fitmill.models.linear import InsufficientClassesError
from fitmill.operators.registry import find_version, filter_versions
from fitmill.operators.sampling import random_holdout
from fitmill.plans import datasets, diabetes, scoring, workflows
from fitmill.sources.tables import DIABETES_FEATURES, read_table
from tests import brute_force
from tests.support import assert_same_rows, read_pandas, join_input_columns

FEATURES = list(DIABETES_FEATURES)


def read_complete_patients(data_dir: str) -> pd.DataFrame:
    return read_pandas(data_dir, "patients").dropna(subset=[*FEATURES, "diabetic"])


def validate_classifier_result(result, data_dir: str) -> pd.DataFrame:
    """Run the checks common to all diabetes classifiers and return the result with its features."""
    rows = join_input_columns(result, data_dir, "patients", FEATURES)
    assert sorted(rows.row_id) == sorted(read_complete_patients(data_dir).row_id)
    assert rows.is_test.mean() == approx(0.3, abs=0.03)
    assert (rows.predicted == (rows.probability > 0.5)).all()
    assert rows.groupby(FEATURES).probability.nunique().max() == 1
    return rows


def compute_test_metrics(rows: pd.DataFrame) -> dict[str, float]:
    test = rows[rows.is_test]
    return {
        "Accuracy": ((test.probability > 0.5) == test.diabetic).mean(),
        "AUC": brute_force.pairwise_auc(test.diabetic, test.probability),
    }


def read_logged_metrics(out) -> dict[str, float]:
    return {row.metric: row.value for row in out.read("run_metrics").collect()}


def get_latest_model(out):
    return find_version(out.read("registrations"), "model", "diabetes_model")


def count_model_versions(records) -> int:
    return filter_versions(records, "model", "diabetes_model").count()


def test_logistic_training_converges_and_registers_model(spark, tables, out):
    rows = validate_classifier_result(
        diabetes.diabetes_logistic_training(spark, tables, output_dir=out.root), tables
    )
    expected = brute_force.logistic_probabilities(
        rows[FEATURES], rows.diabetic, ~rows.is_test, 0.01
    )
    assert rows.probability.to_numpy() == approx(expected, abs=1e-4)

    metrics = compute_test_metrics(rows)
    assert read_logged_metrics(out) == approx({"Regularization Rate": 0.01, **metrics})
    assert (
        out.read("confusion_matrix").toPandas().example_count.sum()
        == rows.is_test.sum()
    )
    assert out.read("class_report").count() == 5
    curve = out.read("roc_curve").toPandas().sort_values("point_index")
    assert np.trapezoid(curve.tpr, curve.fpr) == approx(metrics["AUC"])

    record = get_latest_model(out)
    assert {name: float(value) for name, value in record.properties.items()} == approx(
        metrics
    )
    assert scoring.get_diabetes_weights(out.read("registrations")) == record.weights[0]
    assert PipelineModel.load(record.path).stages[-1].intercept == record.weights[0][0]


def test_logistic_matches_reference_on_preprocessed_features(spark, tables):
    rows = validate_classifier_result(
        diabetes.diabetes_prepared_logistic(spark, tables), tables
    )
    age_one_hot = rows.age.to_numpy()[:, None] == np.unique(rows.age[~rows.is_test])
    features = np.hstack(
        [brute_force.standardize(rows[FEATURES[:7]], ~rows.is_test), age_one_hot]
    )
    expected = brute_force.logistic_probabilities(
        features, rows.diabetic, ~rows.is_test, 0.01
    )
    assert np.abs(rows.probability - expected).mean() < 0.002


def test_forest_learns_nonlinear_patterns(spark, tables, out):
    rows = validate_classifier_result(
        diabetes.diabetes_forest_training(spark, tables, output_dir=out.root), tables
    )
    metrics = compute_test_metrics(rows)
    assert metrics["Accuracy"] >= 0.91 and metrics["AUC"] >= 0.97
    assert out.read("auc").first().auc == approx(metrics["AUC"])


def test_training_from_files_uses_complete_records_from_one_folder(spark, tables, out):
    rows = diabetes.diabetes_training_from_files(
        spark, tables, output_dir=out.root
    ).toPandas()
    assert rows.path.str.fullmatch(r"diabetes-data/[^/]*\.csv").all()
    ingested_df = datasets.diabetes_dataset_ingest(
        spark, tables, paths=["diabetes-data/*.csv"]
    )
    assert (
        len(rows) >= ingested_df.dropna(subset=[*FEATURES, "diabetic"]).count() > 1000
    )

    features = np.stack(rows.features)
    expected = brute_force.logistic_probabilities(
        features, rows.diabetic, ~rows.is_test, 0.1
    )
    assert rows.probability.to_numpy() == approx(expected, abs=1e-4)
    assert read_logged_metrics(out) == approx(
        {"Regularization Rate": 0.1, **compute_test_metrics(rows)}
    )


def test_training_from_dataset_records_lineage_and_is_reproducible(spark, tables, out):
    def train(**options):
        job = diabetes.diabetes_training_from_dataset
        return job(spark, tables, output_dir=out.root, **options).first()

    first = train()
    latest = train()
    pinned = train(dataset_version=1)
    assert latest == approx((first.model_version + 1, *first[1:]))
    assert pinned == approx((first.model_version + 2, *first[1:]))
    assert [get_latest_model(out).tags["data"]] == out.versions("screenings")

    complete_df = out.read("screenings").dropna(subset=[*FEATURES, "diabetic"])
    rows = random_holdout(complete_df, FEATURES).toPandas()
    expected = brute_force.logistic_probabilities(
        rows[FEATURES], rows.diabetic, ~rows.is_test, 0.1
    )
    metrics = compute_test_metrics(rows.assign(probability=expected))
    assert {"Accuracy": first.accuracy, "AUC": first.auc} == approx(metrics, abs=1e-4)


def test_sweep_registers_trial_with_best_auc(spark, small_tables, out):
    rates = (1000.0, 0.001, 0.001)
    result = diabetes.regularization_sweep(
        spark, small_tables, rates=rates, output_dir=out.root
    )
    trials = dict(list(result.toPandas().sort_values("row_id").groupby("trial")))
    patients = read_complete_patients(small_tables).sort_values("row_id")
    for trial_id, trial in trials.items():
        is_test = patients.row_id.isin(trial.row_id).to_numpy()
        expected = brute_force.logistic_probabilities(
            patients[FEATURES], patients.diabetic, ~is_test, rates[trial_id - 1]
        )
        assert trial.probability.to_numpy() == approx(expected[is_test], abs=1e-3)
        reported_metrics = {
            "Accuracy": trial.accuracy.iloc[0],
            "AUC": trial.auc.iloc[0],
        }
        assert reported_metrics == approx(
            compute_test_metrics(trial.assign(is_test=True))
        )

    best_trial_id = max(trials, key=lambda trial_id: trials[trial_id].auc.iloc[0])
    assert [trial_id for trial_id, trial in trials.items() if trial.is_best.all()] == [
        best_trial_id
    ]
    best_trial = out.read("ranked_trials").where("trial_rank = 1").first()
    assert best_trial.trial == best_trial_id
    assert get_latest_model(out).run_id == best_trial.run_id
    assert len(list(Path(out.path("trial_models")).iterdir())) == len(rates)


def test_tree_is_trained_and_registered_once_unless_forced(spark, tables, out):
    def run(**options):
        return workflows.diabetes_tree_train_register(
            spark, tables, output_dir=out.root, **options
        )

    initial_count = count_model_versions(read_table(spark, tables, "registrations"))
    rows = validate_classifier_result(run(), tables)
    metrics = compute_test_metrics(rows)
    assert metrics["Accuracy"] >= 0.87 and metrics["AUC"] >= 0.87
    assert read_logged_metrics(out) == approx(metrics)
    leaf_positive_rates = rows[~rows.is_test].groupby("probability").diabetic.mean()
    assert leaf_positive_rates.to_numpy() == approx(
        leaf_positive_rates.index.to_numpy()
    )

    assert (
        set(rows.model_version) == {initial_count + 1} == {run().first().model_version}
    )
    assert out.read("run_metrics").select("run_id").distinct().count() == 1
    assert run(force=True).first().model_version == initial_count + 2
    assert count_model_versions(out.read("registrations")) == initial_count + 2


def test_intermediate_text_output_preserves_coefficients_and_is_reused(
    spark, small_tables, out
):
    terms_df = workflows.diabetes_prepare_then_train(
        spark, small_tables, output_dir=out.root
    )
    patients = read_complete_patients(small_tables)
    expected = brute_force.fit_logistic_weights(
        patients[FEATURES], patients.diabetic, 0.1
    )
    assert [row.term for row in terms_df.collect()] == ["intercept", *FEATURES]
    assert [row.coefficient for row in terms_df.collect()] == approx(expected, rel=1e-9)
    assert terms_df.first().training_rows == len(patients)

    non_diabetic_df = read_table(spark, small_tables, "patients").where("diabetic = 0")
    assert_same_rows(
        workflows.prepare_then_train(non_diabetic_df, out.root, 0.1), terms_df
    )
    with pytest.raises(InsufficientClassesError):
        workflows.prepare_then_train(non_diabetic_df, out.root, force=True)


def test_batch_scoring_covers_holdout_and_unlabelled_screenings(spark, tables, out):
    rows = workflows.train_register_batch_score(
        spark, tables, output_dir=out.root
    ).toPandas()
    complete_rows = read_pandas(tables, "patients").dropna(subset=FEATURES)
    assert rows.row_id.is_unique
    assert rows.diabetic.isna().sum() == complete_rows.diabetic.isna().sum() > 0
    labelled_rows = rows.dropna()
    assert len(labelled_rows) / complete_rows.diabetic.count() == approx(0.3, abs=0.03)
    assert (labelled_rows.prediction == labelled_rows.diabetic).mean() >= 0.87
    lines = {row.value for row in spark.read.text(out.latest("results")).collect()}
    assert lines == {f"{row.row_id}: {row.prediction}" for row in rows.itertuples()}


def test_serving_returns_predictions_in_row_order_per_request(spark, tables, out):
    responses = workflows.train_register_serve(
        spark, tables, output_dir=out.root
    ).toPandas()
    requests = read_pandas(tables, "score_requests")
    assert sorted(responses.request_id) == sorted(set(requests.request_id))
    assert (
        responses.is_valid == responses.reply.notna()
    ).all() and not responses.is_valid.all()

    tree = PipelineModel.load(get_latest_model(out).path)
    rows = tree.transform(scoring.request_feature_columns(spark, tables))
    rows = (
        rows.orderBy("request_id", "row_index")
        .select(*FEATURES, "prediction")
        .toPandas()
    )
    predictions = (
        responses.dropna().sort_values("request_id").reply.map(json.loads).explode()
    )
    assert list(predictions) == [
        ["not-diabetic", "diabetic"][int(label)] for label in rows.prediction
    ]
    patients = read_complete_patients(tables)
    weights = brute_force.fit_logistic_weights(
        patients[FEATURES], patients.diabetic, 0.01
    )
    assert (
        (brute_force.add_intercept(rows[FEATURES]) @ weights > 0) == rows.prediction
    ).mean() >= 0.75


def test_export_preserves_values_and_replaces_files(spark, small_tables, out):
    for _ in range(2):
        lines = datasets.batch_input_export(
            spark, small_tables, output_dir=out.root
        ).collect()
    complete_rows = read_pandas(small_tables, "patients")[FEATURES].dropna()
    assert sorted(line.features for line in lines) == sorted(
        complete_rows.to_numpy().tolist()
    )
    assert all(line.file_name.endswith(".csv") for line in lines)
    assert spark.read.text(out.latest("batch-data")).first().value.count(", ") == 7
    record = find_version(out.read("registrations"), "dataset", "batch-data", version=2)
    assert record.path == out.latest("batch-data")
