from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from fitmill.operators.serving import (
    Signature,
    ModelLoadError,
    predict,
    load_registered_model,
)
from fitmill.plans import diabetes, scoring, serving, workflows
from fitmill.sources.tables import DIABETES_FEATURES, read_table
from fitmill.training_sets import screenings
from tests import brute_force
from tests.support import add_rows, assert_rows, assert_same_rows, read_pandas

FEATURES = list(DIABETES_FEATURES)


def add_versions(data_dir, *versions: dict) -> str:
    defaults = {"kind": "model", "name": "m", "registered_at": datetime(2025, 1, 1)}
    records = (
        {"record_id": i, **defaults, **version} for i, version in enumerate(versions)
    )
    return add_rows(data_dir, "registrations", records)


def test_pinned_and_latest_versions_are_served_without_registering(spark, tables, out):
    result = serving.registered_model_serving(spark, tables, output_dir=out.root)
    scored = result.join(
        scoring.request_feature_columns(spark, tables), ["request_id", "row_index"]
    )
    scored = scored.toPandas().sort_values(["request_id", "row_index"])
    pinned, latest = (
        scored[scored.selector == selector] for selector in ("pinned", "latest")
    )
    registrations = read_pandas(tables, "registrations")
    num_existing = len(
        registrations.query("kind == 'model' and name == 'diabetes_model'")
    )
    assert (set(pinned.version), set(latest.version)) == (
        {num_existing + 1},
        {num_existing + 2},
    )
    assert (pinned.class_name.to_numpy() == latest.class_name.to_numpy()).mean() >= 0.75

    patients = read_pandas(tables, "patients").dropna(subset=[*FEATURES, "diabetic"])
    combined = pd.concat([patients, pinned], ignore_index=True)
    is_train = combined.diabetic.notna()
    age_one_hot = combined.age.to_numpy()[:, None] == np.unique(patients.age)
    features = np.hstack(
        [brute_force.standardize(combined[FEATURES[:7]], is_train), age_one_hot]
    )
    expected = brute_force.logistic_probabilities(
        features, combined.diabetic, is_train, 0.01
    )
    assert np.abs(combined.probability - expected).mean() < 0.005

    served_df = serving.serve_requests(spark, tables, registry_dir=out.root)
    cols = ["request_id", "row_index", "class_name"]
    assert_same_rows(
        served_df.select(*cols), result.where("selector = 'latest'").select(*cols)
    )
    assert out.read("registrations").count() == len(registrations) + 2


@pytest.mark.parametrize(
    "job", [diabetes.diabetes_logistic_training, workflows.diabetes_tree_train_register]
)
def test_serving_predictions_match_training_predictions(spark, small_tables, out, job):
    expected = job(spark, small_tables, output_dir=out.root).select(
        "row_id", "probability"
    )
    signature = serving.SIGNATURES["diabetes_model"]
    model = load_registered_model(
        out.read("registrations"), "diabetes_model", signature
    )
    served_df = predict(model, screenings(spark, small_tables), signature)
    assert_same_rows(
        served_df.selectExpr("row_id", "probabilities[1] AS probability"), expected
    )


def test_serve_folder_scores_each_line_with_registered_weights(spark, tmp_path):
    data_dir = add_versions(
        tmp_path, {"weights": [[1.0, 2.0]]}, {"weights": [[0, 1], [0, -1.0]]}
    )
    files = {"in/a.csv": b"3\r\n-1\r\n", "in/x/b.csv": b"three", "out/c.csv": b"1"}
    add_rows(
        tmp_path, "stored_files", [{"path": p, "content": c} for p, c in files.items()]
    )

    def serve(**options):
        return serving.serve_folder(spark, data_dir, folder="in", model="m", **options)

    expected = [("in/a.csv", 0, 7.0), ("in/a.csv", 1, -1.0), ("in/x/b.csv", 0, None)]
    assert_rows(serve(version=1, signature=(["x"],)), expected)
    classes_df = serve(signature=(["x"], ["up", "down"])).select(
        "line_index", "class_name"
    )
    assert_rows(classes_df, [(0, "up"), (1, "down"), (0, None)])


@pytest.mark.parametrize(
    ("name", "version", "error", "message"),
    [
        ("other", None, LookupError, "no usable version of model 'other'"),
        ("m", 4, LookupError, "no version 4"),
        ("m", 1, ModelLoadError, "do not fit"),
        ("m", None, ModelLoadError, "latest version of 'm' cannot be loaded from"),
        ("m", 3, ModelLoadError, "neither weights nor a saved model"),
    ],
)
def test_loading_unknown_or_invalid_version_raises(
    spark, tmp_path, name, version, error, message
):
    data_dir = add_versions(
        tmp_path, {"weights": [[1.0, None]]}, {"path": f"{tmp_path}/gone"}, {}
    )
    records = read_table(spark, data_dir, "registrations")
    with pytest.raises(error, match=message):
        load_registered_model(records, name, Signature("x"), version)
