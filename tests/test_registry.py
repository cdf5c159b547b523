from __future__ import annotations

from datetime import datetime

import pytest

from fitmill.operators import registry, runs
from fitmill.plans import experiments
from fitmill.sources import merged_table
from fitmill.sources.merged_table import MergedTable
from fitmill.sources.tables import SCHEMAS, read_table
from tests.support import add_rows, assert_rows, assert_same_rows


def test_versions_are_independent_of_load_order(spark, tables, out):
    records = read_table(spark, tables, "registrations")
    table = registry.version_table(out)
    assert table.read().isEmpty()
    for predicate in ("record_id > 200", "record_id = 7", "false", "record_id <= 250"):
        registry.merge_versions(table, records.filter(predicate))
    assert_same_rows(table.read(), registry.assign_versions(records))
    assert registry.find_version(table.read(), "model", "diabetes_model").is_latest
    assert (
        registry.find_version(table.read(), "model", "diabetes_model", 2).version == 2
    )


def test_merge_writes_only_new_and_superseded_records(spark, tables, out):
    records = read_table(spark, tables, "registrations")
    table = registry.version_table(out)
    latest_id = registry.find_version(records, "model", "diabetes_model").record_id
    for predicate in (f"record_id != {latest_id}", "true", "true"):
        registry.merge_versions(table, records.filter(predicate))
    assert_rows(out.read("versions/load-1").select("is_latest"), [(False,), (True,)])
    assert out.read("versions/load-2").isEmpty()


def test_tiered_compaction_keeps_highest_ranked_row_per_key(frame, out, monkeypatch):
    monkeypatch.setattr(merged_table, "LOADS_PER_COMPACTION", 2)
    table = MergedTable(
        out, "best", "id int, mark int, load int", key=["id"], rank=["mark"]
    )
    for load_id, score in enumerate([5, 9, 2, 9, 1, 0, 3]):
        table.merge(
            frame(table.schema, [(-1, score, load_id), (load_id, 0, load_id)]).coalesce(
                1
            )
        )
    assert_rows(
        table.read(), [(-1, 9, 3), *((load_id, 0, load_id) for load_id in range(7))]
    )
    assert (table.loads(), len(table.read().inputFiles())) == (7, 3)


def test_uncommitted_merge_is_not_visible_to_readers(frame, out):
    table = MergedTable(out, "ids", "id int")
    table.merge(frame("id int", [[1]]))
    frame("id int", [[99]]).write.parquet(out.path("ids/load-1/v1/part"))
    assert_rows(table.read(), [(1,)])
    table.merge(frame("id int", [[2]]))
    assert_rows(table.read(), [(1,), (2,)])


def test_weights_come_from_latest_valid_or_pinned_version(spark, tmp_path):
    defaults = {"kind": "model", "name": "m", "registered_at": datetime(2025, 1, 1)}
    versions = [[[1.0, 2.0]], [[3.0, 4.0]], [[5.0, float("inf")]], None]
    rows = [
        {"record_id": i, "weights": weights, **defaults}
        for i, weights in enumerate(versions)
    ]
    records = read_table(
        spark, add_rows(tmp_path, "registrations", rows), "registrations"
    )
    assert registry.get_linear_weights(records, "m", 1, 1) == [[3.0, 4.0]]
    assert registry.get_linear_weights(records, "m", 1, 1, version=1) == [[1.0, 2.0]]
    with pytest.raises(ValueError, match="no 1-by-2 weights"):
        registry.get_linear_weights(records, "m", 1, 1, version=3)
    with pytest.raises(LookupError, match="no usable version"):
        registry.get_linear_weights(records, "m", 2, 1)


def test_new_version_supersedes_future_dated_version(spark, tmp_path, out):
    record = {
        "record_id": 9,
        "kind": "model",
        "name": "m",
        "registered_at": datetime(2999, 1, 1),
    }
    existing = read_table(
        spark, add_rows(tmp_path, "registrations", [record]), "registrations"
    )
    model_registry = registry.Registry(out, existing)
    assert model_registry.register("model", "m", "new", run_id=5) == 2
    assert model_registry.register("dataset", "m", "data") == 1
    assert (
        registry.Registry(out, existing).register("model", "m", "again", run_id=5) == 2
    )
    assert registry.find_version(model_registry.records(), "model", "m").path == "new"
    assert model_registry.records().count() == 3


def test_empty_registry_starts_at_version_one(frame, out):
    model_registry = registry.Registry(out, frame(SCHEMAS["registrations"], []))
    assert model_registry.register("model", "m", "first") == 1


def test_best_run_registration_is_idempotent(spark, tables, out):
    options = {"model_path": "runs/{run_id}", "output_dir": out.root}
    added = experiments.best_run_registration(spark, tables, **options).collect()
    assert (
        added and experiments.best_run_registration(spark, tables, **options).isEmpty()
    )
    new_df = registry.assign_versions(out.read("registrations")).filter(
        "path = 'runs/' || run_id"
    )
    assert_rows(
        new_df.selectExpr("run_id", "version", "double(properties['AUC'])"),
        [(row.run_id, row.version, row.auc) for row in added],
    )


def test_logged_runs_can_be_reported_and_ranked(out):
    trials = [{"Loss": [0.9, 0.5], "AUC": None}, {"Loss": 0.2}]
    worse_id, better_id = runs.RunLog(out, "a").log_each(trials)
    runs.RunLog(out, "b").log({"AUC": 0.7})
    log_df = out.read("run_metrics")
    metrics = {"loss": "Loss"}
    assert_rows(
        runs.run_history(log_df, metrics, experiment="a"),
        [
            ("a", worse_id, 0.5, [("Loss", [0.9, 0.5])]),
            ("a", better_id, 0.2, [("Loss", [0.2])]),
        ],
    )
    best_df = runs.best_runs(
        runs.pivot_final_values(log_df, metrics), "loss", maximize=False
    )
    assert_rows(best_df, [("a", better_id, 0.2)])
