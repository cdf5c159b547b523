"""Streaming results must match batch results regardless of micro-batching and restarts."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from fitmill import streaming
from fitmill.plans.scoring import batch_file_scoring
from fitmill.sources.tables import DIABETES_FEATURES
from fitmill.sources.workspace import Workspace
from fitmill.streaming.help_desk import parcel_inquiry_stream
from fitmill.streaming.monitoring import run_monitor_stream
from fitmill.streaming.retraining import diabetes_retraining
from fitmill.streaming.scoring import new_file_scoring, request_scoring_stream
from tests.brute_force import fit_logistic_weights
from tests.support import (
    add_rows,
    assert_same_rows,
    read_pandas,
    run_sql,
    read_table_rows,
)


def split_into_two_batches(data_dir: str, table: str) -> list[list[dict]]:
    rows = read_table_rows(data_dir, table)
    Random(0).shuffle(rows)
    return [rows[: len(rows) // 3], rows[len(rows) // 3 :]]


def run_reference_sql(job, data_dir: str):
    sql_path = Path(streaming.__file__).parent / "sql" / f"{job.__name__}.sql"
    return run_sql(sql_path.read_text(encoding="utf-8"), data_dir)


def run_with_injected_failure(job, monkeypatch, after_writing: str) -> None:
    """Run a job, injecting a failure after an output write but before the checkpoint commit."""
    original_write = Workspace.write

    def write_then_fail(self, name, *args):
        table = original_write(self, name, *args)
        if name.startswith(after_writing):
            raise OSError("a failure made up for the test")
        return table

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(Workspace, "write", write_then_fail)
        job()


def test_backlog_is_processed_in_bounded_batches(
    spark, small_tables, tmp_path, monkeypatch, out
):
    monkeypatch.setattr("fitmill.sources.tables.MAX_BYTES_PER_ARRIVAL", 1)
    for batch in split_into_two_batches(small_tables, "run_metrics"):
        data_dir = add_rows(tmp_path, "run_metrics", batch)
    result_df = run_monitor_stream(spark, data_dir, output_dir=out.root)
    assert_same_rows(result_df, run_reference_sql(run_monitor_stream, small_tables))
    assert len(out.versions("monitor/*")) == 2


def test_only_new_files_are_scored_even_with_old_mtime(spark, tables, tmp_path, out):
    data_dir = add_rows(
        tmp_path, "registrations", read_table_rows(tables, "registrations")
    )
    first_batch, second_batch = split_into_two_batches(tables, "stored_files")
    add_rows(tmp_path, "stored_files", first_batch)
    scored_count = new_file_scoring(spark, data_dir, output_dir=out.root).count()
    assert scored_count == sum(
        file["path"].startswith("batch-data/") for file in first_batch
    )

    add_rows(tmp_path, "stored_files", second_batch)
    os.utime(tmp_path / "stored_files.parquet" / "part-1.parquet", (1e6, 1e6))
    expected_df = batch_file_scoring(spark, tables, error_threshold=10**6).selectExpr(
        "concat_ws('/', 'batch-data', upload, file_name) AS path", "prediction"
    )
    for _ in range(2):
        assert_same_rows(
            new_file_scoring(spark, data_dir, output_dir=out.root), expected_df
        )


@pytest.mark.parametrize(
    "job, table, output",
    [
        (parcel_inquiry_stream, "mails", "results"),
        (run_monitor_stream, "run_metrics", "monitor"),
    ],
)
def test_batch_replay_is_idempotent(
    spark, tables, tmp_path, monkeypatch, job, table, output
):
    def run():
        return job(spark, data_dir, output_dir=tmp_path / "out")

    data_dir = add_rows(
        tmp_path, "parcel_status", read_table_rows(tables, "parcel_status")
    )
    first_batch, second_batch = split_into_two_batches(tables, table)
    add_rows(tmp_path, table, first_batch)
    run()
    add_rows(tmp_path, table, second_batch)
    run_with_injected_failure(run, monkeypatch, after_writing=output)
    assert_same_rows(run(), run_reference_sql(job, tables))


def test_retraining_saves_one_model_per_trainable_batch(
    spark, small_tables, tmp_path, monkeypatch
):
    def run():
        return diabetes_retraining(spark, str(tmp_path), output_dir=tmp_path / "out")

    rows = sorted(
        read_table_rows(small_tables, "patients"), key=lambda row: row["diabetic"] == 1
    )
    add_rows(tmp_path, "patients", rows[:100])
    assert run().isEmpty()
    add_rows(tmp_path, "patients", rows[-100:])
    assert run().first().training_rows <= 200
    add_rows(tmp_path, "patients", rows[100:-100])
    run_with_injected_failure(run, monkeypatch, after_writing="coefficients")
    run()
    terms = run().collect()

    features = list(DIABETES_FEATURES)
    training_pdf = read_pandas(small_tables, "patients").dropna(
        subset=[*features, "diabetic"]
    )
    expected_weights = fit_logistic_weights(
        training_pdf[features], training_pdf.diabetic, 0.01
    )
    assert [term.coefficient for term in terms] == approx(expected_weights, rel=1e-9)
    assert {term.training_rows for term in terms} == {len(training_pdf)}
    assert sorted(os.listdir(tmp_path / "out" / "models")) == ["arrival-1", "arrival-2"]
