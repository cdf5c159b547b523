from __future__ import annotations

from pathlib import Path

import pytest

from fitmill.llm import jobs, staging
from tests.support import assert_rows, assert_same_rows, simulate_executor_loss


def test_staging_deletes_tables_and_restores_conf_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_conf = spark.conf.getAll
    with pytest.raises(OSError), staging.staging(spark) as stage:
        assert stage(spark.range(5)).count() == 5 and list(
            checkpoint_dir.glob("fitmill-staging-*")
        )
        raise OSError("a failure made up for the test")
    assert (
        not list(checkpoint_dir.glob("fitmill-staging-*"))
        and spark.conf.getAll == original_conf
    )


@pytest.mark.parametrize("limit", [1, 2])
def test_exclude_ids_broadcasts_only_within_row_limit(
    spark, monkeypatch, capsys, limit
):
    monkeypatch.setattr(staging, "BROADCAST_ROWS", limit)
    result = staging.exclude_ids(spark.range(4), spark.range(2), "id")
    assert_rows(result, [(2,), (3,)])
    result.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == (limit == 2)


@pytest.mark.parametrize(
    "job", [jobs.repeated_passage_removal, jobs.benchmark_contamination]
)
def test_results_are_readable_after_executor_loss(spark, small_tables, job):
    result = job(spark, small_tables)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
