"""Jobs must return the same result after losing an executor's shuffle files and cached data."""

from __future__ import annotations

import pytest

from fitmill.__main__ import find_jobs
from tests.support import assert_same_rows, simulate_executor_loss

JOBS = [
    "fold_assignment",
    "roc_curves",
    "median_early_stops",
    "stratified_holdout_split",
    "wine_kmeans_clusters",
    "random_parameter_search",
]


@pytest.mark.parametrize("name", JOBS)
def test_result_is_unchanged_by_executor_loss(
    spark, tables, thin_slices, monkeypatch, name
):
    job = find_jobs()[name]
    baseline_df = job(spark, tables)
    expected = baseline_df.toArrow()
    original_collect = type(baseline_df).collect

    def collect_then_lose_executor(df):
        rows = original_collect(df)
        simulate_executor_loss(spark)
        return rows

    monkeypatch.setattr(type(baseline_df), "collect", collect_then_lose_executor)
    result = job(spark, tables)
    result.collect()
    assert_same_rows(result, expected)
