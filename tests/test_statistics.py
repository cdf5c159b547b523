from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from pytest import approx

from fitmill.operators import metrics, profiling, roc
from fitmill.operators.cleaning import count_missing_values, union_tables
from fitmill.operators.quantiles import box_stats
from fitmill.plans.evaluation import compact_roc_curves, roc_auc_scores
from fitmill.plans.profiling import (
    approximate_summary_statistics,
    diabetes_profile_experiment,
)
from fitmill.sources.csv_files import read_csv
from tests.brute_force import pairwise_auc
from tests.support import assert_rows, read_pandas

pytestmark = pytest.mark.usefixtures("thin_slices")


def test_describe_is_exact_and_keeps_columns_without_values(frame):
    values = np.random.default_rng(0).integers(0, 40, 202).astype(float)
    rows = [(value, None) for value in values] + [(nan, nan), (inf, -inf)]
    statistics = (
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert_rows(
        profiling.describe(frame("a double, b double", rows), ["a", "b"]),
        [("a", 202, *statistics), ("b", 0, *[None] * 7)],
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark, tables):
    wines = read_pandas(tables, "wines")
    for row in approximate_summary_statistics(spark, tables).collect():
        values = wines[row.column_name].dropna()
        assert (row.value_count, row.mean, row.std) == approx(
            list(values.describe().iloc[:3])
        )
        for probability, quartile in [
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ]:
            assert (values < quartile).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * len(values) - 1


@pytest.mark.parametrize(
    "values", [[2.5, 2.5], [round(0.1 * i, 1) for i in range(3, 304)]]
)
def test_histogram_matches_numpy_for_values_on_bin_edges(frame, values):
    counts, edges = np.histogram(values, 100)
    mean_and_median = np.mean(values), np.median(values)
    assert_rows(
        profiling.histogram(frame("value double", zip(values)), []),
        [(i, edges[i], edges[i + 1], counts[i], *mean_and_median) for i in range(100)],
    )


def test_whiskers_never_end_inside_the_box(frame):
    rows = [("lone", 3.0), *((None, value) for value in (1.0, 1.0, 1.0, 101.0))]
    assert_rows(
        box_stats(frame("name string, value double", rows), ["name"]),
        [
            ("lone", 1, 3.0, 3.0, 3.0, 3.0, 3.0, 0),
            (None, 4, 1.0, 1.0, 26.0, 1.0, 26.0, 1),
        ],
    )


def test_correlation_is_stable_with_large_offset_and_null_for_constant_column(frame):
    df = frame(
        "y double, far double, flat double", [(i, 1e9 - i / 4, 0.1) for i in range(9)]
    )
    result_df = profiling.label_correlations(df.coalesce(1), ["far", "flat"], "y")
    assert_rows(result_df, [("far", 9, -1.0), ("flat", 9, None)])


def test_missing_counts_handle_special_column_names_and_empty_table(frame):
    dfs = frame("`a.b (cm)` double", [[nan], [inf]]), frame("c string", [[""]])
    assert_rows(
        count_missing_values(union_tables(dfs)), [("a.b (cm)", 2, 3), ("c", 2, 3)]
    )
    assert_rows(count_missing_values(frame("c string", [])), [("c", 0, 0)])


def test_regression_metrics_handle_empty_input_and_constant_labels(frame):
    def compute_metrics(rows):
        return metrics.regression_metrics(
            frame("y double, predicted double", rows), "y"
        )

    assert_rows(compute_metrics([]), [(0, *[None] * 5)])
    assert_rows(
        compute_metrics([(0.1, 2.1), (0.1, -1.9)] * 3),
        [(6, 4.0, 2.0, None, None, None)],
    )


def test_compact_roc_curve_has_exact_points_and_approximate_auc(frame):
    # Alternating blocks of labels give a stepped ROC curve, the worst case for downsampling.
    labels = np.arange(6000) // 24 % 2
    scores = np.minimum(np.arange(6000.0), 5000)
    examples_df = roc.binary_examples(
        frame("y long, s double", zip(labels, scores)), "y", "s"
    )
    label_counts_df = roc.count_labels_by_score(examples_df)
    curve = roc.compact_roc_curve(label_counts_df).orderBy("point_index").toPandas()
    assert list(curve.point_index) == list(range(len(curve))) and len(curve) <= 256
    assert curve.threshold[1:].diff().max() < 0
    for point in curve[1:].itertuples():
        rates = [
            (scores[labels == label] >= point.threshold).mean() for label in (0, 1)
        ]
        assert [point.fpr, point.tpr] == approx(rates)
    assert curve.auc[0] == approx(np.trapezoid(curve.tpr, curve.fpr))
    assert curve.auc[0] == approx(pairwise_auc(labels, scores), abs=0.004)
    assert roc.roc_auc(label_counts_df).first().auc == approx(
        pairwise_auc(labels, scores)
    )


def test_compact_roc_curves_cover_all_groups_with_both_classes(spark, tables):
    endpoints = compact_roc_curves(spark, tables).where("fpr = 1 and tpr = 1").collect()
    exact = roc_auc_scores(spark, tables).dropna().collect()
    assert len(endpoints) == len(exact)
    assert {r[:3]: r.auc for r in endpoints} == approx(
        {r[:3]: r.auc for r in exact}, abs=0.004
    )


def test_each_profile_appends_one_run_and_saves_a_sample(spark, small_tables, out):
    for _ in range(2):
        n_rows = diabetes_profile_experiment(
            spark, small_tables, output_dir=out.root
        ).count()
    metrics_df = out.read("run_metrics").dropDuplicates(["run_id", "metric", "step"])
    assert [r["count"] for r in metrics_df.groupBy("run_id").count().collect()] == [
        n_rows,
        n_rows,
    ]
    sample = read_csv(spark, out.latest("sample"))
    assert (
        sample.count() == 100
        and "age" in sample.columns
        and "calories" not in sample.columns
    )
