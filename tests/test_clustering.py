from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from fitmill.models.clustering import KMeans, Ward, ward_centres
from fitmill.models.components import PrincipalComponents
from fitmill.plans import clustering
from fitmill.sources.tables import WINE_MEASURES
from tests import brute_force
from tests.brute_force import (
    best_k_means_inertia,
    squared_distances,
    within_cluster_sum_of_squares,
)
from tests.support import read_pandas, join_input_columns

SIX = list(WINE_MEASURES[:6])
ALL = list(WINE_MEASURES)


def test_k_means_inertia_matches_best_of_many_restarts(spark, tables, out):
    result = clustering.wine_kmeans_clusters(spark, tables, output_dir=out.root)
    rows = join_input_columns(result, tables, "wines", SIX)
    squared_deviations = (
        rows[SIX] - rows.groupby("cluster_id")[SIX].transform("mean")
    ) ** 2
    assert rows.squared_distance.to_numpy() == approx(
        squared_deviations.sum(axis=1).to_numpy(), rel=1e-9
    )
    assert rows.squared_distance.sum() <= 1.001 * best_k_means_inertia(
        rows[SIX].to_numpy(), 3, 100
    )
    assert out.read("cluster_varieties").toPandas().row_count.sum() == len(rows)


def test_ward_on_micro_clusters_approximates_exact_ward(spark, small_tables):
    result = clustering.wine_ward_clusters(spark, small_tables)
    rows = join_input_columns(result, small_tables, "wines", SIX)
    points = rows[SIX].to_numpy()
    exact_wcss = within_cluster_sum_of_squares(
        points, brute_force.ward_clusters(points, 3)
    )
    assert set(rows.cluster_id) == {0, 1, 2}
    assert within_cluster_sum_of_squares(points, rows.cluster_id) <= 1.05 * exact_wcss


def test_weighted_ward_matches_exact_ward_on_repeated_points():
    rng = np.random.default_rng(0)
    means = rng.normal(size=(60, 3))
    sizes = rng.integers(1, 4, 60)
    points = np.repeat(means, sizes, axis=0)
    clusters = brute_force.ward_clusters(points, 5)
    expected = [points[clusters == cluster].mean(axis=0) for cluster in set(clusters)]
    assert np.sort(ward_centres(means, sizes, 5), axis=0) == approx(
        np.sort(expected, axis=0)
    )


def test_elbow_curve_is_non_increasing_and_reports_correct_wcss(spark, tables):
    curve = clustering.wine_elbow_curve(spark, tables).orderBy("k").collect()
    points = read_pandas(tables, "wines")[SIX].dropna().to_numpy()
    assert [len(row.centres) for row in curve] == list(range(1, 11))
    assert curve[0].centres[0] == approx(points.mean(axis=0), rel=1e-12)
    assert all(np.diff([row.wcss for row in curve]) <= 0)
    for row in curve:
        assert row.wcss == approx(
            squared_distances(points, row.centres).min(axis=1).sum()
        )
        assert row.wcss <= 1.05 * best_k_means_inertia(points, row.k, 10)


def test_pca_projection_matches_svd(spark, tables):
    rows = join_input_columns(
        clustering.wine_pca_projection(spark, tables), tables, "wines", SIX
    )
    scaled = (
        (rows[SIX] - rows[SIX].mean()) / (rows[SIX].max() - rows[SIX].min())
    ).to_numpy()
    components = np.linalg.svd(scaled, full_matrices=False).Vh[:2]
    components *= np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[
        :, None
    ]
    assert rows[["pc1", "pc2"]].to_numpy() == approx(scaled @ components.T, abs=1e-10)


def test_pca_ignores_constant_column_and_large_offset(frame):
    df = frame("a double, b double", [(0.1, 1e9 + step) for step in range(5)])
    projected = (
        PrincipalComponents(["a", "b"], min_max=True).fit(df).transform(df).toPandas()
    )
    assert list(projected.pc1) == approx([-0.5, -0.25, 0, 0.25, 0.5])
    assert not projected.pc2.any()


def test_k_means_and_ward_with_four_clusters(spark, tables, out):
    result = clustering.four_cluster_comparison(spark, tables, output_dir=out.root)
    rows = join_input_columns(result, tables, "wines", ALL)
    points = rows[ALL].to_numpy()
    best_inertia = best_k_means_inertia(points, 4, 30)
    assert (
        within_cluster_sum_of_squares(points, rows.kmeans_cluster)
        <= 1.005 * best_inertia
    )
    assert (
        within_cluster_sum_of_squares(points, rows.ward_cluster) <= 1.3 * best_inertia
    )
    assert out.read("clusters").columns[-2:] == ["pc1", "pc2"]


def test_penguin_cluster_counts_match_nearest_centroid_assignment(spark, tables):
    crosstab = clustering.penguin_cluster_species_table(spark, tables).toPandas()
    points = (
        read_pandas(tables, "penguins")[["culmen_length", "culmen_depth"]]
        .dropna()
        .to_numpy()
    )
    clusters = crosstab.groupby("cluster_id")
    distances = squared_distances(
        points, clusters[["centre_length", "centre_depth"]].first()
    )
    assert list(clusters.row_count.sum()) == list(np.bincount(distances.argmin(axis=1)))
    assert distances.min(axis=1).sum() <= 1.005 * best_k_means_inertia(points, 3, 10)
    assert crosstab.species.isna().any()


@pytest.mark.parametrize("method", [KMeans, Ward])
def test_outliers_among_duplicates_form_singleton_clusters(frame, method):
    points = [[0.1, 0.3]] * 20_000 + [[0.1, 0.31], [500.0, 500.0]]
    df = frame("id long, features array<double>", enumerate(points))
    sizes = (
        method("id", 3).fit(df).transform(df).groupBy("cluster_id").count().collect()
    )
    assert sorted(size["count"] for size in sizes) == [1, 1, 20_000]


def test_fewer_distinct_rows_than_clusters(frame):
    df = frame("id long, features array<double>", enumerate([[1.0], [1.0], [4.0]]))
    model = KMeans("id", 5).fit(df)
    assert model.centres.tolist() == [[1.0], [4.0]] and model.wcss == 0
