"""Clustering and PCA jobs. Distances are computed on unscaled features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.models.clustering import Clusterer, KMeans, Ward
from fitmill.models.components import PrincipalComponents
from fitmill.session import create_local_dataframe
from fitmill.sources.tables import WINE_MEASURES, read_table
from fitmill.sources.workspace import Workspace

BASIC_MEASURES = WINE_MEASURES[:6]


def wine_kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = 3,
    starts: int = 100,
    max_iterations: int = 1000,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster wines with k-means on six features and write row counts per cluster and variety."""
    wines_df = _assemble_features(read_table(spark, data_dir, "wines"), BASIC_MEASURES)
    clustered_df = (
        KMeans("wine_id", clusters, starts, max_iterations)
        .fit(wines_df)
        .transform(wines_df)
    )
    counts = clustered_df.groupBy("cluster_id", "variety").agg(
        F.count("*").alias("row_count")
    )
    Workspace.open(spark, output_dir).write("cluster_varieties", counts)
    return clustered_df.select("wine_id", "cluster_id", "squared_distance")


def wine_ward_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 3
) -> DataFrame:
    """Cluster wines with Ward linkage on six features, without computing all pairwise distances."""
    wines_df = _assemble_features(read_table(spark, data_dir, "wines"), BASIC_MEASURES)
    return (
        Ward("wine_id", clusters)
        .fit(wines_df)
        .transform(wines_df)
        .select("wine_id", "cluster_id")
    )


def wine_elbow_curve(
    spark: SparkSession, data_dir: str, *, max_clusters: int = 10
) -> DataFrame:
    """Return k-means centroids and within-cluster sum of squares per k, for the elbow method."""
    wines_df = _assemble_features(read_table(spark, data_dir, "wines"), BASIC_MEASURES)
    k_values = range(1, max_clusters + 1)
    with Clusterer.over(wines_df, "wine_id") as clusterer:
        models = clusterer.k_means(k_values, tolerance=1e-3, finalists=1)
    rows = [
        (k, model.centres.tolist(), model.wcss) for k, model in zip(k_values, models)
    ]
    return create_local_dataframe(
        spark, rows, "k int, centres array<array<double>>, wcss double"
    )


def wine_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project wines onto the first two principal components of six min-max scaled features."""
    wines_df = read_table(spark, data_dir, "wines").filter(is_finite(*BASIC_MEASURES))
    pca_model = PrincipalComponents(BASIC_MEASURES, min_max=True).fit(wines_df)
    return pca_model.transform(wines_df).select("wine_id", "pc1", "pc2")


def four_cluster_comparison(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign wines to four clusters with both k-means and Ward linkage, using all features.

    The ``clusters`` table also includes the first two principal component scores for plotting.
    """
    wines_df = _assemble_features(read_table(spark, data_dir, "wines"), WINE_MEASURES)
    with Clusterer.over(wines_df, "wine_id") as clusterer:
        (kmeans_model,) = clusterer.k_means([4], starts=100, max_iterations=1000)
        ward_model = clusterer.ward(4)
    df = (
        PrincipalComponents(WINE_MEASURES, min_max=True)
        .fit(wines_df)
        .transform(wines_df)
    )
    df = kmeans_model.transform(df).withColumnRenamed("cluster_id", "kmeans_cluster")
    df = ward_model.transform(df).withColumnRenamed("cluster_id", "ward_cluster")
    comparison_df = df.select("wine_id", "kmeans_cluster", "ward_cluster", "pc1", "pc2")
    return (
        Workspace.open(spark, output_dir)
        .write("clusters", comparison_df)
        .drop("pc1", "pc2")
    )


def penguin_cluster_species_table(
    spark: SparkSession, data_dir: str, *, clusters: int = 3
) -> DataFrame:
    """Cluster penguins by culmen size and return each cluster's centroid and species counts."""
    penguins_df = _assemble_features(
        read_table(spark, data_dir, "penguins"), ["culmen_length", "culmen_depth"]
    )
    model = KMeans("penguin_id", clusters).fit(penguins_df)
    length, depth = (
        F.get(F.lit(coords), "cluster_id") for coords in model.centres.T.tolist()
    )
    centroid_cols = length.alias("centre_length"), depth.alias("centre_depth")
    counts = model.transform(penguins_df).groupBy("cluster_id", "species").count()
    return counts.select(
        "cluster_id", "species", *centroid_cols, F.col("count").alias("row_count")
    )


def _assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.filter(is_finite(*feature_cols)).withColumn(
        "features", F.array(*feature_cols)
    )
