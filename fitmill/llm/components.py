"""Connected components via the large-star/small-star algorithm (Kiveris et al. 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.llm.staging import Stage
from fitmill.operators.joins import salt, with_group_aggregates


def connected_components(edge_list: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``id`` to ``component``, its smallest reachable id, omitting the root nodes.

    ``edge_list`` has two id columns. The number of iterations is logarithmic in the longest path,
    and no iteration increases the edge count or collects all of a node's neighbours in one task.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*id_cols).alias("id"), F.least(*id_cols).alias("other")
    )
    edges = stage(edges.filter("id != other").distinct())
    while not _is_forest_of_stars(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.withColumnRenamed("other", "component")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "id"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    salted = edges.withColumn("salt", salt(edges, "other"))
    return with_group_aggregates(salted, ["id"], "salt", F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_min_neighbour(_symmetrise_edges(edges)).filter("other > id")
    return larger.select(
        F.col("other").alias("id"), F.least("id", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    source = F.when(F.col("other") == F.col("least"), F.col("id")).otherwise(
        F.col("other")
    )
    new_edges = _with_min_neighbour(edges).select(
        source.alias("id"), F.col("least").alias("other")
    )
    return new_edges.distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    edges_by_node = _symmetrise_edges(edges).groupBy("id")
    node_stats = edges_by_node.agg(
        F.count("*").alias("degree"), F.min("other").alias("least")
    )
    return node_stats.filter("least < id and degree > 1").count() == 0
