"""Exact quantiles and box plot statistics per group.

Spark's ``percentile`` holds all distinct values of a group in one task. This module counts the
values first, then derives the quantiles from cumulative counts distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.operators.joins import with_group_aggregates
from fitmill.operators.ordering import SLICE, Ordering
from fitmill.sources.workspace import checkpoint_frame

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_TOLERANCE = 1e-9


def cumulative_counts(
    df: DataFrame, groups: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return each distinct value's ``frequency`` and cumulative count (``rank``) per group."""
    return _with_cumulative_rank(
        _sliced_value_counts(df, groups, value_col), groups, value_col
    )


def _sliced_value_counts(
    df: DataFrame, groups: Sequence[str], value_col: str
) -> DataFrame:
    counts_df = df.groupBy(*groups, value_col).agg(F.count("*").alias("frequency"))
    return Ordering(groups, [value_col]).cut(checkpoint_frame(counts_df))


def _with_cumulative_rank(
    counts_df: DataFrame, groups: Sequence[str], value_col: str
) -> DataFrame:
    return Ordering(groups, [value_col]).scan(counts_df, sums={"rank": "frequency"})


def quantile(probability: float, value_col: str = "value") -> Column:
    """Aggregate ``cumulative_counts`` to a quantile, interpolated at position p * (n - 1)."""
    position = (F.col("rank_total") - 1) * probability
    lower = F.min(F.when(F.col("rank") > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(F.col("rank") > F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def quartiles(value_col: str = "value") -> list[Column]:
    """Return aggregate expressions for ``q1``, ``median`` and ``q3``."""
    return [
        quantile(probability, value_col).alias(name)
        for name, probability in QUARTILES.items()
    ]


def box_stats(
    df: DataFrame, groups: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count of each group's finite values.

    The whiskers end at the outermost values within 1.5 interquartile ranges of the box.
    """
    counts_df = _sliced_value_counts(df, groups, value_col)
    ranked_df = _with_cumulative_rank(counts_df, groups, value_col)
    with_quartiles_df = with_group_aggregates(
        counts_df, groups, SLICE, *quartiles(value_col), source=ranked_df
    )
    q1, q3 = F.col("q1"), F.col("q3")
    fence_offset = 1.5 * (q3 - q1)
    is_inlier = F.col(value_col).between(
        q1 - fence_offset - FENCE_TOLERANCE, q3 + fence_offset + FENCE_TOLERANCE
    )
    inlier_value = F.when(is_inlier, F.col(value_col))
    return with_quartiles_df.groupBy(*groups).agg(
        F.sum("frequency").alias("value_count"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.min(F.least(inlier_value, q1)).alias("whisker_low"),
        F.max(F.greatest(inlier_value, q3)).alias("whisker_high"),
        F.sum(F.when(is_inlier, 0).otherwise(F.col("frequency"))).alias(
            "outlier_count"
        ),
    )
