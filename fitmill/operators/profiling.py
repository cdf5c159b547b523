"""Data profiling: frequencies, summary statistics, histograms and correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.numbers import is_finite
from fitmill.operators.joins import with_group_aggregates
from fitmill.operators.ordering import SLICE, Ordering
from fitmill.operators.quantiles import (
    QUARTILES,
    cumulative_counts,
    quantile,
    quartiles,
)
from fitmill.session import create_local_dataframe
from fitmill.sources.workspace import checkpoint_frame


def unpivot_finite_values(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot numeric columns into (name, value) rows, dropping non-finite values."""
    double_cols = [F.col(column).cast("double").alias(column) for column in columns]
    return df.unpivot(list(keep), double_cols, name, value).filter(is_finite(value))


def distinct_values(df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Return distinct values, null included, with ``row_count`` and ``first_seen_order``.

    Order of first appearance is determined by ``order_col``.
    """
    counts_df = df.groupBy(column).agg(
        F.count("*").alias("row_count"), F.min(order_col).alias("_first")
    )
    return (
        Ordering([], ["_first"])
        .number(checkpoint_frame(counts_df), "first_seen_order")
        .drop("_first")
    )


def value_counts(df: DataFrame, column: str, order_col: str) -> DataFrame:
    """Return non-null ``distinct_values`` with a ``frequency_order`` rank, most frequent first."""
    distinct_df = checkpoint_frame(
        distinct_values(df.filter(F.col(column).isNotNull()), column, order_col)
    )
    return Ordering([], [-F.col("row_count"), "first_seen_order"]).number(
        distinct_df, "frequency_order"
    )


def first_per_group(df: DataFrame, groups: Sequence[str], order_col: str) -> DataFrame:
    """Return each group's first row by ``order_col`` and ``row_count``, via partial aggregation."""
    value_cols = [name for name in df.columns if name not in groups]
    return (
        df.groupBy(*groups)
        .agg(
            F.min_by(F.struct(*value_cols), order_col).alias("first"),
            F.count("*").alias("row_count"),
        )
        .select(*groups, "first.*", "row_count")
    )


def describe(
    df: DataFrame, columns: Sequence[str], rank_error: float | None = None
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of each column's finite values.

    Quartiles are exact unless ``rank_error`` sets an allowed relative rank error, in which case
    they are approximated in a single scan with a mergeable sketch.
    """
    values_df = unpivot_finite_values(df, columns)
    by_column = values_df.groupBy("column_name")
    basic_stats = [
        F.count("*").alias("value_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    ]
    if rank_error is None:
        quartiles_df = (
            cumulative_counts(values_df, ["column_name"])
            .groupBy("column_name")
            .agg(*quartiles())
        )
        summary_df = by_column.agg(*basic_stats).join(quartiles_df, "column_name")
    else:
        sketch = F.percentile_approx(
            "value", list(QUARTILES.values()), round(2 / rank_error)
        )
        approx_quartiles = (
            F.get(sketch, i).alias(name) for i, name in enumerate(QUARTILES)
        )
        summary_df = by_column.agg(*basic_stats, *approx_quartiles)
    return _fill_missing_summaries(
        summary_df, "column_name", columns, "value_count"
    ).select(
        "column_name", "value_count", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def histogram(
    df: DataFrame, groups: Sequence[str], num_bins: int = 100, value: str = "value"
) -> DataFrame:
    """Compute an equal-width histogram of each group's finite values, with its mean and median.

    Empty bins are kept. Each bin includes its lower edge; the last also includes its upper edge.
    """
    counts_df = cumulative_counts(df, groups, value)
    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    group_stats = {
        "low": F.min(value) - margin,
        "high": F.max(value) + margin,
        "mean": F.sum(F.col(value) * F.col("frequency")) / F.sum("frequency"),
        "median": quantile(0.5, value),
    }
    with_stats_df = with_group_aggregates(
        counts_df,
        groups,
        SLICE,
        *(stat.alias(name) for name, stat in group_stats.items()),
    )
    bin_width = (F.col("high") - F.col("low")) / num_bins

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == num_bins, F.col("high")).otherwise(
            F.col("low") + index * bin_width
        )

    # Binary-search the edges, since dividing by the bin width can misplace a value on an edge.
    binned_df = with_stats_df.withColumn("bin", F.lit(0))
    for bit in reversed(range((num_bins - 1).bit_length())):
        candidate_bin = F.col("bin") + 2**bit
        should_advance = (candidate_bin < num_bins) & (
            get_bin_edge(candidate_bin) <= F.col(value)
        )
        binned_df = binned_df.withColumn(
            "bin", F.when(should_advance, candidate_bin).otherwise(F.col("bin"))
        )

    all_bins_df = (
        binned_df.groupBy(*groups, *group_stats, "bin")
        .agg(F.sum("frequency").alias("rows"))
        .groupBy(*groups, *group_stats)
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias("rows"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
    )
    return all_bins_df.select(
        *groups,
        "bin",
        get_bin_edge(F.col("bin")).alias("lower_edge"),
        get_bin_edge(F.col("bin") + 1).alias("upper_edge"),
        F.zeroifnull(F.try_element_at("rows", "bin")).alias("row_count"),
        "mean",
        "median",
    )


def label_correlations(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each feature's Pearson correlation with the label over rows where both are finite."""
    pairs_df = unpivot_finite_values(
        df.filter(is_finite(label_col)), feature_cols, [label_col], name="feature"
    )
    both_vary = (F.min("value") < F.max("value")) & (
        F.min(label_col) < F.max(label_col)
    )
    r = F.try_divide(
        F.covar_pop("value", label_col), F.stddev_pop("value") * F.stddev_pop(label_col)
    )
    summary_df = pairs_df.groupBy("feature").agg(
        F.count("*").alias("pair_count"), F.when(both_vary, r).alias("correlation")
    )
    return _fill_missing_summaries(summary_df, "feature", feature_cols, "pair_count")


def _fill_missing_summaries(
    summary_df: DataFrame, name: str, columns: Sequence[str], count_col: str
) -> DataFrame:
    """Add a row with a count of 0 for each column missing from the summary."""
    names_df = create_local_dataframe(
        summary_df.sparkSession, zip(columns), f"{name} string"
    )
    return names_df.join(summary_df, name, "left").fillna(0, [count_col])
