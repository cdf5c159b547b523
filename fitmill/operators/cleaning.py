"""Column selection, unions, rescaling and handling of missing values (null or NaN)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.numbers import any_of, is_finite, nan_to_null
from fitmill.functions.vectors import array_to_columns


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(_quoted_col(name)) for name in float_cols})


def split_incomplete(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into complete rows and rows with at least one missing value."""
    df = nans_to_nulls(df)
    has_null = any_of(_quoted_col(name).isNull() for name in df.columns)
    return df.filter(~has_null), df.filter(has_null)


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count missing values in a single scan, returning one row per column."""
    counts = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(_quoted_col(name).isNull()).alias("missing_count"),
            F.count("*").alias("row_count"),
        )
        for name in df.columns
    )
    return (
        nans_to_nulls(df)
        .agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
    )


def filter_valid_labelled_rows(
    df: DataFrame, key: str, feature_cols: Sequence[str], label: str, classes: int
) -> DataFrame:
    """Keep valid training rows: those with finite features and a label from 0 to ``classes`` - 1."""
    is_valid = is_finite(*feature_cols) & F.col(label).between(0, classes - 1)
    return df.filter(is_valid).select(key, *feature_cols, label)


def rescale(df: DataFrame, divisors: Mapping[str, float]) -> DataFrame:
    """Divide columns by constants."""
    return df.withColumns(
        {name: F.col(name) / divisor for name, divisor in divisors.items()}
    )


def expand_array(df: DataFrame, column: str, output_cols: Sequence[str]) -> DataFrame:
    """Replace an array column with one named column per element."""
    return df.withColumns(
        dict(zip(output_cols, array_to_columns(column, len(output_cols))))
    ).drop(column)


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
