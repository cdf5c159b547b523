"""Label encoding and dummy encoding of categorical columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitmill.functions.vectors import indicators
from fitmill.operators.joins import lookup_join
from fitmill.operators.ordering import Ordering
from fitmill.session import collect_bounded
from fitmill.sources.workspace import checkpoint_frame

# Dummy encoding adds an indicator per category to every row, so larger vocabularies are rejected.
MAX_CATEGORIES = 50_000
MAX_LINEAR_SEARCH_SIZE = 128


def vocabulary(df: DataFrame, column: str, limit: int = MAX_CATEGORIES) -> list:
    """Collect the distinct non-null values in ascending order (strings sort by code point)."""
    distinct_df = df.select(column).dropna().distinct()
    return sorted(
        row[0]
        for row in collect_bounded(distinct_df, limit, f"distinct values of {column}")
    )


def with_label_codes(
    df: DataFrame, column: str, output_col: str, key: str
) -> DataFrame:
    """Label-encode a column as its 0-based dense rank, with no cardinality limit. Nulls stay null."""
    distinct_df = checkpoint_frame(df.select(column).dropna().distinct())
    ranked_df = Ordering([], [column]).number(distinct_df, output_col)
    codes_df = checkpoint_frame(
        ranked_df.withColumn(output_col, (F.col(output_col) - 1).cast("int"))
    )
    return lookup_join(df, codes_df, column, key)


def category_position(column: str, categories: Sequence, offset: int = 0) -> Column:
    """Return the value's index in sorted ``categories`` plus ``offset``, or -1 if it is not found.

    Long lists use binary search.
    """
    if not categories:
        return F.lit(-1)
    if len(categories) <= MAX_LINEAR_SEARCH_SIZE:
        match_index = F.zeroifnull(
            F.array_position(F.lit(list(categories)), F.col(column))
        )
        positions = F.lit(
            np.array([-1, *range(offset, offset + len(categories))], np.int32)
        )
        return F.get(positions, match_index.cast("int"))
    mid = len(categories) // 2
    lower = category_position(column, categories[:mid], offset)
    upper = category_position(column, categories[mid:], offset + mid)
    return F.when(F.col(column) < categories[mid], lower).otherwise(upper)


def category_code(column: str, categories: Sequence) -> Column:
    """Return the value's index in sorted ``categories``, or null if it is not found."""
    return F.nullif(category_position(column, categories), F.lit(-1))


def dummy_array(code: Column, categories: Sequence, baseline: object = None) -> Column:
    """Dummy-encode a label code as an array, dropping ``baseline`` (default: the first category)."""
    baseline_code = _baseline_code(categories, baseline)
    position = F.when(code < baseline_code, code).when(code > baseline_code, code - 1)
    return indicators(position, max(len(categories) - 1, 0), "int")


def dummy_columns(
    column: str, code: Column, categories: Sequence, baseline: object = None
) -> list[Column]:
    """Return the indicators of ``dummy_array`` as separate columns named COLUMN_CODE_VALUE.

    Including the code avoids name collisions when values differ only in case, spacing or punctuation.
    """
    baseline_code = _baseline_code(categories, baseline)
    return [
        code.eqNullSafe(index)
        .cast("int")
        .alias(_sanitize_name(f"{column}_{index}_{category}"))
        for index, category in enumerate(categories)
        if index != baseline_code
    ]


def _baseline_code(categories: Sequence, baseline: object) -> int:
    if baseline is None:
        return 0
    if baseline not in categories:
        raise ValueError(f"the baseline {baseline!r} is not a category")
    return categories.index(baseline)


def _sanitize_name(text: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", text.lower()).rstrip("_")
