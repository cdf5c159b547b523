"""Arithmetic on numeric arrays: scores, probabilities, one-hot vectors and pixel matrices."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitmill.functions.numbers import as_column


def all_finite(values: Column | str) -> Column:
    """Return true for a non-empty array with no null, NaN or infinite elements, otherwise false."""
    # array_contains returns null if an element is null. Avoiding lambdas keeps this in codegen.
    checks = (
        ~F.array_contains(values, math.nan)
        & (F.array_min(values) > -math.inf)
        & (F.array_max(values) < math.inf)
    )
    return F.coalesce(checks, F.lit(False))


def is_matrix(matrix: Column | str, height: int | None, width: int) -> Column:
    """Return true for a ``height`` by ``width`` matrix of finite numbers, otherwise false.

    If ``height`` is None, any positive number of rows is accepted.
    """
    valid_height = (
        F.array_size(matrix) > 0 if height is None else F.array_size(matrix) == height
    )
    valid_width = F.forall(matrix, lambda row: F.array_size(row) == width)
    return F.coalesce(
        valid_height & valid_width & all_finite(F.flatten(matrix)), F.lit(False)
    )


def divide_all(values: Column, divisor: float, data_type: str = "double") -> Column:
    return F.transform(values, lambda value: (value / divisor).cast(data_type))


def array_to_columns(values: Column | str, count: int) -> list[Column]:
    """Return the first ``count`` elements of an array as separate columns."""
    return [F.get(values, index) for index in range(count)]


def linear_score(weights: Sequence[float], features: Sequence[Column | str]) -> Column:
    """Return the intercept ``weights[0]`` plus the dot product of ``weights[1:]`` and features."""
    score = F.lit(float(weights[0]))
    for weight, feature in zip(weights[1:], features, strict=True):
        score = score + as_column(feature) * float(weight)
    return score


def arg_max(values: Column | str) -> Column:
    """Return the 0-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def indicators(index: Column, size: int, data_type: str = "double") -> Column:
    """One-hot encode a 0-based ``index`` into ``size`` elements; all zeros for null or -1."""
    zeros = F.array_repeat(F.lit(0), size)
    template = F.concat(zeros, F.array(F.lit(1)), zeros).cast(f"array<{data_type}>")
    return F.slice(template, size + 1 - F.coalesce(index, F.lit(-1)).cast("int"), size)


def class_name(class_id: Column | str, names: Sequence[str]) -> Column:
    """Look up the name for a 0-based ``class_id``; return null for an unknown class."""
    return F.get(F.lit(list(names)), as_column(class_id))
