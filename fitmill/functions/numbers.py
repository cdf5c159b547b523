"""Numeric column helpers: finiteness checks, null handling and strict string parsing."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_finite(*columns: Column | str) -> Column:
    """Return true if no column is null, NaN or infinite, otherwise false."""
    values = map(as_column, columns)
    return all_of(
        value.isNotNull() & _is_finite(value.cast("double")) for value in values
    )


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = as_column(column).cast("double")
    return F.when(_is_finite(value), value)


def nan_to_null(column: Column | str) -> Column:
    return F.when(~F.isnan(column), as_column(column))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign; return null on invalid input or overflow."""
    return F.regexp_extract(text, rf"\A\s*+({INTEGER_PATTERN})\s*+\z", 1).try_cast(
        data_type
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a cast, this rejects forms such as '1d' and 'inf'."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A\s*+{DECIMAL_PATTERN}\s*+\z") & _is_finite(value), value
    )


def exact_sum(terms: Iterable[Column]) -> Column:
    """Sum bigints without intermediate overflow; null if a term is null or the total overflows."""
    return reduce(
        operator.add, (term.cast("decimal(20,0)") for term in terms)
    ).try_cast("bigint")


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so this one comparison rules out both.
    return F.abs(value) < math.inf
