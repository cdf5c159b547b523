"""Slice, filter and sort array columns. A null array stays null unless noted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sublist(items: Column, start: int, stop: int | None = None) -> Column:
    """Return ``items[start:stop]`` with Python semantics: negative bounds count from the end."""
    size = F.array_size(items)

    def to_index(bound: int) -> Column:
        return F.greatest(size + bound, F.lit(0)) if bound < 0 else F.lit(bound)

    end = size if stop is None else to_index(stop)
    return F.slice(
        items, to_index(start) + 1, F.greatest(end - to_index(start), F.lit(0))
    )


def remove_first(items: Column, value: str) -> Column:
    """Remove only the first occurrence of ``value``; ``array_remove`` removes all of them."""
    pos = F.array_position(items, value).cast("int")
    remaining = F.concat(
        F.slice(items, 1, pos - 1), F.slice(items, pos + 1, F.array_size(items) - pos)
    )
    return F.when(pos > 0, remaining).otherwise(items)


def sorted_numbers(items: Column) -> Column:
    """Parse the ASCII-digit elements that fit a bigint and sort ascending; empty for null input."""
    numbers = F.array_compact(F.transform(items, _parse_unsigned_integer))
    return F.coalesce(F.sort_array(numbers), F.array())


def sorted_names(items: Column) -> Column:
    """Return the non-null elements that ``sorted_numbers`` excludes, sorted by code point.

    Null input returns an empty array.
    """
    names = F.filter(
        items, lambda item: item.isNotNull() & _parse_unsigned_integer(item).isNull()
    )
    return F.coalesce(F.sort_array(names), F.array())


def _parse_unsigned_integer(item: Column) -> Column:
    return F.when(item.rlike(r"\A[0-9]++\z"), item.try_cast("bigint"))
