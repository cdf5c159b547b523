"""Strict JSON parsing and simple JSON serialisation for string columns."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Check whether the entire string is exactly one well-formed JSON value.

    The text is wrapped in a JSON array, which malformed input could close early. Checking that
    appended elements increase the array length proves that the parser consumed the whole text.
    """

    def length_with_suffix(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    return (length_with_suffix(",0]") == 2) & (length_with_suffix(",0,0]") == 3)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct; null for any other input. Mistyped fields become null.

    ``from_json`` alone would return partial results for malformed JSON and ignore trailing text.
    """
    return F.when(is_json(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def class_names_to_json(class_ids: Column, names: Sequence[str]) -> Column:
    """Convert an array of class ids to a JSON array of class names, e.g. ``["no", "yes"]``."""
    quoted = F.lit([json.dumps(name) for name in names])
    joined = F.array_join(
        F.transform(class_ids, lambda index: F.get(quoted, index)), ", ", "null"
    )
    return F.concat(F.lit("["), joined, F.lit("]"))
