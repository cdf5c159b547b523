"""Glob matching and parsing for file path columns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_WILDCARD = re.compile(r"(\*\*|\*|\?)")
_WILDCARD_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def join_pattern(directory: str, pattern: str = "") -> str:
    """Append a glob pattern to a directory path, which may have a trailing slash."""
    return f"{str(directory).rstrip('/')}/{pattern}"


def literal_prefix(pattern: str) -> str:
    """Return the part of a glob pattern before its first wildcard."""
    return _WILDCARD.split(pattern)[0]


def matches_pattern(path: Column, pattern: str) -> Column:
    """Match the full path against a glob: ``**`` can match ``/``, while ``*`` and ``?`` cannot.

    The separate prefix predicate can be pushed down to skip Parquet row groups that only contain
    paths from other directories.
    """
    regex = "".join(
        _WILDCARD_TO_REGEX.get(part) or re.escape(part)
        for part in _WILDCARD.split(pattern)
    )
    return path.startswith(literal_prefix(pattern)) & path.rlike(rf"(?s)\A{regex}\z")


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the name of the file's parent directory."""
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)
