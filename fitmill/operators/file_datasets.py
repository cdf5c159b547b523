"""Named, versioned file datasets, each defined by a root and path patterns."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.operators.registry import (
    Registry,
    find_version,
    assign_versions,
    filter_versions,
)
from fitmill.sources.files import matches_any_pattern, read_collection
from fitmill.sources.workspace import qualify_path

_PATTERNS = "patterns"


def register_file_dataset(
    registry: Registry,
    name: str,
    root: str,
    patterns: Sequence[str],
    tags: Mapping[str, object] | None = None,
) -> int:
    """Register a new version of a dataset and return its version number.

    ``root`` is a folder or a Parquet table of files, and the patterns are relative to it.
    """
    properties = {_PATTERNS: json.dumps(list(patterns))}
    root = qualify_path(registry.spark, str(root))
    return registry.register("dataset", name, root, tags=tags, properties=properties)


def fetch_file_dataset(
    records: DataFrame, name: str, version: int | None = None
) -> DataFrame:
    """Load the files of the latest or a pinned dataset version, using only its registry record.

    Returns ``name``, ``version``, ``is_latest``, ``path``, ``size_bytes`` and ``content``.
    """
    versions_df = assign_versions(filter_versions(records, "dataset", name))
    record = find_version(versions_df, "dataset", name, version)
    patterns = (record.properties or {}).get(_PATTERNS)
    if patterns is None:
        raise LookupError(
            f"version {record.version} of {name!r} is not defined by file patterns"
        )
    files_df = read_collection(records.sparkSession, record.path)
    return files_df.filter(matches_any_pattern(json.loads(patterns))).select(
        F.lit(name).alias("name"),
        F.lit(record.version).cast("bigint").alias("version"),
        F.lit(record.is_latest).alias("is_latest"),
        "*",
    )
