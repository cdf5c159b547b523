"""Read file collections as DataFrames of (path, size_bytes, content).

Files come from the filesystem or from a table like ``stored_files``, which packs many small files
into Parquet to avoid the overhead of listing and opening each one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import any_of
from fitmill.functions.paths import file_name, literal_prefix, matches_pattern
from fitmill.session import create_local_dataframe, shuffle_partition_count
from fitmill.sources.tables import SCHEMAS
from fitmill.sources.workspace import checkpoint_frame, qualify_path

_ENTRY_SCHEMA = "path string, size_bytes bigint, is_folder boolean"


def stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all files in the file store."""
    return read_collection(spark, file_store_path(data_dir))


def file_store_path(data_dir: str) -> str:
    return f"{data_dir}/stored_files.parquet"


def read_collection(spark: SparkSession, root: str) -> DataFrame:
    """Read all files from a table named NAME.parquet, or recursively from any other folder."""
    if not root.endswith(".parquet"):
        return read_files_recursively(spark, root)
    size = F.octet_length("content").cast("bigint").alias("size_bytes")
    return (
        spark.read.schema(SCHEMAS["stored_files"])
        .parquet(root)
        .select("path", size, "content")
    )


def read_files_recursively(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under a filesystem folder, with paths relative to it.

    Spark's file sources skip empty files and names starting with "_" or ".". To include them,
    tasks list the folders breadth-first and open a file only when its ``content`` is needed.
    """
    qualified_root = qualify_path(spark, str(root))

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, prefix = _get_arrow_filesystem(qualified_root)
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                (entry.path.removeprefix(prefix), entry.size or 0, not entry.is_file)
                for entry in filesystem.get_file_info(fs.FileSelector(prefix + folder))
                if entry.type in (fs.FileType.File, fs.FileType.Directory)
            ]
            if entries:
                yield pa.record_batch(
                    list(zip(*entries)), ["path", "size_bytes", "is_folder"]
                )

    level_dfs = []
    folders_df = create_local_dataframe(spark, [("",)], "path string")
    while not level_dfs or not folders_df.isEmpty():
        entries_df = folders_df.mapInArrow(list_folders, _ENTRY_SCHEMA)
        level_dfs.append(
            checkpoint_frame(
                entries_df.repartition(shuffle_partition_count(spark), "path")
            )
        )
        folders_df = level_dfs[-1].filter("is_folder")
    files_df = reduce(DataFrame.union, level_dfs).filter("not is_folder")
    return files_df.select(
        "path", "size_bytes", file_content(qualified_root, "path").alias("content")
    )


def file_content(folder: str, path: Column | str) -> Column:
    """Read the bytes at ``path``, relative to a qualified folder. A null path yields null."""

    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, prefix = _get_arrow_filesystem(folder)
        for rel_path in (
            rel_path for batch in batches for rel_path in batch.to_pylist()
        ):
            if rel_path is None:
                yield pa.nulls(1, pa.binary())
            else:
                with filesystem.open_input_file(prefix + rel_path) as file:
                    yield pa.array([file.read()], pa.binary())

    return F.arrow_udf(read_contents, "binary")(path)


def _get_arrow_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Return a qualified folder's Arrow filesystem and its path there, with a trailing "/"."""
    filesystem, path = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", folder), safe=":/@")
    )
    return filesystem, path.rstrip("/") + "/"


def is_hidden(rel_path: Column) -> Column:
    """Check whether Spark's file sources may skip a path because of a file or folder name."""
    return rel_path.rlike(r"(^|/)[_.]|\._COPYING_(/|$)")


def relative_path(spark: SparkSession, root: str, uri: Column | str) -> Column:
    """Convert a file URI reported by a Spark source to a path relative to ``root``."""
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    normalized_uri = F.regexp_replace(decoded_uri, "^([a-z]+):///", "$1:/")
    return F.substr(
        normalized_uri, F.lit(len(qualify_path(spark, root).rstrip("/")) + 2)
    )


def is_real_path(path: str) -> bool:
    """Check for a filesystem path (absolute or URL). Relative paths refer to ``stored_files``."""
    return path.startswith("/") or ":/" in path


def get_root_folders(patterns: Sequence[str]) -> list[str]:
    """Return the minimal set of folders covering the filesystem patterns, each ending in "/"."""
    filesystem_patterns = filter(is_real_path, patterns)
    roots = {
        literal_prefix(pattern).rpartition("/")[0] + "/"
        for pattern in filesystem_patterns
    }
    return sorted(
        root for root in roots if not any(map(root.startswith, roots - {root}))
    )


def find_files(
    spark: SparkSession, data_dir: str, patterns: Sequence[str]
) -> DataFrame:
    """Return the distinct files matching any pattern, on the filesystem or in ``stored_files``."""
    source_dfs = [
        read_files_recursively(spark, root).withColumn(
            "path", F.concat(F.lit(root), "path")
        )
        for root in get_root_folders(patterns)
    ]
    if not all(map(is_real_path, patterns)):
        source_dfs.append(stored_files(spark, data_dir))
    return reduce(DataFrame.union, source_dfs).filter(matches_any_pattern(patterns))


def list_dataset_files(
    files_df: DataFrame, datasets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per dataset and file matching its patterns, using a single scan."""
    dataset_names = F.array(
        *(
            F.when(matches_any_pattern(patterns), name)
            for name, patterns in datasets.items()
        )
    )
    return files_df.select(
        F.explode(dataset_names).alias("dataset"),
        "path",
        file_name("path").alias("file_name"),
        "size_bytes",
    ).filter(F.col("dataset").isNotNull())


def matches_any_pattern(patterns: Sequence[str]) -> Column:
    return any_of(matches_pattern(F.col("path"), pattern) for pattern in patterns)
