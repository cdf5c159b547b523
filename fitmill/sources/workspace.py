"""Versioned storage for a job's tables, models and reports."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fitmill.session import run_concurrently
from fitmill.sources.saved_models import save_model

SavedModel = TypeVar("SavedModel", bound=Model)

_SUCCESS_MARKER = "_SUCCESS"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session, where all tasks share one machine, may leave it unset. It then gets a
    temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fitmill-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to avoid recomputing it in a plan that reads it several times."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as file sources report it."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory on a file system that Spark supports."""
    try:
        fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            == "UnsupportedFileSystemException"
        ):
            return False
        raise
    return fs.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_hadoop_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for any path that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@dataclass(frozen=True)
class Workspace:
    """A job's versioned output directory, in which nothing is deleted or overwritten.

    Each write creates a new version (``NAME/v1``, ``NAME/v2``, ...), and reads use the latest
    committed version. Reruns therefore replace outputs atomically, partial writes are never
    visible, and previously registered or returned paths stay valid.
    """

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, output_dir: str | None = None) -> Workspace:
        """Open ``output_dir``, defaulting to a new directory under the checkpoint directory."""
        return cls(
            spark,
            str(
                output_dir or f"{get_checkpoint_dir(spark)}/fitmill-{uuid.uuid4().hex}"
            ),
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def versions(self, name: str) -> list[str]:
        """List an output's committed versions, newest first. ``name`` may contain wildcards."""
        markers = glob_paths(self.spark, self.path(f"{name}/v[0-9]*/{_SUCCESS_MARKER}"))
        folders = (marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers)
        return sorted(
            filter(_parse_version_number, folders),
            key=_parse_version_number,
            reverse=True,
        )

    def latest(self, name: str) -> str | None:
        """Return the path of an output's latest committed version, or None if there is none."""
        return next(iter(self.versions(name)), None)

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block succeeds."""
        existing_versions = glob_paths(self.spark, self.path(f"{name}/v[0-9]*"))
        next_version = max(map(_parse_version_number, existing_versions), default=0) + 1
        folder = qualify_path(self.spark, self.path(f"{name}/v{next_version}"))
        yield folder
        fs, marker = get_hadoop_fs_and_path(self.spark, f"{folder}/{_SUCCESS_MARKER}")
        fs.createNewFile(marker)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table's latest version. If ``schema`` is given, a missing table reads as empty."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*self.versions(name)[:1])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a Parquet table and read it back to truncate its lineage."""
        with self.new_version(name) as folder:
            df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def write_once(self, name: str, df: DataFrame) -> DataFrame:
        """Like ``write``, but reuse the table if an earlier attempt already committed it."""
        return self.read(name, df.schema) if self.latest(name) else self.write(name, df)

    def write_split(self, df: DataFrame, **conditions: Column) -> None:
        """In one pass, write each row to the first output whose condition it meets."""
        output_name = F.coalesce(
            *(F.when(condition, name) for name, condition in conditions.items())
        )
        with self.new_version("_split") as staging_dir:
            df.withColumn("_output", output_name).write.partitionBy("_output").parquet(
                staging_dir
            )
        for name in conditions:
            with self.new_version(name) as folder:
                fs, partition_path = get_hadoop_fs_and_path(
                    self.spark, f"{staging_dir}/_output={name}"
                )
                _, target_path = get_hadoop_fs_and_path(self.spark, folder)
                fs.mkdirs(target_path.getParent())
                if not fs.exists(partition_path):
                    df.limit(0).write.parquet(folder)
                elif not fs.rename(partition_path, target_path):
                    raise OSError(f"could not move the rows for {name} to {folder}")

    def write_all(self, **tables: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and write several independent tables concurrently."""

        def write_table(name: str) -> tuple[str, DataFrame]:
            return name, self.write(name, tables[name]())

        return dict(
            run_concurrently(
                self.spark, (partial(write_table, name) for name in tables)
            )
        )

    def save_model(self, model: Model, name: str = "model") -> str:
        """Save a model or fitted pipeline and return its path."""
        with self.new_version(name) as folder:
            save_model(self.spark, model, folder)
        return folder

    def save_and_reload(self, model: SavedModel, name: str = "model") -> SavedModel:
        """Save and reload a model, so that the job scores with the artifact it publishes."""
        return type(model).load(self.save_model(model, name))


def _parse_version_number(folder: str) -> int:
    match = re.search(r"/v([0-9]+)$", folder)
    return int(match[1]) if match else 0
