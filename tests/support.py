"""Helpers for comparing Spark results with DuckDB and with expected rows."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.sources.tables import SCHEMAS


def get_sample_data_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def read_pandas(data_dir: str | Path, table: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{table}.parquet")


def join_input_columns(
    result: DataFrame, data_dir: str, table: str, columns: Sequence[str]
) -> pd.DataFrame:
    """Join a job's result with ``columns`` of an input table, keyed on that table's first column."""
    source = read_pandas(data_dir, table)
    join_key = source.columns[0]
    return result.toArrow().to_pandas().merge(source[[join_key, *columns]], on=join_key)


def get_validated_probabilities(predictions: pd.DataFrame) -> np.ndarray:
    """Return the probability matrix, asserting each row is a distribution with argmax ``predicted``."""
    probabilities = np.stack(predictions.probabilities)
    assert probabilities.min() >= 0 and np.allclose(
        probabilities.sum(axis=1), 1, rtol=1e-12
    )
    assert (probabilities.argmax(axis=1) == predictions.predicted).all()
    return probabilities


def add_rows(data_dir: Path, table: str, rows: Iterable[Mapping]) -> str:
    """Append rows to an input table as a new Parquet file, filling missing columns with nulls."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), part_file)
    return str(data_dir)


def read_table_rows(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names and rows match, ignoring row order and float rounding error."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    assert_rows(actual, zip(*expected.to_pydict().values()))


def assert_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = sorted(zip(*actual.toArrow().to_pydict().values()), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_key(value: object) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (1, float(f"{value:.6g}") if isinstance(value, float) else value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right
