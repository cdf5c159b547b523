"""Read and write headerless batch scoring files: feature lines and 'NAME: prediction' results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.functions.numbers import DECIMAL_PATTERN
from fitmill.functions.vectors import all_finite
from fitmill.session import create_local_dataframe
from fitmill.sources.workspace import glob_paths

FEATURE_SEPARATOR = ", "
RESULT_SEPARATOR = ": "

# Percent-encodings for characters that must be escaped in a result line's name.
_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def parse_feature_line(text: Column, num_features: int) -> Column:
    """Parse ``num_features`` comma-separated finite numbers into an array, or null if invalid."""
    line_pattern = rf"\A\s*+{DECIMAL_PATTERN}(?:[ \t]*+,[ \t]*+{DECIMAL_PATTERN}){{{num_features - 1}}}\s*+\z"
    values = F.when(
        text.rlike(line_pattern), F.split(text, ",").try_cast("array<double>")
    )
    return F.get(F.filter(F.array(values), all_finite), 0)


def write_feature_files(
    df: DataFrame,
    feature_cols: Sequence[str],
    path: str,
    *,
    name: str | None = None,
    one_row_per_file: bool = False,
) -> None:
    """Write one CSV line per row, with the ``name`` column first if given."""
    writer = df.select(*([name] if name else []), *feature_cols).write
    if one_row_per_file:
        writer = writer.option("maxRecordsPerFile", 1)
    writer.csv(path, sep=FEATURE_SEPARATOR)


def read_feature_files(
    spark: SparkSession, path: str, num_features: int, named: bool = False
) -> DataFrame:
    """Read each line as ``file_name``, ``name`` if ``named``, and ``features`` (null if invalid)."""
    lines_df = spark.read.text(path).select("_metadata.file_name", "value")
    if named:
        parts = F.split("value", ",", 2)
        lines_df = lines_df.withColumns(
            {"name": F.get(parts, 0), "value": F.get(parts, 1)}
        )
    return lines_df.withColumn(
        "features", parse_feature_line(F.col("value"), num_features)
    ).drop("value")


def write_result_lines(
    results_df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write ``name`` and ``prediction`` as text lines, partitioned by ``partition_cols``."""
    name = F.col("name")
    for char, escape in _ESCAPES.items():
        name = F.replace(name, F.lit(char), F.lit(escape))
    line = F.concat_ws(RESULT_SEPARATOR, name, F.col("prediction").cast("string"))
    results_df.select(*partition_cols, line.alias("value")).write.partitionBy(
        *partition_cols
    ).text(path)


def read_result_lines(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str] = (),
    data_type: str = "int",
) -> DataFrame:
    """Read the result files under ``path`` as (partition columns, name, prediction)."""
    schema = ", ".join(f"{column} string" for column in ["value", *partition_cols])
    prediction = F.substring_index("value", RESULT_SEPARATOR, -1)
    name = F.left(
        "value", F.length("value") - F.length(prediction) - len(RESULT_SEPARATOR)
    )
    for char, escape in reversed(_ESCAPES.items()):
        name = F.replace(name, F.lit(escape), F.lit(char))
    has_files = not partition_cols or glob_paths(spark, f"{path}/{partition_cols[0]}=*")
    lines_df = (
        spark.read.schema(schema).text(path)
        if has_files
        else create_local_dataframe(spark, [], schema)
    )
    prediction = prediction.try_cast(data_type).alias("prediction")
    return lines_df.select(*partition_cols, name.alias("name"), prediction)
