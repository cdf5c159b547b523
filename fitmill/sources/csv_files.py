"""Read and write CSV files with headers, including collections whose headers differ."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegralType, StructType

from fitmill.functions.lists import sublist
from fitmill.functions.numbers import any_of, parse_decimal, parse_integer
from fitmill.functions.text import decode_utf8
from fitmill.operators.joins import lookup_join
from fitmill.session import repartition_small_scan
from fitmill.sources.files import (
    file_content,
    is_hidden,
    matches_any_pattern,
    get_root_folders,
    read_files_recursively,
    relative_path,
)
from fitmill.sources.workspace import checkpoint_frame, qualify_path

# Strings that are parsed as null.
NULL_VALUES = ("", "NA", "NaN", "null")

_WHITESPACE = " \t\r"
_QUOTED_FIELD_PATTERN = r'[ \t]*+"(?:[^"]++|"")*+"[ \t\r]*+(?=[,\n]|\z)'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN}|[^,\n]*+)"
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*?[ \t]*+"(?:[^"]++|"")*+\z'


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read CSV files of any size that share a header, inferring the schema if none is given.

    The read fails on a header mismatch; use ``scan_csv_files`` for files whose headers differ.
    """
    reader = spark.read.options(
        header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    reader = (
        reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    )
    return reader.csv(paths if isinstance(paths, str) else list(paths), nullValue="NA")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, preserving numeric precision and surrounding whitespace."""
    df.write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def parse_csv_files(files: DataFrame, schema: str) -> DataFrame:
    """Parse rows of (path, content), matching each file's columns to ``schema`` by header name.

    Spark's CSV reader matches by position, so it misreads reordered columns. Missing columns are
    null and extra columns are ignored. Each record keeps its ``path``, ``record_index`` and raw
    ``record``; ``problem`` holds the parse error, if any. Cache or write the result before
    filtering it, or Spark reparses each record for every predicate.
    """
    records_df = (
        files.select(
            "path", _split_records(decode_utf8(F.col("content"))).alias("records")
        )
        .withColumn("header", F.get("records", 0))
        .transform(_locate_columns, schema)
        .select(
            "*",
            F.posexplode(sublist(F.col("records"), 1)).alias("record_index", "record"),
        )
    )
    return _parse_records(repartition_small_scan(records_df.drop("records")), schema)


def scan_csv_files(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Parse CSV files from the filesystem like ``parse_csv_files``, without ``record_index``.

    Files are split across tasks, so they can be of any size. A file is read whole if it has a
    multiline quoted field, which makes it unsplittable, or if Spark's reader skips its name.
    """
    roots = get_root_folders(paths)
    lines_df = reduce(DataFrame.union, (_read_lines(spark, root) for root in roots))
    lines_df = lines_df.filter(
        matches_any_pattern(paths) & _is_non_blank(F.col("record"))
    )
    # Lines within a block are read sequentially, so the generated IDs preserve their order.
    indexed_df = lines_df.withColumn(
        "place", F.struct("block", F.monotonically_increasing_id())
    )
    is_multiline = F.col("record").contains('"') & F.col("record").rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    files_df = indexed_df.groupBy("path").agg(
        F.min_by("record", "place").alias("first_line"),
        F.bool_or(is_multiline).alias("is_whole"),
    )
    headers_df = (
        files_df.filter("not is_whole")
        .drop("is_whole")
        .withColumn("header", F.col("first_line"))
    )
    layouts_df = checkpoint_frame(_locate_columns(headers_df, schema))

    joined_df = lookup_join(lines_df, layouts_df, "path", "block").drop("block")
    is_header = F.col("record") == F.col("first_line")
    duplicate_headers_df = (
        joined_df.filter(is_header)
        .groupBy(*joined_df.columns)
        .count()
        .filter("count > 1")
    )
    duplicate_headers_df = duplicate_headers_df.withColumn(
        "count", F.explode(F.sequence(F.lit(2), "count"))
    ).drop("count")
    parsed_df = _parse_records(
        joined_df.filter(~is_header).union(duplicate_headers_df).drop("first_line"),
        schema,
    )

    def read_whole_files(root: str) -> DataFrame:
        paths_df = read_files_recursively(spark, root).select(
            F.concat(F.lit(root), "path").alias("path")
        )
        remaining_df = paths_df.filter(matches_any_pattern(paths)).join(
            layouts_df, "path", "left_anti"
        )
        rel_path = F.substr("path", F.lit(len(root) + 1))
        return remaining_df.withColumn(
            "content", file_content(qualify_path(spark, root), rel_path)
        )

    whole_files_df = reduce(DataFrame.union, map(read_whole_files, roots))
    return parsed_df.unionByName(
        parse_csv_files(whole_files_df, schema).drop("record_index")
    )


def _read_lines(spark: SparkSession, root: str) -> DataFrame:
    path = relative_path(spark, root, "_metadata.file_path")
    lines_df = spark.read.text(root, lineSep="\n", recursiveFileLookup=True).filter(
        ~is_hidden(path)
    )
    return lines_df.select(
        F.concat(F.lit(root), path).alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.make_valid_utf8("value").alias("record"),
    )


def _locate_columns(files: DataFrame, schema: str) -> DataFrame:
    """Replace ``header`` with its field count (``width``) and the schema columns' ``positions``."""
    positions = (
        F.array_position("header", name) - 1
        for name in StructType.fromDDL(schema).names
    )
    return (
        files.withColumn("header", _split_fields(F.col("header")))
        .withColumn("width", F.array_size("header"))
        .withColumn("positions", F.array(*positions).cast("array<int>"))
        .drop("header")
    )


def _parse_records(records_df: DataFrame, schema: str) -> DataFrame:
    target_schema = StructType.fromDDL(schema)
    raw_cols = {
        f"text_{i}": F.get("fields", F.get("positions", i))
        for i in range(len(target_schema))
    }
    parsed_cols = {
        f"value_{i}": _cast_field(F.col(raw_col), field.dataType)
        for i, (raw_col, field) in enumerate(zip(raw_cols, target_schema))
    }
    non_null_count = sum(
        F.when(~F.col(raw_col).isin(*NULL_VALUES), 1).otherwise(0)
        for raw_col in raw_cols
    )
    parsed_count = sum(
        F.col(parsed_col).isNotNull().cast("int") for parsed_col in parsed_cols
    )
    parse_error = F.when(
        F.array_size("fields") != F.col("width"), "wrong number of fields"
    )
    return (
        records_df.withColumn("fields", _split_fields(F.col("record")))
        .withColumns(raw_cols)
        .withColumns(parsed_cols)
        .select(
            *records_df.drop("width", "positions").columns,
            parse_error.when(parsed_count < non_null_count, "unreadable value").alias(
                "problem"
            ),
            *(
                F.col(parsed_col).alias(name)
                for parsed_col, name in zip(parsed_cols, target_schema.names)
            ),
        )
    )


def _split_records(text: Column) -> Column:
    """Split a file's text into non-blank records, allowing multiline quoted fields."""
    records = F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)
    ).otherwise(F.split(text, "\n"))
    return F.filter(records, _is_non_blank)


def _is_non_blank(record: Column) -> Column:
    return F.btrim(record, F.lit(_WHITESPACE)) != ""


def _split_fields(record: Column) -> Column:
    """Split a record into trimmed, unquoted fields.

    Most records have no quotes or padding and take a fast path that splits on commas.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    trimmed = F.btrim(record, F.lit(_WHITESPACE))
    is_plain = ~any_of(trimmed.contains(char) for char in f'"{_WHITESPACE}')
    return F.when(is_plain, F.split(trimmed, ",")).otherwise(
        F.transform(raw_fields, _unquote_field)
    )


def _unquote_field(field: Column) -> Column:
    trimmed = F.btrim(field, F.lit(_WHITESPACE))
    unquoted = F.replace(
        F.regexp_replace(trimmed, r'(?s)\A"(.*)"\z', "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.contains('"'), F.trim(unquoted)).otherwise(trimmed)


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type.simpleString())
    if isinstance(data_type, DoubleType):
        return parse_decimal(text)
    return F.when(~text.isin(*NULL_VALUES), text.try_cast(data_type))
