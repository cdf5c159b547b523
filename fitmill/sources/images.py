"""Read image folders. PNG is supported everywhere, JPEG only on the filesystem."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill.functions.paths import join_pattern, folder_name, matches_pattern
from fitmill.session import repartition_small_scan
from fitmill.sources.files import (
    file_content,
    find_files,
    is_hidden,
    is_real_path,
    relative_path,
)
from fitmill.sources.png import decode_png
from fitmill.sources.workspace import qualify_path

# Decoded images can be 100x the file size, so tasks emit them in small batches.
IMAGES_PER_BATCH = 32
# Marks content already decoded by Spark. Format: prefix, height and width, newline, pixel bytes.
_DECODED_PREFIX = b"decoded BGR "
_IMAGE_GLOB = "*.{[pP][nN][gG],[jJ][pP][gG],[jJ][pP][eE][gG]}"
_JPEG_SIGNATURE = b"\xff\xd8\xff"
_CLASS_FOLDER_GLOB = "*/*"


def list_labelled_images(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """List the ``path`` and ``class_name`` of images at FOLDER/CLASS/NAME without opening them."""
    files_df = _find_image_files(
        spark, data_dir, join_pattern(folder, _CLASS_FOLDER_GLOB)
    )
    return files_df.select("path", folder_name("path").alias("class_name"))


def read_labelled_images(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the ``path``, ``class_name`` and ``content`` of images at FOLDER/CLASS/NAME."""
    images_df = read_images(spark, data_dir, folder, _CLASS_FOLDER_GLOB)
    return images_df.select("path", folder_name("path").alias("class_name"), "content")


def read_images(
    spark: SparkSession, data_dir: str, folder: str, pattern: str = "**"
) -> DataFrame:
    """Read the ``path`` and ``content`` of images in ``folder``; "" reads the whole file store.

    Spark's image source decodes files on the filesystem but skips hidden names. Skipped PNG files
    are read as raw bytes, like those in the file store; a skipped JPEG file raises an error.
    """
    root = join_pattern(folder) if folder else ""
    files_df = _find_image_files(spark, data_dir, root + pattern)
    if not is_real_path(root):
        return files_df.select("path", "content")
    is_skipped = is_hidden(F.substr("path", F.lit(len(root) + 1)))
    error_message = F.format_string(
        "Spark cannot read the JPEG file %s; rename it", "path"
    )
    is_jpeg = ~_is_png() & (F.substring("content", 1, 3) == F.lit(_JPEG_SIGNATURE))
    content = F.when(is_jpeg, F.raise_error(error_message)).otherwise(F.col("content"))
    skipped_df = files_df.where(is_skipped | (F.col("size_bytes") == 0)).select(
        "path", content
    )
    is_included = matches_pattern(F.col("path"), root + pattern) & ~is_skipped
    return _read_with_image_source(spark, root).where(is_included).union(skipped_df)


def decode_image(content: bytes) -> np.ndarray | None:
    """Decode ``content`` to a uint8 RGB array of shape (height, width, 3), or None if corrupt."""
    if not content.startswith(_DECODED_PREFIX):
        return decode_png(content)
    header, _, data = content.partition(b"\n")
    height, width = map(int, header.removeprefix(_DECODED_PREFIX).split())
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, -1)[..., 2::-1]
    return np.broadcast_to(pixels, (height, width, 3))


def map_images(
    files_df: DataFrame,
    image_fn: Callable[[np.ndarray], Any],
    schema: str,
    batch_fn: Callable[[list], list[dict]] = list,
) -> DataFrame:
    """Apply ``image_fn`` to each image, replacing ``content`` with the columns of ``schema``.

    ``image_fn`` receives a uint8 RGB array of shape (height, width, 3). If given, ``batch_fn``
    builds the output columns from a batch of its results. The columns are null where the result is
    None or the file cannot be decoded. Pixels only leave the task if they are part of the output.
    """
    passthrough_schema = files_df.drop("content").schema
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_images(contents: pa.Array) -> list[dict]:
        images = (decode_image(content.as_py()) for content in contents)
        results = [None if image is None else image_fn(image) for image in images]
        valid_results = [result for result in results if result is not None]
        output_rows = iter(batch_fn(valid_results) if valid_results else ())
        return [{} if result is None else next(output_rows) for result in results]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), IMAGES_PER_BATCH):
                chunk = batch.slice(start, IMAGES_PER_BATCH)
                rows = process_images(chunk["content"])
                chunk = chunk.drop_columns("content")
                for field in arrow_schema:
                    values = pa.array([row.get(field.name) for row in rows], field.type)
                    chunk = chunk.append_column(field, values)
                yield chunk

    return repartition_small_scan(files_df).mapInArrow(
        process_batches, StructType(passthrough_schema.fields + result_schema.fields)
    )


def _is_png() -> Column:
    return F.lower("path").endswith(".png")


def _find_image_files(spark: SparkSession, data_dir: str, pattern: str) -> DataFrame:
    is_supported_jpeg = F.lit(is_real_path(pattern)) & F.lower("path").rlike(
        r"\.jpe?g\z"
    )
    return find_files(spark, data_dir, [pattern]).where(_is_png() | is_supported_jpeg)


def _read_with_image_source(spark: SparkSession, root: str) -> DataFrame:
    """Read files with Spark's image source. PNG files fall back to raw bytes if decoding fails
    (e.g. on low memory) or if they are greyscale, where the source corrupts 16-bit values.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": _IMAGE_GLOB}
    images_df = (
        spark.read.format("image").options(**options).load(root).select("image.*")
    )
    images_df = images_df.withColumn("path", relative_path(spark, root, "origin"))
    size_header = F.format_string("%d %d\n", "height", "width").cast("binary")
    decoded = F.when(
        F.col("height") > 0, F.concat(F.lit(_DECODED_PREFIX), size_header, "data")
    ).otherwise(b"")
    fallback_path = F.when(_is_png() & (F.col("nChannels") < 3), F.col("path"))
    content = F.coalesce(
        file_content(qualify_path(spark, root), fallback_path), decoded
    )
    return images_df.select(
        F.concat(F.lit(root), "path").alias("path"), content.alias("content")
    )
