"""Jobs that process a folder of images. Labelled images have one subfolder per class.

A relative ``folder`` is resolved in the file store; an absolute path or URL is read directly
from the filesystem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitmill.models.backbones import get_latest_network
from fitmill.models.image_classifier import ImageClassifier
from fitmill.operators.encoding import category_code, vocabulary
from fitmill.operators.images import (
    channel_profiles,
    crop_images,
    decode_images,
    normalize_images,
)
from fitmill.operators.profiling import first_per_group
from fitmill.sources.images import (
    read_labelled_images,
    list_labelled_images,
    read_images,
)
from fitmill.sources.tables import read_table
from fitmill.sources.workspace import Workspace


def first_image_per_class(
    spark: SparkSession, data_dir: str, *, folder: str = "shapes"
) -> DataFrame:
    """Return the first file path and image count per class, without reading file contents."""
    first_image_df = first_per_group(
        list_labelled_images(spark, data_dir, folder), ["class_name"], "path"
    )
    return first_image_df.withColumnsRenamed(
        {"path": "first_path", "row_count": "image_count"}
    )


def image_folder_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "shapes",
    output_dir: str | None = None,
) -> DataFrame:
    """Decode all images into the ``images`` table; return their classes, sizes and mean colours."""
    classes = vocabulary(list_labelled_images(spark, data_dir, folder), "class_name")
    files_df = read_labelled_images(spark, data_dir, folder)
    images_df = decode_images(
        files_df.withColumn("class_id", category_code("class_name", classes))
    )
    return Workspace.open(spark, output_dir).write("images", images_df).drop("pixels")


def image_normalization(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "shapes",
    output_dir: str | None = None,
) -> DataFrame:
    """Write channels-first images scaled to [-1, 1] to ``tensors``; return channel profiles."""
    tensors_df = normalize_images(read_labelled_images(spark, data_dir, folder))
    return channel_profiles(
        Workspace.open(spark, output_dir).write("tensors", tensors_df)
    )


def image_resize_crop(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "shapes",
    short_side: int = 256,
    size: int = 224,
    output_dir: str | None = None,
) -> DataFrame:
    """Resize and crop images for pretrained networks; write ``crops``, return channel profiles."""
    crops_df = crop_images(
        read_labelled_images(spark, data_dir, folder), short_side, size
    )
    return channel_profiles(Workspace.open(spark, output_dir).write("crops", crops_df))


def new_image_classification(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str = "",
    network: str = "edge_net",
    model_path: str | None = None,
) -> DataFrame:
    """Classify every image under ``folder`` with a saved model (inference only).

    Uses the model an image training job saved at ``model_path`` if given, otherwise the latest
    ``network`` with a head in ``image_networks``. Corrupt images are kept with null predictions.
    """
    if model_path:
        network_id = None
        model = ImageClassifier.load(model_path)
    else:
        network_row = get_latest_network(
            read_table(spark, data_dir, "image_networks"), network, True
        )
        model = ImageClassifier.of_head(
            network_row.content, network_row["head"], network_row.class_names
        )
        network_id = network_row.network_id
    return model.transform(read_images(spark, data_dir, folder)).select(
        "path",
        F.lit(network_id).cast("bigint").alias("network_id"),
        F.col("probabilities").isNotNull().alias("is_decoded"),
        "probabilities",
        "class_name",
    )
