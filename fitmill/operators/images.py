"""Decode, normalise, resize and crop the images in a DataFrame of files."""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitmill.sources.images import map_images

# Resize and crop sizes that most pretrained networks expect.
SHORT_SIDE, CROP_SIZE = 256, 224

_SIZE_SCHEMA = "width int, height int"
_PROFILES_SCHEMA = "line_means array<array<double>>, column_means array<array<double>>"


def decode_images(files_df: DataFrame) -> DataFrame:
    """Add each image's size, channel means and row-major RGB ``pixels``; null if unreadable."""

    def process_image(image: np.ndarray) -> dict:
        means = image.sum(axis=0, dtype=np.int64).mean(axis=0) / len(image)
        return {
            **_get_dimensions(image),
            "channel_means": means,
            "pixels": image.tobytes(),
        }

    return map_images(
        files_df,
        process_image,
        f"{_SIZE_SCHEMA}, channel_means array<double>, pixels binary",
    )


def normalize_images(
    files_df: DataFrame, mean: float = 0.5, std: float = 0.5
) -> DataFrame:
    """Convert each readable image to a channels-first ``tensor``, with its row and column means.

    The tensor is little-endian float32 bytes, which Parquet writes ten times faster than an array.
    """

    def process_image(image: np.ndarray) -> dict:
        tensor = to_tensor(image, mean, std)
        return {
            **_get_dimensions(image),
            **_compute_profiles(tensor),
            "tensor": tensor.astype("<f4").tobytes(),
        }

    return _filter_readable(
        map_images(
            files_df,
            process_image,
            f"{_SIZE_SCHEMA}, {_PROFILES_SCHEMA}, tensor binary",
        )
    )


def crop_images(
    files_df: DataFrame, short_side: int = SHORT_SIDE, crop_size: int = CROP_SIZE
) -> DataFrame:
    """Resize and crop each readable image to RGB ``pixels``, with its row and column means."""

    def process_image(image: np.ndarray) -> dict:
        crop = resize_and_crop(image, short_side, crop_size)
        return {
            **_get_dimensions(crop),
            **_compute_profiles(_to_channels_first(crop)),
            "pixels": crop.tobytes(),
        }

    return _filter_readable(
        map_images(
            files_df,
            process_image,
            f"{_SIZE_SCHEMA}, {_PROFILES_SCHEMA}, pixels binary",
        )
    )


def square_images(files_df: DataFrame, image_size: int) -> DataFrame:
    """Return the readable images of ``image_size`` by ``image_size`` pixels as CNN input.

    ``features`` holds zlib-compressed RGB bytes, which keeps cached and shuffled data close to
    the size of the source files.
    """

    def process_image(image: np.ndarray) -> dict | None:
        if image.shape[:2] != (image_size, image_size):
            return None
        return {**_get_dimensions(image), "features": compress_image(image)}

    return _filter_readable(
        map_images(files_df, process_image, f"{_SIZE_SCHEMA}, features binary")
    )


def embed_images(
    files_df: DataFrame,
    network: Callable[[np.ndarray], np.ndarray],
    short_side: int = SHORT_SIDE,
    crop_size: int = CROP_SIZE,
) -> DataFrame:
    """Resize, crop and normalise readable images, then extract ``features`` with a frozen network.

    ``network`` maps a float32 batch of shape (N, 3, crop_size, crop_size) to N feature vectors.
    """

    def process_image(image: np.ndarray) -> dict:
        return {
            **_get_dimensions(image),
            "tensor": to_tensor(resize_and_crop(image, short_side, crop_size)),
        }

    def embed_batch(rows: list[dict]) -> list[dict]:
        embeddings = np.asarray(
            network(np.stack([row["tensor"] for row in rows])), np.float32
        )
        return [
            {**row, "features": embedding}
            for row, embedding in zip(rows, embeddings, strict=True)
        ]

    return _filter_readable(
        map_images(
            files_df,
            process_image,
            f"{_SIZE_SCHEMA}, features array<float>",
            embed_batch,
        )
    )


def channel_profiles(images_df: DataFrame, key_col: str = "path") -> DataFrame:
    """Return one row per image and channel, with the means of its pixel rows and columns."""
    channels = F.posexplode(F.arrays_zip("line_means", "column_means")).alias(
        "channel", "plane"
    )
    return images_df.select(key_col, channels).select(key_col, "channel", "plane.*")


def compress_image(image: np.ndarray) -> bytes:
    """Compress an image's RGB bytes with zlib, the format used for CNN input."""
    return zlib.compress(image.tobytes(), 1)


def to_tensor(image: np.ndarray, mean: float = 0.5, std: float = 0.5) -> np.ndarray:
    """Convert RGB to channels-first float32 in [0, 1], then normalise by ``mean`` and ``std``."""
    return (_to_channels_first(image) / 255 - mean) / std


def resize_and_crop(image: np.ndarray, short_side: int, crop_size: int) -> np.ndarray:
    """Apply a bilinear resize and a centre crop, computing only the pixels inside the crop."""
    if crop_size > short_side:
        raise ValueError("the crop cannot be larger than the short side")
    channels = _to_channels_first(image)
    for length in image.shape[:2]:
        resized_length = short_side * length // min(image.shape[:2])
        pixel_centres = (
            np.arange(crop_size) + round((resized_length - crop_size) / 2) + 0.5
        )
        source_coords = np.clip(
            pixel_centres * length / resized_length - 0.5, 0, length - 1
        )
        lower_idx = source_coords.astype(int)
        lower = channels[:, lower_idx]
        upper = channels[:, np.minimum(lower_idx + 1, length - 1)]
        interpolated = (
            lower
            + (upper - lower) * (source_coords - lower_idx).astype(np.float32)[:, None]
        )
        channels = np.ascontiguousarray(interpolated.transpose(0, 2, 1))
    return np.stack(np.rint(channels).astype(np.uint8), axis=2)


def _to_channels_first(image: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(image.transpose(2, 0, 1), np.float32)


def _get_dimensions(image: np.ndarray) -> dict:
    return {"height": image.shape[0], "width": image.shape[1]}


def _compute_profiles(channels: np.ndarray) -> dict:
    return {
        "line_means": list(channels.mean(axis=2, dtype=np.float64)),
        "column_means": list(channels.mean(axis=1, dtype=np.float64)),
    }


def _filter_readable(images_df: DataFrame) -> DataFrame:
    return images_df.filter(F.col("height").isNotNull())
