"""Decode PNG bytes to RGB pixels. Spark's image source reads only files, not binary columns."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict

import numpy as np
from numpy.lib.stride_tricks import as_strided

_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PALETTE_COLOUR_TYPE = 3
# Samples per pixel by colour type: greyscale, RGB, palette, greyscale with alpha, RGBA.
_SAMPLES_PER_PIXEL = {0: 1, 2: 3, _PALETTE_COLOUR_TYPE: 1, 4: 2, 6: 4}
_NONE, _SUB, _UP, _AVERAGE, _PAETH = range(5)
_SCANLINES_PER_BAND = 256
# The number of possible byte deltas (-255 to 255), and a lazily built lookup table over them.
_BYTE_DELTA_RANGE = 511
_PREDICTOR_TABLE_CACHE: list[np.ndarray] = []
# Adam7 interlacing passes: first row, first column, row step, column step.
_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (0, 4, 8, 8),
    (4, 0, 8, 4),
    (0, 2, 4, 4),
    (2, 0, 4, 2),
    (0, 1, 2, 2),
    (1, 0, 2, 1),
)


def decode_png(content: bytes) -> np.ndarray | None:
    """Decode a PNG to a uint8 array of shape (height, width, 3); None if corrupt or truncated."""
    try:
        return _decode_chunks(_parse_chunks(content))
    except (ValueError, LookupError, struct.error, zlib.error):
        return None


def _parse_chunks(content: bytes) -> dict[bytes, bytearray]:
    if not content.startswith(_SIGNATURE):
        raise ValueError("not a PNG file")
    chunks = defaultdict(bytearray)
    start = len(_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, start)
        end = start + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[start + 4 : end]
        ):
            raise ValueError("checksum mismatch")
        chunks[chunk_type] += content[start + 8 : end]
        start = end + 4
    return chunks


def _decode_chunks(chunks: dict[bytes, bytearray]) -> np.ndarray:
    width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    channels = _SAMPLES_PER_PIXEL[colour_type]
    data = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
    if bit_depth not in (
        1,
        2,
        4,
        8,
        16,
    ) or not 0 < width * height * channels * bit_depth <= 8 * len(data):
        raise ValueError("impossible size")
    image = np.empty((height, width, channels), np.uint8)
    for top, left, row_step, col_step in (
        _ADAM7_PASSES if interlaced else [(0, 0, 1, 1)]
    ):
        subimage = image[top::row_step, left::col_step]
        if subimage.size:
            scanline_bytes = 1 + (subimage[0].size * bit_depth + 7) // 8
            scanlines, data = np.split(data, [len(subimage) * scanline_bytes])
            raw = _unfilter(
                scanlines.reshape(len(subimage), scanline_bytes),
                max(channels * bit_depth // 8, 1),
            )
            subimage[:] = _unpack_samples(raw, bit_depth)[
                :, : subimage[0].size
            ].reshape(subimage.shape)
    if colour_type == _PALETTE_COLOUR_TYPE:
        return np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[image[..., 0]]
    if channels < 3:
        return np.repeat(
            image[..., :1] * (255 // (2 ** min(bit_depth, 8) - 1)), 3, axis=2
        )
    return image[..., :3]


def _unpack_samples(raw: np.ndarray, bit_depth: int) -> np.ndarray:
    if bit_depth >= 8:
        return raw[:, :: bit_depth // 8]
    bits = np.unpackbits(raw, axis=1).reshape(len(raw), -1, bit_depth)
    return np.packbits(bits, axis=2)[..., 0] >> (8 - bit_depth)


def _unfilter(scanlines: np.ndarray, bytes_per_pixel: int) -> np.ndarray:
    """Reverse the filter specified by the first byte of each scanline."""
    filter_types = scanlines[:, 0]
    pixels = scanlines[:, 1:].reshape(len(scanlines), -1, bytes_per_pixel).copy()
    if filter_types.max() > _PAETH:
        raise ValueError("unknown filter")
    if filter_types.max() <= _UP:
        pixels[filter_types == _SUB] = pixels[filter_types == _SUB].cumsum(
            axis=1, dtype=np.uint8
        )
        for row in np.flatnonzero(filter_types[1:] == _UP):
            pixels[row + 1] += pixels[row]
    else:
        # Re-encode unfiltered scanlines with the Sub filter so one lookup table covers every row.
        pixels[filter_types == _NONE] = np.diff(
            pixels[filter_types == _NONE], axis=1, prepend=np.uint8(0)
        )
        for top in range(0, len(scanlines), _SCANLINES_PER_BAND):
            band = slice(top, top + _SCANLINES_PER_BAND)
            _unfilter_band(
                pixels[band],
                filter_types[band].clip(_SUB),
                pixels[top - 1] if top else 0,
            )
    return pixels.reshape(len(scanlines), -1)


def _unfilter_band(
    pixels: np.ndarray, filter_types: np.ndarray, previous_row: np.ndarray | int
) -> None:
    """Unfilter a band of scanlines in place.

    A pixel depends only on those to its left and above, so each anti-diagonal is vectorized.
    """
    height, width, bytes_per_pixel = pixels.shape
    diagonals = np.zeros((height + width + 1, (height + 1) * bytes_per_pixel), np.intp)
    diagonal_stride, item_stride = diagonals.strides
    skewed_strides = (
        diagonal_stride + bytes_per_pixel * item_stride,
        diagonal_stride,
        item_stride,
    )
    scanlines = as_strided(
        diagonals[1:], (height + 1, width, bytes_per_pixel), skewed_strides
    )
    scanlines[0], scanlines[1:] = previous_row, pixels
    table_offsets = np.repeat(
        ((filter_types.astype(np.intp) - _SUB) * _BYTE_DELTA_RANGE + 255)
        * _BYTE_DELTA_RANGE
        + 255,
        bytes_per_pixel,
    )
    above_view = diagonals[:, :-bytes_per_pixel]
    current_view = diagonals[:, bytes_per_pixel:]
    predictors = _get_predictor_table()
    for upper_left, up, left, current in zip(
        above_view, above_view[1:], current_view[1:], current_view[2:]
    ):
        current += (
            predictors[
                (left - upper_left) * _BYTE_DELTA_RANGE
                + (up - upper_left)
                + table_offsets
            ]
            + upper_left
        )
        current &= 255
    pixels[:] = scanlines[1:]


def _get_predictor_table() -> np.ndarray:
    """Return each filter's predictor by left and upper byte, all relative to the upper-left one."""
    if not _PREDICTOR_TABLE_CACHE:
        left, up = np.mgrid[-255:256, -255:256].astype(np.int16)
        paeth_index = np.argmin(np.abs([up, left, left + up]), axis=0)
        predictors = [left, up, (left + up) >> 1, np.choose(paeth_index, [left, up, 0])]
        _PREDICTOR_TABLE_CACHE.append(np.array(predictors).astype(np.uint8).ravel())
    return _PREDICTOR_TABLE_CACHE[0]
