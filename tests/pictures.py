"""Helpers for generating synthetic PNG files in tests."""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Adam7 interlacing pass number for each pixel in an 8x8 tile.
ADAM7_PATTERN = (
    "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777".split()
)


def encode_png(
    samples: np.ndarray,
    colour: int = 2,
    depth: int = 8,
    filters: tuple[int, ...] = (0,),
    interlaced: bool = False,
    palette: bytes = b"",
) -> bytes:
    """Encode a (height, width, channels) array as a PNG, cycling through the scanline filters."""
    height, width, channels = samples.shape
    passes = [list(samples)]
    if interlaced:
        pass_ids = np.array(
            [[ADAM7_PATTERN[y % 8][x % 8] for x in range(width)] for y in range(height)]
        )
        passes = [
            [row[ids == n] for row, ids in zip(samples, pass_ids) if n in ids]
            for n in "1234567"
        ]
    data = bytearray()
    bytes_per_pixel = max(channels * depth // 8, 1)
    for scanlines in passes:
        packed = [_pack_scanline(line, depth) for line in scanlines]
        for i, line in enumerate(packed):
            prev_line = packed[i - 1] if i else bytes(len(line))
            data += _filter_scanline(
                filters[i % len(filters)], line, prev_line, bytes_per_pixel
            )
    header = struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlaced)
    compressed = zlib.compress(data)
    chunks = [
        (b"IHDR", header),
        (b"IDAT", compressed[:9]),
        (b"IDAT", compressed[9:]),
        (b"IEND", b""),
    ]
    if palette:
        chunks.insert(1, (b"PLTE", palette))
    return _assemble_png(chunks)


def make_blank_png(size: int) -> bytes:
    """Return a square, all-black PNG with one bit per pixel."""
    header = struct.pack(">IIBBBBB", size, size, 1, 0, 0, 0, 0)
    scanlines = bytes(size * (1 + (size + 7) // 8))
    return _assemble_png(
        [(b"IHDR", header), (b"IDAT", zlib.compress(scanlines)), (b"IEND", b"")]
    )


def _assemble_png(chunks: list[tuple[bytes, bytes]]) -> bytes:
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
        for chunk_type, data in chunks
    )


def _pack_scanline(line: np.ndarray, depth: int) -> bytes:
    bits = (line.reshape(-1, 1).astype(int) >> np.arange(depth)[::-1]) & 1
    return np.packbits(bits).tobytes()


def _filter_scanline(
    filter_type: int, line: bytes, prev_line: bytes, bytes_per_pixel: int
) -> bytes:
    filtered = [filter_type]
    for value, left, up, upper_left in zip(
        line,
        bytes(bytes_per_pixel) + line,
        prev_line,
        bytes(bytes_per_pixel) + prev_line,
    ):
        paeth = min(
            (left, up, upper_left),
            key=lambda candidate: abs(left + up - upper_left - candidate),
        )
        filtered.append(
            (value - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
        )
    return bytes(filtered)
