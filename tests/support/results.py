"""Assertion helpers for comparing job results and rendered images with expected values."""

import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrame


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected, tolerance=None):
    """Assert rows match in any order, including duplicates. Floats may differ by ``tolerance``."""
    actual, expected = (
        Counter(map(_to_hashable, rows(side) if isinstance(side, DataFrame) else side))
        for side in (actual, expected)
    )
    unexpected, missing = (
        sorted(difference.elements(), key=_sort_key)
        for difference in (actual - expected, expected - actual)
    )
    if tolerance is None or len(unexpected) != len(missing):
        assert (
            not unexpected and not missing
        ), f"surplus {unexpected[:5]}, missing {missing[:5]}"
    for actual_row, expected_row in zip(unexpected, missing):
        assert actual_row == tuple(_approx(value, tolerance) for value in expected_row)


def _approx(value, tolerance):
    return (
        pytest.approx(value, rel=1e-12, abs=tolerance)
        if isinstance(value, float)
        else value
    )


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.items())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _sort_key(row):
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_png(source: bytes | Path):
    """Return the size of an 8-bit RGBA PNG and the colours of its non-transparent pixels."""
    data = source if isinstance(source, bytes) else source.read_bytes()
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(data):
        (length,) = struct.unpack_from(">I", data, offset)
        body = data[offset + 4 : offset + 8 + length]
        assert struct.unpack_from(">I", data, offset + 8 + length) == (
            zlib.crc32(body),
        )
        chunks[body[:4]] = chunks.get(body[:4], b"") + body[4:]
        offset += length + 12
    width, height, *encoding = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    assert encoding == [8, 6, 0, 0, 0] and list(chunks)[-1] == b"IEND"
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    assert not scanlines[:, 0].any()
    image = scanlines[:, 1:].reshape(height, width, 4)
    visible_pixels = np.argwhere(image[:, :, 3]).tolist()
    return (width, height), {
        (px, py): tuple(image[py, px].tolist()) for py, px in visible_pixels
    }


def assert_png_shows(source, size, pixels: DataFrame):
    pixel_rows = rows(pixels.select("px", "py", "red", "green", "blue", "alpha"))
    assert read_png(source) == (size, {row[:2]: row[2:] for row in pixel_rows})
