"""Read the first image of a classic GeoTIFF file (strips or tiles, uncompressed or Deflate)."""

import struct
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched
from operator import index
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Tag numbers, field types and GeoKeys from the TIFF 6.0 and GeoTIFF 1.1 specifications.
_WIDTH = 256
_HEIGHT = 257
_BITS = 258
_COMPRESSION = 259
_STRIP_OFFSETS = 273
_SAMPLES = 277
_ROWS_PER_STRIP = 278
_STRIP_BYTES = 279
_PLANAR, _PREDICTOR = 284, 317
_TILE_WIDTH = 322
_TILE_HEIGHT = 323
_TILE_OFFSETS = 324
_TILE_BYTES = 325
_SAMPLE_FORMAT = 339
_PIXEL_SCALE = 33550
_TIE_POINT = 33922
_MATRIX = 34264
_GEO_KEYS, _NODATA = 34735, 42113
_RASTER_TYPE_KEY = 1025
_GEOGRAPHIC_KEY = 2048
_PROJECTED_KEY = 3072
_SEPARATE_PLANES = 2
_PLAIN_VALUES = 1
_DIFFERENCES = 2
_PIXEL_IS_POINT, _USER_DEFINED = 2, 32767
_FIELD_TYPES = dict(enumerate("u1 u1 u2 u4 2u4 i1 u1 i2 i4 2i4 f4 f8".split(), start=1))
_SAMPLE_KINDS = {1: "u", 2: "i", 3: "f"}
_BYTE_ORDERS = {b"II*\0": "<", b"MM\0*": ">"}
_UNCOMPRESSED, _DEFLATE = 1, (8, 32946)
_DECODE_ERRORS = (
    ValueError,
    TypeError,
    LookupError,
    ArithmeticError,
    struct.error,
    zlib.error,
)

_Tags = dict[int, list]


class InvalidRasterError(Exception):
    """Raised when a raster cannot be read. The message is a status code such as ``damaged``."""


class Raster(NamedTuple):
    """Decoded ``cells``, indexed by (band, row, column) and starting at ``origin`` (column, row)."""

    placement: dict[str, float]
    srid: int
    nodata: float | None
    size: tuple[int, int]
    origin: tuple[int, int]
    cells: np.ndarray


def read(data: bytes | None) -> Raster:
    """Decode a full raster from the bytes of a GeoTIFF file."""
    return TiffImage(pa.BufferReader(data or b"")).read()


class TiffImage:
    """A TIFF file with parsed tags. Opening can fail with 'empty', 'not_tiff' or 'unsupported'.

    Its blocks (strips or tiles) are stored in row-major order, one plane after another.
    """

    def __init__(self, file: pa.NativeFile):
        if not file.size():
            raise InvalidRasterError("empty")
        self.file = file
        self.order = _BYTE_ORDERS.get(file.read_at(4, 0))
        if self.order is None:
            raise InvalidRasterError("not_tiff")
        with _wrap_decode_errors():
            self.tags = tags = dict(self._read_tags())
            self.is_plain = _value(tags, _COMPRESSION, _UNCOMPRESSED) == _UNCOMPRESSED
            if (
                not (self.is_plain or _value(tags, _COMPRESSION) in _DEFLATE)
                or _value(tags, _PREDICTOR, _PLAIN_VALUES)
                not in (_PLAIN_VALUES, _DIFFERENCES)
                or _value(tags, _SAMPLE_FORMAT, 1) not in _SAMPLE_KINDS
                or _value(tags, _BITS, 8) % 8
            ):
                raise InvalidRasterError("unsupported")
            self.size = width, height = _value(tags, _WIDTH), _value(tags, _HEIGHT)
            self.bands = _value(tags, _SAMPLES, 1)
            self.is_tiled = _TILE_WIDTH in tags
            block_height = _value(
                tags, _TILE_HEIGHT if self.is_tiled else _ROWS_PER_STRIP, height
            )
            self.block_size = _value(tags, _TILE_WIDTH, width), block_height
            if min(map(index, (*self.size, *self.block_size, self.bands))) < 1:
                raise ValueError("impossible dimensions")

    def read(self, window: Sequence[int] | None = None) -> Raster:
        """Decode a (left, top, right, bottom) window, reading only the blocks it intersects.

        Raises InvalidRasterError with 'damaged' if those blocks are corrupt, or with
        'no_georeference' if the file has no geotransform.
        """
        tags = self.tags
        window = window or (0, 0, *self.size)
        with _wrap_decode_errors():
            cells = self._read_cells(*window)
        geo_keys = {
            entry[0]: entry[-1] for entry in batched(tags.get(_GEO_KEYS, [])[4:], 4)
        }
        srid = geo_keys.get(_PROJECTED_KEY) or geo_keys.get(_GEOGRAPHIC_KEY, 0)
        srid = int(srid) if 0 < srid < _USER_DEFINED else 0
        geotransform = _parse_geotransform(
            tags, centred=geo_keys.get(_RASTER_TYPE_KEY) == _PIXEL_IS_POINT
        )
        return Raster(
            geotransform, srid, _parse_nodata(tags), self.size, tuple(window[:2]), cells
        )

    def _fetch(self, offset: int, size: int) -> bytes:
        if not 0 <= offset <= offset + size <= self.file.size():
            raise ValueError("the file is cut short")
        return self.file.read_at(index(size), index(offset))

    def _read_tags(self) -> Iterator[tuple[int, list]]:
        (ifd_offset,) = struct.unpack(f"{self.order}I", self._fetch(4, 4))
        (entry_count,) = struct.unpack(f"{self.order}H", self._fetch(ifd_offset, 2))
        entries = self._fetch(ifd_offset + 2, 12 * entry_count)
        for tag, field_type, count, data in struct.iter_unpack(
            f"{self.order}HHI4s", entries
        ):
            if field_type in _FIELD_TYPES:
                dtype = np.dtype(self.order + _FIELD_TYPES[field_type])
                if (size := count * dtype.itemsize) > len(data):
                    data = self._fetch(*struct.unpack(f"{self.order}I", data), size)
                yield tag, np.frombuffer(data, dtype, count).ravel().tolist()

    def _read_cells(self, left: int, top: int, right: int, bottom: int) -> np.ndarray:
        block_width, block_height = self.block_size
        columns, rows = (
            -(-length // step) for length, step in zip(self.size, self.block_size)
        )
        planes = self.bands if _value(self.tags, _PLANAR, 1) == _SEPARATE_PLANES else 1
        block_tags = (
            (_TILE_OFFSETS, _TILE_BYTES)
            if self.is_tiled
            else (_STRIP_OFFSETS, _STRIP_BYTES)
        )
        byte_ranges = list(zip(*(self.tags[tag] for tag in block_tags), strict=True))
        if len(byte_ranges) < planes * rows * columns:
            raise ValueError("blocks are missing")

        def read_block_row(plane: int, row: int) -> list[np.ndarray]:
            scanlines = range(
                max(top - row * block_height, 0),
                min(bottom - row * block_height, block_height),
            )
            first = (plane * rows + row) * columns
            row_ranges = byte_ranges[
                first + left // block_width : first + (right - 1) // block_width + 1
            ]
            return [
                self._read_block(*byte_range, scanlines, self.bands // planes)
                for byte_range in row_ranges
            ]

        block_rows = range(top // block_height, (bottom - 1) // block_height + 1)
        blocks = [
            [read_block_row(plane, row) for row in block_rows]
            for plane in range(planes)
        ]
        return np.block(blocks)[:, :, left % block_width :][:, :, : right - left]

    def _read_block(
        self, offset: int, size: int, scanlines: range, bands: int
    ) -> np.ndarray:
        """Decode scanlines of a pixel-interleaved block into a (band, row, column) array."""
        (bits,), width = set(self.tags[_BITS]), self.block_size[0]
        cell_type = f"{_SAMPLE_KINDS[_value(self.tags, _SAMPLE_FORMAT, 1)]}{bits // 8}"
        start, stop = (
            row * width * bands * bits // 8 for row in (scanlines.start, scanlines.stop)
        )
        if self.is_plain and stop <= size <= self.file.size() - offset:
            raw = self._fetch(offset + start, stop - start)
        else:
            raw = zlib.decompress(self._fetch(offset, size))[start:stop]
        block = np.frombuffer(raw, self.order + cell_type).astype(cell_type)
        block = block.reshape(len(scanlines), width, bands)
        if _value(self.tags, _PREDICTOR) == _DIFFERENCES:
            deltas = block.view(f"u{block.itemsize}")
            block = deltas.cumsum(axis=1, dtype=deltas.dtype).view(cell_type)
        return block.transpose(2, 0, 1)


@contextmanager
def _wrap_decode_errors() -> Iterator[None]:
    try:
        yield
    except _DECODE_ERRORS as error:
        raise InvalidRasterError("damaged") from error


def _value(tags: _Tags, tag: int, default: int | None = None) -> int:
    return (tags.get(tag) or [default])[0]


def _parse_geotransform(tags: _Tags, centred: bool) -> dict[str, float]:
    if len(tags.get(_MATRIX, ())) == 16:
        scale_x, skew_x, _, x, skew_y, scale_y, _, y = tags[_MATRIX][:8]
        column = row = 0
    elif len(tags.get(_TIE_POINT, ())) >= 6 and len(tags.get(_PIXEL_SCALE, ())) >= 2:
        column, row, _, x, y = tags[_TIE_POINT][:5]
        scale_x = tags[_PIXEL_SCALE][0]
        scale_y = -tags[_PIXEL_SCALE][1]
        skew_x = 0.0
        skew_y = 0.0
    else:
        raise InvalidRasterError("no_georeference")
    if centred:
        column, row = column + 0.5, row + 0.5
    ulx = x - column * scale_x - row * skew_x
    uly = y - column * skew_y - row * scale_y
    return dict(
        ulx=ulx, uly=uly, scale_x=scale_x, scale_y=scale_y, skew_x=skew_x, skew_y=skew_y
    )


def _parse_nodata(tags: _Tags) -> float | None:
    try:
        return float(bytes(tags[_NODATA]).rstrip(b"\0"))
    except (KeyError, TypeError, ValueError):
        return None
