"""GeoTIFF writer and cell-by-cell reference reader for tests, independent of the library."""

import math
import struct
import zlib
from functools import cache
from itertools import product
from types import SimpleNamespace

import numpy as np

from tests.support import tables

_TIFF_TYPE_FORMATS = {1: "B", 2: "c", 3: "H", 4: "I", 5: "Q", 12: "d"}


def tiff_file(
    cells,
    *,
    order="<",
    tile=None,
    strip_rows=3,
    deflate=False,
    predictor=False,
    planar=False,
    nodata=None,
    srid=4326,
    placement=(10.0, 50.0, 0.5, -0.25, 0.0, 0.0),
):
    """Encode ``cells``, indexed by (band, row, column), as GeoTIFF bytes.

    ``placement`` is the geotransform as (ulx, uly, scale_x, scale_y, skew_x, skew_y).
    """
    num_bands, height, width = cells.shape
    block_width, block_height = tile or (width, strip_rows)
    blocks = []
    for plane in np.split(cells, num_bands if planar else 1):
        for top, left in product(
            range(0, height, block_height), range(0, width, block_width)
        ):
            block = plane[
                :, top : top + block_height, left : left + block_width
            ].transpose(1, 2, 0)
            if tile:
                rows, columns, _ = block.shape
                block = np.pad(
                    block,
                    [(0, block_height - rows), (0, block_width - columns), (0, 0)],
                )
            if predictor:
                block = np.diff(block, axis=1, prepend=0)
            raw = block.astype(cells.dtype.newbyteorder(order)).tobytes()
            blocks.append(zlib.compress(raw) if deflate else raw)
    byte_counts = list(map(len, blocks))
    offsets = np.cumsum([8, *byte_counts]).tolist()
    tags = {
        256: (4, [width]),
        257: (4, [height]),
        258: (3, [8 * cells.itemsize] * num_bands),
        259: (3, [8 if deflate else 1]),
        277: (3, [num_bands]),
        284: (3, [1 + planar]),
        317: (3, [1 + predictor]),
        339: (3, [1 + "uif".index(cells.dtype.kind)] * num_bands),
        34735: (3, [1, 1, 0, 1, 2048 if srid == 4326 else 3072, 0, 1, srid]),
    }
    if tile:
        tags |= {
            322: (3, [block_width]),
            323: (3, [block_height]),
            324: (4, offsets[:-1]),
            325: (4, byte_counts),
        }
    else:
        tags |= {
            278: (3, [block_height]),
            273: (4, offsets[:-1]),
            279: (4, byte_counts),
        }
    if nodata is not None:
        tags[42113] = 2, [bytes([byte]) for byte in f"{nodata}\0".encode()]
    if placement:
        x, y, scale_x, scale_y, skew_x, skew_y = placement
        if skew_x or skew_y:
            tags[34264] = 12, [
                scale_x,
                skew_x,
                0,
                x,
                skew_y,
                scale_y,
                0,
                y,
                *[0] * 7,
                1,
            ]
        else:
            tags |= {
                33550: (12, [scale_x, -scale_y, 0]),
                33922: (12, [0, 0, 0, x, y, 0]),
            }
    body, ifd_entries = b"".join(blocks), b""
    for tag, (field_type, values) in sorted(tags.items()):
        packed = struct.pack(
            f"{order}{len(values)}{_TIFF_TYPE_FORMATS[field_type]}", *values
        )
        if len(packed) > 4:
            packed, body = struct.pack(f"{order}I", 8 + len(body)), body + packed
        ifd_entries += struct.pack(
            f"{order}HHI4s", tag, field_type, len(values), packed
        )
    header = struct.pack(
        f"{order}2sHI", b"II" if order == "<" else b"MM", 42, 8 + len(body)
    )
    return header + body + struct.pack(f"{order}H", len(tags)) + ifd_entries + bytes(4)


def _read_tags(data, order):
    (ifd_offset,) = struct.unpack_from(f"{order}I", data, 4)
    for k in range(*struct.unpack_from(f"{order}H", data, ifd_offset)):
        tag, field_type, count, offset = struct.unpack_from(
            f"{order}HHII", data, ifd_offset + 2 + 12 * k
        )
        fmt = f"{order}{count}{_TIFF_TYPE_FORMATS[field_type]}"
        start = offset if struct.calcsize(fmt) > 4 else ifd_offset + 10 + 12 * k
        yield tag, struct.unpack_from(fmt, data, start)


def _read_cells(data, order, tags):
    (width,), (height,), (num_bands,) = tags[256], tags[257], tags[277]
    dtype = np.dtype(f"{order}{'uif'[tags.get(339, [1])[0] - 1]}{tags[258][0] // 8}")
    block_width = tags.get(322, [width])[0]
    block_height = (tags.get(323) or tags.get(278, [height]))[0]
    planes = (
        [[b] for b in range(num_bands)] if tags.get(284) == (2,) else [range(num_bands)]
    )
    block_origins = product(
        planes, range(0, height, block_height), range(0, width, block_width)
    )
    byte_ranges = zip(tags.get(324) or tags[273], tags.get(325) or tags[279])
    cells = np.zeros((num_bands, height, width), dtype.name)
    for (plane, top, left), (offset, size) in zip(block_origins, byte_ranges):
        (raw,) = struct.unpack_from(f"{size}s", data, offset)
        values = np.frombuffer(
            raw if tags[259] == (1,) else zlib.decompress(raw), dtype
        )
        cell_indices = product(
            range(top, top + block_height), range(left, left + block_width), plane
        )
        for (row, column, band), value in zip(cell_indices, values.tolist()):
            if row < height and column < width:
                cells[band, row, column] = value
    return cells


def read_file(data):
    """Parse GeoTIFF bytes into (status, raster). The raster is None unless the status is 'ok'."""
    if not data or data[:4] not in (b"II*\0", b"MM\0*"):
        return "not_tiff" if data else "empty", None
    order = "<" if data[:2] == b"II" else ">"
    try:
        tags = dict(_read_tags(data, order))
        cells = _read_cells(data, order, tags)
    except (struct.error, zlib.error):
        return "damaged", None
    if 34264 in tags:
        scale_x, skew_x, _, ulx, skew_y, scale_y, _, uly = tags[34264][:8]
    elif 33550 in tags and 33922 in tags:
        scale_x = tags[33550][0]
        scale_y = -tags[33550][1]
        skew_x = 0.0
        skew_y = 0.0
        column, row, _, x, y, _ = tags[33922]
        ulx, uly = x - column * scale_x, y - row * scale_y
    else:
        return "no_georeference", None
    geo_keys = dict(zip(tags.get(34735, ())[::4], tags.get(34735, ())[3::4]))
    nodata = float(b"".join(tags[42113]).rstrip(b"\0")) if 42113 in tags else None
    bands = [
        [
            [None if math.isnan(v) or v == nodata else v for v in scanline]
            for scanline in band
        ]
        for band in cells.astype(float).tolist()
    ]
    return "ok", SimpleNamespace(
        placement=(ulx, uly, scale_x, scale_y, skew_x, skew_y),
        srid=geo_keys.get(3072) or geo_keys.get(2048, 0),
        nodata=nodata,
        cell_type=cells.dtype.name,
        height=cells.shape[1],
        width=cells.shape[2],
        bands=bands,
    )


@cache
def rasters(folder):
    files = tables.table(folder, "raster_files")
    rasters_by_path = {
        row["file_path"]: read_file(row["file_bytes"])[1] for row in files
    }
    return {path: raster for path, raster in rasters_by_path.items() if raster}
