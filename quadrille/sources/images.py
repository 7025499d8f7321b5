"""Render a DataFrame of RGBA pixels to PNG images, one task per tile, and save them."""

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from quadrille.functions.colors import CHANNELS
from quadrille.functions.expressions import ColumnOrName, apply_sql_expr
from quadrille.sources.files import qualify_path, replace_file

MAX_TILE_PIXELS = 4096 * 4096
BASE64_SQL = r"replace(base64(image), '\r\n', '')"

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def render(
    pixels: DataFrame, width: int, height: int, columns: int = 1, rows: int = 1
) -> DataFrame:
    """Render a map as a grid of ``columns`` by ``rows`` tiles, including blank tiles.

    ``pixels`` has ``px``, ``py`` and the RGBA channels, with at most one row per pixel. Missing
    pixels are transparent. The result has ``tile_x``, ``tile_y`` and ``png`` columns.
    """
    if width % columns or height % rows:
        raise ValueError(
            f"{width} x {height} pixels do not divide into {columns} x {rows} tiles"
        )
    width, height = width // columns, height // rows
    if width * height > MAX_TILE_PIXELS:
        raise ValueError(
            f"a tile of {width} x {height} pixels is too large; use more tiles"
        )

    def encode(tiles: pa.Array) -> pa.Array:
        images = []
        for tile in tiles:
            offset, rgba = np.divmod(tile.values.to_numpy(), 2**32)
            image = np.zeros(width * height, ">u4")
            image[offset] = rgba
            images.append(
                encode_png(image.view(np.uint8).reshape(height, width, len(CHANNELS)))
            )
        return pa.array(images, pa.binary())

    # Pack each pixel into one integer: its offset in the tile, followed by its four RGBA bytes.
    packed = f"bigint(py % {height} * {width} + px % {width})"
    for channel in CHANNELS:
        packed = f"({packed} * 256 + {channel})"
    packed_df = pixels.selectExpr(
        f"int(px DIV {width}) AS tile_x",
        f"int(py DIV {height}) AS tile_y",
        f"{packed} AS pixel",
    )
    all_tiles_df = pixels.sparkSession.range(
        columns * rows, numPartitions=1
    ).selectExpr(f"int(id % {columns})", f"int(id DIV {columns})", "NULL")
    by_tile = packed_df.union(all_tiles_df).groupBy("tile_x", "tile_y")
    return by_tile.agg(
        F.arrow_udf(encode, BinaryType())(F.collect_list("pixel")).alias("png")
    )


def save_image(image: DataFrame, path: str) -> None:
    """Write a single-tile map to ``path``, overwriting any existing file."""
    _write_images(image, F.lit(qualify_path(image.sparkSession, path)))


def save_tiles(tiles: DataFrame, folder: str) -> None:
    """Write each tile to ``folder/tile-<tile_x>-<tile_y>.png``, overwriting existing files."""
    save_images(tiles, folder, F.format_string("tile-%d-%d", "tile_x", "tile_y"))


def save_images(images: DataFrame, folder: str, name: Column) -> None:
    """Write each row's ``png`` to ``folder/<name>.png``, overwriting existing files."""
    _write_images(
        images,
        F.format_string(
            "%s/%s.png", F.lit(qualify_path(images.sparkSession, folder)), name
        ),
    )


def to_base64(image: ColumnOrName) -> Column:
    """Encode an image as a Base64 string without line breaks."""
    return apply_sql_expr(BASE64_SQL, image=image)


def encode_png(image: np.ndarray) -> bytes:
    """Encode an RGBA byte array of shape (height, width, 4) as a PNG."""
    height, width, _ = image.shape
    # Prefix each scanline with PNG filter type 0 (no filtering).
    scanlines = np.pad(image.reshape(height, -1), ((0, 0), (1, 0)))
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0),
        b"IDAT" + zlib.compress(scanlines.tobytes()),
        b"IEND",
    )
    return _PNG_SIGNATURE + b"".join(
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )


def _write_images(images: DataFrame, path_col: Column) -> None:
    def write_batch(paths: pa.Array, contents: pa.Array) -> pa.Array:
        for path, content in zip(paths, contents):
            replace_file(path.as_py(), content.as_py())
        return paths

    paths_df = images.select(F.arrow_udf(write_batch, StringType())(path_col, "png"))
    paths_df.write.format("noop").mode("append").save()
