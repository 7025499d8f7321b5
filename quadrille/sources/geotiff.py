"""Read GeoTIFF files as a DataFrame of raster tiles. Invalid files never fail the job.

The input is either a batch or streaming DataFrame with file contents in ``file_bytes``, or a
DataFrame of files to read in place by ``file_path``, such as the output of
:func:`quadrille.sources.files.list_files`. Large files read in place are split into *sections*,
and each task fetches only the strips or tiles it needs. All sections of a file are validated
before any tiles are emitted. Stacked files use the same sections, so their cells are co-located
without a shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager, suppress
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.pandas.types import to_arrow_type

from quadrille.functions.raster import BAND, RASTER, TILE_WINDOW, add_band
from quadrille.kernels import tiff
from quadrille.kernels.ragged import counts_to_offsets
from quadrille.plans.limits import Limits
from quadrille.plans.stages import materialize, ensure_parallelism
from quadrille.sources.files import repartition_work, decode_files, open_file

TILE_SIZE = 64
_CELLS_PER_BATCH = 1 << 20
_CONTENTS = ["file_bytes", "source_bytes"]
_PATHS = ["file_path", "source_path"]
_EMPTY_WINDOW = (0, 0, 0, 0)

_Windows = Sequence[tuple[int, int, int, int]]
_Tiling = Callable[[int], tuple[int, int]]
"""Maps a raster's width to its tile width and height."""


def inspect_files(files: DataFrame) -> DataFrame:
    """Validate each file, replacing ``file_bytes`` with ``byte_count`` and ``status``.

    The status is 'ok', 'empty', 'not_tiff', 'damaged', 'no_georeference', or 'unsupported' for a
    compression codec or cell type that this reader does not handle.
    """
    source_cols = _get_source_columns(files)
    if _has_file_bytes(files):
        byte_count = F.expr("coalesce(octet_length(file_bytes), 0L)")
        result_cols = {"byte_count": byte_count, "status": _file_status(source_cols)}
        return ensure_parallelism(files).withColumns(result_cols).drop("file_bytes")
    sections_df = _split_into_sections(files, lambda width: (1, 1), source_cols)
    status_df = sections_df.withColumn("status", _file_status(source_cols, "_section"))
    worst_status = F.expr("max_by(status, status = 'damaged') AS status")
    return status_df.groupBy(files.columns).agg(worst_status)


def unsupported(files: DataFrame) -> DataFrame:
    """Return files that may be valid but are dropped as unsupported. Reads only TIFF tags."""
    status = _file_status(_get_source_columns(files), with_cells=False)
    return files.where(status == "unsupported").drop("file_bytes")


def read_tiles(
    files: DataFrame, tile_width: int = TILE_SIZE, tile_height: int = TILE_SIZE
) -> DataFrame:
    """Read each file as one row per tile, in the ``raster`` column. Invalid files are dropped.

    Tiling starts at the upper-left corner, so tiles on the right and bottom edges may be smaller.
    """
    return _read_rasters(files, lambda width: (tile_width, tile_height))


def read_strips(files: DataFrame, cells: int = TILE_SIZE**2) -> DataFrame:
    """Like :func:`read_tiles`, with full-width strips of up to ``cells`` cells (min. one row)."""
    return _read_rasters(files, _strip_tiling(cells))


def read_headers(files: DataFrame) -> DataFrame:
    """Like :func:`read_tiles`, but return one metadata-only tile per valid file."""
    return _read_rasters(files, lambda width: (1, 1), with_cells=False)


def pair_files(files: DataFrame, sources: DataFrame, on: str) -> DataFrame:
    """Join files on a key, aliasing the right-hand file as ``source_bytes`` or ``source_path``."""
    left_col, right_col = _get_source_columns(files, paired=True)
    return files.select(on, left_col).join(
        sources.select(on, F.col(left_col).alias(right_col)), on
    )


def read_stacked(
    pairs: DataFrame, band_no: int = 1, cells: int = TILE_SIZE**2
) -> DataFrame:
    """Read :func:`pair_files` output like :func:`read_strips`, appending a band of the second file.

    Pairs with an invalid file or mismatched sizes (see :func:`find_size_mismatches`) are dropped.
    """
    source_cols = _get_source_columns(pairs, paired=True)
    tiling = _strip_tiling(cells)

    def decode(pair: dict) -> Iterator[list[pa.Array]]:
        with suppress(tiff.InvalidRasterError), _open_images(
            pair, source_cols
        ) as images:
            if _have_same_size(images):
                raster, source = (image.read(pair.get("_section")) for image in images)
                source = source._replace(cells=source.cells[[band_no - 1]])
                for windows in _batch_tile_windows(raster, tiling):
                    yield [
                        _build_tile_array(raster, windows),
                        _build_tile_array(source, windows),
                    ]

    ddl = f"raster {RASTER.simpleString()}, _source {RASTER.simpleString()}"
    splits_df = _plan_read_splits(pairs, tiling, source_cols)
    strips_df = decode_files(splits_df, decode, pairs.drop(*_CONTENTS).columns, ddl)
    return strips_df.withColumn("raster", add_band("raster", "_source")).drop("_source")


def find_size_mismatches(pairs: DataFrame) -> DataFrame:
    """Return valid pairs whose ``size`` and ``source_size`` differ. Only mismatches are decoded."""
    source_cols = _get_source_columns(pairs, paired=True)

    def compare(pair: dict) -> Iterator[list[pa.Array]]:
        with suppress(tiff.InvalidRasterError), _open_images(
            pair, source_cols
        ) as images:
            if not _have_same_size(images):
                yield [pa.array(["{} x {}".format(*image.size)]) for image in images]

    mismatched_df = decode_files(
        pairs, compare, pairs.columns, "size string, source_size string"
    )
    if _has_file_bytes(pairs):
        return mismatched_df.where(_file_status(source_cols) == "ok").drop(*source_cols)
    mismatched_df = materialize(mismatched_df)
    paths_df = mismatched_df.select(
        F.explode(F.array(*source_cols)).alias("file_path")
    ).distinct()
    invalid_df = materialize(
        inspect_files(paths_df).where("status != 'ok'").select("file_path")
    )
    valid_df = mismatched_df
    for name in source_cols:
        valid_df = valid_df.join(invalid_df.toDF(name), name, "anti")
    return valid_df.to(mismatched_df.schema)


def decode_whole(contents: pa.Array) -> pa.Array:
    """Decode an Arrow array of file contents to single-tile rasters, or null for invalid files."""
    return _decode_single_tiles(
        contents, lambda _, height, width: (0, 0, width, height)
    )


def decode_header(contents: pa.Array) -> pa.Array:
    """Like :func:`decode_whole`, but return metadata-only tiles to keep batches small."""
    return _decode_single_tiles(contents, lambda *shape: _EMPTY_WINDOW)


def _decode_single_tiles(
    contents: pa.Array, window_fn: Callable[..., tuple[int, ...]]
) -> pa.Array:
    rasters = [pa.nulls(0, to_arrow_type(RASTER))]
    for content in contents:
        try:
            raster = tiff.read(content.as_py())
        except tiff.InvalidRasterError:
            rasters.append(pa.nulls(1, rasters[0].type))
        else:
            rasters.append(_build_tile_array(raster, [window_fn(*raster.cells.shape)]))
    return pa.concat_arrays(rasters)


def _have_same_size(images: list[tiff.TiffImage]) -> bool:
    return len({image.size for image in images}) == 1


def _has_file_bytes(files: DataFrame) -> bool:
    return "file_bytes" in files.columns


def _get_source_columns(files: DataFrame, paired: bool = False) -> list[str]:
    """Return the content or path column names for each row's file, or both files if ``paired``."""
    return (_CONTENTS if _has_file_bytes(files) else _PATHS)[: 2 if paired else 1]


@contextmanager
def _open_images(row: dict, given: list[str]) -> Iterator[list[tiff.TiffImage]]:
    with ExitStack() as stack:
        yield [
            tiff.TiffImage(stack.enter_context(open_file(row[name] or b"")))
            for name in given
        ]


def _strip_tiling(cells: int) -> _Tiling:
    return lambda width: (width, max(1, cells // width))


def _iter_windows(
    origin: Sequence[int], size: Sequence[int], x_step: int, y_step: int
) -> Iterator[tuple]:
    """Yield the (left, top, width, height) windows that tile a rectangular region."""
    for top in range(0, size[1], y_step):
        for left in range(0, size[0], x_step):
            window_size = min(x_step, size[0] - left), min(y_step, size[1] - top)
            yield origin[0] + left, origin[1] + top, *window_size


def _batch_tile_windows(raster: tiff.Raster, tiling: _Tiling) -> Iterable[_Windows]:
    """Return a decoded raster's tile windows in batches with a bounded cell count."""
    (num_bands, height, width), (tile_w, tile_h) = raster.cells.shape, tiling(
        raster.size[0]
    )
    windows = _iter_windows(raster.origin, (width, height), tile_w, tile_h)
    return batched(windows, max(1, _CELLS_PER_BATCH // (num_bands * tile_w * tile_h)))


def _read_rasters(
    files: DataFrame, tiling: _Tiling, with_cells: bool = True
) -> DataFrame:
    source_cols = _get_source_columns(files)

    def decode(row: dict) -> Iterator[list[pa.Array]]:
        with suppress(tiff.InvalidRasterError), _open_images(row, source_cols) as (
            image,
        ):
            raster = image.read(row.get("_section"))
            for windows in (
                _batch_tile_windows(raster, tiling) if with_cells else [[_EMPTY_WINDOW]]
            ):
                yield [_build_tile_array(raster, windows)]

    splits_df = _plan_read_splits(files, tiling, source_cols)
    if not (with_cells or _has_file_bytes(files)):
        splits_df = splits_df.where("_section IS NULL OR _section[0] + _section[1] = 0")
    passthrough_cols = files.drop("file_bytes").columns
    return decode_files(
        splits_df, decode, passthrough_cols, f"raster {RASTER.simpleString()}"
    )


def _plan_read_splits(files: DataFrame, tiling: _Tiling, given: list[str]) -> DataFrame:
    """Return one row per unsplit file or section, excluding files with any invalid section."""
    if _has_file_bytes(files):
        return ensure_parallelism(files)
    df = _split_into_sections(files, tiling, given)
    invalid_df = df.where("_section IS NOT NULL").where(
        _file_status(given, "_section") != "ok"
    )
    return repartition_work(
        df.join(invalid_df.select(given), given, "anti"), "file_path", "_section"
    )


def _split_into_sections(
    files: DataFrame, tiling: _Tiling, given: list[str]
) -> DataFrame:
    """Return one row per ``_section`` (left, top, right, bottom), where null is the whole file."""
    cell_limit = Limits.of(files.sparkSession).raster_cells

    def split_file(row: dict) -> Iterator[list[pa.Array]]:
        sections = []
        with suppress(tiff.InvalidRasterError), _open_images(row, given) as images:
            size = images[0].size
            band_limit = cell_limit // sum(image.bands for image in images)
            steps = list(
                map(
                    max,
                    zip(
                        *(_section_size(image, tiling, band_limit) for image in images)
                    ),
                )
            )
            if _have_same_size(images) and any(
                step < dim for step, dim in zip(steps, size)
            ):
                # Read the last cell to verify that the file is as large as its header declares.
                for image in images:
                    image.read([dim - 1 for dim in size] + list(size))
                windows = _iter_windows((0, 0), size, *steps)
                sections = [
                    [x, y, x + width, y + height] for x, y, width, height in windows
                ]
        yield [pa.array(sections or [None], pa.list_(pa.int64()))]

    sections_df = decode_files(files, split_file, files.columns, "_section array<long>")
    return repartition_work(sections_df, "file_path", "_section")


def _section_size(
    image: tiff.TiffImage, tiling: _Tiling, cells: int
) -> tuple[int, int]:
    """Return a tile-aligned size of about ``cells`` cells, and at least one compressed block."""
    (tile_w, tile_h), (block_width, block_height) = (
        tiling(image.size[0]),
        image.block_size,
    )
    width = tile_w * math.ceil(
        min(max(block_width, math.isqrt(cells)), image.size[0]) / tile_w
    )
    height = max(cells // width, 1 if image.is_plain else block_height)
    return width, tile_h * math.ceil(height / tile_h)


def _file_status(
    given: list[str], *section_cols: str, with_cells: bool = True
) -> Column:
    """Validate the files in the ``given`` columns, or a section, returning the error or 'ok'."""

    def validate_row(row: dict) -> str:
        try:
            with _open_images(row, given) as images:
                for image in images if with_cells else ():
                    image.read(*(row[name] for name in section_cols))
        except tiff.InvalidRasterError as error:
            return str(error)
        return "ok"

    def validate_batch(batch: pa.Array) -> pa.Array:
        return pa.array([validate_row(row.as_py()) for row in batch], pa.string())

    return F.arrow_udf(validate_batch, StringType())(F.struct(*given, *section_cols))


def _build_tile_array(raster: tiff.Raster, windows: _Windows) -> pa.Array:
    num_bands, (width, height) = len(raster.cells), raster.size
    metadata = {
        **raster.placement,
        "width": width,
        "height": height,
        "srid": raster.srid,
    }
    fields = {name: [value] * len(windows) for name, value in metadata.items()}
    fields |= zip(TILE_WINDOW, zip(*windows))
    band_offsets = np.arange(len(windows) + 1) * num_bands
    fields["bands"] = pa.ListArray.from_arrays(
        band_offsets, _build_band_array(raster, windows)
    )
    return pa.StructArray.from_arrays(fields.values(), list(fields)).cast(
        to_arrow_type(RASTER)
    )


def _build_band_array(raster: tiff.Raster, windows: _Windows) -> pa.Array:
    """Build a flat array of bands, ordered by window and then by band."""
    x, y = raster.origin
    tiles = [
        raster.cells[:, top - y :, left - x :][:, :h, :w] for left, top, w, h in windows
    ]
    values = np.concatenate([tile.ravel() for tile in tiles])
    null_mask = np.isnan(values)
    if raster.nodata is not None:
        # A Python float is compared at the cell dtype's precision, matching how it was written.
        with np.errstate(over="ignore"):
            null_mask |= values == raster.nodata
    offsets = counts_to_offsets([band.size for tile in tiles for band in tile])
    cells = pa.ListArray.from_arrays(
        offsets, pa.array(values.astype(float), mask=null_mask)
    )
    cell_type = pa.repeat(values.dtype.name, len(cells))
    nodata = pa.repeat(pa.scalar(raster.nodata, pa.float64()), len(cells))
    return pa.StructArray.from_arrays([cell_type, nodata, cells], BAND.names)
