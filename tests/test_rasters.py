"""Tests for raster reads and operators using generated GeoTIFF files, some intentionally corrupted."""

import random
import struct
from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from quadrille.functions import raster
from quadrille.jobs.inputs import FileInputs
from quadrille.kernels import tiff
from quadrille.operators import rasters
from quadrille.plans.stages import materialize
from quadrille.sources import geotiff
from quadrille.sources.files import list_files, read_files
from tests.support import brute_force
from tests.support.rasters import tiff_file
from tests.support.results import assert_same_rows, rows
from tests.support.shapes import create_layer, create_points_df, rectangle

SMALL_RASTER = np.arange(2 * 5 * 7, dtype="int16").reshape(2, 5, 7)


def files(spark, **contents):
    return spark.createDataFrame(contents.items(), "name string, file_bytes binary")


@pytest.mark.parametrize(
    "cell_type", ["uint8", "uint16", "int16", "float32", "float64"]
)
def test_all_tiff_layouts_round_trip(cell_type):
    cells = SMALL_RASTER.astype(cell_type)
    flag_values = [False, True]
    for order, tile, deflate, planar, predictor in product(
        "<>", [None, (4, 2)], *[flag_values] * 3
    ):
        layout = {"tile": tile, "deflate": deflate, "planar": planar, "order": order}
        content = tiff_file(cells, predictor=predictor and "int" in cell_type, **layout)
        decoded = tiff.read(content).cells
        assert decoded.dtype == cell_type and np.array_equal(decoded, cells)


def test_corrupt_files_raise_only_invalid_raster_error():
    rng = random.Random(0)
    valid_tiff = tiff_file(SMALL_RASTER, deflate=True, nodata=3, tile=(4, 4))
    for _ in range(3000):
        content = bytearray(valid_tiff)
        content[rng.randrange(len(content))] = rng.choice([0, 2, 11, 12, 255])
        try:
            tiff.read(bytes(content[: rng.choice([None, rng.randrange(len(content))])]))
        except tiff.InvalidRasterError:
            continue


def test_invalid_files_are_reported_and_skipped(spark):
    valid_tiff = tiff_file(SMALL_RASTER)
    no_georef_tiff = tiff_file(SMALL_RASTER, placement=None)
    files_df = files(
        spark,
        ok=valid_tiff,
        empty=None,
        not_tiff=b"hi",
        damaged=valid_tiff[:40],
        no_georeference=no_georef_tiff,
    )
    assert all(
        name == status for name, _, status in rows(geotiff.inspect_files(files_df))
    )
    assert rows(geotiff.read_headers(files_df).select("name")) == [("ok",)]


def test_unsupported_compression_is_reported(spark, tmp_path, caplog):
    uncompressed_tag, packbits_tag = (
        struct.pack("<HHIH", 259, 3, 1, method) for method in (1, 32773)
    )
    (tmp_path / "plain.tif").write_bytes(tiff_file(SMALL_RASTER))
    (tmp_path / "packed.tif").write_bytes(
        tiff_file(SMALL_RASTER).replace(uncompressed_tag, packbits_tag)
    )
    status_df = geotiff.inspect_files(
        FileInputs(spark, {"rasters": tmp_path}).raster_files()
    )
    assert_same_rows(status_df.select("status"), [("ok",), ("unsupported",)])
    assert "packed.tif" in caplog.text and "plain.tif" not in caplog.text


def test_tiles_cover_each_cell_once_and_mask_nodata(spark):
    cells = SMALL_RASTER.astype("float32")
    cells[0, 0, :2] = np.nan, -9999.9
    tiles_df = geotiff.read_tiles(
        files(spark, a=tiff_file(cells, nodata=-9999.9)), 3, 2
    )
    mosaic = np.zeros(cells.shape)
    for tile in (
        rasters.bands(tiles_df).select("band_no", "cells", "raster.*").collect()
    ):
        window = mosaic[tile.band_no - 1, tile.row_off :, tile.col_off :][:2, :3]
        window += np.array(tile.cells, float).reshape(tile.tile_height, tile.tile_width)
    cells[0, 0, 1] = np.nan
    assert np.array_equal(mosaic, cells, equal_nan=True)
    expected_stats = [("a", 1, 33, 2, 34, 18), ("a", 2, 35, 35, 69, 52)]
    assert_same_rows(rasters.band_statistics(tiles_df, ["name"]), expected_stats)


def test_metadata_and_georeference(spark):
    content = tiff_file(
        SMALL_RASTER,
        srid=3857,
        placement=(10, 50.1234565, 0.0000125, -0.25, 0.125, -0.0),
    )
    headers_df = geotiff.read_headers(files(spark, a=content))
    metadata, georeference = headers_df.select(
        raster.metadata("raster"), raster.georeference("raster")
    ).first()
    assert metadata == [10, 50.1234565, 7, 5, 0.0000125, -0.25, 0.125, 0, 3857, 2]
    assert georeference.split("\n") == [
        f"{v:.6f}" for v in (0.0000125, 0, 0.125, -0.25, 10, 50.1234565)
    ]


def test_band_stacking_requires_matching_dimensions(spark):
    images_df = geotiff.read_strips(
        files(spark, a=tiff_file(SMALL_RASTER), b=tiff_file(SMALL_RASTER)), cells=14
    )
    sources_df = files(
        spark,
        a=tiff_file(SMALL_RASTER + 0.5, srid=3857),
        b=tiff_file(SMALL_RASTER[:, :4]),
    )
    sources_df = geotiff.read_strips(sources_df, cells=14)
    stacked_df = rasters.cell_rows(
        rasters.stack_band(images_df, sources_df, "name", band_no=2)
    )
    bands = [*SMALL_RASTER.tolist(), (SMALL_RASTER[1] + 0.5).tolist()]
    expected = [
        ("a", 4326, b + 1, r, bands[b][r]) for b, r in product(range(3), range(5))
    ]
    assert_same_rows(
        stacked_df.select("name", "raster.srid", "band_no", "row_no", "cells"), expected
    )
    assert rows(rasters.size_conflicts(images_df, sources_df, "name")) == [
        ("b", "7 x 5", "7 x 4")
    ]
    joined_df = images_df.join(sources_df.toDF("name", "source"), "name")
    with pytest.raises(SparkRuntimeException, match="another size"):
        joined_df.select(raster.add_band("raster", "source")).collect()


def test_sampling_and_zonal_statistics_handle_skewed_and_projected_rasters(
    spark, any_limits
):
    x, y = brute_force.mercator(10, 50)
    files_df = files(
        spark,
        skewed=tiff_file(SMALL_RASTER[:1], placement=(0, 0, 1, -1, 0.5, 0.25)),
        projected=tiff_file(
            SMALL_RASTER[:1], srid=3857, placement=(x - 350, y + 250, 100, -100, 0, 0)
        ),
        ignored=tiff_file(SMALL_RASTER[:1], srid=27700, placement=(0, 0, 1, -1, 0, 0)),
    )
    tiles_df = geotiff.read_tiles(files_df, 2, 2)
    last_cell_centre = 6.5 + 4.5 / 2, 6.5 / 4 - 4.5
    points_df = create_points_df(
        spark, [(0, 0), last_cell_centre, (0.1, -4), (10, 50), (0, 90)]
    )
    samples_df = rasters.sample_rasters_at_points(points_df, tiles_df)
    expected = [
        (0, "skewed", 0, 0, 0),
        (1, "skewed", 6, 4, 34),
        (3, "projected", 3, 2, 17),
    ]
    assert_same_rows(
        samples_df.select("id", "name", "col_no", "row_no", "cell_value"), expected
    )

    zones = [
        rectangle(9.9999, 49.9999, 10.0001, 50.0001),
        rectangle(-9, -9, 9, 9),
        None,
    ]
    stats_df = rasters.zonal_statistics(create_layer(spark, zones), tiles_df)
    assert_same_rows(stats_df, [(0, 1, 17, 17, 17), (1, 35, 0, 34, 17)])


LARGE_RASTER = np.random.default_rng(0).integers(0, 1000, (2, 90, 70), "uint16")
TIFF_LAYOUTS = {
    "strips": {"strip_rows": 7, "deflate": True, "predictor": True},
    "one strip": {"strip_rows": 90, "order": ">"},
    "tiles": {"tile": (16, 16), "deflate": True, "planar": True},
    "plain tiles": {"tile": (32, 16)},
}


@pytest.mark.parametrize("layout", TIFF_LAYOUTS)
def test_windowed_read_fetches_only_overlapping_blocks(layout):
    content = tiff_file(LARGE_RASTER, **TIFF_LAYOUTS[layout])
    reader_spy = Mock(wraps=pa.BufferReader(content))
    assert np.array_equal(
        tiff.TiffImage(reader_spy).read((20, 45, 69, 50)).cells,
        LARGE_RASTER[:, 45:50, 20:69],
    )
    assert sum(call.args[0] for call in reader_spy.read_at.call_args_list) < 0.4 * len(
        content
    )


def test_partitioned_read_of_large_file_matches_whole_file_read(
    spark, tmp_path, set_limits
):
    set_limits(raster_cells=1500)
    contents = {
        name: tiff_file(LARGE_RASTER, **layout) for name, layout in TIFF_LAYOUTS.items()
    }
    contents["damaged"] = (
        contents["strips"][:300] + bytes(30) + contents["strips"][330:]
    )
    contents |= {
        "small": tiff_file(SMALL_RASTER),
        "unplaced": tiff_file(LARGE_RASTER, placement=None),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    paths_df = list_files(spark, str(tmp_path)).drop("modified_at")
    contents_df = read_files(spark, str(tmp_path)).drop("modified_at")
    assert_same_rows(
        geotiff.inspect_files(paths_df),
        statuses := rows(geotiff.inspect_files(contents_df)),
    )
    assert sorted(row[2] for row in statuses) == [
        "damaged",
        "no_georeference",
        *["ok"] * 5,
    ]
    for read in (geotiff.read_headers, lambda df: geotiff.read_strips(df, 300)):
        assert_same_rows(read(paths_df.drop("byte_count")), read(contents_df))
    tiles_df = geotiff.read_tiles(paths_df.drop("byte_count"), 10, 12)
    actual = rows(tiles_df.selectExpr("*", "spark_partition_id()"))
    assert_same_rows(
        [row[:2] for row in actual], geotiff.read_tiles(contents_df, 10, 12)
    )
    for name in TIFF_LAYOUTS:
        assert (
            len(
                {
                    partition_id
                    for path, _, partition_id in actual
                    if path.endswith(f"/{name}")
                }
            )
            > 1
        )


def test_large_files_are_stacked_from_paths_across_partitions(
    spark, tmp_path, set_limits
):
    set_limits(raster_cells=1500)
    elevation = (LARGE_RASTER[:1] + 0.5).astype("float32")
    valid_tiff = tiff_file(elevation, srid=3857, strip_rows=7, deflate=True)
    narrow_tiff = tiff_file(elevation[:, :, :60], strip_rows=7, deflate=True)
    sources = {"sound": valid_tiff, "narrow": narrow_tiff, "empty": b""}
    sources |= {
        f"damaged {k}": v[:300] + bytes(30) + v[330:] for k, v in sources.items()
    }
    for folder in ("images", "heights"):
        (tmp_path / folder).mkdir()
    for name, content in sources.items():
        (tmp_path / "images" / name).write_bytes(
            tiff_file(LARGE_RASTER, **TIFF_LAYOUTS["tiles"])
        )
        (tmp_path / "heights" / name).write_bytes(content)
    paths_df = list_files(spark, str(tmp_path))
    named_paths_df = materialize(
        paths_df.selectExpr("file_path", "substring_index(file_path, '/', -1) name")
    )
    input_dfs = (
        named_paths_df.where(f"file_path LIKE '%/{folder}/%'")
        for folder in ("images", "heights")
    )
    pairs_df = geotiff.pair_files(*input_dfs, "name")

    stacked_df = rasters.cell_rows(geotiff.read_stacked(pairs_df, cells=300))
    columns = (
        "name",
        "raster.srid",
        "band_no",
        "row_no",
        "cells",
        "spark_partition_id()",
    )
    actual = rows(stacked_df.selectExpr(*columns))
    bands = [*LARGE_RASTER.tolist(), *elevation.tolist()]
    expected = [
        ("sound", 4326, b + 1, r, bands[b][r]) for b, r in product(range(3), range(90))
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert len({row[-1] for row in actual}) > 1
    mismatches_df = geotiff.find_size_mismatches(pairs_df).select(
        "name", "size", "source_size"
    )
    assert rows(mismatches_df) == [("narrow", "70 x 90", "60 x 90")]
