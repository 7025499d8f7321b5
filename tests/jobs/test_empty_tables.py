"""Test that jobs with a fixed output structure preserve it on empty input."""

import base64

import pytest

from quadrille.jobs import (
    atlas,
    census,
    conversions,
    country_files,
    country_maps,
    layers,
    numbered_joins,
    pickups,
    rasters,
    shapefiles,
    sites,
    stored_layers,
    volunteer_map,
    zoned_census,
)
from quadrille.jobs.inputs import SCHEMAS
from tests.support.results import assert_same_rows, read_png, rows


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir()
    return str(folder)


def test_counts_are_zero(spark, empty):
    assert_same_rows(
        numbered_joins.numbered_join_counts(spark, empty, [4, 9]), [(4, 0), (9, 0)]
    )
    assert [row[1] for row in rows(census.join_size_estimate(spark, empty))] == [0] * 3
    assert [row[1:] for row in rows(layers.layer_stats(spark, empty))] == [
        (0, 0, *[None] * 7)
    ] * 8


def test_point_envelope_is_empty(spark, empty):
    assert sites.point_envelope(spark, empty).isEmpty()


def test_maps_are_blank(spark, empty, tmp_path):
    assert [row[2:4] for row in rows(country_maps.encode_map_tiles(spark, empty))] == [
        (0, 0)
    ] * 16
    assert pickups.colocation_map(spark, empty, tmp_path / "map.png").isEmpty()
    assert read_png(tmp_path / "map.png") == ((1000, 1000), {})


def test_blank_map_is_still_base64_encoded(spark, empty, tmp_path):
    assert country_maps.sql_density_map(spark, empty, tmp_path / "map.png").isEmpty()
    ((png_base64,),) = rows(spark.table("density_image_text"))
    assert base64.b64decode(png_base64) == (tmp_path / "map.png").read_bytes()
    assert read_png(tmp_path / "map.png") == ((256, 256), {})


@pytest.mark.parametrize(
    "job",
    [
        atlas.county_atlas,
        conversions.shapefile_to_geoparquet,
        country_files.balanced_zone_join,
        pickups.balanced_zones,
        rasters.geotiff_ingest,
        rasters.raster_stack_bands,
        shapefiles.district_profile,
        shapefiles.district_raster_index,
        shapefiles.routes_cross_districts,
        shapefiles.shapefile_ingest,
        shapefiles.shapefile_window_scan,
        stored_layers.stored_edges_cross_water,
        volunteer_map.geoparquet_window_scan,
        zoned_census.zoned_water_tallies,
    ],
)
def test_job_can_rerun_with_same_output_path(spark, empty, tmp_path, job):
    assert [job(spark, empty, tmp_path / "output").count() for _ in range(2)] == [0, 0]


def test_missing_input_error_includes_input_name(spark):
    with pytest.raises(ValueError, match="'rectangles'"):
        country_maps.heat_map(spark, {"points": "points.csv"})
