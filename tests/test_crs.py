"""Tests that layers preserve their CRS and that operators reject CRS mismatches."""

import pytest

from quadrille.functions import crs
from quadrille.functions.crs import DEGREES, UNKNOWN, WEB_MERCATOR, srid_of, with_srid
from quadrille.functions.projection import reproject
from quadrille.operators.extents import Extent
from quadrille.operators.filters import drop_empty_shapes, within_window
from quadrille.operators.point_join import count_points, points_in_discs
from quadrille.operators.spatial_join import PreparedLayer, count_matches, spatial_join
from quadrille.plans.stages import local_table, materialize
from quadrille.sources.geoparquet import (
    StoredLayer,
    read_geoparquet,
    register_geoparquet,
    write_geoparquet,
)
from quadrille.sources.shapefile import Shapefiles
from quadrille.sql import Pairing, register_pairs
from tests.support import brute_force
from tests.support.results import assert_same_rows, rows
from tests.support.shapefiles import MERCATOR, WGS_84, dbf_file, shp_file, shp_record
from tests.support.shapes import create_layer, create_points_df, rectangle

CRS_DEFINITIONS = {
    WGS_84: DEGREES,
    'GEOGCS["WGS 84",DATUM["WGS_1984"],\nUNIT["degree",0.0174532925199433]]': DEGREES,
    'GEOGCRS["x",ENSEMBLE["World Geodetic System 1984 ensemble"],ANGLEUNIT["degree",1]]': DEGREES,
    MERCATOR: WEB_MERCATOR,
    f'PROJCS["WGS 84 / Pseudo-Mercator",{WGS_84}]': WEB_MERCATOR,
    f'PROJCS["WGS_1984_UTM_Zone_18N",{WGS_84},PROJECTION["Transverse_Mercator"]]': UNKNOWN,
    'GEOGCS["NAD83",DATUM["North_American_1983",TOWGS84[0,0,0]],UNIT["Degree",1]]': UNKNOWN,
    'GEOGCS["WGS 84",DATUM["WGS_1984"],UNIT["grad",0.0157]]': UNKNOWN,
    "": UNKNOWN,
    None: UNKNOWN,
}


def create_shapefiles(spark, *prj_texts):
    files = shp_file([shp_record(1, [[(1, 2)]])]), dbf_file([], [[]])
    file_sets = [(str(k), *files, None, prj) for k, prj in enumerate(prj_texts)]
    schema = "base_path string, shp binary, dbf binary, cpg string, prj string"
    return Shapefiles.from_table(local_table(spark, file_sets, schema))


@pytest.fixture
def square(spark):
    return create_layer(spark, [rectangle(0, 0, 3, 3)], "square")


def test_spark_and_python_prj_parsers_agree(spark):
    prj_df = local_table(spark, zip(CRS_DEFINITIONS), "prj string")
    assert dict(rows(prj_df.select("prj", crs.declared_srid("prj")))) == CRS_DEFINITIONS
    assert {
        text: crs.parse_prj_srid(text) for text in CRS_DEFINITIONS
    } == CRS_DEFINITIONS


@pytest.mark.parametrize(
    "prj", [WGS_84, MERCATOR, None], ids=["degrees", "metres", "none"]
)
def test_geoparquet_round_trip_preserves_crs_from_prj(spark, tmp_path, prj):
    layer = within_window(
        drop_empty_shapes(create_shapefiles(spark, prj).layer()), Extent(0, 0, 9, 9)
    )
    write_geoparquet(materialize(layer.select("geometry")), str(tmp_path))
    register_geoparquet(spark, "declared", str(tmp_path))
    loaded_dfs = (
        read_geoparquet(spark, str(tmp_path)),
        StoredLayer.open(spark, str(tmp_path)).rows,
    )
    for df in (*loaded_dfs, spark.sql("SELECT geometry FROM declared")):
        assert srid_of(df) == CRS_DEFINITIONS[prj]


def test_assumed_crs_applies_only_to_files_without_prj(spark):
    assert (
        srid_of(create_shapefiles(spark, None, WGS_84).layer(assume=DEGREES)) == DEGREES
    )
    assert (
        srid_of(create_shapefiles(spark, MERCATOR).shapes(assume=DEGREES))
        == WEB_MERCATOR
    )
    with pytest.raises(ValueError, match="EPSG:3857 and EPSG:4326"):
        create_shapefiles(spark, MERCATOR, None).layer(assume=DEGREES)


def test_joins_reject_mismatched_crs(spark, square):
    mercator_df = with_srid(square, WEB_MERCATOR)
    wgs84_df = create_shapefiles(spark, WGS_84).layer()
    points = with_srid(create_points_df(spark, [(1, 2)]), DEGREES)
    mercator_df.createOrReplaceTempView("metres")
    wgs84_df.createOrReplaceTempView("degrees")
    with PreparedLayer(mercator_df) as prepared:
        operations = [
            lambda: spatial_join(wgs84_df, mercator_df, "within"),
            lambda: count_matches(wgs84_df, prepared, "within"),
            lambda: count_points(points, mercator_df),
            lambda: points_in_discs(
                points, reproject(points, DEGREES, WEB_MERCATOR), 1
            ),
            lambda: register_pairs(
                spark, "mixed", Pairing("FROM degrees", "within", "metres")
            ),
        ]
        for operation in operations:
            with pytest.raises(ValueError, match="project one of them"):
                operation()


def test_join_accepts_matching_or_unknown_crs(spark, square):
    wgs84_df = create_shapefiles(spark, WGS_84).shapes("record_no")
    projected = (
        reproject(layer, DEGREES, WEB_MERCATOR) for layer in (wgs84_df, square)
    )
    assert rows(spatial_join(*projected, "within")) == [(1, 0)]
    assert rows(spatial_join(wgs84_df, square, "within")) == [(1, 0)]


def test_reproject_rejects_double_projection_and_unsupported_crs(spark, square):
    points = reproject(
        create_points_df(spark, [(10, 50), (0, 89)]), DEGREES, WEB_MERCATOR
    )
    assert_same_rows(
        points.select("x", "y"), [brute_force.mercator(10, 50), (None, None)], 1e-6
    )
    for projected in (points, reproject(square, DEGREES, WEB_MERCATOR)):
        with pytest.raises(ValueError, match="is in EPSG:3857, not in EPSG:4326"):
            reproject(projected, DEGREES, WEB_MERCATOR)
    with pytest.raises(ValueError, match="no projection"):
        reproject(square, DEGREES, 27700)
