"""Full-table tests comparing the shapefile jobs with a record-by-record reference reader."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrille.jobs import shapefiles as jobs
from quadrille.operators.extents import Extent
from tests.support import brute_force, rasters, shapefiles, tables
from tests.support.results import assert_same_rows, rows
from tests.support.shapes import (
    Shape,
    compute_bounds,
    shape_from_struct,
    parse_wkb,
    rectangle,
    write_wkb,
)


def _key(record):
    return record["base_path"], record["record_no"]


def _parse_date(text):
    try:
        return datetime.date.fromisoformat(text or "")
    except ValueError:
        return None


def _read_sets_by_path(folder):
    file_sets = tables.table(folder, "shape_files")
    return {row["base_path"]: shapefiles.read_set(row) for row in file_sets}


def test_shapefile_audit(spark, folder):
    expected = []
    for path, (status, records) in _read_sets_by_path(folder).items():
        active = [record for record in records if not record["deleted"]]
        counts = (
            len(records),
            len(records) - len(active),
            sum(not r["shape_type"] for r in active),
        )
        expected.append((path, status, *(counts if status == "ok" else [None] * 3)))
    assert_same_rows(jobs.shapefile_audit(spark, folder), expected)


def test_shapefile_ingest(spark, folder, tmp_path):
    expected = [
        (
            *_key(r),
            r.text("STATEFP"),
            r.text("COUNTYFP"),
            r["shape_type"],
            len(r.vertices),
        )
        + (*compute_bounds(r.vertices), r.shape)
        for r in shapefiles.records(folder)
    ]
    result = rows(jobs.shapefile_ingest(spark, folder, tmp_path / "skipped"))
    assert_same_rows([(*row[:-1], parse_wkb(row[-1])) for row in result], expected)
    fields = [
        (r.text("NAME"), tables.number(r.text("POP")))
        for r in shapefiles.records(folder)
    ]
    assert_same_rows(spark.sql("SELECT NAME, POP FROM shapefile_layer"), fields)
    skipped = [
        (path, status)
        for path, (status, _) in _read_sets_by_path(folder).items()
        if status != "ok"
    ]
    assert_same_rows(spark.read.csv(str(tmp_path / "skipped"), header=True), skipped)


def test_shapefile_attributes(spark, folder):
    def parse_field(field_type, text):
        flag = {"T": True, "Y": True, "F": False, "N": False}.get(text.upper())
        yield None if field_type in "NFDL" else text or None
        yield tables.number(text) if field_type in "NF" else None
        yield _parse_date(text) if field_type == "D" else None
        yield flag if field_type == "L" else None

    expected = [
        (*_key(record), name, field_type, *parse_field(field_type, text))
        for record in shapefiles.records(folder)
        for name, (field_type, text) in record["values"].items()
    ]
    assert_same_rows(jobs.shapefile_attributes(spark, folder), expected)


def test_shapefile_polygons(spark, folder):
    expected = [
        (
            *_key(record),
            polygon_no,
            record.id and int(record.id),
            len(rings) - 1,
            sum(map(len, rings)),
        )
        + (float(-sum(map(brute_force.ring_area, rings))),)
        for record in shapefiles.records(folder)
        if record["shape_type"] == 5
        for polygon_no, rings in enumerate(record.shape.parts, start=1)
    ]
    assert_same_rows(jobs.shapefile_polygons(spark, folder), expected, tolerance=1e-15)


def test_routes_cross_districts(spark, folder):
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    routes, districts = (
        [
            (r, compute_bounds(r.vertices), reader.read(write_wkb(r.shape)))
            for r in records
            if r.vertices
        ]
        for records in (
            shapefiles.records(folder, name) for name in ("routes", "districts")
        )
    )
    expected = [
        (*_key(route), *_key(district), route.id, district.id)
        for route, a, line in routes
        for district, b, polygon in districts
        if a[0] <= b[2]
        and b[0] <= a[2]
        and a[1] <= b[3]
        and b[1] <= a[3]
        and line.crosses(polygon)
    ]
    assert_same_rows(jobs.routes_cross_districts(spark, folder), expected)


def test_district_profile(spark, folder):
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    places, routes = (
        [
            (r, compute_bounds(r.vertices), reader.read(write_wkb(r.shape)))
            for r in records
            if r.vertices
        ]
        for records in (
            shapefiles.records(folder, name) for name in ("places", "routes")
        )
    )

    def find_matches(district, predicate, candidates):
        if not district.vertices:
            return []
        a = compute_bounds(district.vertices)
        is_match = getattr(reader.read(write_wkb(district.shape)), predicate)
        return [
            record
            for record, b, shape in candidates
            if a[0] <= b[2]
            and b[0] <= a[2]
            and a[1] <= b[3]
            and b[1] <= a[3]
            and is_match(shape)
        ]

    def max_non_null(values):
        return max((value for value in values if value is not None), default=None)

    expected = []
    for district in shapefiles.records(folder, "districts"):
        matched_places = find_matches(district, "contains", places)
        matched_routes = find_matches(district, "intersects", routes)
        population = tables.number(district.text("POP"))
        attributes = *_key(district), district.id, district.text("NAME"), population
        staffed = sum(
            place.text("STAFFED") in ("T", "t", "Y", "y") for place in matched_places
        )
        last_surveyed = max_non_null(
            _parse_date(place.text("SURVEYED")) for place in matched_places
        )
        max_speed = max_non_null(
            tables.number(route.text("SPEED")) for route in matched_routes
        )
        expected.append(
            (
                *attributes,
                len(matched_places),
                staffed,
                last_surveyed,
                len(matched_routes),
                max_speed,
            )
        )
    assert_same_rows(jobs.district_profile(spark, folder), expected)


def test_points_to_districts(spark, folder):
    points = tables.csv_points(folder)
    keys = list(points)
    districts = [
        record for record in shapefiles.records(folder, "districts") if record.vertices
    ]
    expected = {
        (
            keys[i],
            districts[j].id,
            districts[j].text("STATEFP"),
            districts[j].text("COUNTYFP"),
        )
        for i, j in tables.covering(
            points.values(), (record.shape for record in districts)
        )
    }
    expected |= {
        (key, None, None, None) for key in points.keys() - {row[0] for row in expected}
    }
    assert_same_rows(jobs.points_to_districts(spark, folder), expected)


def test_folder_input_matches_table_input(spark, folder, tmp_path):
    shapefiles.write_folder(tmp_path, tables.table(folder, "shape_files"))
    source = {
        "shapefiles": tmp_path,
        **{name: tmp_path / name for name in ("routes", "districts")},
    }
    for job in (
        jobs.shapefile_audit,
        jobs.shapefile_attributes,
        jobs.routes_cross_districts,
    ):
        result = job(spark, source)
        path_columns = (name for name in result.columns if name.endswith("path"))
        relative_paths = {
            name: F.substring_index(name, f"{tmp_path}/", -1) for name in path_columns
        }
        assert_same_rows(result.withColumns(relative_paths), job(spark, folder))


def _to_jts(spark, shape):
    return spark._jvm.org.locationtech.jts.io.WKBReader().read(write_wkb(shape))


def _districts_intersecting(spark, folder, window):
    window_geom = _to_jts(spark, rectangle(*window))
    non_empty = (
        r for r in shapefiles.records(folder, "districts") if r.shape and r.shape.parts
    )
    return [
        record
        for record in non_empty
        if window_geom.intersects(_to_jts(spark, record.shape))
    ]


def test_window_scan(spark, folder, tmp_path):
    districts = _districts_intersecting(spark, folder, (-106, 28.55, -83.21, 42.65))
    expected = [
        (*_key(r), r.text("STATEFP"), r.text("COUNTYFP"), *r.shape.bounds)
        for r in districts
    ]
    assert_same_rows(jobs.shapefile_window_scan(spark, folder, tmp_path), expected)
    skipped = dict(rows(spark.read.csv(str(tmp_path), header=True)))
    assert "outside_window" in skipped.values()
    assert not skipped.keys() & {record["base_path"] for record in districts}


def test_window_scan_of_folder_with_custom_window_and_fields(spark, folder, tmp_path):
    shapefiles.write_folder(tmp_path, tables.table(folder, "shape_files"))
    first_shape = next(
        r.shape for r in shapefiles.records(folder, "districts") if r.shape
    )
    window = Extent(
        first_shape.bounds[0] - 1, first_shape.bounds[1] - 1, *min(first_shape.vertices)
    )
    source = {"districts": tmp_path / "districts"}
    result = jobs.shapefile_window_scan(
        spark, source, None, window, ["Name"], with_geometry=True
    )
    actual = rows(result.select("record_no", "name", "geometry"))
    districts = _districts_intersecting(spark, folder, window)
    expected = [
        (record["record_no"], record.text("NAME"), record.shape) for record in districts
    ]
    assert_same_rows(
        [(*row, shape_from_struct(shape)) for *row, shape in actual], expected
    )
    assert expected


def test_district_raster_index(spark, folder):
    footprints, expected = [], []
    for path, raster in rasters.rasters(folder).items():
        x, y, scale_x, scale_y, skew_x, skew_y = raster.placement
        corners = rectangle(0, 0, raster.width, raster.height).vertices
        ring = [
            (x + c * scale_x + r * skew_x, y + c * skew_y + r * scale_y)
            for c, r in corners
        ]
        footprints.append((path, raster.srid, _to_jts(spark, Shape(3, [[ring]]))))
    for record in shapefiles.records(folder, "districts"):
        matches = []
        if (shape := record.shape) and shape.parts:
            parts = [
                [[brute_force.mercator(*v) for v in ring] for ring in p]
                for p in shape.parts
            ]
            geom_by_srid = {
                4326: _to_jts(spark, shape),
                3857: _to_jts(spark, shape._replace(parts=parts)),
            }
            matches = [
                (path, srid, footprint.covers(geom_by_srid[srid]))
                for path, srid, footprint in footprints
                if footprint.intersects(geom_by_srid[srid])
            ]
        expected += [(*_key(record), *match) for match in matches or [(None,) * 3]]
    assert_same_rows(jobs.district_raster_index(spark, folder), expected)


def test_raster_index_from_folders_reprojects_districts_and_rejects_projected_input(
    spark, tmp_path
):
    squares = rectangle(1, 1, 2, 2), rectangle(5, 1, 6, 2), rectangle(50, 1, 51, 2)
    records = [shapefiles.shp_record(5, square.paths) for square in squares]
    files = {
        "shp": shapefiles.shp_file(records),
        "dbf": shapefiles.dbf_file([], [[]] * 3),
    }
    shapefiles.write_folder(tmp_path, [{"base_path": "districts/a", **files}])
    (tmp_path / "rasters").mkdir()
    for srid, side in ((4326, 5), (3857, 700_000)):
        georeference = {"srid": srid, "placement": (0, side, side, -side, 0, 0)}
        content = rasters.tiff_file(np.zeros((1, 1, 1), "uint8"), **georeference)
        (tmp_path / f"rasters/{srid}.tif").write_bytes(content)
    source = {name: tmp_path / name for name in ("districts", "rasters")}
    result = jobs.district_raster_index(spark, source).select(
        "record_no", "srid", "is_covered"
    )
    expected_matches = [
        (1, 4326, True),
        (1, 3857, True),
        (2, 4326, False),
        (2, 3857, True),
    ]
    assert_same_rows(result, [*expected_matches, (3, None, None)])
    (tmp_path / "districts/a.prj").write_text(shapefiles.MERCATOR)
    with pytest.raises(ValueError, match="is in EPSG:3857"):
        jobs.district_raster_index(spark, source)
