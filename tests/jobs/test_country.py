"""Test the CSV and map jobs on full tables against SQL or brute-force reference results."""

import base64
import csv
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quadrille.jobs import country_files, country_maps, country_sql, layers
from tests.support import brute_force, tables, zoning
from tests.support.results import assert_png_shows, assert_same_rows, read_png, rows
from tests.support.shapes import compute_bounds, rectangle, write_wkb

MAINLAND_MAP = brute_force.Map(*tables.CONTIGUOUS_US_BOUNDS, 1000, 600)


def _points_per_polygon(folder):
    polygons = tables.csv_polygons(folder)
    polygon_ids = list(polygons)
    matches = tables.covering(tables.csv_points(folder).values(), polygons.values())
    return Counter(polygon_ids[j] for _, j in matches)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (country_files.csv_points, country_sql.FLAGGED_POINTS),
        (country_files.range_filter, country_sql.SHAPES_ON_MAINLAND),
        (country_maps.heat_map, country_sql.RECTANGLE_HEAT),
        (country_maps.tiled_heat_map, country_sql.RECTANGLE_HEAT_BY_TILE),
        (country_maps.sql_density_map, country_sql.POINT_DENSITY),
        (country_maps.overlay_maps, country_sql.POINTS_OVER_RECTANGLES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql(spark, folder, job, statement):
    assert_same_rows(job(spark, folder), tables.run_sql(folder, statement))


def test_csv_scan(spark, folder):
    expected = []
    for row in tables.table(folder, "csv_lines"):
        if (row["line_text"] or "").strip(" "):
            (fields,) = csv.reader([row["line_text"]])
            fields = [field or None for field in fields]
            expected.append((row["line_id"], row["layer"], len(fields), fields))
    assert_same_rows(country_files.csv_scan(spark, folder), expected)


def test_line_ids_are_unique_across_files(spark, tmp_path):
    files = {name: tmp_path / name for name in ("points", "rectangles")}
    for path in files.values():
        path.write_text("1,2\n3,4\n")
    assert len({row[0] for row in rows(country_files.csv_scan(spark, files))}) == 4


def test_balanced_zone_join(spark, folder, tmp_path):
    actual = rows(country_files.balanced_zone_join(spark, folder, tmp_path))
    points = tables.csv_points(folder)
    polygons = tables.csv_polygons(folder)
    zones = {(zone, *zone_stats) for zone, _, *zone_stats, _ in actual}
    zoning.assert_zones_balanced(sorted(zones), list(points.values()))

    assignments = rows(
        spark.read.parquet(f"{tmp_path}/points").select("line_id", "zone_id")
    )
    assert sorted(key for key, _ in assignments) == sorted(points)
    point_zones = list(map(dict(assignments).get, points))
    polygon_ids = list(polygons)
    matches = tables.covering(points.values(), polygons.values())
    counts = Counter((point_zones[i], polygon_ids[j]) for i, j in matches)
    expected, boxes = [], {key: shape.bounds for key, shape in polygons.items()}
    for zone, west, south, east, north, size in zones:
        zone_points = [
            xy for xy, zone_id in zip(points.values(), point_zones) if zone_id == zone
        ]
        assert len(zone_points) == size and all(
            west <= x <= east and south <= y <= north for x, y in zone_points
        )
        intersecting_ids = [
            key
            for key, (xmin, ymin, xmax, ymax) in boxes.items()
            if xmin <= east and west <= xmax and ymin <= north and south <= ymax
        ]
        zone_stats = west, south, east, north, size
        expected += [
            (zone, key, *zone_stats, counts[zone, key])
            for key in intersecting_ids or [None]
        ]
    assert_same_rows(actual, expected)
    polygon_zones_df = spark.read.parquet(f"{tmp_path}/polygons").select(
        "zone_id", "polygon_id"
    )
    assert_same_rows(
        polygon_zones_df, [row[:2] for row in expected if row[1] is not None]
    )


def test_csv_rectangles(spark, folder):
    def build_expected_fields(coords):
        if len(coords) < 4 or None in coords[:4]:
            return False, *[None] * 5
        bounds = compute_bounds([coords[:2], coords[2:4]])
        return True, *bounds, write_wkb(rectangle(*bounds))

    lines = tables.read_csv_numbers(folder, "rectangles").items()
    expected = [(key, *build_expected_fields(coords)) for key, coords in lines]
    assert_same_rows(country_files.csv_rectangles(spark, folder), expected)


def test_csv_polygons(spark, folder):
    expected = {
        key: (key, False, *[None] * 6)
        for key in tables.read_csv_numbers(folder, "polygons")
    }
    for key, shape in tables.csv_polygons(folder).items():
        expected[key] = key, True, len(shape.vertices), *shape.bounds, write_wkb(shape)
    assert_same_rows(country_files.csv_polygons(spark, folder), expected.values())


def test_reproject_layer(spark, folder):
    expected = [
        (key, vertex_no, *brute_force.mercator(*vertex))
        for key, shape in tables.csv_polygons(folder).items()
        if all(abs(x) <= 180 and abs(y) <= 85 for x, y in shape.vertices)
        for vertex_no, vertex in enumerate(shape.vertices, start=1)
    ]
    assert_same_rows(
        country_files.reproject_layer(spark, folder), expected, tolerance=1e-6
    )


def test_count_by_polygon(spark, folder):
    assert_same_rows(
        country_files.count_by_polygon(spark, folder),
        _points_per_polygon(folder).items(),
    )


def test_pixelize_shapes(spark, folder):
    point_pixels = {
        key: MAINLAND_MAP.pixel(xy) for key, xy in tables.csv_points(folder).items()
    }
    expected = [
        (key, *pixel, True, False) for key, pixel in point_pixels.items() if pixel
    ]
    for key, shape in tables.csv_polygons(folder).items():
        outline, fill = MAINLAND_MAP.outline(shape), MAINLAND_MAP.fill(shape)
        expected += [
            (key, *pixel, pixel in outline, pixel in fill) for pixel in outline | fill
        ]
    assert_same_rows(country_maps.pixelize_shapes(spark, folder), expected)


def test_scatter_map(spark, folder, tmp_path):
    outline = set().union(
        *map(MAINLAND_MAP.outline, tables.csv_polygons(folder).values())
    )
    result_df = country_maps.scatter_map(spark, folder, tmp_path / "map.png")
    assert_same_rows(result_df, [(*pixel, 255, 0, 255, 255) for pixel in outline])
    assert_png_shows(tmp_path / "map.png", (1000, 600), result_df)


def test_outlined_choropleth(spark, folder, tmp_path):
    polygons = tables.csv_polygons(folder)
    counts = _points_per_polygon(folder)
    weights = {}
    for key, count in reversed(counts.most_common()):
        weights |= dict.fromkeys(MAINLAND_MAP.fill(polygons[key]), count)
    outline = set().union(*map(MAINLAND_MAP.outline, polygons.values()))
    expected = [
        (*pixel, weights.get(pixel), True, 0, 0, 0, 255) for pixel in outline
    ] + [
        (
            *pixel,
            weight,
            False,
            255 - 255 * weight // max(counts.values()),
            255,
            255,
            255,
        )
        for pixel, weight in weights.items()
        if pixel not in outline
    ]
    result_df = country_maps.outlined_choropleth(spark, folder, tmp_path / "map.png")
    assert_same_rows(result_df, expected)
    assert_png_shows(tmp_path / "map.png", (1000, 600), result_df)


def test_edge_density_map(spark, folder, tmp_path):
    shapes = [row["shape"] for row in tables.read_rows_with_shapes(folder, "edges")]
    canvas = brute_force.Map(
        *compute_bounds([v for shape in shapes for v in shape.vertices]), 1000, 600
    )
    weights = Counter(pixel for shape in shapes for pixel in canvas.outline(shape))
    result_df = layers.edge_density_map(spark, folder, tmp_path / "map.png")
    assert_same_rows(result_df, [(*pixel, weight) for pixel, weight in weights.items()])
    size, pixels = read_png(tmp_path / "map.png")
    assert (size, pixels.keys()) == ((1000, 600), weights.keys())


def test_encode_map_tiles(spark, folder):
    weights = MAINLAND_MAP.counts(tables.csv_points(folder).values())
    max_weight = max(weights.values())
    tiles = rows(country_maps.encode_map_tiles(spark, folder))
    assert len({tile[:2] for tile in tiles}) == len(tiles) == 16
    for tile_x, tile_y, pixel_count, point_count, png_base64 in tiles:
        tile_weights = {
            (px % 250, py % 150): weight
            for (px, py), weight in weights.items()
            if (px // 250, py // 150) == (tile_x, tile_y)
        }
        assert (pixel_count, point_count) == (
            len(tile_weights),
            sum(tile_weights.values()),
        )
        colours = {
            pixel: (255 * weight // max_weight, 0, 0, 255)
            for pixel, weight in tile_weights.items()
        }
        assert read_png(base64.b64decode(png_base64, validate=True)) == (
            (250, 150),
            colours,
        )


def test_heat_map_tile_files_are_named_by_position(spark, folder, tmp_path):
    result_df = country_maps.tiled_heat_map(spark, folder, tmp_path)
    expected = {f"tile-{x}-{y}.png": {} for x in range(4) for y in range(4)}
    for tile_x, tile_y, local_x, local_y, _, *colour in rows(result_df):
        expected[f"tile-{tile_x}-{tile_y}.png"][local_x, local_y] = tuple(colour)
    actual = {path.name: read_png(path) for path in tmp_path.iterdir()}
    assert actual == {name: ((250, 150), pixels) for name, pixels in expected.items()}


def test_sql_density_map_outputs_same_image_as_file_and_base64(spark, folder, tmp_path):
    result_df = country_maps.sql_density_map(spark, folder, tmp_path / "map.png")
    assert_png_shows(tmp_path / "map.png", (256, 256), result_df)
    ((png_base64,),) = rows(spark.table("density_image_text"))
    assert_png_shows(base64.b64decode(png_base64, validate=True), (256, 256), result_df)
    assert (
        result_df.agg(F.sum("weight")).first()[0]
        == spark.table("density_points").count()
    )


def test_heat_map_from_file_overwrites_previous_output(spark, tmp_path):
    for name, line in (("west.csv", "-120,40,-119,41"), ("east.csv", "-70,41,-71,40")):
        (tmp_path / name).write_text(line)
        result_df = country_maps.heat_map(
            spark, {"rectangles": tmp_path / name}, tmp_path / "map.png"
        )
        assert_png_shows(tmp_path / "map.png", (1000, 600), result_df)
    assert min(row[0] for row in rows(result_df)) > 800
