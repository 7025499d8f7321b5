"""Full-table tests comparing the pickup jobs with brute-force reference implementations."""

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from types import SimpleNamespace

import numpy as np
import pytest

from quadrille.jobs import pickups, pickups_sql
from tests.support import brute_force, shapefiles, tables, zoning
from tests.support.results import assert_png_shows, assert_same_rows, rows
from tests.support.shapes import Shape, compute_bounds, rectangle


@cache
def _load_city(folder):
    landmarks = tables.read_rows_with_shapes(folder, "city_landmarks")
    centroids = [
        brute_force.mercator(*brute_force.centroid(row["shape"])) for row in landmarks
    ]
    events = np.array(
        [brute_force.mercator(*trip["at"]) for trip in tables.pickups(folder)]
    )
    size = np.ptp(events, axis=0)
    sites = list(zip(landmarks, centroids))
    return SimpleNamespace(
        sites=sites, events=events, area=size.prod(), side=size.max()
    )


def _expected_curve(city, sites, max_radius_fraction):
    radii = [step * (max_radius_fraction * city.side / 10) for step in range(1, 11)]
    distances = (np.hypot(*(city.events - centroid).T) for _, centroid in sites)
    counts = sum(
        np.searchsorted(np.sort(d[d <= radii[-1]]), radii, "right") for d in distances
    )
    for step, (radius, count) in enumerate(zip(radii, counts.tolist()), start=1):
        observed = math.sqrt(
            count * city.area / (len(sites) * len(city.events)) / math.pi
        )
        status = "Co-located" if observed > radius else "Dispersed"
        yield step, radius, count, observed, observed - radius, status


def test_colocation(spark, folder):
    city = _load_city(folder)
    assert_same_rows(
        pickups.colocation(spark, folder),
        _expected_curve(city, city.sites, 0.01),
        tolerance=1e-6,
    )


def test_colocation_by_class(spark, folder):
    city, expected = _load_city(folder), []
    for fclass in {row["fclass"] for row, _ in city.sites}:
        sites = [site for site in city.sites if site[0]["fclass"] == fclass]
        expected += [
            (fclass, step, len(sites), *rest)
            for step, *rest in _expected_curve(city, sites, 0.01)
        ]
    assert_same_rows(
        pickups.colocation_by_class(spark, folder), expected, tolerance=1e-6
    )


def test_colocation_estimate(spark, folder):
    city = _load_city(folder)
    estimates = sorted(rows(pickups.colocation_estimate(spark, folder)))
    for actual, expected in zip(
        estimates, _expected_curve(city, city.sites, 0.1), strict=True
    ):
        assert actual[:2] == pytest.approx(expected[:2])
        assert abs(actual[2] - expected[2]) <= 0.05 * expected[2] + 50
        assert actual[3] == pytest.approx(
            expected[3] * math.sqrt(actual[2] / expected[2])
        )


def test_circle_join(spark, folder):
    city = _load_city(folder)
    trips = tables.pickups(folder)
    expected = []
    for landmark, centroid in city.sites:
        distances = np.hypot(*(city.events - centroid).T)
        in_radius = np.flatnonzero(distances <= 0.001 * city.side)
        expected += [
            (landmark["id"], trips[k]["trip_id"], float(distances[k]))
            for k in in_radius
        ]
    assert_same_rows(pickups.circle_join(spark, folder), expected, tolerance=1e-6)


def test_colocation_map(spark, folder, tmp_path):
    def project_to_yx(vertex):
        return brute_force.mercator(*vertex)[::-1]

    shapes = (
        row["shape"] for row in tables.read_rows_with_shapes(folder, "city_landmarks")
    )
    rings = Shape(
        6,
        [[list(map(project_to_yx, ring)) for ring in shape.paths] for shape in shapes],
    )
    canvas = brute_force.Map(*rings.bounds, 1000, 1000)
    heatmap = canvas.blur(
        canvas.counts(project_to_yx(t["at"]) for t in tables.pickups(folder)), [1, 2, 1]
    )
    outline = canvas.outline(rings)

    result = pickups.colocation_map(spark, folder, tmp_path / "map.png")
    expected = [
        (*pixel, heatmap[pixel], pixel in outline) for pixel in {*heatmap, *outline}
    ]
    assert_same_rows(result.select("px", "py", "weight", "outline"), expected)
    assert {row[4:] for row in rows(result.where("outline"))} == {(0, 0, 0, 255)}
    assert_png_shows(tmp_path / "map.png", (1000, 1000), result)


def test_pickup_points(spark, folder):
    def parse_decimal(text):
        if tables.number(text) is not None and abs(Decimal(text)) < 10**10:
            return Decimal(text).quantize(Decimal("1e-14"), ROUND_HALF_UP)

    expected = []
    for trip in tables.table(folder, "trips"):
        lon = parse_decimal(trip["lon"])
        lat = parse_decimal(trip["lat"])
        is_valid = lon and lat and abs(lon) <= 180 and abs(lat) <= 85
        projected = brute_force.mercator(lon, lat) if is_valid else (None, None)
        expected.append((trip["trip_id"], lon, lat, *projected))
    assert_same_rows(pickups.pickup_points(spark, folder), expected, tolerance=1e-6)


def test_pickup_core_extent(spark, folder):
    positions = np.array([trip["at"] for trip in tables.pickups(folder)])
    ((count, *bounds),) = rows(pickups.pickup_core_extent(spark, folder))
    assert count == len(positions)
    for bound, axis, quantile in zip(bounds, (0, 1, 0, 1), (0.01, 0.01, 0.99, 0.99)):
        values = positions[:, axis]
        assert bound in values
        assert (values < bound).sum() <= (quantile + 0.001) * count + 1
        assert (values <= bound).sum() >= (quantile - 0.001) * count - 1


def test_pickups_per_landmark(spark, folder):
    visits = [
        (landmark, trip["trip_id"])
        for trip, landmark in tables.pickups_in_landmarks(folder)
    ]
    counts, distinct_counts = (
        Counter(landmark for landmark, _ in pairs) for pairs in (visits, set(visits))
    )
    expected = [
        (
            row["id"],
            row["fclass"],
            row["fullname"],
            counts[row["id"]],
            distinct_counts[row["id"]],
        )
        for row in tables.layer(folder, "city_landmarks")
    ]
    assert_same_rows(pickups.pickups_per_landmark(spark, folder), expected)


def test_density_pyramid(spark, folder):
    expected = tables.run_sql(folder, pickups_sql.WEB_TILE_WEIGHTS)
    assert_same_rows(pickups.density_pyramid(spark, folder), expected)


def test_balanced_zones(spark, folder, tmp_path):
    trips = tables.pickups(folder)
    output = str(tmp_path / "zones")
    zones = rows(pickups.balanced_zones(spark, folder, output))
    zoning.assert_zones_balanced(zones, [trip["at"] for trip in trips])
    output_df = spark.read.parquet(output)
    assert_same_rows(
        output_df.select("trip_id", "x", "y"), [(t["trip_id"], *t["at"]) for t in trips]
    )
    assert_same_rows(
        output_df.groupBy("zone_id").count(), [(zone[0], zone[5]) for zone in zones]
    )


def test_pickup_hot_spots(spark, folder):
    events = _load_city(folder).events
    hot_spots = sorted(rows(pickups.pickup_hot_spots(spark, folder)))
    zoning.assert_centres_fit_better_than_grid(hot_spots, events)
    assert len(hot_spots) == 16


def test_colocation_from_shapefile_and_csv(spark, tmp_path):
    park = shapefiles.shp_record(5, rectangle(9.999, 49.999, 10.001, 50.001).paths)
    files = {"shp": shapefiles.shp_file([park]), "dbf": shapefiles.dbf_file([], [[]])}
    shapefiles.write_folder(tmp_path, [{"base_path": "landmarks/parks", **files}])
    (tmp_path / "trips.csv").write_text(
        "9,49\n11,51,extra\n10,50\n 1e1 ,50\n0,0\nlon,lat\n"
    )
    source = {"city_landmarks": tmp_path / "landmarks", "trips": tmp_path / "trips.csv"}

    curve = pickups.colocation(spark, source)
    assert_same_rows(curve.select("pair_count", "status"), [(2, "Co-located")] * 10)
    header, *lines = pickups.colocation_report(curve)
    assert len(header.split(",")) == 4
    assert [float(line.split(",")[0]) for line in lines] == sorted(
        row[1] for row in rows(curve)
    )
    pixels = rows(pickups.colocation_map(spark, source, tmp_path / "map.png"))
    assert sum(row[2] for row in pixels) == 2 * 16
    assert compute_bounds([row[:2] for row in pixels]) == (0, 0, 999, 999)


def test_density_pyramid_matches_known_values(spark, tmp_path):
    (tmp_path / "trips.csv").write_text(
        "90.0001,0.0001\n90.0001,0.0001\n90.0005,0.0001\n"
    )
    result = pickups.density_pyramid(spark, {"trips": tmp_path / "trips.csv"})
    # All points are just east of 90 degrees (3/4 of the map width), in the pixel row above the equator.
    # A pixel is 0.00034 degrees wide at zoom 12, the only zoom where the third point gets its own pixel.
    lower_zooms = [
        (zoom, 3 * 2**zoom // 4, 2**zoom // 2 - 1, 0, 255, 3, 3)
        for zoom in range(6, 12)
    ]
    assert_same_rows(
        result,
        [*lower_zooms, (12, 3072, 2047, 0, 255, 2, 2), (12, 3072, 2047, 1, 255, 1, 2)],
    )
