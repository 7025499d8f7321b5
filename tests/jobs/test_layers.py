"""Full-table tests for the layer statistics, export and partitioning jobs."""

import math
from collections import Counter, defaultdict

from quadrille.functions.geometry import KIND_NAMES
from quadrille.jobs import layers, volunteer_map
from tests.support import brute_force, tables, zoning
from tests.support.results import assert_same_rows, rows
from tests.support.shapes import Shape, compute_bounds, parse_wkt, rectangle, write_wkb

CENSUS_LAYERS = ("edges", "arealm", "areawater", "pointlm")


def _summary(features):
    shapes = [row["shape"] for row in features if row["shape"] and row["shape"].parts]
    return len(shapes), compute_bounds(
        [vertex for shape in shapes for vertex in shape.vertices]
    )


def _attributes(row):
    return row["id"], row["layer"], row["fclass"], row["fullname"]


def test_layer_stats(spark, folder):
    expected = []
    for name in CENSUS_LAYERS + tables.MAP_LAYERS:
        features = tables.layer(folder, name)
        count, (xmin, ymin, xmax, ymax) = _summary(features)
        size = xmax - xmin, ymax - ymin
        expected.append(
            (name, len(features), count, xmin, ymin, xmax, ymax, *size, math.prod(size))
        )
    assert_same_rows(layers.layer_stats(spark, folder), expected)


def test_county_envelopes(spark, folder):
    edges_by_county = defaultdict(list)
    for row in tables.layer(folder, "edges"):
        edges_by_county[row["statefp"], row["countyfp"]].append(row)
    expected = []
    for county, edges in edges_by_county.items():
        count, bounds = _summary(edges)
        expected.append(
            (*county, count, *bounds, write_wkb(rectangle(*bounds)) if count else None)
        )
    assert_same_rows(layers.county_envelopes(spark, folder), expected)


def test_layer_preview(spark, folder):
    first_page = sorted(tables.layer(folder, "arealm"), key=lambda row: row["id"])[:20]
    expected = [
        (row["id"], row["statefp"], row["countyfp"], row["shape"]) for row in first_page
    ]
    result = rows(layers.layer_preview(spark, folder))
    assert_same_rows(
        [(*row[:3], row[3] and parse_wkt(row[3])) for row in result], expected
    )


def test_region_relations(spark, folder):
    corners = list(layers.STUDY_REGION)
    region = Shape(3, [[corners + corners[:1]]])

    def classify_relation(shape):
        # Checking vertices is enough if the shape is fully inside the convex region or beyond its diagonal.
        if all(
            brute_force.locate(v, region) == brute_force.INTERIOR
            for v in shape.vertices
        ):
            return "within"
        if all(y - corners[0][1] > x - corners[0][0] + 1 for x, y in shape.vertices):
            return "disjoint"
        return brute_force.relation(shape, region)

    relations = [
        (name, row["id"], classify_relation(row["shape"]))
        for name in CENSUS_LAYERS
        for row in tables.read_rows_with_shapes(folder, name)
    ]
    expected = [row for row in relations if row[2] != "disjoint"]
    assert_same_rows(layers.region_relations(spark, folder), expected)


def test_quad_zones_and_alignment(spark, folder):
    points = {
        row["id"]: row["shape"].vertices[0]
        for row in tables.read_rows_with_shapes(folder, "pointlm")
    }
    partitioner = zoning.QuadkeyPartitioner(points, parts=64)
    assert_same_rows(layers.quad_zones(spark, folder), partitioner.assignments())
    aligned = [
        (row["id"], *zone)
        for row in tables.read_rows_with_shapes(folder, "areawater")
        for zone in partitioner.reached_by(row["shape"]) or [(None, None)]
    ]
    assert_same_rows(layers.align_layers(spark, folder), aligned)


def test_rebalance_layer(spark, folder):
    result = rows(layers.rebalance_layer(spark, folder))
    source_rows = tables.table(folder, "edges")
    edges = [
        (row["id"], row["statefp"], row["countyfp"], row["geom"]) for row in source_rows
    ]
    assert_same_rows([row[:4] for row in result], edges)
    partition_sizes = Counter(row[4] for row in result)
    assert set(partition_sizes) <= set(range(1000))
    assert max(partition_sizes.values()) <= 1.5 * len(edges) / 1000 + 20


def test_centroids(spark, folder):
    features = tables.layer(folder, "map_features")
    expected = [
        (*_attributes(row), *brute_force.centroid(row["shape"])) for row in features
    ]
    assert_same_rows(volunteer_map.centroids(spark, folder), expected, tolerance=1e-7)


def test_geoparquet_export_is_idempotent(spark, folder, tmp_path):
    def describe_shape(shape):
        if shape is None:
            return [None] * 6
        return KIND_NAMES[shape.kind - 1], len(shape.vertices), *shape.bounds

    features = tables.layer(folder, "map_features")
    volunteer_map.geoparquet_export(spark, folder, output=tmp_path)
    result = volunteer_map.geoparquet_export(spark, folder, output=tmp_path)
    assert_same_rows(
        result, [(*_attributes(row), *describe_shape(row["shape"])) for row in features]
    )
