"""Tests for the native point joins and the underlying salted join."""

import math
import random
from itertools import product
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quadrille.functions.geometry import from_wkb
from quadrille.operators import point_join
from quadrille.operators.point_join import (
    points_in_boxes,
    points_in_discs,
    points_in_polygons,
)
from quadrille.plans.limits import row_bytes_sql
from quadrille.plans.skew import skew_join
from tests.support import brute_force
from tests.support.results import assert_same_rows, get_executed_plan, rows
from tests.support.shapes import (
    Shape,
    as_wkb,
    create_layer,
    create_points_df,
    random_shape,
    rectangle,
)

LATTICE_POINTS = [(x / 2, y / 2) for x, y in product(range(-8, 13), repeat=2)]


def test_points_in_boxes_handles_widely_varying_box_sizes(spark, any_limits):
    rng = random.Random(0)
    widths = [0, 0.5, 3, 40, 1e7] * 40
    corners = [rng.choice(LATTICE_POINTS) for _ in widths]
    boxes = [
        (x, y, x + width, y + rng.choice([0, width]))
        for (x, y), width in zip(corners, widths)
    ]
    positions = [
        *LATTICE_POINTS,
        *[(1, 1)] * 200,
        (1e300, -1e300),
        (2.0**26 * 3, 1),
        (None, 1),
    ]
    boxes_df = create_layer(spark, [*(rectangle(*box) for box in boxes), None], "box")
    joined_df = points_in_boxes(
        create_points_df(spark, positions), boxes_df.select("box", "geometry.bbox")
    )
    expected = [
        (i, j)
        for (i, (x, y)), (j, box) in product(
            enumerate(positions[:-1]), enumerate(boxes)
        )
        if box[0] <= x <= box[2] and box[1] <= y <= box[3]
    ]
    assert_same_rows(joined_df.select("id", "box"), expected)
    assert "Cartesian" not in get_executed_plan(
        joined_df
    ) and "NestedLoop" not in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    ("radius", "inclusive"), [(2.5, True), (2.5, False), (0, True)]
)
def test_points_in_discs_matches_brute_force(spark, any_limits, radius, inclusive):
    positions = LATTICE_POINTS[::3] + [(0, 0)] * 70
    points_df, centres_df = (
        create_points_df(spark, positions, id_column) for id_column in "ab"
    )
    joined_df = points_in_discs(points_df, centres_df, radius, inclusive=inclusive)
    distances = (
        (i, j, math.dist(p, q))
        for (i, p), (j, q) in product(enumerate(positions), repeat=2)
    )
    expected = [
        pair
        for pair in distances
        if pair[2] < radius or inclusive and pair[2] == radius
    ]
    assert_same_rows(joined_df.select("a", "b", "distance"), expected, tolerance=1e-12)


@pytest.mark.parametrize("boundary", [True, False])
def test_points_in_polygons_matches_brute_force(spark, any_limits, boundary):
    rng = random.Random(1)
    concave_ring = [(k / 4 - 3, 5 if k % 2 else k % 7 / 2) for k in range(30)]
    concave_ring += [(5, -3), (-3, -3), (-3, 0)]
    shapes = [
        *(random_shape(rng, 2) for _ in range(30)),
        Shape(3, [[concave_ring]]),
        rectangle(0, 1, 3, 1),
    ]
    matching_locations = {
        brute_force.INTERIOR,
        brute_force.BOUNDARY if boundary else None,
    }
    expected = [
        (i, j)
        for (i, point), (j, shape) in product(
            enumerate(LATTICE_POINTS), enumerate(shapes)
        )
        if shape.dimension == 2
        and brute_force.locate(point, shape) in matching_locations
    ]
    layer_df = create_layer(spark, [*shapes, None, "POLYGON EMPTY"], "polygon")
    joined_df = points_in_polygons(
        create_points_df(spark, LATTICE_POINTS), layer_df, boundary=boundary
    )
    assert_same_rows(joined_df.select("id", "polygon"), expected)
    assert "Python" not in get_executed_plan(joined_df)


def test_classifies_points_one_ulp_from_polygon_edge(spark):
    coords = [0.5 + k * 2.0**-53 for k in range(12)]
    positions = list(product(coords, coords))
    lower_triangle_df = create_layer(
        spark, ["POLYGON((-12 -12, 24 24, 24 -12, -12 -12))"], "polygon"
    )
    for boundary in (True, False):
        joined_df = points_in_polygons(
            create_points_df(spark, positions), lower_triangle_df, boundary=boundary
        )
        expected = [(x, y) for x, y in positions if y < x or boundary and y == x]
        assert_same_rows(joined_df.select("x", "y"), expected)


def test_join_is_empty_without_polygons(spark):
    assert points_in_polygons(
        create_points_df(spark, LATTICE_POINTS), create_layer(spark, [None], "p")
    ).isEmpty()


def test_large_polygon_rows_use_small_arrow_batches(spark):
    def get_batch_bytes(values: pa.Array) -> pa.Array:
        return pa.repeat(values.nbytes, len(values))

    files_df = spark.range(1000, numPartitions=1).select(
        F.expr("rpad(id, 10000, 'x') AS content")
    )
    square = from_wkb(F.lit(as_wkb(rectangle(0, 0, 2, 2)))).alias("geometry")
    polygons_df = files_df.select(
        F.arrow_udf(get_batch_bytes, "long")("content").alias("batch"), square
    )
    joined_df = points_in_polygons(create_points_df(spark, [(1, 1)]), polygons_df)
    ((row_count, max_batch_bytes),) = rows(
        joined_df.selectExpr("count(*)", "max(batch)")
    )
    assert row_count == 1000 and max_batch_bytes < 2 << 20


def test_polygons_are_decoded_and_indexed_by_one_python_worker(spark, monkeypatch):
    monkeypatch.setattr(
        point_join, "materialize", materialize_spy := Mock(wraps=point_join.materialize)
    )
    shapes = [
        rectangle(0, 0, 2, 2),
        "LINESTRING(0 0, 2 2)",
        "POINT(1 1)",
        "POLYGON EMPTY",
        None,
    ]
    wkb_df = spark.createDataFrame(
        enumerate(map(as_wkb, shapes)), "polygon long, wkb binary"
    )
    layer_df = wkb_df.select("polygon", from_wkb("wkb").alias("geometry"))
    assert rows(
        points_in_polygons(create_points_df(spark, [(1, 1)]), layer_df).select(
            "polygon"
        )
    ) == [(0,)]
    assert (
        get_executed_plan(materialize_spy.call_args.args[0]).count("ArrowEvalPython")
        == 1
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, set_limits):
    set_limits(task_rows=1000, task_pairs=2500)
    left_df, right_df = (
        spark.range(900).selectExpr("IF(id < 300, 0, id) k", f"id {alias}")
        for alias in "ab"
    )
    joined_df = skew_join(left_df, right_df, ["k"])
    assert_same_rows(joined_df, left_df.join(right_df, "k"))
    partition_sizes = [
        count for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_row_sizes_include_long_and_nested_values(spark):
    df = spark.range(1).selectExpr(
        "repeat('x', 5000) AS text",
        "map('k', array(struct(sequence(1, 1000)))) AS nested",
        "NULL AS nothing",
    )
    ((row_bytes,),) = rows(df.selectExpr(row_bytes_sql(df)))
    assert 13_000 <= row_bytes < 14_000
