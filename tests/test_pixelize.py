"""Tests for the ST_Pixelize SQL function, checked against an exact-arithmetic reference."""

import random

import pyarrow as pa
import pytest

from quadrille.functions.pixels import Canvas
from quadrille.jobs.inputs import TableInputs
from quadrille.operators.maps import outline_pixels
from quadrille.sql import spatial_sql
from quadrille.sql.pixelize import pixelize
from tests.support import brute_force, tables
from tests.support.results import assert_same_rows, get_executed_plan
from tests.support.shapes import Shape, as_wkb, random_shape, rectangle


def pixelize_shapes(shapes, sizes, extents):
    shapes, extents = (
        pa.array(map(as_wkb, column), pa.binary()) for column in (shapes, extents)
    )
    pixels = pixelize(
        shapes, *(pa.array(dimension, pa.int32()) for dimension in zip(*sizes)), extents
    )
    return [
        sorted((pixel["px"], pixel["py"]) for pixel in row)
        for row in pixels.to_pylist()
    ]


def scaled(shape, factor):
    parts = [
        [[(x * factor, y * factor) for x, y in path] for path in part]
        for part in shape.parts
    ]
    return Shape(shape.kind, parts)


@pytest.mark.parametrize("unit", [1, 0.1, 1 / 3])
def test_lattice_shapes_match_exact_outline_at_pixel_corners(unit):
    rng = random.Random(unit)
    shapes = [scaled(random_shape(rng, 4), unit) for _ in range(1500)]
    sizes = [(rng.choice([1, 3, 4, 12]), rng.choice([1, 6, 7])) for _ in shapes]
    bboxes = [
        (rng.randint(0, 3), rng.randint(0, 3), rng.randint(3, 7), 7) for _ in shapes
    ]
    extents = [scaled(rectangle(*bounds), unit) for bounds in bboxes]
    expected = [
        sorted(brute_force.exact_outline(shape, extent.bounds, *size))
        for shape, size, extent in zip(shapes, sizes, extents)
    ]
    assert pixelize_shapes(shapes, sizes, extents) == expected


def test_null_or_empty_inputs_produce_no_pixels():
    line = "LINESTRING(-1E30 1, 1E30 1)"
    box = rectangle(0, 0, 2, 2)
    point_extent = rectangle(5, 1, 5, 1)
    shapes = [None, "POLYGON EMPTY", line, line, line, line, line]
    sizes = [(2, 2), (2, 2), (None, 2), (2, 0), (2, 2), (2, 2), (2, 2)]
    actual = pixelize_shapes(
        shapes, sizes, [box, box, box, box, None, box, point_extent]
    )
    assert actual == [[], [], [], [], [], [(0, 1), (1, 1)], [(0, 0)]]
    assert pixelize_shapes([None], [(2, 2)], [None]) == [[]]


@pytest.mark.parametrize(
    "lateral", ["LATERAL VIEW Explode({}) AS pixel", ", LATERAL {}"]
)
def test_lateral_sql_call_matches_dataframe_api(spark, folder, lateral):
    polygons_df = TableInputs(spark, folder).polygons()
    polygons_df.createOrReplaceTempView("outlined")
    call = f"ST_Pixelize(geometry, 256, 200, ST_PolygonFromEnvelope{tables.CONTIGUOUS_US_BOUNDS})"
    statement = (
        f"SELECT line_id, pixel.px, pixel.py FROM outlined {lateral.format(call)}"
    )
    spatial_sql(spark, f"CREATE OR REPLACE TEMP VIEW marked AS\n{statement}")
    actual_df = spark.table("marked")
    assert_same_rows(
        actual_df,
        outline_pixels(polygons_df, Canvas(*tables.CONTIGUOUS_US_BOUNDS, 256, 200)),
    )
    assert "Join" not in get_executed_plan(actual_df)
