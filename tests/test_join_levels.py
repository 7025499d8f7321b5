"""Tests for multi-level grid joins with a few oversized shapes, validated against JTS."""

import math
import random
from itertools import product

import pytest

from quadrille.operators.spatial_join import (
    PreparedLayer,
    count_matches,
    self_join,
    spatial_join,
)
from quadrille.plans.grid import Grid
from tests.support.results import assert_same_rows, rows
from tests.support.shapes import Shape, create_layer, random_shape, write_wkb


def random_shapes(seed):
    rng = random.Random(seed)
    return [random_shape(rng, extent=120) for _ in range(300)]


def make_disc_polygon(centre_x, centre_y, radius=5000, num_vertices=400):
    """Build a large circular polygon. Callers position its boundary to cross the small shapes."""
    angles = (
        2 * math.pi * (k % num_vertices) / num_vertices for k in range(num_vertices + 1)
    )
    ring = [
        (centre_x + radius * math.cos(a), centre_y + radius * math.sin(a))
        for a in angles
    ]
    return Shape(3, [[ring]])


def find_intersecting_pairs(spark, left, right):
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    sides = (
        [(s.bounds, reader.read(write_wkb(s))) for s in side] for side in (left, right)
    )
    return [
        (i, j)
        for (i, (p, a)), (j, (q, b)) in product(*map(enumerate, sides))
        if p[0] <= q[2]
        and q[0] <= p[2]
        and p[1] <= q[3]
        and q[1] <= p[3]
        and a.intersects(b)
    ]


@pytest.fixture
def cell_sizes(set_limits, monkeypatch):
    """Record the grid cell size used by each ``Grid.place`` call."""
    set_limits(cell_bytes=200_000)
    sizes, original_place = [], Grid.place

    def spy_place(grid, df):
        sizes.append(grid.plane["_new_size"])
        return original_place(grid, df)

    monkeypatch.setattr(Grid, "place", spy_place)
    return sizes


def test_oversized_shapes_do_not_coarsen_grid_for_small_shapes(spark, cell_sizes):
    spatial_join(
        create_layer(spark, random_shapes(1), "a"),
        create_layer(spark, random_shapes(2), "b"),
        "intersects",
    )
    left = [*random_shapes(1), make_disc_polygon(-4950, 0)]
    right = [*random_shapes(2), make_disc_polygon(0, 5060)]
    joined_df = spatial_join(
        create_layer(spark, left, "a"), create_layer(spark, right, "b"), "intersects"
    )
    assert_same_rows(joined_df, find_intersecting_pairs(spark, left, right))
    baseline_size, fine_size, *coarse_sizes = cell_sizes
    assert fine_size == baseline_size and min(coarse_sizes) > 50 * fine_size


def test_self_joins_and_prepared_layers_use_multi_level_grids(spark, cell_sizes):
    shapes = [
        *random_shapes(3),
        make_disc_polygon(-4950, 0),
        make_disc_polygon(0, 5060),
    ]
    layer = create_layer(spark, shapes)
    expected = find_intersecting_pairs(spark, shapes, shapes)
    assert_same_rows(
        self_join(layer, "intersects").select("left_id", "right_id"), expected
    )
    with PreparedLayer(layer.select("geometry")) as prepared:
        assert rows(count_matches(layer, prepared, "intersects")) == [(len(expected),)]
    with PreparedLayer(
        create_layer(spark, random_shapes(3)).select("geometry")
    ) as baseline:
        assert (
            cell_sizes[0]
            <= prepared.grid.plane["_new_size"]
            == baseline.grid.plane["_new_size"]
        )
