"""Tests for rasterization and rendering, using lattice shapes on pixel corners, centres and canvas edges."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from quadrille.functions import colors
from quadrille.functions.pixels import Canvas
from quadrille.operators import maps
from quadrille.sources.images import render, save_image
from tests.support import brute_force
from tests.support.results import assert_png_shows, assert_same_rows, read_png, rows
from tests.support.shapes import create_layer, create_points_df, random_shape, rectangle

SHAPES = [random_shape(random.Random(seed), extent=6, size=8) for seed in range(150)]
SHAPES.append(rectangle(-1e12, -1e12, 1e12, 1e12))
parametrize_map_frames = pytest.mark.parametrize(
    "frame", [(0, 0, 8, 8, 4, 4), (0, 0, 8, 4, 32, 8)]
)


def layer(spark):
    return create_layer(spark, [*SHAPES, None, "LINESTRING EMPTY"])


@parametrize_map_frames
def test_outline_pixels_match_brute_force(spark, frame):
    reference_map = brute_force.Map(*frame)
    outlines = map(reference_map.outline, SHAPES[:-1])
    expected = [
        (key, *pixel) for key, outline in enumerate(outlines) for pixel in outline
    ]
    assert_same_rows(maps.outline_pixels(layer(spark), Canvas(*frame)), expected)


@parametrize_map_frames
def test_filled_pixels_match_brute_force(spark, frame):
    reference_map = brute_force.Map(*frame)
    polygons = {key: shape for key, shape in enumerate(SHAPES) if shape.dimension == 2}
    expected = [
        (key, *pixel)
        for key, shape in polygons.items()
        for pixel in reference_map.fill(shape)
    ]
    assert_same_rows(
        maps.filled_pixels(layer(spark), Canvas(*frame)).select("id", "px", "py"),
        expected,
    )


@parametrize_map_frames
def test_box_coverage_and_blur(spark, frame):
    reference_map, (west, south, east, north, *_) = brute_force.Map(*frame), frame
    counts = Counter()
    for xmin, ymin, xmax, ymax in (shape.bounds for shape in SHAPES):
        top_left = reference_map.pixel((max(xmin, west), min(ymax, north)))
        bottom_right = reference_map.pixel((min(xmax, east), max(ymin, south)))
        if top_left and bottom_right:
            counts.update(
                product(*(range(a, b + 1) for a, b in zip(top_left, bottom_right)))
            )
    coverage_df = maps.box_coverage(layer(spark), Canvas(*frame))
    assert_same_rows(coverage_df, [(*pixel, count) for pixel, count in counts.items()])
    blurred = reference_map.blur(counts, [1, 4, 6, 4, 1]).items()
    assert_same_rows(
        maps.blur(coverage_df, Canvas(*frame), 2), [(*pixel, w) for pixel, w in blurred]
    )


def test_canvas_edges_swapped_axes_and_zero_width_extent(spark):
    points_df = create_points_df(spark, [(0, 0), (8, 4), (2, 3), (8.001, 1), (None, 1)])
    north_up_df = maps.point_pixels(points_df, Canvas(0, 0, 8, 4, 4, 4))
    assert_same_rows(north_up_df, [(0, 0, 3), (1, 3, 0), (2, 1, 1)])
    swapped_df = maps.point_pixels(points_df, Canvas(0, 0, 8, 4, 4, 4, swap_axes=True))
    assert_same_rows(swapped_df, [(0, 0, 3), (1, 3, 0), (2, 3, 3)])
    vertical_line_df = create_layer(spark, ["LINESTRING(5 0, 5 2)"])
    assert_same_rows(
        maps.outline_pixels(vertical_line_df, Canvas(5, 0, 5, 2, 9, 2)),
        [(0, 0, 0), (0, 0, 1)],
    )


def test_overlay_uses_source_over_compositing(spark):
    def create_painted_df(pixels, rgba):
        return maps.paint(
            spark.createDataFrame(pixels, "px int, py int"), colors.color(*rgba)
        )

    background_df = create_painted_df([(0, 0), (1, 0)], (0, 0, 200, 255))
    foreground_df = create_painted_df([(1, 0), (2, 0)], (100, 0, 0, 51))
    expected = [(0, 0, 0, 0, 200, 255), (1, 0, 20, 0, 160, 255), (2, 0, 100, 0, 0, 51)]
    assert_same_rows(maps.overlay(background_df, foreground_df), expected)


def test_renders_single_and_tiled_images(spark, tmp_path):
    pixels_df = spark.createDataFrame(
        [(0, 0, 1), (5, 3, 9)], "px int, py int, weight long"
    )
    painted_df = maps.paint(pixels_df, colors.heat("weight", F.lit(9)))
    path = tmp_path / "a new folder" / "100% heat.png"
    save_image(render(painted_df, 6, 4), str(path))
    assert_png_shows(path, (6, 4), painted_df)

    tiles = {
        (x, y): read_png(png)
        for x, y, png in rows(render(painted_df, 6, 4, columns=3, rows=2))
    }
    assert len(tiles) == 6
    assert (tiles[2, 1], tiles[1, 0]) == (
        ((2, 2), {(1, 1): (255, 0, 0, 255)}),
        ((2, 2), {}),
    )
    with pytest.raises(ValueError, match="use more tiles"):
        render(painted_df, 100_000, 100_000)
