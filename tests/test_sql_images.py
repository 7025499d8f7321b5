"""Tests for rendering maps in SQL, as a single image or as tiles."""

import pytest

from quadrille.sql import spatial_sql
from tests.support.results import read_png, rows


def painted(width, height):
    """Return a query that rasterizes the outlines of overlapping rectangles in distinct shades."""
    return f"""
        SELECT pixel, ST_Colorize(id + 1, 6, 'cyan') AS color
        FROM (SELECT id, ST_PolygonFromEnvelope(id, id, id + 4, id + 3) AS shape,
                     ST_PolygonFromEnvelope(0, 0, 9, 9) AS frame FROM range(6))
        LATERAL VIEW explode(ST_Pixelize(shape, {width}, {height}, frame)) AS pixel"""


def tiles(spark, pixels_query, num_tiles_x, num_tiles_y):
    statement = f"""
        SELECT tile.tile_x, tile.tile_y, ST_Render(tile.pixel, color)
        FROM (SELECT ST_Tile(pixel, {num_tiles_x}, {num_tiles_y}) AS tile, color FROM ({pixels_query}))
        GROUP BY tile.tile_x, tile.tile_y"""
    return rows(spatial_sql(spark, statement))


def test_stitched_tiles_show_max_color_per_pixel(spark):
    pixels_query = painted(60, 40)
    max_color_query = f"SELECT pixel.px, pixel.py, max(color), count(*) FROM ({pixels_query}) GROUP BY ALL"
    expected_pixels = rows(spatial_sql(spark, max_color_query))
    assert max(count for *_, count in expected_pixels) > 1
    stitched = {}
    for tile_x, tile_y, png in tiles(spark, pixels_query, 3, 4):
        size, colors = read_png(png)
        assert size == (20, 10)
        stitched |= {
            (20 * tile_x + x, 10 * tile_y + y): rgba for (x, y), rgba in colors.items()
        }
    assert stitched == {
        (px, py): tuple(color.values()) for px, py, color, _ in expected_pixels
    }


def test_map_too_large_for_one_task_requires_tiling(spark):
    with pytest.raises(Exception, match="group by ST_Tile"):
        tiles(spark, painted(5000, 4000), 1, 1)
    assert len(tiles(spark, painted(5000, 4000), 2, 2)) == 4
    with pytest.raises(Exception, match="does not divide"):
        tiles(spark, painted(60, 40), 7, 1)


def test_st_tile_returns_null_for_null_pixel(spark):
    assert rows(spatial_sql(spark, "SELECT ST_Tile(NULL, 2, 2) IS NULL")) == [(True,)]
