"""Tests for joins between layers that are co-bucketed by zone."""

import random
from collections import Counter

import pytest

from quadrille.functions.crs import DEGREES, WEB_MERCATOR, with_srid
from quadrille.operators.spatial_join import near
from quadrille.operators.zone_join import ZONE_KEYS, ZonedPoints
from quadrille.sources.buckets import read_buckets, write_buckets
from tests.support import brute_force, tables
from tests.support.results import assert_same_rows, get_executed_plan, rows
from tests.support.shapes import (
    Shape,
    create_layer,
    create_points_df,
    random_shape,
    rectangle,
)


def make_skewed_positions(count):
    """Return integer positions, so that many lie on zone boundaries and shapes. A third are identical."""
    rng = random.Random(count)
    return [
        (rng.randint(0, 30), rng.randint(0, 30)) if k % 3 else (7, 7)
        for k in range(count)
    ]


def shapes(count):
    rng = random.Random(count)
    return [
        *(random_shape(rng, 30) for _ in range(count)),
        *[rectangle(-5, -5, 20, 40)] * 2,
    ]


def test_pairs_and_counts_match_brute_force(spark, tmp_path, any_limits):
    positions = make_skewed_positions(600)
    right_shapes = shapes(80)
    zoned = ZonedPoints.store(
        create_points_df(spark, positions, "a"), f"{tmp_path}/points", zones=4
    )
    aligned = zoned.align(
        create_layer(spark, [*right_shapes, None], "b"), f"{tmp_path}/shapes"
    )
    expected = list(tables.covering(positions, right_shapes))
    assert_same_rows(zoned.join(aligned).select("a", "b"), expected)
    zone_assignments = rows(zoned.points.select("a", *ZONE_KEYS))
    assert sorted(key for key, *_ in zone_assignments) == list(range(len(positions)))
    zone_by_point = {key: zone for key, zone, _ in zone_assignments}
    expected_counts = Counter((zone_by_point[a], b) for a, b in expected)
    counts_df = zoned.count(aligned).select("zone_id", "b", "point_count")
    assert_same_rows(
        counts_df, [(*key, count) for key, count in expected_counts.items()]
    )
    max_group_size = max(
        Counter(assignment[1:] for assignment in zone_assignments).values()
    )
    assert max_group_size <= int(spark.conf.get("spark.quadrille.task_rows", "600"))


def test_bucketed_points_join_aligned_layer_without_shuffle(spark, tmp_path):
    positions = make_skewed_positions(150)
    centres = make_skewed_positions(20)
    zoned = ZonedPoints.store(
        create_points_df(spark, positions, "a"), f"{tmp_path}/points", zones=8
    )
    query_points = [Shape(1, [[[position]]]) for position in (*centres, (-2, 7))]
    aligned = zoned.align(
        create_layer(spark, query_points, "b"), f"{tmp_path}/centres", reach=3
    )
    pairs = zoned.join(aligned, near(3))
    assert (
        "Exchange" not in get_executed_plan(pairs)
        and get_executed_plan(pairs).count("Bucketed: true") == 2
    )
    expected = [
        (a, b)
        for a, position in enumerate(positions)
        for b, query_point in enumerate(query_points)
        if brute_force.squared_distance(Shape(1, [[[position]]]), query_point) <= 9
    ]
    assert_same_rows(pairs.select("a", "b"), expected)
    with pytest.raises(ValueError, match="reach of 3"):
        zoned.count(aligned, near(4))


def test_skewed_shapes_are_sliced(spark, tmp_path, set_limits):
    set_limits(cell_bytes=8000)
    positions = [(x, y) for x in range(8) for y in range(8)]
    zoned = ZonedPoints.store(
        create_points_df(spark, positions), f"{tmp_path}/points", zones=4
    )
    skewed_shapes = [rectangle(0, 0, 7, 7), *[rectangle(0, 0, 1, 1)] * 300]
    counts_df = zoned.count(
        zoned.align(create_layer(spark, skewed_shapes, "b"), f"{tmp_path}/shapes")
    )
    assert_same_rows(
        counts_df.groupBy("b").sum("point_count"), enumerate([64, *[4] * 300])
    )
    assert "_right_slice" in get_executed_plan(counts_df)


def test_handles_empty_points_and_rejects_srid_mismatch(spark, tmp_path):
    empty_df = with_srid(create_points_df(spark, [(0, 0)]).limit(0), DEGREES)
    zoned = ZonedPoints.store(empty_df, f"{tmp_path}/points")
    layer = create_layer(spark, shapes(3), "b")
    assert zoned.join(zoned.align(layer, f"{tmp_path}/shapes")).isEmpty()
    with pytest.raises(ValueError, match="EPSG"):
        zoned.align(with_srid(layer, WEB_MERCATOR), f"{tmp_path}/projected")


def test_rerun_overwrites_buckets_and_leaves_catalog_unchanged(spark, tmp_path):
    tables_before = spark.catalog.listTables()
    path = f"{tmp_path}/it's here"
    for count, num_buckets in ((40, 5), (3, 2)):
        write_buckets(spark.range(count), path, ["id"], num_buckets)
        assert_same_rows(
            read_buckets(spark, path).groupBy("id").count(), zip(range(count), [1] * 40)
        )
    assert (
        spark.read.parquet(path).count() == 3
        and spark.catalog.listTables() == tables_before
    )
