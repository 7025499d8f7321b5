"""Tests that layers co-partitioned by zone join without a shuffle and match a brute-force join."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quadrille.functions.crs import DEGREES, WEB_MERCATOR, srid_of, with_srid
from quadrille.operators.spatial_join import (
    count_matches,
    distance_join,
    near,
    relation_join,
    self_join,
    spatial_join,
)
from quadrille.operators.zoning import Zoning
from quadrille.sources.buckets import read_buckets, write_buckets
from quadrille.sources.zoned import ZonedLayer
from quadrille.sql import Pairing, register_pairs, spatial_sql
from tests.support.results import assert_same_rows, get_executed_plan, rows
from tests.support.shapes import create_layer, random_shape, rectangle
from tests.test_spatial_join import (
    EMPTY_OR_INVALID_SHAPES,
    brute_force_join,
    layers,
    piled,
    scattered,
)


def random_shapes_with_edge_cases(seed, count=200):
    rng = random.Random(seed)
    shapes = [random_shape(rng, 30) for _ in range(count)]
    return [*shapes, *shapes[:5], *EMPTY_OR_INVALID_SHAPES]


def within(pairs, max_distance):
    return [(a, b, distance) for a, b, _, distance in pairs if distance <= max_distance]


def count_copies_per_row(layer, id_column):
    return Counter(row_id for row_id, in rows(layer.copies.select(id_column)))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return a directory with two zoned layers and their zones, fitted to the first layer only."""
    root, (left_layer, right_layer) = tmp_path_factory.mktemp("zoned"), layers(
        spark, random_shapes_with_edge_cases(1), random_shapes_with_edge_cases(2)
    )
    left_layer = with_srid(left_layer, DEGREES)
    spark.conf.set("spark.quadrille.cell_bytes", 100_000)
    try:
        zoning = Zoning.fit([left_layer], f"{root}/zones")
    finally:
        spark.conf.unset("spark.quadrille.cell_bytes")
    zoning.store(left_layer.withColumn("note", F.lit("unread")), f"{root}/a", reach=2)
    Zoning.open(spark, f"{root}/zones").store(right_layer, f"{root}/b", reach=0.5)
    return root


@pytest.fixture
def sides(spark, stored):
    return [ZonedLayer.open(spark, f"{stored}/{name}") for name in "ab"]


def test_reopened_layers_join_without_shuffle(sides):
    assert max(count_copies_per_row(sides[0], "a").values()) > 1
    pairs = brute_force_join(
        random_shapes_with_edge_cases(1), random_shapes_with_edge_cases(2)
    )
    left = sides[0].select("a")
    right = sides[1]
    relation_df = relation_join(left, right)
    distance_df = distance_join(left, right, 2)
    assert_same_rows(relation_df, [pair[:3] for pair in pairs if pair[2] != "disjoint"])
    assert_same_rows(distance_df, within(pairs, 2), tolerance=1e-12)
    assert "Exchange" not in get_executed_plan(relation_df) + get_executed_plan(
        distance_df
    )


def test_self_join_avoids_shuffle(sides):
    pairs = brute_force_join(
        random_shapes_with_edge_cases(1), random_shapes_with_edge_cases(1)
    )
    layer = sides[0].select("a")
    joined = self_join(layer, near(1.5))
    assert_same_rows(
        joined, [pair for pair in pairs if pair[3] <= 1.5], tolerance=1e-12
    )
    assert "Exchange" not in get_executed_plan(joined)
    expected = Counter(b for _, b, relation, _ in pairs if relation == "touches")
    assert_same_rows(count_matches(layer, layer, "touches"), expected.items())


def test_filter_pushdown_and_column_pruning(sides):
    joined = spatial_join(sides[0].where("a < 50").select("a"), sides[1], "intersects")
    assert_same_rows(
        joined,
        [
            (a, b)
            for a, b, _ in within(
                brute_force_join(
                    random_shapes_with_edge_cases(1), random_shapes_with_edge_cases(2)
                ),
                0,
            )
            if a < 50
        ],
    )
    assert re.search(r"DataFilters: \[.*\(a#\d+L? < 50\)", get_executed_plan(joined))
    assert "note" not in get_executed_plan(
        joined
    ) and "Exchange" not in get_executed_plan(joined)


def test_pairs_view_preserves_zone_partitioning(spark, sides):
    register_pairs(spark, "zoned_pairs", Pairing(sides[0], "dwithin", sides[1], 1))
    joined = spatial_sql(spark, "SELECT left_a, right_b, distance FROM zoned_pairs")
    assert_same_rows(
        joined,
        within(
            brute_force_join(
                random_shapes_with_edge_cases(1), random_shapes_with_edge_cases(2)
            ),
            1,
        ),
        tolerance=1e-12,
    )
    assert "Exchange" not in get_executed_plan(joined)


def test_falls_back_to_regular_join_when_zones_differ_or_distance_exceeds_reach(
    spark, sides, tmp_path
):
    pairs = brute_force_join(
        random_shapes_with_edge_cases(1), random_shapes_with_edge_cases(2)
    )
    left = sides[0].select("a")
    unzoned = create_layer(spark, random_shapes_with_edge_cases(2), "b")
    differently_zoned = Zoning.fit([unzoned], f"{tmp_path}/zones").store(
        unzoned, f"{tmp_path}/b", reach=9
    )
    for right in (sides[1], unzoned, differently_zoned):
        assert not left.shares_zones(right, 5)
        assert_same_rows(
            distance_join(left, right, 5), within(pairs, 5), tolerance=1e-12
        )


@pytest.mark.parametrize("make", [scattered, piled])
def test_join_handles_dense_regions_duplicates_and_wide_shapes(
    spark, tmp_path, set_limits, make
):
    set_limits(cell_bytes=8000)
    left = [*make(1), rectangle(-3, -3, 40, 40)]
    right = [*make(2), *[rectangle(-2e6, -2e6, 9, 2e6)] * 2, "POINT(-5E6 5E6)"]
    pairs, (left_layer, right_layer) = brute_force_join(left, right), layers(
        spark, left, right
    )
    zoning = Zoning.fit([left_layer], f"{tmp_path}/zones")
    left_layer = zoning.store(left_layer, f"{tmp_path}/a", max_copies=4)
    right_layer = zoning.store(right_layer, f"{tmp_path}/b", reach=2.5, max_copies=4)
    assert zoning.grid.splits
    for layer, id_column in ((left_layer, "a"), (right_layer, "b")):
        assert 1 < max(count_copies_per_row(layer, id_column).values()) <= 4
        assert not layer.part(wide=True).rows.isEmpty()
    assert_same_rows(right_layer.rows.select("b"), {(pair[1],) for pair in pairs})
    assert_same_rows(
        distance_join(left_layer, right_layer, 2.5), within(pairs, 2.5), tolerance=1e-12
    )


def test_zoning_handles_layer_without_valid_shapes(spark, tmp_path):
    empty_layer, populated_layer = layers(
        spark, EMPTY_OR_INVALID_SHAPES, random_shapes_with_edge_cases(3, 20)
    )
    zoning = Zoning.fit([empty_layer], f"{tmp_path}/zones")
    empty_layer = zoning.store(empty_layer, f"{tmp_path}/a")
    populated_layer = zoning.store(populated_layer, f"{tmp_path}/b")
    assert spatial_join(empty_layer, populated_layer, "intersects").isEmpty()
    intersecting_pairs = [
        pair[:2]
        for pair in within(
            brute_force_join(
                random_shapes_with_edge_cases(3, 20),
                random_shapes_with_edge_cases(3, 20),
            ),
            0,
        )
    ]
    assert_same_rows(
        self_join(populated_layer, "intersects").select("left_b", "right_b"),
        intersecting_pairs,
    )


def test_preserves_srid_and_rejects_srid_mismatch(spark, stored, sides, tmp_path):
    assert srid_of(sides[0].rows) == DEGREES
    projected = with_srid(
        create_layer(spark, random_shapes_with_edge_cases(3, 5)), WEB_MERCATOR
    )
    with pytest.raises(ValueError, match="EPSG"):
        Zoning.open(spark, f"{stored}/zones").store(projected, f"{tmp_path}/projected")


def test_bucket_count_is_capped_at_spark_max_buckets(spark, tmp_path):
    spark.conf.set("spark.sql.sources.bucketing.maxBuckets", 3)
    try:
        write_buckets(spark.range(50), str(tmp_path), ["id"], 1000)
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.maxBuckets")
    assert len(read_buckets(spark, str(tmp_path)).inputFiles()) == 3
    with pytest.raises(ValueError, match="no zoned layer"):
        ZonedLayer.open(spark, str(tmp_path))
