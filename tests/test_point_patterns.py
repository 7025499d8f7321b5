"""Tests for connected components, clustering, hot spots, co-location and zoning on small edge-case datasets."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadrille.operators.balanced_zones import BalancedZones
from quadrille.operators.colocation import estimate_ripley_curve, ripley_curve
from quadrille.operators.components import connected_components, connected_shapes
from quadrille.operators.density_clusters import density_clusters
from quadrille.operators.hot_spots import hot_spots
from quadrille.operators.layout import partition_by_zone
from quadrille.operators.quad_zones import QuadZones
from tests.support import brute_force, zoning
from tests.support.results import assert_same_rows, rows
from tests.support.shapes import create_layer, create_points_df, rectangle


def random_normal_points(count, std_dev=1.0):
    return list(
        map(tuple, np.random.default_rng(count).normal(0, std_dev, (count, 2)).tolist())
    )


EDGE_CASE_POINTS = {
    "a third on one spot": random_normal_points(2000) + [(0.5, 0.5)] * 1000,
    "a cross": [(0.0, k / 7) for k in range(-500, 500)]
    + [(k / 7, -0.0) for k in range(-500, 500)],
    "piles on the far sides": random_normal_points(600)
    + [(9, 9)] * 300
    + [(9, k / 50) for k in range(300)],
    "one stray point": random_normal_points(500, 1e-3) + [(1e7, 1e7)],
    "three positions": [(0.1, 0.1), (0.1, 0.1), (0.2, 0.1), (50.0, 7.0)],
    "one position": [(3.0, 4.0)] * 5,
}
parametrize_edge_case_points = pytest.mark.parametrize(
    "positions", EDGE_CASE_POINTS.values(), ids=EDGE_CASE_POINTS
)


def test_connected_components_on_path_and_star_graphs(spark, any_limits):
    rng = random.Random(0)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(-200, -1), 150)),
        (999, 999),
    ]
    edges += [(2000, 1000 + k) for k in range(200)]
    rng.shuffle(edges)
    labels = brute_force.components({node for edge in edges for node in edge}, edges)
    sizes = Counter(labels.values())
    actual_df = connected_components(spark.createDataFrame(edges * 2, "a long, b long"))
    assert_same_rows(
        actual_df, [(node, label, sizes[label]) for node, label in labels.items()]
    )


def test_connected_shapes_with_many_duplicates(spark):
    squares = [rectangle(k, k, k + 1, k + 1) for k in range(20)]
    layer_df = create_layer(
        spark, [None, *squares, *[squares[-1]] * 50, rectangle(90, 90, 91, 91)]
    )
    assert_same_rows(
        connected_shapes(layer_df, "id"),
        [*((k, 1, 70) for k in range(1, 71)), (71, 71, 1)],
    )


def test_density_clusters(spark, any_limits):
    rng = random.Random(2)
    positions = [(rng.randint(-22, 22), rng.randint(-9, 9)) for _ in range(280)] + [
        (40, 0)
    ] * 140
    indexed_points = list(enumerate(positions))
    pairs = [
        (i, j)
        for (i, p), (j, q) in product(indexed_points, indexed_points)
        if math.dist(p, q) < 2
    ]
    expected = brute_force.density_clusters(range(len(positions)), pairs, min_points=4)
    actual_df = density_clusters(
        create_points_df(spark, positions), "id", radius=2, min_points=4
    )
    assert_same_rows(
        actual_df.select("id", "neighbour_count", "point_role", "cluster_id"), expected
    )
    assert {row[2] for row in expected} == {"core", "border", "noise"}


@parametrize_edge_case_points
def test_hot_spots_fit_better_than_grid_and_are_deterministic(spark, positions):
    spots = sorted(rows(hot_spots(create_points_df(spark, positions))))
    zoning.assert_centres_fit_better_than_grid(spots, positions)
    rerun_df = hot_spots(create_points_df(spark, positions[::-1]).repartition(3))
    assert_same_rows(rerun_df.select("spot_id", "x", "y"), [spot[:3] for spot in spots])


def test_hot_spots_are_robust_to_distant_outlier(spark):
    centres = np.random.default_rng(0).uniform(-20, 20, (30, 2))
    points = [
        (x + centres[n % 30][0], y + centres[n % 30][1])
        for n, (x, y) in enumerate(random_normal_points(3000, 3))
    ]
    baseline = rows(hot_spots(create_points_df(spark, points)))
    with_outlier = rows(hot_spots(create_points_df(spark, [*points, (1e7, 1e6)])))
    assert sum(spot[4] for spot in with_outlier) < 1.25 * sum(
        spot[4] for spot in baseline
    )
    assert (
        len(with_outlier) == 16
        and max(spot[3] for spot in with_outlier) < len(points) / 5
    )


@parametrize_edge_case_points
def test_balanced_zones(spark, positions):
    points_df = create_points_df(spark, positions)
    zones = BalancedZones.fit(points_df)
    zoning.assert_zones_balanced(rows(zones.table), positions)
    zone_counts_df = zones.assign(points_df).groupBy("zone_id").count()
    assert_same_rows(zone_counts_df, zones.table.select("zone_id", "zone_size"))


@parametrize_edge_case_points
def test_quad_zones(spark, positions):
    points_df = create_points_df(spark, positions)
    zones = QuadZones.fit(points_df, parts=8)
    reference = zoning.QuadkeyPartitioner(dict(enumerate(positions)), parts=8)
    assigned_df = zones.assign(points_df).select("id", "quadkey", "depth", "zone_size")
    assert_same_rows(assigned_df, reference.assignments())
    corners = positions[::97] + [(-1e8, 0)]
    sizes = (0, 1e-4, 0.3, 1e9)
    boxes = [
        rectangle(x, y - size, x + size, y) for (x, y), size in product(corners, sizes)
    ]
    expected = [
        (key, *zone)
        for key, box in enumerate(boxes)
        for zone in reference.reached_by(box)
    ]
    assert_same_rows(
        zones.align(create_layer(spark, boxes)).select("id", "quadkey", "zone_size"),
        expected,
    )


def test_only_oversized_zones_are_split_across_partitions(spark, set_limits):
    set_limits(task_rows=100)
    points_df = spark.range(1500).selectExpr("id", "IF(id < 500, 0, id DIV 50) AS zone")
    partitioned_df = partition_by_zone(
        points_df.selectExpr("*", "IF(zone = 0, 500, 50) AS zone_size"), "zone"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        zone_partitions = set(
            rows(partitioned_df.select("zone", F.spark_partition_id()))
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    partitions_per_zone = Counter(zone for zone, _ in zone_partitions)
    assert partitions_per_zone.pop(0) > 1 and set(partitions_per_zone.values()) == {1}


def test_ripley_curve_keeps_groups_without_pairs(spark, any_limits):
    events_df = create_points_df(
        spark, [(0, 0), (100, 50), (10, 10), (10, 10.25), (10, 11)]
    )
    sites_df = create_points_df(spark, [(10, 10), (10, 10), (70, 40)])
    sites_df = sites_df.selectExpr("*", "nullif(id < 2, true) AS k")
    curve_df = ripley_curve(sites_df, events_df, by=["k"], steps=4)
    colocated = [
        (None, step, 2, pair_count, "Co-located")
        for step, pair_count in enumerate([4, 4, 4, 6], 1)
    ]
    dispersed = [(False, step, 1, 0, "Dispersed") for step in range(1, 5)]
    assert_same_rows(
        curve_df.select("k", "step", "site_count", "pair_count", "status"),
        colocated + dispersed,
    )
    max_observed_l = max(row[0] for row in rows(curve_df.select("observed_l")))
    assert max_observed_l == pytest.approx(math.sqrt(6 * 5000 / (2 * 5) / math.pi))


def test_sampled_ripley_curve_approximates_exact_counts(spark):
    sites_df = create_points_df(spark, random_normal_points(60, 0.3))
    events_df = create_points_df(
        spark, random_normal_points(120_000) + [(0.2, 0.2)] * 60_000
    )
    exact_counts = dict(
        rows(ripley_curve(sites_df, events_df, reach=0.1).select("step", "pair_count"))
    )
    estimates = sorted(
        rows(estimate_ripley_curve(sites_df, events_df, sample_size=2000))
    )
    estimated_counts = [row[2] for row in estimates]
    assert estimated_counts == pytest.approx(
        [exact_counts[step] for step in range(1, 11)], rel=0.05
    )
    assert (
        estimated_counts == sorted(estimated_counts)
        and estimated_counts[-1] != exact_counts[10]
    )
    assert_same_rows(
        estimate_ripley_curve(sites_df, events_df.repartition(3), sample_size=2000),
        estimates,
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_points_df(spark, [])
    single_point_df = create_points_df(spark, [(1, 1)])
    results = [
        hot_spots(empty_df),
        BalancedZones.fit(empty_df).table,
        QuadZones.fit(empty_df).table,
    ]
    results.append(density_clusters(empty_df, "id", 2, 4))
    for curve_fn in (ripley_curve, estimate_ripley_curve):
        results += [
            curve_fn(empty_df, single_point_df),
            curve_fn(single_point_df, empty_df),
        ]
    assert [result.count() for result in results] == [0] * len(results)
