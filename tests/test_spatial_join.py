"""Tests that every spatial join strategy returns the same pairs as a brute-force join."""

import datetime
import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quadrille.functions.geometry import decode_wkb, point
from quadrille.functions.predicates import measure_rows, relate_rows
from quadrille.operators.join_size import estimate_join_sizes
from quadrille.operators.spatial_join import (
    PreparedLayer,
    count_matches,
    distance_join,
    near,
    relation_join,
    self_join,
    spatial_join,
)
from quadrille.plans.grid import CELL_COLUMNS, Grid
from tests.support.results import assert_same_rows, get_executed_plan, rows
from tests.support.shapes import as_wkb, create_layer, random_shape, rectangle

# The last value is intentionally truncated WKB.
EMPTY_OR_INVALID_SHAPES = [None, "POLYGON EMPTY", b"\x01\x02"]


def scattered(seed, count=250, extent=30):
    rng = random.Random(seed)
    shapes = [random_shape(rng, extent) for _ in range(count)]
    return [
        *shapes,
        *shapes[:5],
        *EMPTY_OR_INVALID_SHAPES,
        "LINESTRING(-900 -900, 900 900)",
        "POINT(1E6 -1E6)",
    ]


def piled(seed):
    """Return skewed shapes: a third are duplicates, and another third are distinct but overlap them."""
    overlapping = [rectangle(-k, -1, 1 + seed, k) for k in range(1, 70)]
    return [*scattered(seed, 70), *["LINESTRING(0 0, 3 1)"] * 70, *overlapping]


def brute_force_join(left, right):
    """Return (left id, right id, relation, distance) for every row pair with a non-null distance."""
    i, j = map(list, zip(*product(range(len(left)), range(len(right)))))
    a, b = (
        decode_wkb(pa.array(map(as_wkb, side), pa.binary())) for side in (left, right)
    )
    results = (f(a.take(i), b.take(j)).to_pylist() for f in (relate_rows, measure_rows))
    return [pair for pair in zip(i, j, *results) if pair[3] is not None]


def layers(spark, left, right):
    return create_layer(spark, left, "a"), create_layer(spark, right, "b")


@pytest.mark.parametrize("make", [scattered, piled])
def test_pairs_and_counts_match_brute_force(spark, any_limits, make):
    left, right = make(1), make(2)
    pairs = brute_force_join(left, right)
    sides = layers(spark, left, right)
    assert_same_rows(
        relation_join(*sides), [pair[:3] for pair in pairs if pair[2] != "disjoint"]
    )
    expected = Counter(b for _, b, _, distance in pairs if distance <= 2.5)
    assert_same_rows(count_matches(*sides, near(2.5)), expected.items())


@pytest.mark.parametrize("make", [scattered, piled])
def test_self_join(spark, any_limits, make):
    shapes = make(3)
    pairs = brute_force_join(shapes, shapes)
    layer = create_layer(spark, shapes)
    assert_same_rows(
        self_join(layer, near(1.5)), [p for p in pairs if p[3] <= 1.5], tolerance=1e-12
    )
    assert_same_rows(
        self_join(layer, "within"), [p for p in pairs if p[2] in ("within", "equals")]
    )
    within_counts = Counter(
        b for _, b, relation, _ in pairs if relation in ("within", "equals")
    )
    assert_same_rows(count_matches(layer, layer, "within"), within_counts.items())


@pytest.mark.parametrize(("right_copies", "sliced"), [(3, True), (900, False)])
def test_duplicates_are_sliced_unless_both_sides_are_skewed(
    spark, set_limits, right_copies, sliced
):
    set_limits(broadcast_bytes=0, cell_bytes=20_000, task_rows=200)
    left = ["LINESTRING(0 0, 4 4)"] * 900 + ["LINESTRING(3 0, 3 2.5)"]
    right = ["LINESTRING(1 0, 4 3)"] * right_copies + ["LINESTRING(0 1, 0.8 0.5)"]
    joined = spatial_join(*layers(spark, left, right), "crosses")
    expected = [(a, right_copies) for a in range(900)] + [
        (900, b) for b in range(right_copies)
    ]
    assert ("FlatMapGroupsInArrow" in get_executed_plan(joined)) == sliced
    assert_same_rows(joined, expected)
    counts_df = count_matches(*layers(spark, left, right), "crosses")
    assert_same_rows(counts_df, Counter(b for _, b in expected).items())


def test_distance_limit_can_be_exclusive(spark):
    sides = layers(
        spark, ["LINESTRING(0 0, 6 8)"], ["POINT(7 1)", "POINT(6 1.75)", "POINT(3 4)"]
    )
    assert_same_rows(
        distance_join(*sides, 5),
        [(0, 0, 5.0), (0, 1, 3.75), (0, 2, 0.0)],
        tolerance=1e-12,
    )
    assert_same_rows(
        distance_join(*sides, 5, inclusive=False).select("b"), [(1,), (2,)]
    )
    assert_same_rows(distance_join(*sides, 0).select("b"), [(2,)])


@pytest.mark.parametrize("small_first", [True, False])
def test_small_layer_is_broadcast_only_within_threshold(spark, set_limits, small_first):
    small = [rectangle(-9, -9, 9, 9), "POINT(0 0)", None]
    large = scattered(3)
    shapes = (small, large) if small_first else (large, small)
    expected = [
        (a, b) for a, b, _, distance in brute_force_join(*shapes) if distance <= 1.5
    ]
    for threshold, operator in ((1 << 20, "MapInArrow"), (100, "FlatMapGroupsInArrow")):
        set_limits(broadcast_bytes=threshold)
        joined = spatial_join(*layers(spark, *shapes), near(1.5))
        assert operator in get_executed_plan(joined)
        assert_same_rows(joined, expected)


@pytest.mark.parametrize("right", [[], EMPTY_OR_INVALID_SHAPES, ["POINT(9 9)"]])
@pytest.mark.parametrize("left", [[], ["POINT(1 1)"]])
def test_empty_or_disjoint_layers_have_no_matches(spark, left, right):
    left, right = layers(spark, left, right)
    assert spatial_join(left, right, "intersects").isEmpty()
    with PreparedLayer(right.drop("b")) as prepared:
        assert rows(count_matches(left, prepared, "intersects")) == [(0,)]


def test_prepared_layer_join_matches_brute_force(spark, any_limits):
    static_shapes = scattered(4)
    with PreparedLayer(create_layer(spark, static_shapes, "b")) as prepared:
        for probe_shapes in (scattered(5, 60, extent=40), piled(6)):
            expected = [
                (a, b)
                for a, b, _, distance in brute_force_join(probe_shapes, static_shapes)
                if distance <= 3.5
            ]
            joined = spatial_join(
                create_layer(spark, probe_shapes, "a"), prepared, near(3.5)
            )
            assert "InMemoryTableScan" in get_executed_plan(joined)
            assert_same_rows(joined, expected)
        assert prepared.cells.storageLevel.useMemory
    assert not prepared.cells.storageLevel.useMemory


def test_prepared_layer_is_repartitioned_for_large_probe_side(spark, monkeypatch):
    static_shapes = scattered(4, 30)
    probe_shapes = scattered(5, 600)
    with PreparedLayer(create_layer(spark, static_shapes, "b")) as prepared:
        monkeypatch.setattr("quadrille.operators.spatial_join._MAX_TASK_BYTES", 5000)
        joined = spatial_join(
            create_layer(spark, probe_shapes, "a"), prepared, "intersects"
        )
        assert "InMemoryTableScan" in get_executed_plan(joined)
        assert joined.rdd.getNumPartitions() > prepared.tasks
        assert_same_rows(
            joined,
            [
                (a, b)
                for a, b, _, distance in brute_force_join(probe_shapes, static_shapes)
                if distance == 0
            ],
        )


def test_join_accepts_wkb_and_reads_input_once(spark, any_limits):
    shapes = scattered(1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    wkb_df = spark.createDataFrame(
        enumerate(map(as_wkb, shapes)), "a long, geometry binary"
    )
    instrumented_df = wkb_df.mapInArrow(count_rows, wkb_df.schema)
    joined = spatial_join(instrumented_df, create_layer(spark, shapes), "equals")
    assert_same_rows(
        joined,
        [pair[:2] for pair in brute_force_join(shapes, shapes) if pair[2] == "equals"],
    )
    assert rows_read.value == len(shapes)


def test_join_shuffles_once_and_does_not_reshuffle_prepared_layer(spark):
    left, right = layers(spark, scattered(1), scattered(2))
    assert (
        get_executed_plan(spatial_join(left, right, "touches")).count("Exchange") == 1
    )
    with PreparedLayer(right) as prepared:
        joined = spatial_join(left, prepared, "touches")
        joined.collect()
        assert (
            get_executed_plan(joined)
            .partition("InMemoryTableScan")[0]
            .count("Exchange")
            == 1
        )


@pytest.mark.parametrize(("lefts", "rights"), [(100, 20), (2, 400)])
def test_other_columns_pass_through_unchanged(spark, any_limits, lefts, rights):
    timestamp = datetime.datetime(2024, 3, 1, 12, tzinfo=datetime.UTC)
    extra_columns = {
        "at": F.lit(timestamp),
        "odd.name": F.create_map(F.lit("k"), F.array(F.lit(1))),
        "nothing": F.lit(None).cast("decimal(24,14)"),
        "sometimes": F.when(
            F.col("a") % 2 == 0, F.struct(F.lit(1).alias("never_null"))
        ),
        "kept_shape": point(1, 2),
    }
    left, right = layers(
        spark, ["POINT(1 2)"] * lefts, [rectangle(0, 0, 3, 3)] * rights
    )
    left = left.withColumns(extra_columns).drop("a")
    joined = spatial_join(left, right, "within")
    expected = left.drop("geometry").collect() * rights
    assert sorted(map(repr, joined.drop("b").collect())) == sorted(map(repr, expected))


def test_rejects_duplicate_columns_and_negative_distance(spark):
    layer = create_layer(spark, ["POINT(0 0)"])
    with pytest.raises(ValueError, match="rename these columns before the join: id"):
        spatial_join(layer, layer, "touches")
    with pytest.raises(ValueError, match="not negative"):
        distance_join(layer, layer, -1)


def test_grid_splits_dense_cluster_despite_distant_outlier(spark, set_limits):
    set_limits(cell_bytes=50_000)
    points = spark.range(30_000).selectExpr(
        "id % 2 = 0 AS _left",
        "100L AS _bytes",
        "CASE WHEN id < 2 THEN 1e9 WHEN id % 3 = 0 THEN id % 97 / 1e3 ELSE id % 997 END AS x",
        "double(id % 89) AS y",
    )
    bboxes = points.selectExpr("*", "x _xmin", "y _ymin", "x _xmax", "y _ymax")
    grid = Grid.over(bboxes).refined(bboxes)
    bytes_per_cell = [
        row[-1] for row in rows(grid.place(bboxes).groupBy(CELL_COLUMNS).sum("_bytes"))
    ]
    assert grid.overfull is None
    assert max(bytes_per_cell) <= 50_000 and sum(bytes_per_cell) == 30_000 * 100


def test_sampled_join_size_estimates_are_accurate_and_deterministic(spark):
    shapes = [*scattered(7, 6000, extent=200), *["LINESTRING(0 0, 1 1)"] * 100]
    layer = create_layer(spark, shapes)
    right_layers = {
        "itself": layer,
        "huge": create_layer(
            spark, [rectangle(-150, -150, 150, 150), *scattered(8, 50)]
        ),
        "nothing": create_layer(spark, EMPTY_OR_INVALID_SHAPES),
    }
    estimates = dict(rows(estimate_join_sizes(layer, right_layers, sample_size=400)))
    for name, right in right_layers.items():
        ((exact_count,),) = rows(count_matches(layer, right.drop("id"), "intersects"))
        assert estimates[name] == pytest.approx(exact_count, rel=0.15)
    repartitioned_estimates = estimate_join_sizes(
        layer.repartition(3), right_layers, sample_size=400
    )
    assert dict(rows(repartitioned_estimates)) == estimates
