"""Tests that batched joins sharing one shuffle produce the same counts as a brute-force join."""

from collections import Counter
from unittest.mock import Mock

import pytest

from quadrille.functions.predicates import get_predicate_relations
from quadrille.operators.spatial_join import (
    _SpatialJoin,
    materialize_boxed_layer,
    count_matches,
    near,
)
from quadrille.plans.grid import Grid
from tests.support.results import assert_same_rows, get_executed_plan
from tests.support.shapes import create_layer
from tests.test_join_levels import make_disc_polygon, random_shapes
from tests.test_spatial_join import (
    EMPTY_OR_INVALID_SHAPES,
    brute_force_join,
    piled,
    scattered,
)

JOINS = {
    1: ("a", "intersects", "b"),
    2: ("a", near(2.5), "b"),
    3: ("b", "within", "a"),
    5: ("a", "crosses", "a"),
    8: ("c", near(1), "b"),
}


def create_named_layers(spark, shapes):
    """Create layers keyed by name, with duplicate ids and a null id in every seventh row."""
    id_expr = "nullif(id % 7, 0) AS id"
    return {
        name: materialize_boxed_layer(
            create_layer(spark, layer_shapes).selectExpr(id_expr, "geometry")
        )
        for name, layer_shapes in shapes.items()
    }


def compute_expected_counts(shapes, joins=JOINS):
    counts = Counter()
    for join_id, (left, predicate, right) in joins.items():
        for _, j, relation, distance in brute_force_join(shapes[left], shapes[right]):
            is_named = isinstance(predicate, str)
            if (
                relation in get_predicate_relations(predicate)
                if is_named
                else distance <= predicate.reach
            ):
                counts[join_id, j % 7 or None] += 1
    return [(*key, count) for key, count in counts.items()]


def test_batched_joins_use_single_shuffle(spark):
    shapes = {"a": scattered(1), "b": piled(2), "c": scattered(3)}
    layers = create_named_layers(spark, shapes)
    counts = count_matches(layers, layers, JOINS)
    assert get_executed_plan(counts).count("Exchange hashpartitioning(_column") == 1
    assert_same_rows(counts, compute_expected_counts(shapes))


def test_only_joins_skewed_on_both_sides_run_separately(spark, set_limits, monkeypatch):
    set_limits(broadcast_bytes=0, cell_bytes=20_000)
    duplicate_lines = ["LINESTRING(0 0, 3 1)"] * 600
    shapes = {
        "a": scattered(1, 80) + duplicate_lines,
        "b": scattered(2, 80),
        "c": scattered(3, 80),
    }
    layers = create_named_layers(spark, shapes)
    unbatched_relations = set()
    original_by_size = _SpatialJoin._by_size

    def spy_by_size(join, rows, *args, by_levels=True):
        if by_levels:
            unbatched_relations.add(join.condition.relations)
        return original_by_size(join, rows, *args, by_levels=by_levels)

    monkeypatch.setattr(_SpatialJoin, "_by_size", spy_by_size)
    assert_same_rows(
        count_matches(layers, layers, JOINS), compute_expected_counts(shapes)
    )
    assert unbatched_relations == {("crosses",)}


def test_batch_with_all_joins_skewed(spark, set_limits):
    set_limits(broadcast_bytes=0, cell_bytes=20_000)
    shapes = {"a": ["LINESTRING(0 0, 3 1)"] * 400 + ["LINESTRING(0 1, 3 0)"]}
    joins = {1: ("a", "crosses", "a"), 2: ("a", "equals", "a")}
    layers = create_named_layers(spark, shapes)
    assert_same_rows(
        count_matches(layers, layers, joins), compute_expected_counts(shapes, joins)
    )


def test_oversized_shapes_do_not_coarsen_shared_grid(spark, set_limits, monkeypatch):
    set_limits(cell_bytes=200_000)
    shapes = {
        "a": [*random_shapes(1), make_disc_polygon(-4950, 0)],
        "b": [*random_shapes(2), make_disc_polygon(0, 5060)],
        "c": random_shapes(3),
    }
    layers = create_named_layers(spark, shapes)
    place_spy = Mock(wraps=Grid.place)
    monkeypatch.setattr(Grid, "place", lambda grid, df: place_spy(grid, df))
    assert_same_rows(
        count_matches(layers, layers, JOINS), compute_expected_counts(shapes)
    )
    assert place_spy.call_args.args[0].plane["_new_size"] < 120


@pytest.mark.parametrize("numbers", [[5], [8], [1, 3]])
def test_join_subsets_with_layer_of_empty_or_invalid_shapes(spark, numbers):
    shapes = {
        "a": scattered(1, 60, extent=8),
        "b": scattered(2, 60, extent=8),
        "c": EMPTY_OR_INVALID_SHAPES,
    }
    joins = {n: JOINS[n] for n in numbers}
    layers = create_named_layers(spark, shapes)
    assert_same_rows(
        count_matches(layers, layers, joins), compute_expected_counts(shapes, joins)
    )


def test_rejects_invalid_batches(spark):
    layer = create_layer(spark, ["POINT(0 0)"])
    layers = {"a": layer, "b": layer.drop("id"), "c": layer}
    with pytest.raises(ValueError, match="the same columns"):
        count_matches(layers, layers, JOINS)
    with pytest.raises(ValueError, match="as both sides"):
        count_matches(layers, dict(layers), JOINS)
