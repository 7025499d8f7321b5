"""Tests for shuffle counts and edge-case row handling in the numbered join suites."""

import logging

import pytest

from quadrille.jobs import numbered_joins
from quadrille.jobs.inputs import SCHEMAS
from quadrille.operators.spatial_join import materialize_boxed_layer
from quadrille.plans.grid import Grid
from quadrille.plans.stages import local_table
from tests.support.results import assert_same_rows
from tests.support.shapes import as_wkb, rectangle

ACROSS = "LINESTRING(-1 1, 3 1)"
DOWN = "LINESTRING(1 -1, 1 3)"
# The last value is deliberately truncated WKB.
INVALID_SHAPE_ROWS = [(90, None), (91, "POLYGON EMPTY"), (92, b"\x01\x02")]
LAYERS = {
    "edges": [(1, ACROSS), (1, ACROSS), (None, DOWN), *INVALID_SHAPE_ROWS],
    "arealm": [
        (1, rectangle(0, 0, 2, 2)),
        (2, rectangle(0, 0, 2, 2)),
        *INVALID_SHAPE_ROWS,
    ],
    "areawater": [(1, rectangle(2, 1.5, 6, 6)), *INVALID_SHAPE_ROWS],
    "pointlm": [
        (1, "POINT(4 4)"),
        (2, "POINT(7 4)"),
        (3, "POINT(7.5 4)"),
        *INVALID_SHAPE_ROWS,
    ],
}


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    for name, features in LAYERS.items():
        rows = [(key, None, None, None, None, as_wkb(shape)) for key, shape in features]
        local_table(spark, rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture
def grids(monkeypatch):
    """Record the grid of each `Grid.place` call, which assigns rows to cells for a shuffle."""
    recorded_grids, original_place = [], Grid.place

    def place_spy(grid, df):
        recorded_grids.append(grid)
        return original_place(grid, df)

    monkeypatch.setattr(Grid, "place", place_spy)
    return recorded_grids


def test_pair_joins_shuffle_once_per_dataset(spark, folder, grids):
    assert numbered_joins.numbered_join_counts(spark, folder).count() == 14
    assert len(grids) == 2


def test_counts_and_logs_pairs_for_edge_case_rows(spark, odd_folder, caplog):
    expected = list(enumerate([6, 2, 6, 4, 0, 0, 0, 1, 6, 2], start=1))
    with caplog.at_level(logging.INFO, numbered_joins.__name__):
        counts = numbered_joins.numbered_join_counts(spark, odd_folder, range(1, 11))
    assert_same_rows(counts, expected)
    assert counts.dtypes == [("join_no", "int"), ("pair_count", "bigint")]
    log_args = (
        record.args
        for record in caplog.records
        if record.name == numbered_joins.__name__
    )
    assert_same_rows(
        [(join_no, pair_count) for join_no, _, pair_count, _ in log_args], expected
    )


def test_grouped_joins_shuffle_once_per_dataset(spark, folder, grids):
    assert numbered_joins.numbered_group_counts(spark, folder).count() == 12
    assert len(grids) == 2


def test_duplicate_or_null_id_counts_as_one_group(spark, odd_folder):
    counts = numbered_joins.numbered_group_counts(spark, odd_folder, range(1, 9))
    assert_same_rows(counts, list(enumerate([2, 1, 2, 2, 0, 0, 0, 1], start=1)))
    assert counts.dtypes == [("join_no", "int"), ("group_count", "bigint")]


def test_supports_layers_with_different_id_types(spark):
    def make_layer(id_type, *features):
        rows = [(key, as_wkb(shape)) for key, shape in features]
        return materialize_boxed_layer(
            local_table(spark, rows, f"id {id_type}, geometry binary")
        )

    square = rectangle(0, 0, 2, 2)
    layers = {
        "edges": make_layer("bigint", (1, ACROSS), (2, DOWN)),
        "arealm": make_layer("string", ("1", square), ("01", square), ("park", square)),
    }
    joins = numbered_joins.select_joins(numbered_joins.GROUP_JOINS, [1, 3, 4])
    assert_same_rows(
        numbered_joins.count_groups(joins, layers), [(1, 3), (3, 3), (4, 2)]
    )
