"""Tests that large cells and broadcast layers are decoded in chunks without changing the matched pairs."""

import random

import pyarrow as pa
import pytest
from quadrille.kernels.matching import JoinCondition, Matcher
from quadrille.operators.spatial_join import near, spatial_join
from tests.support.memory import disc, measure_peak_memory
from tests.support.shapes import as_wkb
from tests.test_spatial_join import layers

PAIRS_SCHEMA = pa.schema(
    {"a": "int64", "b": "int64", "relation": "string", "distance": "double"}
)


def make_cell_table(left, right):
    ids = [*range(len(left)), *range(len(right))]
    is_left = [True] * len(left) + [False] * len(right)
    shapes = pa.array(map(as_wkb, left + right), pa.binary())
    return pa.table({"a": ids, "b": ids, "_left": is_left, "geometry": shapes})


def matches(cell, condition, is_self_join=False):
    batches = Matcher(
        condition, False, ["a"], ["b"], PAIRS_SCHEMA, is_self_join
    ).match_cell(cell)
    return sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())


def test_peak_memory_stays_below_large_cell_size():
    centres = random.Random(0).sample(range(0, 8000, 10), 800)
    cell = make_cell_table(
        [disc(x, 0, 2) for x in centres], [disc(x + 1, 0, 2) for x in centres]
    )
    actual, peak_bytes = measure_peak_memory(
        lambda: matches(cell, JoinCondition(("overlaps",)))
    )
    assert actual == [(k, k, "overlaps", 0) for k in range(800)]
    assert peak_bytes < cell.nbytes
