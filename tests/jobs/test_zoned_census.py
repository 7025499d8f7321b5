"""Tests comparing spatial joins on the zoned census layers with JTS results."""

from collections import Counter

import pytest

from quadrille.jobs import zoned_census
from tests.support import jts, tables
from tests.support.results import assert_same_rows, rows


@pytest.fixture(scope="module")
def first_run(spark, folder, tmp_path_factory):
    output = tmp_path_factory.mktemp("zoned_census")
    return output, rows(zoned_census.zoned_landmark_neighbours(spark, folder, output))


def test_landmark_neighbours(spark, folder, first_run):
    expected = [
        (pair.right["id"], name, pair.left["id"], pair.distance)
        for name in ("edges", "areawater", "pointlm")
        for pair in jts.matching_pairs(spark, folder, name, "near", "arealm")
    ]
    assert_same_rows(first_run[1], expected, tolerance=1e-7)


def test_water_tallies_require_only_previously_written_layers(spark, folder, first_run):
    counts_per_join = [
        Counter(
            pair.right["id"]
            for pair in jts.matching_pairs(spark, folder, *join_spec, "areawater")
        )
        for join_spec in zoned_census.WATER_COUNT_JOINS.values()
    ]
    water_ids = [row["id"] for row in tables.read_rows_with_shapes(folder, "areawater")]
    result = zoned_census.zoned_water_tallies(spark, {"zoned_census": first_run[0]})
    assert all(counts_per_join)
    assert_same_rows(
        result,
        [(key, *(counts[key] for counts in counts_per_join)) for key in water_ids],
    )
