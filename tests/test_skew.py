"""Tests for the broadcast threshold in lookup joins."""

import pytest

from quadrille.plans.skew import lookup_join
from tests.support.results import assert_same_rows


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(10, True), (5000, False)])
def test_lookup_table_is_broadcast_based_on_byte_size(
    spark, set_limits, name_length, is_broadcast
):
    set_limits(broadcast_bytes=10_000)
    lookup_df = spark.range(5).selectExpr(
        "id AS key", f"repeat(string(id), {name_length}) AS name"
    )
    joined_df = lookup_join(
        spark.range(20).selectExpr("id % 5 AS key"), lookup_df, ["key"]
    )
    analyzed_plan = joined_df._jdf.queryExecution().analyzed().toString()
    assert ("strategy=broadcast" in analyzed_plan) == is_broadcast
    assert_same_rows(joined_df, [(key, str(key) * name_length) for key in range(5)] * 4)
