"""Tests for window scans of the zone-ordered map, checked against JTS and Spark scan metrics."""

import pytest

from quadrille.jobs import volunteer_map
from quadrille.operators.extents import Extent
from quadrille.sources.geoparquet import count_row_groups
from tests.support import tables
from tests.support.results import assert_same_rows
from tests.support.shapes import rectangle, write_wkb


@pytest.fixture(scope="module")
def stored(spark, folder, tmp_path_factory):
    output = str(tmp_path_factory.mktemp("zoned"))
    return output, volunteer_map.geoparquet_window_scan(spark, folder, output)


def rows_intersecting(spark, folder, window):
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    window_geom = reader.read(write_wkb(rectangle(*window)))
    for row in (
        row
        for name in tables.MAP_LAYERS
        for row in tables.read_rows_with_shapes(folder, name)
    ):
        if window_geom.intersects(shape := reader.read(row["geom"])):
            attributes = (row[name] for name in ("id", "layer", "fclass", "fullname"))
            yield *attributes, *row["shape"].bounds, window_geom.contains(shape)


def test_window_scan_returns_intersecting_shapes(spark, folder, stored):
    output, result = stored
    assert_same_rows(
        result, rows_intersecting(spark, folder, (500070, 200210, 520400, 200560))
    )
    all_features = [
        (row["feature_id"], row["layer"])
        for row in tables.table(folder, "map_features")
    ]
    assert_same_rows(
        spark.read.parquet(output).select("feature_id", "layer"), all_features
    )
    assert spark.table(volunteer_map.STORED_VIEW).count() == len(all_features)


def test_custom_window_on_stored_layer_skips_row_groups(spark, folder, stored):
    window = Extent(
        *tables.read_rows_with_shapes(folder, "building")[0]["shape"].bounds
    )
    result = volunteer_map.geoparquet_window_scan(
        spark, {"stored_layer": stored[0]}, window=window
    )
    assert_same_rows(result.collect(), rows_intersecting(spark, folder, window))
    total_groups, skipped_groups = count_row_groups(spark, stored[0], window)
    assert total_groups / 2 < skipped_groups < total_groups
    scans = result._jdf.queryExecution().executedPlan().collectLeaves()
    rows_read = sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )
    assert 0 < rows_read < len(tables.table(folder, "map_features")) / 2
