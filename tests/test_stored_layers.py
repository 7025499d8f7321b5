"""Tests for stored layer statistics and for joins that read stored layers in place."""

import json
import re
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quadrille.functions.crs import DEGREES, WEB_MERCATOR, srid_of, with_srid
from quadrille.functions.geometry import point
from quadrille.operators.spatial_join import (
    materialize_boxed_layer,
    count_matches,
    distance_join,
    relation_join,
    self_join,
    spatial_join,
)
from quadrille.plans.grid import BOX_COLUMNS, Grid
from quadrille.plans.stages import get_shared_folder
from quadrille.sources.geoparquet import LayerFiles, StoredLayer, write_geoparquet
from tests.support.results import assert_same_rows, get_executed_plan, rows
from tests.support.shapes import as_wkb, create_layer, rectangle
from tests.test_spatial_join import brute_force_join, scattered


def stored(layer, path):
    write_geoparquet(layer, str(path))
    return StoredLayer.open(layer.sparkSession, str(path))


def test_statistics_are_read_from_parquet_footers_only(spark, tmp_path):
    shapes = ["POINT(5 -2)", rectangle(1, 2, 3, 9), "POLYGON EMPTY", None]
    write_geoparquet(create_layer(spark, shapes), str(tmp_path), row_groups_by="id")
    for part in tmp_path.glob("part-*"):
        # Intentionally zero out everything except the Parquet footer.
        content = part.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        part.write_bytes(footer.rjust(len(content), b"\0"))
    stats = LayerFiles(spark, str(tmp_path)).stats
    assert stats._replace(byte_count=stats.byte_count > 0) == (
        4,
        True,
        2,
        (1, -2, 5, 9),
    )


def test_reads_external_geoparquet_without_bbox_column(spark, tmp_path):
    geo = {
        "version": "1.0.0",
        "primary_column": "geom",
        "columns": {"geom": {"encoding": "WKB"}},
    }
    table = pa.table(
        {"a": [0, 1, 2], "geom": [as_wkb("POINT(1 2)"), as_wkb("POINT(7 3)"), None]}
    )
    pq.write_table(
        table.replace_schema_metadata({"geo": json.dumps(geo)}), tmp_path / "x.parquet"
    )
    layer = StoredLayer.open(spark, f"{tmp_path}/x.parquet")
    assert layer.files.stats[2:] == (2, (1, 2, 7, 3)) and srid_of(layer.rows) == DEGREES
    assert rows(
        spatial_join(layer, create_layer(spark, [rectangle(0, 0, 5, 5)]), "within")
    ) == [(0, 0)]


def test_stored_layer_joins_match_brute_force(spark, tmp_path, any_limits):
    left, right = scattered(1), scattered(2)
    pairs = brute_force_join(left, right)
    in_memory_df = create_layer(spark, right, "b")
    left_layer = stored(create_layer(spark, left, "a"), tmp_path / "first")
    right_layer = stored(in_memory_df, tmp_path / "second")
    assert_same_rows(
        relation_join(left_layer, right_layer),
        [p[:3] for p in pairs if p[2] != "disjoint"],
    )
    nearby_pairs = [
        (a, b, distance) for a, b, _, distance in pairs if distance <= 1.5 and a % 2
    ]
    assert_same_rows(
        distance_join(left_layer.where("a % 2 = 1"), in_memory_df, 1.5), nearby_pairs
    )
    crossing_pairs = [
        pair[:2] for pair in brute_force_join(left, left) if pair[2] == "crosses"
    ]
    assert_same_rows(
        self_join(left_layer, "crosses").select("left_a", "right_a"), crossing_pairs
    )
    touching_count = sum(pair[2] == "touches" for pair in pairs)
    assert rows(count_matches(left_layer, right_layer.select(), "touches")) == [
        (touching_count,)
    ]


def test_large_layer_join_is_planned_from_bboxes_without_materializing(
    spark, tmp_path, set_limits, monkeypatch
):
    def get_scratch_bytes():
        files = Path(get_shared_folder(spark).removeprefix("file:")).rglob("*")
        return sum(file.stat().st_size for file in files if file.is_file())

    set_limits(broadcast_bytes=50_000, cell_bytes=50_000)
    points_df = spark.range(100_000, numPartitions=4).withColumn(
        "geometry", point("id", "id")
    )
    large_layer = stored(points_df, tmp_path)
    grid_spy = Mock(wraps=Grid.over)
    monkeypatch.setattr(Grid, "over", grid_spy)
    bytes_before = get_scratch_bytes()
    joined = spatial_join(
        large_layer, create_layer(spark, [rectangle(9, 9, 13, 13)], "b"), "within"
    )
    assert_same_rows(joined, [(10, 0), (11, 0), (12, 0)])
    assert get_scratch_bytes() - bytes_before < 50_000
    grid_input_plan = get_executed_plan(
        grid_spy.call_args.args[0].select("_bytes", *BOX_COLUMNS)
    )
    assert re.findall(r"FileScan parquet \[(\w+)#\d+\]", grid_input_plan) == [
        "geometry_bbox"
    ]
    assert "geometry_bbox" in get_executed_plan(joined).partition("PushedFilters")[2]


def test_materialized_layer_reads_source_once_across_joins(spark, any_limits):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    left = scattered(1)
    right = scattered(2)
    rows_read = spark.sparkContext.accumulator(0)
    pairs = brute_force_join(left, right)
    source = create_layer(spark, left, "a")
    left_layer = materialize_boxed_layer(source.mapInArrow(count_rows, source.schema))
    right_layer = materialize_boxed_layer(create_layer(spark, right, "b"))
    assert_same_rows(
        relation_join(left_layer, right_layer),
        [p[:3] for p in pairs if p[2] != "disjoint"],
    )
    nearby_pairs = [
        (b, a, distance) for a, b, _, distance in pairs if distance <= 1.5 and a % 2
    ]
    assert_same_rows(
        distance_join(right_layer, left_layer.where("a % 2 = 1"), 1.5),
        nearby_pairs,
        tolerance=1e-12,
    )
    crossing_count = sum(pair[2] == "crosses" for pair in brute_force_join(left, left))
    assert rows(
        count_matches(geometry_only := left_layer.select(), geometry_only, "crosses")
    ) == [(crossing_count,)]
    assert rows_read.value == len(left)


def test_materialized_layers_preserve_srid(spark):
    square = create_layer(spark, [rectangle(0, 0, 1, 1)]).select("geometry")
    geographic, projected = (
        materialize_boxed_layer(with_srid(square, srid))
        for srid in (DEGREES, WEB_MERCATOR)
    )
    with pytest.raises(ValueError, match="3857"):
        spatial_join(geographic, projected, "intersects")
