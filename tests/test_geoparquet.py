"""Tests for writing and reading GeoParquet."""

import json
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrille.functions.crs import DEGREES, WEB_MERCATOR, srid_of, with_srid
from quadrille.functions.geometry import measure_wkb, point
from quadrille.sources import drafts
from quadrille.sources.formats import register_formats
from quadrille.sources.geoparquet import read_geoparquet, write_geoparquet
from quadrille.sources.geoparquet_format import LayerWriter
from tests.support.memory import disc, measure_peak_memory
from tests.support.results import assert_same_rows, get_executed_plan, rows
from tests.support.shapes import as_wkb, create_layer


def create_diagonal_points_df(spark, count, num_partitions):
    return spark.range(count, numPartitions=num_partitions).withColumn(
        "geometry", point("id", "id")
    )


def test_output_is_readable_by_other_tools(spark, tmp_path):
    shapes = [
        "POINT(0.1 -0.2)",
        "POLYGON((0 0, 0 1, 1 1, 0 0))",
        "MULTIPOINT EMPTY",
        None,
    ]
    layer = create_layer(spark, shapes).withColumn("label_at", point("id", 7))
    assert write_geoparquet(layer, str(tmp_path)) == 4
    for path in tmp_path.iterdir():
        geo = json.loads(pq.read_metadata(path).metadata[b"geo"])
        assert geo["primary_column"] == "geometry"
        assert list(geo["columns"]) == ["geometry", "label_at"]
        assert all(
            (c["encoding"], c["crs"]) == ("WKB", None) for c in geo["columns"].values()
        )
    stored_table = pq.read_table(tmp_path).sort_by("id")
    assert stored_table["geometry"].to_pylist() == list(map(as_wkb, shapes))
    assert sorted(rows(read_geoparquet(spark, str(tmp_path)))) == sorted(rows(layer))


def test_writer_buffers_one_row_group_at_a_time(tmp_path):
    writer = LayerWriter(
        tmp_path.as_uri(), StructType().add("geometry", "binary"), "error"
    )
    shapes = [disc(k, 0, 1) for k in range(60)]
    baseline_bytes = pa.total_allocated_bytes()
    memory_samples = []

    def generate_batches():
        for _ in range(80):
            memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)
            yield pa.record_batch({"geometry": shapes})

    writer.commit([writer.write(generate_batches())])
    (footer,) = (f for f in map(pq.read_metadata, tmp_path.iterdir()) if f.num_rows)
    assert (footer.num_rows, footer.num_row_groups) == (4800, 3)
    assert max(memory_samples) < 72 << 20


def test_bbox_computation_uses_less_memory_than_input_wkb():
    # The last value is deliberately truncated.
    shapes = pa.array([None, *(disc(k, 0, 1) for k in range(600)), disc(0, 0, 1)[:-1]])
    bboxes, peak_bytes = measure_peak_memory(lambda: measure_wkb(shapes))
    expected = [
        {"xmin": k - 1, "ymin": -1, "xmax": k + 1, "ymax": 1} for k in range(600)
    ]
    assert bboxes.to_pylist() == [None, *expected, None]
    assert peak_bytes < shapes.nbytes


def test_smaller_overwrite_leaves_no_stale_rows(spark, tmp_path):
    write_geoparquet(create_diagonal_points_df(spark, 100, 6), str(tmp_path))
    with pytest.raises(FileExistsError):
        write_geoparquet(create_diagonal_points_df(spark, 3, 2), str(tmp_path))
    for count in (3, 0):
        write_geoparquet(
            create_diagonal_points_df(spark, count, 2), str(tmp_path), overwrite=True
        )
        assert read_geoparquet(spark, str(tmp_path)).count() == count


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    write_geoparquet(create_diagonal_points_df(spark, 5, 2), str(tmp_path))
    failing_df = create_diagonal_points_df(spark, 100, 4).where(
        F.assert_true(F.col("id") < 99).isNull()
    )
    with pytest.raises(SparkRuntimeException):
        write_geoparquet(failing_df, str(tmp_path), overwrite=True)
    assert_same_rows(read_geoparquet(spark, str(tmp_path)).select("id"), zip(range(5)))


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    def fail_after_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is staged by the test")

    layer = create_diagonal_points_df(spark, 60_000, 2)
    flaky_df = layer.mapInArrow(fail_after_first_attempt, layer.schema)
    assert write_geoparquet(flaky_df, str(tmp_path)) == 60_000
    assert_same_rows(
        read_geoparquet(spark, str(tmp_path)).select("id"), zip(range(60_000))
    )


def test_overwrite_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_geoparquet(
            create_diagonal_points_df(spark, 5, 1), str(tmp_path), overwrite=True
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_bbox_filter_is_pushed_down_to_scan(spark, tmp_path):
    write_geoparquet(create_diagonal_points_df(spark, 100, 4), str(tmp_path))
    filtered_df = read_geoparquet(spark, str(tmp_path), window=(10, 0, 99, 12))
    assert_same_rows(filtered_df.select("id"), [(10,), (11,), (12,)])
    assert (
        "geometry_bbox" in get_executed_plan(filtered_df).partition("PushedFilters")[2]
    )


def test_data_source_supports_overwrite_and_append_modes(spark, tmp_path):
    register_formats(spark)
    folder = str(tmp_path / "a layer")
    for count, mode in ((50, "append"), (4, "overwrite"), (2, "append")):
        with_srid(create_diagonal_points_df(spark, count, 3), DEGREES).write.save(
            folder, "geoparquet", mode
        )
    stored_df = read_geoparquet(spark, folder)
    assert_same_rows(
        stored_df.select("id", "geometry.bbox.ymax"),
        [(k, k) for k in (0, 1, 2, 3, 0, 1)],
    )
    assert srid_of(stored_df) == DEGREES and len(pq.read_table(folder)) == 6
    with pytest.raises(Exception, match="other columns or coordinate systems"):
        with_srid(create_diagonal_points_df(spark, 1, 1), WEB_MERCATOR).write.save(
            folder, "geoparquet", "append"
        )


def test_partial_job_failure_preserves_existing_layer_and_removes_staged_files(
    spark, tmp_path
):
    def fail_after_other_tasks_write(batches):
        deadline = time.monotonic() + 20
        while TaskContext.get().partitionId() == 3:
            if (
                len(list(tmp_path.glob("_draft-*/*"))) == 3
                or time.monotonic() > deadline
            ):
                raise OSError("this failure is staged by the test")
            time.sleep(0.05)
        yield from batches

    register_formats(spark)
    write_geoparquet(create_diagonal_points_df(spark, 5, 2), str(tmp_path))
    original_files = {path: path.read_bytes() for path in tmp_path.iterdir()}
    layer = create_diagonal_points_df(spark, 99, 4)
    failing_df = layer.mapInArrow(fail_after_other_tasks_write, layer.schema)
    with pytest.raises(Exception, match="staged by the test"):
        failing_df.write.save(str(tmp_path), "geoparquet", "overwrite")
    with pytest.raises(Exception, match="staged by the test"):
        write_geoparquet(failing_df, str(tmp_path), overwrite=True)
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_files


def test_overwrite_is_atomic_for_readers(spark, tmp_path, monkeypatch):
    def move_and_record_counts(move, parts):
        for part in parts:
            move(part)
            row_counts.append(
                read_geoparquet(SparkSession.active(), str(tmp_path)).count()
            )

    row_counts = []
    write_geoparquet(create_diagonal_points_df(spark, 10, 2), str(tmp_path))
    monkeypatch.setattr(drafts, "_for_each", move_and_record_counts)
    write_geoparquet(
        create_diagonal_points_df(spark, 33, 3), str(tmp_path), overwrite=True
    )
    assert row_counts == [10, 10, 10, 33, 33]
    assert (
        sum(len(pq.read_table(part)) for part in tmp_path.glob("_replaced/*/*")) == 10
    )


def test_failed_commit_rolls_back_moved_part_files(spark, tmp_path, monkeypatch):
    def fail_after_first_move(move, parts):
        monkeypatch.undo()
        move(min(parts))
        raise OSError("this failure is staged by the test")

    write_geoparquet(create_diagonal_points_df(spark, 10, 2), str(tmp_path))
    original_paths = sorted(tmp_path.iterdir())
    monkeypatch.setattr(drafts, "_for_each", fail_after_first_move)
    with pytest.raises(OSError, match="staged"):
        write_geoparquet(
            create_diagonal_points_df(spark, 33, 3), str(tmp_path), overwrite=True
        )
    assert (
        sorted(tmp_path.iterdir()) == original_paths
        and len(pq.read_table(tmp_path)) == 10
    )
