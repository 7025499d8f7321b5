"""Tests comparing the streaming jobs with brute-force results on incremental, out-of-order input."""

import shutil
from collections import Counter
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from quadrille.jobs import streams
from tests.support import brute_force, rasters, shapefiles, tables
from tests.support.results import assert_same_rows
from tests.support.shapes import compute_bounds


def _expected_density(folder):
    landmarks = tables.read_rows_with_shapes(folder, "city_landmarks")
    extent = compute_bounds(
        [vertex for row in landmarks for vertex in row["shape"].vertices]
    )
    weights = brute_force.Map(*extent, 256, 256).counts(
        t["at"] for t in tables.pickups(folder)
    )
    return [(*pixel, weight) for pixel, weight in weights.items()]


def _expected_landmark_hours(folder):
    visits = {
        (
            landmark,
            trip["pickup_at"].replace(minute=0, second=0, microsecond=0),
            trip["trip_id"],
        )
        for trip, landmark in tables.pickups_in_landmarks(folder)
        if trip["pickup_at"]
    }
    return [
        (*key, count) for key, count in Counter(visit[:2] for visit in visits).items()
    ]


def _expected_raster_catalog(folder):
    for path, raster in rasters.rasters(folder).items():
        for band_no, band in enumerate(raster.bands, start=1):
            cells = [cell for row in band for cell in row if cell is not None]
            summary = [agg_fn(cells) if cells else None for agg_fn in (min, max, fmean)]
            yield path, band_no, raster.width, raster.height, raster.srid, len(
                cells
            ), *summary


def _expected_districts(folder):
    versions = shapefiles.records(folder, "districts")
    oldest_first = sorted(
        versions, key=lambda r: (r["modified_at"], r["base_path"], r["record_no"])
    )
    for district_id, record in {
        r.id: r for r in oldest_first if r.id is not None
    }.items():
        attributes = map(record.text, ("STATEFP", "COUNTYFP", "NAME"))
        yield district_id, record["base_path"], record["modified_at"], *attributes, len(
            record.vertices
        )


STREAM_CASES = pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (streams.stream_density_map, "trips", _expected_density),
        (streams.stream_landmark_hours, "trips", _expected_landmark_hours),
        (streams.stream_raster_catalog, "raster_files", _expected_raster_catalog),
        (streams.stream_shapefile_upsert, "shape_files", _expected_districts),
    ],
)


@STREAM_CASES
def test_processes_full_table(spark, folder, job, table, expected):
    assert_same_rows(job(spark, folder), expected(folder), tolerance=1e-7)


@STREAM_CASES
def test_resumes_from_checkpoint_after_stop_and_crash(
    spark, folder, tmp_path, job, table, expected
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    (source / f"{table}.parquet").mkdir(parents=True)
    shutil.copy(f"{folder}/city_landmarks.parquet", source)
    assert job(spark, str(source), output).isEmpty()

    newest_first = pq.read_table(f"{folder}/{table}.parquet")[::-1]
    for batch in range(2):
        pq.write_table(
            newest_first[batch::2], source / f"{table}.parquet" / f"{batch}.parquet"
        )
        job(spark, str(source), output)
    # Simulate a crash: without its commit file, the last batch looks incomplete and is replayed.
    for commit_file in (output / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    assert_same_rows(job(spark, str(source), output), expected(folder), tolerance=1e-7)


def test_landmark_hours_resumes_with_skew_and_no_broadcast(
    spark, folder, tmp_path, set_limits
):
    set_limits(broadcast_bytes=0)
    hot_spot = tables.pickups_in_landmarks(folder)[0][0]
    trips = pq.read_table(f"{folder}/trips.parquet")
    for axis in ("lon", "lat"):
        skewed = [
            hot_spot[axis] if n % 3 == 0 else v
            for n, v in enumerate(trips[axis].to_pylist())
        ]
        trips = trips.drop_columns(axis).append_column(axis, [skewed])
    (tmp_path / "trips.parquet").mkdir()
    shutil.copy(f"{folder}/city_landmarks.parquet", tmp_path)
    for batch in range(2):
        pq.write_table(trips[batch::2], tmp_path / "trips.parquet" / f"{batch}.parquet")
        hourly_counts = streams.stream_landmark_hours(
            spark, str(tmp_path), tmp_path / "output"
        )
    assert_same_rows(hourly_counts, _expected_landmark_hours(str(tmp_path)))
    assert any(
        (tmp_path / "output").rglob("*.zip")
    ), "the state should be kept by RocksDB"
