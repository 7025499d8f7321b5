"""Tests for lazy shapefile reads with column pruning and bbox filters. Some datasets are intentionally corrupted."""

from pathlib import Path

import pytest

from quadrille.functions.crs import DEGREES, srid_of
from quadrille.plans.stages import get_shared_folder
from quadrille.sources.formats import register_formats
from quadrille.sources.shapefile import Shapefiles
from quadrille.sources.shapefile_sets import ReadOptions, SetFiles
from tests.support import tables
from tests.support.results import assert_same_rows, rows
from tests.support.shapefiles import (
    WGS_84,
    dbf_file,
    shp_file,
    shp_record,
    write_folder,
)
from tests.support.shapes import as_wkb

DBF_FIELDS = [("ID", "N", 4, 0), ("NOTE", "C", 9, 0), ("CODE", "C", 3, 0)]
FILTER_BBOX = (10.5, -1, 60, 1)
IDS_IN_BBOX = [k for k in range(11, 61) if k != 50]


def make_point_shapefile(name, x_coords, damaged=False):
    records = [shp_record(1, [[(x, 0)]]) for x in x_coords]
    records[-1] = records[-1][: 4 if damaged else None]
    dbf = dbf_file(
        DBF_FIELDS, [[str(x), "unread", f"{x % 10:03}"] for x in x_coords], deleted=[50]
    )
    shp = shp_file(records, box=(x_coords[0], 0, x_coords[-1], 0))
    return {"base_path": name, "shp": shp, "dbf": dbf, "prj": WGS_84}


@pytest.fixture(scope="module")
def load(spark):
    register_formats(spark)
    return lambda path, **options: spark.read.load(str(path), "shapefile", **options)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    root = tmp_path_factory.mktemp("sets")
    incomplete_dataset = {**make_point_shapefile("lone", [20]), "dbf": None}
    corrupt_dataset = make_point_shapefile("far", range(900, 1000), damaged=True)
    write_folder(
        root,
        [
            make_point_shapefile("near", range(1, 101)),
            corrupt_dataset,
            incomplete_dataset,
        ],
    )
    return root


def list_stored_files(spark):
    return set(Path(get_shared_folder(spark).removeprefix("file:")).rglob("*"))


def test_data_source_matches_folder_reader(spark, load, folder, tmp_path):
    write_folder(tmp_path, tables.table(folder, "shape_files"))
    for name in ("districts", "places"):
        expected_df = Shapefiles.from_folder(spark, str(tmp_path / name)).layer()
        actual_df = load(tmp_path / name)
        assert sorted(actual_df.dtypes) == sorted(expected_df.dtypes)
        assert srid_of(actual_df) == srid_of(expected_df) == DEGREES
        assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_large_dataset_is_partitioned_by_record_range(spark, load, delivery):
    files_before = list_stored_files(spark)
    window = ",".join(map(str, FILTER_BBOX))
    df = load(delivery, columns="id, CODE, absent", window=window, partition_bytes=1000)
    assert df.columns == ["base_path", "record_no", "id", "CODE", "absent", "geometry"]
    actual = rows(
        df.selectExpr("record_no", "id", "CODE", "absent", "spark_partition_id()")
    )
    assert_same_rows(
        [row[:4] for row in actual], [(k, k, f"{k % 10:03}", None) for k in IDS_IN_BBOX]
    )
    assert (
        len({row[4] for row in actual}) > 1 and list_stored_files(spark) == files_before
    )


def test_invalid_dataset_never_returns_partial_results(load, delivery):
    assert load(delivery).count() == 99
    with pytest.raises(Exception, match="far is broken: bad_shp"):
        load(delivery, partition_bytes=1000).count()
    with pytest.raises(Exception, match="lone is broken: missing_file"):
        load(delivery, mode="failfast", window="0,0,99,0").count()


def test_data_source_supports_sql_with_explicit_schema(spark, load, delivery, tmp_path):
    spark.sql(
        f"""CREATE OR REPLACE TEMP VIEW marks (id string, geometry binary) USING shapefile
            OPTIONS (path '{delivery}', window '7,0,7,0')"""
    )
    assert rows(spark.table("marks")) == [("7", as_wkb("POINT(7 0)"))]
    assert load(tmp_path).isEmpty()


def test_filtered_read_avoids_materialization_and_reports_skipped_datasets(
    spark, delivery
):
    files_before = list_stored_files(spark)
    read_options = ReadOptions(["id", "code"], FILTER_BBOX)
    shapefiles = Shapefiles.from_folder(
        spark, str(delivery), run_bytes=500, selection=read_options
    )
    records_df = shapefiles.records().select("record_no", "attributes.name")
    assert_same_rows(records_df, [(k, ["ID", "CODE"]) for k in IDS_IN_BBOX])
    skipped_df = shapefiles.skipped().selectExpr(
        "substring_index(base_path, '/', -1)", "status"
    )
    assert_same_rows(skipped_df, [("far", "outside_window"), ("lone", "missing_file")])
    assert list_stored_files(spark) == files_before


def test_read_extracts_only_selected_fields():
    dataset = make_point_shapefile("s", [1, 2])
    read_options = ReadOptions(["code", "ID"])
    files = SetFiles(dataset["shp"], dataset["dbf"])
    (records,) = files.read(files.runs(read_options), 2, read_options)
    assert records.field_bytes.tobytes() == b"1   0012   002"
