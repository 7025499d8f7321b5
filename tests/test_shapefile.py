"""Tests for the shapefile reader using datasets built from raw bytes, some intentionally corrupted."""

import datetime
import struct
from unittest.mock import Mock

import pyarrow as pa
import pytest

from quadrille.jobs.inputs import FileInputs
from quadrille.kernels.shapefile import plan_splits
from quadrille.sources.shapefile import Shapefiles, explode_polygons
from tests.support.results import assert_same_rows, rows
from tests.support.shapefiles import dbf_file, shp_file, shp_record, write_folder
from tests.support.shapes import Shape, shape_from_struct, rectangle

POINT_RECORD = shp_record(1, [[(1, 2)]])


def make_clockwise_ring(low, high):
    return rectangle(low, low, high, high).paths[0]


def create_shapefiles(spark, datasets):
    """Build ``Shapefiles`` from a mapping of name to (shp bytes, dbf bytes, optional encoding)."""
    data = [(name, *files, None)[:4] for name, files in datasets.items()]
    schema = "base_path string, shp binary, dbf binary, cpg string"
    return Shapefiles.from_table(spark.createDataFrame(data, schema))


def create_records_df(spark, *records):
    return create_shapefiles(
        spark, {"s": (shp_file(records), dbf_file([], [[]] * len(records)))}
    ).records()


def test_decodes_all_shape_types(spark):
    lines = [[(0, 0), (1, 1)], [(2, 2), (3, 1), (4, 4)]]
    records_df = create_records_df(
        spark,
        shp_record(0),
        shp_record(11, [[(1, 2)]]) + struct.pack("<dd", 7, 8),
        shp_record(8, [[(1, 2), (3, 4)]]),
        shp_record(3, lines),
        shp_record(3),
        shp_record(5, [make_clockwise_ring(0, 1)[:-1]]),
    )
    assert [
        shape_from_struct(shape)
        for _, shape in sorted(rows(records_df["record_no", "geometry"]))
    ] == [
        None,
        Shape(1, [[[(1, 2)]]]),
        Shape(4, [[[(1, 2)]], [[(3, 4)]]]),
        Shape(5, [[line] for line in lines]),
        Shape(2, []),
        rectangle(0, 0, 1, 1),
    ]


def test_holes_are_assigned_to_smallest_enclosing_shell(spark):
    outer_shell = make_clockwise_ring(0, 10)
    inner_shell = make_clockwise_ring(3, 7)
    disjoint_shell = make_clockwise_ring(20, 21)
    outer_hole, inner_hole, orphan_hole = (
        make_clockwise_ring(*span)[::-1] for span in ((2, 8), (4, 6), (30, 31))
    )
    records_df = create_records_df(
        spark,
        shp_record(
            5,
            [
                inner_hole,
                outer_shell,
                orphan_hole,
                disjoint_shell,
                inner_shell,
                outer_hole,
            ],
        ),
    )
    polygons = sorted(
        rows(explode_polygons(records_df).select("polygon_no", "geometry"))
    )
    expected = [[outer_shell, outer_hole], [disjoint_shell], [inner_shell, inner_hole]]
    assert [shape_from_struct(shape).paths for _, shape in polygons] == expected
    assert rows(records_df.select("vertex_count", "bounds.xmax")) == [(30, 31)]


def test_invalid_datasets_are_reported_and_skipped(spark):
    shp = shp_file([POINT_RECORD, shp_record(0), shp_record(0)])
    dbf = dbf_file([], [[]] * 3, deleted=[3])
    invalid_counts_record = struct.pack("<i4dii", 5, 0, 0, 0, 0, 2**31 - 1, -1)
    datasets = {
        "ok": (shp, dbf),
        "ok without records": (shp_file([]), dbf_file([], [])),
        "missing_file": (shp, None),
        "bad_shp cut short": (shp[:-1], dbf[:5]),
        "bad_shp of another format": (b"just text" * 20, dbf),
        "bad_shp with a short record": (
            shp_file([POINT_RECORD, POINT_RECORD[:12], POINT_RECORD]),
            dbf,
        ),
        "bad_shp with an unknown type": (shp_file([struct.pack("<i", 77)] * 3), dbf),
        "bad_shp with huge counts": (shp_file([invalid_counts_record] * 3), dbf),
        "bad_dbf cut short": (shp, dbf[:-2]),
        "bad_dbf that is empty": (shp, b""),
        "count_mismatch": (shp, dbf_file([], [[]] * 2)),
    }
    shapefiles = create_shapefiles(spark, datasets)
    counts = {"ok": (3, 1, 1), "ok without records": (0, 0, 0)}
    expected = [
        (name, name.split()[0], *counts.get(name, [None] * 3)) for name in datasets
    ]
    assert_same_rows(shapefiles.audit().drop("fields"), expected)
    assert shapefiles.skipped().count() == len(datasets) - 2
    assert_same_rows(
        shapefiles.records().select("base_path", "record_no"), [("ok", 1), ("ok", 2)]
    )


def test_infers_dbf_schema_and_decodes_fields(spark):
    name = ("NAME", "C", 12, 0)
    code = ("CODE", "C", 3, 0)
    count = ("COUNT", "N", 19, 0)
    share = ("SHARE", "F", 8, 2)
    seen = ("SEEN", "D", 8, 0)
    flag = ("OPEN", "L", 1, 0)
    first_dbf = dbf_file(
        [name, code, count], [[" Zoë ", "007", "9007199254740993"]], encoding="utf-8"
    )
    second_dbf = dbf_file(
        [flag, seen, share, name],
        [["y", "20240229", " 1.5e1", "Zoë"], ["?", "20230229", "****", ""]],
    )
    datasets = {
        "a": (shp_file([POINT_RECORD]), first_dbf, " utf-8\r\n"),
        "b": (shp_file([POINT_RECORD] * 2), second_dbf),
    }
    assert_same_rows(
        create_shapefiles(spark, datasets)
        .layer()
        .select("NAME", "CODE", "COUNT", "SHARE", "SEEN", "OPEN"),
        [
            (" Zoë", "007", 9007199254740993, None, None, None),
            ("Zoë", None, None, 15.0, datetime.date(2024, 2, 29), True),
            (None,) * 6,
        ],
    )


@pytest.mark.parametrize("run_bytes", [10, 500])
def test_from_folder_splits_file_across_partitions(spark, tmp_path, run_bytes):
    records = [shp_record(3, [[(k, 0)] * (2 + k % 5)]) for k in range(1, 101)]
    dbf = dbf_file([("ID", "N", 4, 0)], [[str(k)] for k in range(1, 101)], deleted=[50])
    valid_dataset = {
        "base_path": "a b/roads",
        "shp": shp_file(records),
        "dbf": dbf,
        "cpg": "UTF-8",
    }
    corrupt_shp = shp_file([*records[:-1], records[-1][:4]])
    write_folder(
        tmp_path, [valid_dataset, {"base_path": "late", "shp": corrupt_shp, "dbf": dbf}]
    )
    shapefiles = Shapefiles.from_folder(spark, str(tmp_path), run_bytes)
    columns = "record_no", "ID", "geometry.bbox.xmin", "spark_partition_id()"
    actual = rows(shapefiles.layer().selectExpr(*columns))
    assert_same_rows(
        [row[:3] for row in actual], [(k, k, k) for k in range(1, 101) if k != 50]
    )
    assert len({row[3] for row in actual}) > 1
    assert rows(shapefiles.skipped().select("status")) == [("bad_shp",)]


@pytest.mark.parametrize("index_of", [range(100), range(99), range(99, -1, -1)])
def test_plan_splits_uses_shx_index_only_when_it_matches_shp(index_of):
    records = [shp_record(3, [[(k, 0)] * (2 + k % 7)]) for k in range(100)]
    shx = bytes(100) + b"".join(
        struct.pack(">ii", 0, len(records[k]) // 2) for k in index_of
    )
    reader_spy = Mock(wraps=pa.BufferReader(shp_file(records)))
    splits = plan_splits(reader_spy, 1000, shx)
    bytes_read = sum(call.args[0] for call in reader_spy.read_at.call_args_list)
    assert (bytes_read < 200) == (index_of == range(100))
    assert (
        splits == plan_splits(reader_spy, 1000)
        and sum(split.records for split in splits) == 100
    )


def test_file_inputs_logs_invalid_datasets_and_rejects_projected_landmarks(
    spark, tmp_path, caplog
):
    wgs84_wkt = 'GEOGCS["WGS 84",DATUM["WGS_1984"],UNIT["Degree",0.0174532925199433]]'
    files = {
        "shp": shp_file([POINT_RECORD]),
        "dbf": dbf_file([], [[]]),
        "prj": wgs84_wkt,
    }
    write_folder(
        tmp_path,
        [{**files, "base_path": "a"}, {**files, "base_path": "b", "dbf": None}],
    )
    inputs = FileInputs(spark, {"city_landmarks": tmp_path, "pointlm": tmp_path})
    assert (
        inputs.layer("city_landmarks").count() == 1
        and "/b: missing_file" in caplog.text
    )
    (tmp_path / "a.prj").write_text(
        f'PROJCS["Pseudo-Mercator",{wgs84_wkt},UNIT["Meter",1]]'
    )
    assert inputs.layer("pointlm").count() == 1
    with pytest.raises(ValueError, match="not in degrees"):
        inputs.layer("city_landmarks")
