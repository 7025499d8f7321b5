"""Tests for parsing geometries from CSV lines. The malformed lines are synthetic."""

from quadrille.sources import csv
from tests.support.results import assert_same_rows, rows
from tests.support.shapes import shape_from_struct, parse_wkt, rectangle


def lines(spark, texts):
    return spark.createDataFrame(zip(texts, texts), "key string, line_text string")


def test_scan_splits_fields_and_skips_blank_lines(spark):
    expected = {
        "a,, b ,": ["a", None, " b ", None],
        '1,"x, y","",2': ["1", "x, y", None, "2"],
        '"say ""hi"", then",': ['say "hi", then', None],
        ",": [None, None],
        f'"{"long," * 30_000}"': ["long," * 30_000],
    }
    scanned_df = csv.scan(lines(spark, [*expected, None, "", "   "]))
    assert_same_rows(
        scanned_df, [(line, len(fields), fields) for line, fields in expected.items()]
    )


def test_parses_points_at_offset_after_quoted_comma(spark, tmp_path):
    (tmp_path / "points.csv").write_text(
        '"Mill, North",1.5, 2e1 ,rest\nshort,1\nname,NaN,2\n'
    )
    points_df = csv.points(
        csv.read_lines(spark, str(tmp_path / "points.csv"), 2), offset=1
    )
    assert_same_rows(points_df, [(0, 1.5, 20.0), (1, None, None), (2, None, None)])


def test_parses_rectangles(spark):
    expected = {"3,4,1,2,name": rectangle(1, 2, 3, 4), "1,1,1,5": rectangle(1, 1, 1, 5)}
    expected |= dict.fromkeys(["1,2,3", "1,2,,4", "1;2;3;4", "", None])
    parsed_rows = rows(csv.rectangles(lines(spark, expected)))
    assert {line: shape_from_struct(shape) for line, shape in parsed_rows} == expected


def test_parses_polygons(spark):
    expected = {"0,0, 1,0,1,1,-0.0,0e0": parse_wkt("POLYGON((0 0, 1 0, 1 1, 0 0))")}
    open_ring = "0,0,1,0,1,1,0,1"
    too_short = "0,0,1,1,0,0"
    odd_count = "0,0,1,0,1,1,2,0,0"
    expected |= dict.fromkeys(
        [open_ring, too_short, odd_count, "0,0,1,x,1,1,0,0", "", None]
    )
    parsed_rows = rows(csv.polygons(lines(spark, expected)))
    assert {line: shape_from_struct(shape) for line, shape in parsed_rows} == expected
