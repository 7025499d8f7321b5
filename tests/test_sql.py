"""Tests for the SQL functions and for SQL statements with spatial joins."""

import base64
import random
from itertools import product

import numpy as np
import pytest

from quadrille.functions import geometry, predicates
from quadrille.sql import Pairing, register_functions, register_pairs, spatial_sql
from tests.support.rasters import tiff_file
from tests.support.results import assert_same_rows, get_executed_plan, read_png, rows
from tests.support.shapes import (
    as_wkb,
    shape_from_struct,
    create_layer,
    random_shape,
    rectangle,
)


@pytest.fixture(scope="module", autouse=True)
def views(spark):
    register_functions(spark)
    for name in ("parks", "paths"):
        rng = random.Random(name)
        shapes = [random_shape(rng, extent=5) for _ in range(25)]
        layer = create_layer(spark, [*shapes, None]).selectExpr(
            "*", f"id % 3 AS {name}_class"
        )
        spark.createDataFrame(layer.toArrow()).createOrReplaceTempView(name)


def test_sql_constructors_match_column_functions(spark):
    from_sql = spark.sql("SELECT st_point(1.5, 2), ST_POLYGONFROMENVELOPE(3, 4, 1, 2)")
    from_columns = from_sql.select(
        geometry.point(1.5, 2), geometry.rectangle(3, 4, 1, 2)
    )
    assert rows(from_sql) == rows(from_columns)


def test_measurement_and_conversion_functions(spark):
    statement = """
        SELECT ST_Area(box), ST_AsText(ST_Centroid(ST_GeomFromWKB(ST_AsBinary(box)))),
               ST_Distance(box, ST_Point(7, 6)), ST_Equals(box, box), ST_Point(1, NULL)
        FROM (SELECT ST_PolygonFromEnvelope(0, 0, 4, 2) AS box)"""
    assert rows(spark.sql(statement)) == [(8, "POINT (2.0 1.0)", 5, True, None)]


def test_bounding_box_aggregation(spark):
    statement = """
        SELECT id % 2, ST_PolygonFromEnvelope(min(b.xmin), min(b.ymin), max(b.xmax), max(b.ymax))
        FROM (SELECT id, ST_Point(id, nullif(id % 2, 0)).bbox AS b FROM range(6)) GROUP BY 1"""
    for result in (spark.sql(statement), spatial_sql(spark, statement)):
        actual = {key: shape_from_struct(shape) for key, shape in rows(result)}
        assert actual == {0: None, 1: rectangle(1, 1, 5, 1)}
        assert "partial_min" in get_executed_plan(result)


def test_envelope_aggregate_is_not_registered(spark):
    assert spark.catalog.functionExists("ST_PolygonFromEnvelope")
    assert not spark.catalog.functionExists("ST_Envelope_Aggr")


def test_raster_functions(spark):
    statement = """
        SELECT RS_Metadata(r), RS_GeoReference(r), RS_NumBands(r), RS_AddBand(r, r, 2).bands.cells
        FROM (SELECT rs_fromgeotiff(content) AS r FROM VALUES (:file), (X'00') AS files(content))"""
    result = spark.sql(
        statement, {"file": tiff_file(np.array([[[1, 2]], [[3, 4]]], "uint8"))}
    )
    georeference = "0.500000\n0.000000\n0.000000\n-0.250000\n10.000000\n50.000000"
    metadata = [10, 50, 2, 1, 0.5, -0.25, 0, 0, 4326, 2]
    assert_same_rows(
        result, [(metadata, georeference, 2, [[1, 2], [3, 4], [3, 4]]), (None,) * 4]
    )


def test_map_rendering_functions(spark):
    weights_query = """
        SELECT pixel, count(*) AS weight
        FROM (SELECT ST_Pixelize(shape, 4, 2, ST_PolygonFromEnvelope(0, 0, 4, 2)) AS pixels
              FROM (SELECT ST_Point(id * 9, 0) AS shape FROM range(2)
                    UNION ALL SELECT ST_PolygonFromEnvelope(0, 0, 1.5, 0.5)))
        LATERAL VIEW explode(pixels) AS pixel
        GROUP BY pixel"""
    spark.sql(weights_query).createOrReplaceTempView("w")
    statement = """
        SELECT ST_EncodeImage(image)
        FROM (SELECT ST_Render(pixel, ST_Colorize(weight, (SELECT max(weight) FROM w), 'Cyan'))
              FROM w) AS images(image)"""
    ((encoded_image,),) = rows(spark.sql(statement))
    expected = {(0, 1): (0, 255, 255, 255), (1, 1): (0, 127, 127, 255)}
    assert read_png(base64.b64decode(encoded_image, validate=True)) == (
        (4, 2),
        expected,
    )


def test_bbox_fast_path_matches_exact_predicates_for_points_and_rectangles(spark):
    corners = product([0, 2], [0, 3], [0, 1, 2, 5], [1, 3])
    shapes = [
        rectangle(min(a, c), min(b, d), max(a, c), max(b, d)) for a, b, c, d in corners
    ]
    shapes += [f"POINT({x} {y})" for x, y in product([0, 1, 2, 6], [0, 2, 3])]
    shapes += [
        "POLYGON((0 0, 0 3, 2 3, 0 0))",
        "LINESTRING(0 0, 2 3)",
        "POINT EMPTY",
        None,
    ]
    pairs = spark.createDataFrame(
        product(map(as_wkb, shapes), repeat=2), "a binary, b binary"
    )
    pairs = pairs.withColumns({side: geometry.from_wkb(side) for side in "ab"})
    names = "Relation", "Distance", *predicates.PREDICATES
    from_sql = pairs.selectExpr(
        *(f"ST_{name}(a, b)" for name in names), "ST_DWithin(a, b, 1)"
    )
    exact_columns = [predicates.relation("a", "b"), predicates.distance("a", "b")]
    exact_columns += [
        predicates.holds("a", name, "b") for name in predicates.PREDICATES
    ]
    assert rows(from_sql) == rows(
        pairs.select(*exact_columns, predicates.dwithin("a", "b", 1))
    )


@pytest.mark.parametrize(
    "test", ["ST_Contains({}, geometry)", "ST_DWithin(geometry, {}, 1)"]
)
def test_spatial_range_filter_is_pushed_down(spark, tmp_path, test):
    spark.table("parks").write.parquet(str(tmp_path / "t"))
    condition = test.format("ST_PolygonFromEnvelope(-5, -5, 8, 8)")
    result = spark.sql(f"SELECT id FROM parquet.`{tmp_path}/t` WHERE {condition}")
    assert (
        "geometry.bbox.xmin" in get_executed_plan(result).partition("PushedFilters")[2]
    )
    assert_same_rows(result, spark.table("parks").where(condition).select("id"))


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * EXCEPT (left_parks_class) FROM {pairs}",
        "WITH m AS (SELECT * FROM {pairs} WHERE (left_id > 3)) SELECT DISTINCT left_id FROM m",
        "SELECT id, count(right_id) FROM parks LEFT JOIN {pairs} ON (id = left_id) GROUP BY id",
    ],
)
def test_pairs_view_matches_filtered_cross_join(spark, statement):
    register_pairs(spark, "meetings", Pairing("parks", "Intersects", "paths"))
    cross_join_query = """(
        SELECT a.id left_id, parks_class left_parks_class, b.id right_id, paths_class
        FROM parks a JOIN paths b ON ST_Intersects(a.geometry, b.geometry))"""
    expected = rows(
        spatial_sql(
            spark, statement.format(pairs=cross_join_query), allow_cross_join=True
        )
    )
    assert_same_rows(spatial_sql(spark, statement.format(pairs="meetings")), expected)
    assert expected


@pytest.mark.parametrize(
    "lead",
    [
        "",
        "CREATE TEMP VIEW refused AS",
        "INSERT OVERWRITE DIRECTORY '{}' USING parquet",
        "CREATE TABLE refused USING parquet LOCATION '{}' AS",
        "CACHE TABLE refused AS",
    ],
)
def test_cross_join_is_rejected_before_execution(spark, tmp_path, lead):
    query = "SELECT a.id FROM parks a, paths b WHERE ST_Touches(a.geometry, b.geometry)"
    with pytest.raises(ValueError, match="all pairs"):
        spatial_sql(spark, f"{lead.format(tmp_path / 'out')} {query}")
    assert not any(tmp_path.iterdir()) and not spark.catalog.tableExists("refused")


def test_accepted_command_executes_once(spark, tmp_path):
    spatial_sql(
        spark, f"CREATE TABLE accepted (id long) USING parquet LOCATION '{tmp_path}'"
    )
    spatial_sql(spark, "INSERT INTO accepted SELECT id FROM parks -- ST_Envelope_Aggr(")
    assert spark.table("accepted").count() == spark.table("parks").count()


@pytest.mark.parametrize(
    ("statement", "count"),
    [
        ("SELECT * FROM parks CROSS JOIN (SELECT max(id) AS most FROM paths)", 26),
        ("SELECT * FROM parks, (SELECT min(id) AS low FROM paths) WHERE id > low", 25),
        ("SELECT * FROM parks WHERE string(id) != 'CartesianProduct'", 26),
        (
            "SELECT * FROM parks a WHERE EXISTS (SELECT 1 FROM paths b WHERE b.id = 2 * a.id)",
            13,
        ),
        (
            """SELECT id FROM parks JOIN (SELECT geometry AS other FROM paths ORDER BY id LIMIT 1)
               ON ST_DWithin(geometry, other, 99)""",
            25,
        ),
    ],
)
def test_cross_join_check_accepts_safe_statements(spark, statement, count):
    assert spatial_sql(spark, statement).count() == count


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT (SELECT count(*) FROM parks a JOIN paths b ON ST_Touches(a.geometry, b.geometry))",
        "SELECT * FROM parks CROSS JOIN (SELECT max(id) AS most FROM paths GROUP BY paths_class)",
        "SELECT * FROM parks a WHERE EXISTS (SELECT 1 FROM paths b WHERE b.id > a.id)",
    ],
)
def test_cross_join_is_detected_in_subqueries(spark, statement):
    with pytest.raises(ValueError, match="all pairs"):
        spatial_sql(spark, statement)
