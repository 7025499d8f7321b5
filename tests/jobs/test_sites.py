"""Tests for the site jobs against reference SQL on full tables and known results on a small site."""

from unittest.mock import Mock

import pytest

from quadrille.jobs import custom_sql, sites, sites_sql
from quadrille.sources.geoparquet import geo_metadata
from quadrille.sql import Pairing, register_pairs, spatial_sql, statements
from tests.support import brute_force, tables
from tests.support.results import assert_same_rows, rows
from tests.support.shapes import shape_from_struct, rectangle


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (sites.window_contains_join, sites_sql.POINTS_IN_WINDOW_BOXES),
        (sites.point_distance_join, sites_sql.CLOSE_POINT_PAIRS),
        (sites.point_envelope, sites_sql.BOUNDING_RING),
        (sites.box_window_relations, sites_sql.BOX_WINDOW_RELATIONS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql(spark, folder, job, statement):
    assert_same_rows(job(spark, folder), tables.run_sql(folder, statement))


def test_point_clusters(spark, folder):
    pairs = [row[:2] for row in tables.run_sql(folder, sites_sql.CLOSE_POINT_PAIRS)]
    expected = brute_force.density_clusters({a for a, _ in pairs}, pairs, min_points=4)
    assert_same_rows(sites.point_clusters(spark, folder), expected)


@pytest.fixture
def diagonal_site(tmp_path):
    """Write CSV files of 1000 points along a diagonal and one enclosing box per point."""
    coords = [(k, k + 100) for k in range(1, 1001)]
    (tmp_path / "points.csv").write_text("\r\n".join(f"{x}.1,{y}.1" for x, y in coords))
    (tmp_path / "plots.csv").write_text(
        "\n".join(f"{x}.01,{y}.01,{x}.5,{y}.5" for x, y in coords)
    )
    return {
        "site_points": tmp_path / "points.csv",
        "site_boxes": tmp_path / "plots.csv",
    }


def test_window_join_matches_half_of_diagonal_points(spark, diagonal_site, tmp_path):
    output = str(tmp_path / "pairs")
    for _ in range(2):
        assert sites.window_contains_join(spark, diagonal_site, output).count() == 500
    assert list(geo_metadata(spark, output)["columns"]) == ["box", "point"]


def test_distance_join_includes_self_and_neighbour_pairs(spark, diagonal_site):
    assert sites.point_distance_join(spark, diagonal_site).count() == 1000 + 2 * 999


def test_envelope_of_diagonal_points(spark, diagonal_site):
    ring = [row[1:] for row in sorted(rows(sites.point_envelope(spark, diagonal_site)))]
    assert ring == [
        (1.1, 101.1),
        (1.1, 1100.1),
        (1000.1, 1100.1),
        (1000.1, 101.1),
        (1.1, 101.1),
    ]


def test_spatial_sql_matches_job_results_on_diagonal_site(spark, diagonal_site):
    x, y, x2, y2 = (f"CAST(_c{k} AS decimal(24, 20))" for k in range(4))
    geometry_exprs = {
        "site_points": f"ST_Point({x}, {y}) AS geometry",
        "site_boxes": f"ST_PolygonFromEnvelope({x}, {y}, {x2}, {y2}) AS geometry",
    }
    for name, expr in geometry_exprs.items():
        df = spatial_sql(spark, f"SELECT {expr} FROM csv.`{diagonal_site[name]}`")
        df.createOrReplaceTempView(name)
    in_window = "ST_Contains(ST_PolygonFromEnvelope(1, 101, 501, 601), geometry)"
    plots_df = spatial_sql(spark, f"SELECT * FROM site_boxes WHERE {in_window}")
    plots_df.createOrReplaceTempView("plots")
    register_pairs(spark, "contained", Pairing("plots", "contains", "site_points"))
    register_pairs(spark, "close", Pairing("site_points", "dwithin", "site_points", 2))
    queries = "SELECT * FROM contained", "SELECT * FROM close WHERE distance < 2"
    assert [spatial_sql(spark, query).count() for query in queries] == [500, 2998]
    envelope_sql = """SELECT ST_PolygonFromEnvelope(min(xmin), min(ymin), max(xmax), max(ymax))
                  FROM (SELECT geometry.bbox.* FROM site_points)"""
    ((envelope,),) = rows(spatial_sql(spark, envelope_sql))
    assert shape_from_struct(envelope) == rectangle(1.1, 101.1, 1000.1, 1100.1)


def test_custom_sql_applies_filter_and_projection_before_join(
    spark, diagonal_site, monkeypatch
):
    join_spy = Mock(wraps=statements.spatial_join)
    monkeypatch.setattr(statements, "spatial_join", join_spy)
    views = {
        "corners": "site_boxes",
        "marks": "site_points",
        "plots": "SELECT *, ST_PolygonFromEnvelope(x1, y1, x2, y2) AS geometry FROM corners",
    }
    in_window = "ST_Contains(ST_PolygonFromEnvelope(1, 101, 501, 601), geometry)"
    plots_sql = f"SELECT box_id, geometry FROM plots WHERE {in_window}"
    pairs = {
        "held": Pairing(
            plots_sql, "contains", "SELECT ST_Point(x, y) AS geometry FROM marks"
        )
    }
    counts_df = custom_sql.custom_spatial_sql(
        spark, diagonal_site, ["FROM held"], views, pairs
    )
    left_df = join_spy.call_args.args[0]
    assert (counts_df.first().row_count, left_df.count()) == (500, 500)
    assert left_df.columns == ["left_box_id", "geometry"]


def test_filters_points_to_window_before_join(spark, diagonal_site, monkeypatch):
    join_spy = Mock(wraps=sites.points_in_boxes)
    monkeypatch.setattr(sites, "points_in_boxes", join_spy)
    sites.window_contains_join(spark, diagonal_site)
    assert join_spy.call_args.args[0].count() == 500


def test_box_window_relations_match_known_values(spark, tmp_path):
    # Expected values: intersects, within, contains, touches, overlaps, distance, near.
    cases = {
        "2,102,3,103": (True, True, False, False, False, 0, True),
        "501,601,1,101": (True, True, True, False, False, 0, True),
        "0,0,900,900": (True, False, True, False, False, 0, True),
        "501,601,502,602": (True, False, False, True, False, 0, True),
        "500,0,502,102": (True, False, False, False, True, 0, True),
        "502,200,503,201": (False, False, False, False, False, 1, True),
        "504,605,600,700": (False, False, False, False, False, 5, False),
    }
    (tmp_path / "plots.csv").write_text("\n".join([*cases, "5,105,5,200"]))
    result = sites.box_window_relations(spark, {"site_boxes": tmp_path / "plots.csv"})
    assert [row[1:] for row in sorted(rows(result))] == list(cases.values())
