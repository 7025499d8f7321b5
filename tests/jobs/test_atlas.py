"""Test the county atlas against an exact-arithmetic reference implementation."""

from collections import Counter, defaultdict
from urllib.parse import quote_plus

from quadrille.jobs.atlas import county_atlas
from quadrille.jobs.inputs import CENSUS_LAYERS, SCHEMAS
from quadrille.plans.stages import local_table
from tests.support import brute_force, tables
from tests.support.results import assert_same_rows, get_executed_plan, read_png
from tests.support.shapes import as_wkb, compute_bounds


def page_name(county):
    codes = zip(("statefp", "countyfp"), county)
    return ",".join(
        name if code is None else f"{name}={quote_plus(code)}" for name, code in codes
    )


def assert_atlas(spark, folder, output_dir):
    county_vertices = defaultdict(list)
    weights = defaultdict(Counter)
    for row in tables.read_rows_with_shapes(folder, "arealm"):
        county_vertices[row["statefp"], row["countyfp"]] += row["shape"].vertices
    extents = {
        county: compute_bounds(vertices) for county, vertices in county_vertices.items()
    }
    for row in (
        row
        for name in CENSUS_LAYERS
        for row in tables.read_rows_with_shapes(folder, name)
    ):
        if extent := extents.get(county := (row["statefp"], row["countyfp"])):
            weights[county].update(
                brute_force.exact_outline(row["shape"], extent, 256, 256)
            )

    result_df = county_atlas(spark, folder, output_dir)
    expected = []
    for county, counts in weights.items():
        max_count = max(counts.values())
        expected += [
            (*county, *pixel, n, 255 * n // max_count) for pixel, n in counts.items()
        ]
        colours = {
            pixel: (255 * n // max_count, 0, 0, 255) for pixel, n in counts.items()
        }
        assert read_png(output_dir / f"{page_name(county)}.png") == (
            (256, 256),
            colours,
        )
    assert_same_rows(result_df, expected)
    assert (
        len(list(output_dir.iterdir()))
        == spark.table("atlas_images").count()
        == len(weights)
        > 0
    )


def test_writes_one_image_per_county(spark, folder, tmp_path):
    assert_atlas(spark, folder, tmp_path)


def test_handles_malformed_codes_degenerate_extents_and_duplicates(spark, tmp_path):
    square = "POLYGON((0 0, 0 0.3, 0.3 0.3, 0.3 0, 0 0))"
    diagonal = "LINESTRING(-1 -1, 1 1)"
    layers = {
        "arealm": [
            (None, "1", square),
            ("", "1", "POINT(0.5 0.5)"),
            ("a/ b", None, square),
        ],
        "edges": [(None, "1", diagonal)] * 2
        + [("", "1", diagonal), ("no", "page", diagonal)],
        "areawater": [("a/ b", None, None)],
        "pointlm": [("a/ b", None, "POINT(0.15 0.075)"), ("a/ b", None, "POINT(1 1)")],
    }
    for name, features in layers.items():
        input_rows = [
            (7, *county, None, None, as_wkb(shape)) for *county, shape in features
        ]
        input_df = local_table(spark, input_rows, SCHEMAS[name])
        input_df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_atlas(spark, str(tmp_path), tmp_path / "pages")


def test_renders_stored_weights_without_shuffle(spark, tmp_path, any_limits):
    corners = [
        "POINT(0 0)",
        "POINT(0 1)",
        "POINT(1 1)",
        "POINT(1 0)",
        "POINT(1 0)",
        None,
    ]
    for name in CENSUS_LAYERS:
        input_rows = [(7, None, None, None, None, as_wkb(shape)) for shape in corners]
        local_table(spark, input_rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result_df = county_atlas(spark, str(tmp_path), tmp_path / "pages")

    assert "Exchange" not in get_executed_plan(result_df) + get_executed_plan(
        spark.table("atlas_images")
    )
    expected_pixels = [
        (0, 255, 4, 127),
        (0, 0, 4, 127),
        (255, 0, 4, 127),
        (255, 255, 8, 255),
    ]
    assert_same_rows(result_df, [(None, None, *pixel) for pixel in expected_pixels])
    counts_df = (
        spark.table("atlas_pixels").groupBy("statefp", "countyfp", "pixel").count()
    )
    assert_same_rows(spark.table("atlas_weights"), counts_df)
