"""Jobs that validate, ingest and query shapefile datasets."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.crs import DEGREES
from quadrille.functions.geometry import rectangle, vertex_count
from quadrille.functions.measures import area
from quadrille.jobs.inputs import Inputs, Source, output_path
from quadrille.operators.extents import Extent
from quadrille.operators.filters import relate_to_region, drop_empty_shapes
from quadrille.operators.point_join import points_in_polygons
from quadrille.operators.rasters import join_rasters
from quadrille.operators.spatial_join import spatial_join
from quadrille.plans.stages import materialize
from quadrille.sources.geotiff import read_headers
from quadrille.sources.shapefile import (
    Shapefiles,
    get_attribute,
    explode_attributes,
    explode_polygons,
)
from quadrille.sources.shapefile_sets import ReadOptions
from quadrille.sources.tables import replace_table
from quadrille.sql import Pairing, register_pairs, spatial_sql

LAYER_VIEW = "shapefile_layer"
STUDY_REGION = Extent(-106.0, 28.55, -83.21, 42.65)

# Fields used by the profile query, with fallback types for those missing from all of a layer's sets.
_PROFILE_FIELDS = {
    "districts": {"ID": "bigint", "NAME": "string", "POP": "bigint"},
    "places": {"STAFFED": "boolean", "SURVEYED": "date"},
    "routes": {"SPEED": "double"},
}
_PROFILE_SQL = """
    WITH inside AS (
        SELECT left_base_path AS base_path, left_record_no AS record_no, count(*) AS places,
               count_if(try_cast(right_staffed AS boolean)) AS staffed,
               max(try_cast(right_surveyed AS date)) AS last_surveyed
        FROM district_places GROUP BY ALL
    ), meeting AS (
        SELECT left_base_path AS base_path, left_record_no AS record_no, count(*) AS routes,
               max(try_cast(right_speed AS double)) AS top_speed
        FROM district_routes GROUP BY ALL
    )
    SELECT base_path, record_no,
           try_cast(id AS bigint) AS district_id,
           string(name) AS district_name,
           try_cast(pop AS bigint) AS population,
           coalesce(inside.places, 0) AS place_count,
           coalesce(inside.staffed, 0) AS staffed_count,
           inside.last_surveyed,
           coalesce(meeting.routes, 0) AS route_count,
           meeting.top_speed
    FROM districts
    LEFT JOIN inside USING (base_path, record_no)
    LEFT JOIN meeting USING (base_path, record_no)
"""


def shapefile_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each shapefile set can be loaded, with the reason for any failure."""
    return Inputs.of(spark, source).shapefiles().audit().drop("fields")


def shapefile_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load all records as WKB with their state and county codes.

    The records are also registered as the temp view ``shapefile_layer``, with a typed column for
    every field found in any set. Skipped sets are reported as CSV in ``output``.
    """
    dataset = Inputs.of(spark, source).shapefiles().stored()
    _report_skipped([dataset], output)
    columns = {name.lower(): column for name, column in dataset.field_columns().items()}
    records = dataset.records()
    records.withColumns(columns | _county_code_columns()).createOrReplaceTempView(
        LAYER_VIEW
    )
    return records.withColumns(_county_code_columns()).selectExpr(
        *(
            "base_path",
            "record_no",
            "statefp",
            "countyfp",
            "shape_type",
            "vertex_count",
        ),
        *("bounds.*", "wkb AS geom"),
    )


def shapefile_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per record and attribute, typed according to the source file's header."""
    records = Inputs.of(spark, source).shapefiles().records()
    return explode_attributes(records.select("base_path", "record_no", "attributes"))


def shapefile_polygons(spark: SparkSession, source: Source) -> DataFrame:
    """Explode polygon records into single polygons, with hole count, vertex count and area."""
    records = Inputs.of(spark, source).shapefiles().records()
    polygons = explode_polygons(
        records.withColumn("feature_id", get_attribute("ID", "bigint"))
    )
    return polygons.select(
        *("base_path", "record_no", "polygon_no", "feature_id"),
        F.expr("size(geometry.coords[0]) - 1 AS hole_count"),
        vertex_count("geometry").alias("vertex_count"),
        area("geometry").alias("area"),
    )


def shapefile_window_scan(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    window: Extent = STUDY_REGION,
    fields: Sequence[str] = ("STATEFP", "COUNTYFP"),
    with_geometry: bool = False,
) -> DataFrame:
    """List the districts that intersect ``window``, with the selected fields and their bounds.

    Shapefile sets are read in place without storing a copy. Only ``fields`` are decoded, as
    strings, and sets whose header bounds fall outside the window are pruned. Pruned sets, and
    any remaining sets that are invalid, are reported as CSV in ``output``.
    """
    read_options = ReadOptions(fields, window)
    districts = Inputs.of(spark, source).shapefiles("districts", selection=read_options)
    _report_skipped([districts], output)
    attribute_columns = (get_attribute(name).alias(name.lower()) for name in fields)
    geometry_columns = (
        ["geometry.bbox.*", "geometry"] if with_geometry else ["geometry.bbox.*"]
    )
    intersecting = relate_to_region(
        drop_empty_shapes(districts.records()), rectangle(*window)
    )
    return intersecting.select(
        "base_path", "record_no", *attribute_columns, *geometry_columns
    )


def district_raster_index(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """List the rasters that intersect each district, flagging those that fully cover it.

    Districts are projected from degrees to Web Mercator to match the rasters. A shapefile set that
    declares another known CRS raises an error. A district with no matching raster gets one row
    with null raster columns. Skipped sets are reported as CSV in ``output``.
    """
    inputs = Inputs.of(spark, source)
    join_keys = ["base_path", "record_no"]
    dataset = inputs.shapefiles("districts", selection=ReadOptions(fields=())).stored()
    _report_skipped([dataset], output)
    districts = dataset.shapes(*join_keys, assume=DEGREES)
    headers = materialize(
        read_headers(inputs.raster_files()).select("file_path", "raster")
    )
    return districts.select(join_keys).join(
        join_rasters(districts, headers), join_keys, "left"
    )


def routes_cross_districts(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join two shapefile folders to find the routes that cross districts.

    Skipped sets are reported as CSV in ``output``.
    """
    inputs = Inputs.of(spark, source)
    routes, districts = (
        inputs.shapefiles(name, selection=ReadOptions(fields=["ID"])).audited()
        for name in ("routes", "districts")
    )
    _report_skipped([routes, districts], output)
    pairs = spatial_join(
        _load_prefixed_shapes(routes, "route"),
        _load_prefixed_shapes(districts, "district"),
        "crosses",
    )
    return pairs.selectExpr(
        "* EXCEPT (route_id, district_id)", "route_id", "district_id"
    )


def points_to_districts(spark: SparkSession, source: Source) -> DataFrame:
    """Tag each CSV point with the id and codes of its containing districts, or nulls if none."""
    inputs = Inputs.of(spark, source)
    district_columns = {
        "district_id": get_attribute("ID", "bigint"),
        **_county_code_columns(),
    }
    read_options = ReadOptions(fields=["ID", "STATEFP", "COUNTYFP"])
    dataset = inputs.shapefiles("districts", in_degrees=True, selection=read_options)
    points = inputs.points()
    districts = dataset.records().withColumns(district_columns)
    matches = points_in_polygons(
        points, districts.select(*district_columns, "geometry")
    ).drop("x", "y")
    return points.select("line_id").join(matches.distinct(), "line_id", "left")


def district_profile(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Aggregate the places that each district contains and the routes that intersect it.

    The layers are registered as the temp views ``districts``, ``places`` and ``routes``, with a
    typed column for every field in their sets. Skipped sets are reported as CSV in ``output``.
    """
    inputs = Inputs.of(spark, source)
    datasets = {name: inputs.shapefiles(name).stored() for name in _PROFILE_FIELDS}
    _report_skipped(datasets.values(), output)
    for name, fields in _PROFILE_FIELDS.items():
        layer = datasets[name].layer()
        missing_fields = fields.keys() - map(str.upper, layer.columns)
        layer = layer.withColumns(
            {field: F.lit(None).cast(fields[field]) for field in missing_fields}
        )
        layer.createOrReplaceTempView(name)
    register_pairs(spark, "district_places", Pairing("districts", "contains", "places"))
    register_pairs(
        spark, "district_routes", Pairing("districts", "intersects", "routes")
    )
    return spatial_sql(spark, _PROFILE_SQL)


def _county_code_columns() -> dict:
    return {"statefp": get_attribute("STATEFP"), "countyfp": get_attribute("COUNTYFP")}


def _load_prefixed_shapes(dataset: Shapefiles, prefix: str) -> DataFrame:
    return dataset.shapes(
        F.col("base_path").alias(f"{prefix}_path"),
        F.col("record_no").alias(f"{prefix}_record"),
        get_attribute("ID", "bigint").alias(f"{prefix}_id"),
    )


def _report_skipped(datasets: Iterable[Shapefiles], output: str | None) -> None:
    skipped = reduce(DataFrame.union, (dataset.skipped() for dataset in datasets))
    replace_table(
        skipped, output_path(skipped.sparkSession, output, "skipped_sets"), kind="csv"
    )
