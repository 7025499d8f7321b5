"""Jobs that load and query the country-wide CSV files of points, rectangles and polygons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.crs import DEGREES, WEB_MERCATOR
from quadrille.functions.geometry import point, to_wkb, vertex_count, vertices
from quadrille.functions.projection import reproject
from quadrille.jobs.inputs import Inputs, Source, output_path
from quadrille.operators.extents import Extent
from quadrille.operators.filters import within_window
from quadrille.operators.point_join import count_points
from quadrille.operators.zone_join import ZonedPoints
from quadrille.plans.stages import evaluate_once, materialize
from quadrille.sources import csv

# Mainland bounding box in degrees: west, south, east, north.
MAINLAND_EXTENT = Extent(-126.790180, 24.863836, -64.630926, 50.0)


def csv_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Split each non-blank line into string fields, without type inference."""
    return csv.scan(Inputs.of(spark, source).lines())


def csv_points(spark: SparkSession, source: Source, offset: int = 0) -> DataFrame:
    """Load the point file, reading x from field ``offset``, and flag invalid lines."""
    points = csv.points(Inputs.of(spark, source).lines("points"), offset)
    return points.selectExpr("line_id", "x IS NOT NULL AS is_valid", "x", "y")


def csv_rectangles(spark: SparkSession, source: Source) -> DataFrame:
    """Load the rectangle file as bounds and WKB, and flag invalid lines."""
    rectangles = csv.rectangles(Inputs.of(spark, source).lines("rectangles"))
    return _describe_shapes(rectangles).drop("vertex_count")


def csv_polygons(spark: SparkSession, source: Source) -> DataFrame:
    """Load the polygon file as bounds and WKB, and flag lines without a closed ring."""
    return _describe_shapes(csv.polygons(Inputs.of(spark, source).lines("polygons")))


def range_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return the points, rectangles and polygons contained in the mainland extent."""
    inputs = Inputs.of(spark, source)
    points = evaluate_once(csv.points(inputs.lines("points")), geometry=point("x", "y"))
    features = (
        points.drop("x", "y")
        .union(csv.rectangles(inputs.lines("rectangles")))
        .union(csv.polygons(inputs.lines("polygons")))
    )
    return within_window(features, MAINLAND_EXTENT).select(
        "line_id", "layer", "geometry.bbox.*"
    )


def reproject_layer(spark: SparkSession, source: Source) -> DataFrame:
    """Reproject the polygons from degrees to Web Mercator and return one row per vertex."""
    polygons = reproject(Inputs.of(spark, source).polygons(), DEGREES, WEB_MERCATOR)
    indexed_vertices = polygons.select("line_id", F.posexplode(vertices("geometry")))
    return indexed_vertices.selectExpr(
        "line_id", "pos + 1 AS vertex_no", "col.x", "col.y"
    )


def count_by_polygon(spark: SparkSession, source: Source) -> DataFrame:
    """Count the points inside or on the boundary of each polygon, omitting polygons with none."""
    inputs = Inputs.of(spark, source)
    return count_points(inputs.points(), inputs.polygons()).toDF(
        "polygon_id", "point_count"
    )


def _describe_shapes(features: DataFrame) -> DataFrame:
    return features.select(
        "line_id",
        F.isnotnull("geometry").alias("is_valid"),
        vertex_count("geometry").alias("vertex_count"),
        "geometry.bbox.*",
        to_wkb("geometry").alias("geom"),
    )


def balanced_zone_join(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Partition polygons by the points' balanced zones, and count points per zone and polygon.

    Both layers are bucketed identically by zone and written to ``points`` and ``polygons`` under
    ``output``. The counts come from a bucketed join that shuffles neither table.
    """
    inputs = Inputs.of(spark, source)
    output_dir = output_path(spark, output, "zoned_layers")
    zoned_points = ZonedPoints.store(
        materialize(inputs.points()), f"{output_dir}/points"
    )
    polygons = inputs.polygons().withColumnRenamed("line_id", "polygon_id")
    zoned_polygons = zoned_points.align(polygons, f"{output_dir}/polygons")
    counts = (
        zoned_points.count(zoned_polygons)
        .unionByName(
            zoned_polygons.selectExpr("zone_id", "polygon_id", "0 AS point_count")
        )
        .groupBy("zone_id", "polygon_id")
        .agg(F.sum("point_count").alias("point_count"))
    )
    zone_counts = zoned_points.zones.table.join(counts, "zone_id", "left").fillna(
        0, "point_count"
    )
    return zone_counts.selectExpr(
        "zone_id", "polygon_id", "* EXCEPT (zone_id, polygon_id)"
    )
