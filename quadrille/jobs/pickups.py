"""Jobs that analyse taxi pickups and city landmarks.

Distances are in projected metres (Web Mercator), which overstate ground distances away from the
equator.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions import colors
from quadrille.functions.measures import centroid
from quadrille.functions.numbers import parse_decimal
from quadrille.functions.pixels import Canvas
from quadrille.functions.projection import mercator_x, mercator_y, to_mercator
from quadrille.jobs.inputs import Inputs, Source, has_valid_coordinates, output_path
from quadrille.operators import maps
from quadrille.operators.balanced_zones import BalancedZones
from quadrille.operators.colocation import estimate_ripley_curve, ripley_curve
from quadrille.operators.extents import core_extent, layer_extent, measure_points
from quadrille.operators.hot_spots import hot_spots
from quadrille.operators.layout import partition_by_zone
from quadrille.operators.point_join import points_in_discs, points_in_polygons
from quadrille.plans.stages import evaluate_once, materialize, ensure_parallelism
from quadrille.sources.images import render, save_image
from quadrille.sources.tables import replace_table

BUFFER_RADIUS_FRACTION = 0.001
MAP_PIXELS = 1000
ZOOMS = (6, 12)
# The first line of the co-location report.
REPORT_HEADER = "distance(meter),observedL,difference,coLocationStatus"

log = logging.getLogger(__name__)


def pickup_points(spark: SparkSession, source: Source) -> DataFrame:
    """Parse every trip's coordinates as decimals, and project the valid ones to Web Mercator."""
    raw_trips = ensure_parallelism(
        Inputs.of(spark, source).fields("trips", "trip_id", "lon", "lat")
    )
    trips = raw_trips.withColumns(
        {axis: parse_decimal(axis, 24, 14) for axis in ("lon", "lat")}
    )
    trips = evaluate_once(
        trips, x=F.col("lon").cast("double"), y=F.col("lat").cast("double")
    )
    x = F.when(has_valid_coordinates(), mercator_x("x"))
    y = F.when(has_valid_coordinates(), mercator_y("y"))
    return trips.withColumns({"x": x, "y": y})


def pickup_core_extent(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an extent that contains nearly all pickups, excluding outliers."""
    extent = core_extent(Inputs.of(spark, source).pickups())
    return extent.withColumnRenamed("point_count", "pickup_count")


def pickups_per_landmark(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pickups and distinct trips that start inside each landmark or on its boundary."""
    inputs = Inputs.of(spark, source)
    landmarks = inputs.layer("city_landmarks").withColumnRenamed("id", "landmark_id")
    counts = (
        points_in_polygons(
            inputs.pickups(), landmarks.select("landmark_id", "geometry")
        )
        .groupBy("landmark_id")
        .agg(
            F.count("*").alias("pickup_count"),
            F.count_distinct("trip_id").alias("trip_count"),
        )
    )
    attributes = landmarks.select("landmark_id", "fclass", "fullname")
    return attributes.join(counts, "landmark_id", "left").fillna(
        0, ["pickup_count", "trip_count"]
    )


def circle_join(spark: SparkSession, source: Source) -> DataFrame:
    """Join landmark centroids to pickups within 0.1% of the pickup extent's longer side."""
    landmarks, pickups = _load_landmarks_and_pickups(spark, source)
    radius = BUFFER_RADIUS_FRACTION * measure_points(pickups)[1].longer_side
    pairs = points_in_discs(pickups, landmarks.drop("fclass"), radius)
    return pairs.select("landmark_id", "trip_id", "distance")


def colocation(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether pickups cluster around landmarks, using Ripley's K and L at ten distances."""
    curve = materialize(
        ripley_curve(*_load_landmarks_and_pickups(spark, source)).drop("site_count")
    )
    log.info("co-location report\n%s", "\n".join(colocation_report(curve)))
    return curve


def colocation_report(curve: DataFrame) -> Iterator[str]:
    """Yield the result of :func:`colocation` as CSV lines, starting with the header."""
    yield REPORT_HEADER
    for row in sorted(curve.collect()):
        yield f"{row.distance},{row.observed_l},{row.difference},{row.status}"


def colocation_by_class(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a Ripley curve per landmark class to show which classes pickups cluster around."""
    curves = ripley_curve(*_load_landmarks_and_pickups(spark, source), by=["fclass"])
    return curves.selectExpr(
        "fclass",
        "step",
        "site_count AS landmark_count",
        "* EXCEPT (fclass, step, site_count)",
    )


def colocation_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the Ripley curve up to 10% of the city extent, where exact counts are too costly."""
    return estimate_ripley_curve(*_load_landmarks_and_pickups(spark, source))


def colocation_map(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Draw the landmarks' outlines over a heat map of the pickups, and save it as a PNG."""
    inputs = Inputs.of(spark, source)
    landmarks = inputs.layer("city_landmarks").select(
        to_mercator("geometry").alias("geometry")
    )
    canvas = Canvas(*layer_extent(landmarks), MAP_PIXELS, MAP_PIXELS, swap_axes=True)
    counts = maps.count_per_pixel(
        maps.point_pixels(_project_points(inputs.pickups()), canvas)
    )
    heat_map = maps.with_max_weight(maps.blur(counts, canvas, radius=1))
    outlines = (
        maps.outline_pixels(landmarks, canvas)
        .distinct()
        .withColumn("outline", F.lit(True))
    )
    composite = maps.overlay(
        maps.paint(heat_map, colors.heat("weight", "max_weight")).drop("max_weight"),
        maps.paint(outlines, colors.color(*colors.BLACK)),
    )
    pixels = materialize(composite.fillna({"weight": 0, "outline": False}))
    save_image(
        render(pixels, MAP_PIXELS, MAP_PIXELS),
        output_path(spark, output, "colocation.png"),
    )
    return pixels


def density_pyramid(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pickups in each pixel of the web map tiles at zoom levels 6 to 12."""
    return maps.web_pyramid(Inputs.of(spark, source).pickups(), *ZOOMS)


def balanced_zones(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Build zones with similar pickup counts, and write the pickups partitioned by zone."""
    pickups = Inputs.of(spark, source).pickups()
    zones = BalancedZones.fit(pickups)
    partitioned = partition_by_zone(zones.assign(pickups), "zone_id").drop("zone_size")
    replace_table(
        partitioned,
        output_path(spark, output, "pickups_by_zone"),
        partition_by=["zone_id"],
    )
    return zones.table.withColumnRenamed("zone_size", "pickup_count")


def pickup_hot_spots(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster the pickup locations and return the sixteen cluster centres."""
    clusters = hot_spots(_project_points(Inputs.of(spark, source).pickups()))
    return clusters.withColumnRenamed("point_count", "pickup_count")


def _project_points(points: DataFrame) -> DataFrame:
    return evaluate_once(points, x=mercator_x("x"), y=mercator_y("y"))


def _load_landmarks_and_pickups(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    """Load the landmark centroids and the pickups, both projected to Web Mercator."""
    inputs = Inputs.of(spark, source)
    landmarks = evaluate_once(
        inputs.layer("city_landmarks"), centre=centroid("geometry")
    )
    centroids = landmarks.selectExpr(
        "id AS landmark_id", "fclass", "centre.x", "centre.y"
    )
    return _project_points(centroids).dropna(subset=["x", "y"]), _project_points(
        inputs.pickups()
    )
