"""Jobs that summarise, filter or partition the census and map layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions import colors
from quadrille.functions.geometry import (
    from_wkb,
    polygon_literal,
    rectangle,
    to_wkb,
    to_wkt,
)
from quadrille.functions.pixels import Canvas
from quadrille.jobs.inputs import (
    CENSUS_LAYERS,
    MAP_LAYERS,
    Inputs,
    Source,
    TableInputs,
    output_path,
)
from quadrille.kernels.shapes import BOUNDS
from quadrille.operators import maps
from quadrille.operators.extents import layer_extent, summarize
from quadrille.operators.filters import relate_to_region, drop_empty_shapes
from quadrille.operators.layout import partition_by_zone, rebalance
from quadrille.operators.quad_zones import QuadZones
from quadrille.plans.stages import local_table, materialize
from quadrille.sources.images import render, save_image

STUDY_REGION = ((500_100, 200_100), (2_500_100, 200_100), (2_500_100, 2_200_100))
PREVIEW_ROWS = 20
NUM_SLICES = 1000


def layer_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the row count and extent of each of the eight layers."""
    inputs = Inputs.of(spark, source)
    census_features = inputs.layers(*CENSUS_LAYERS)
    map_features = inputs.map_features()
    features = census_features.unionByName(map_features, allowMissingColumns=True)
    layer_names = local_table(
        spark, [(name,) for name in CENSUS_LAYERS + MAP_LAYERS], "layer string"
    )
    return layer_names.join(summarize(features, "layer"), "layer", "left").selectExpr(
        "layer",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(shape_count, 0) AS shape_count",
        *BOUNDS,
        "xmax - xmin AS width",
        "ymax - ymin AS height",
        "(xmax - xmin) * (ymax - ymin) AS area",
    )


def county_envelopes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the envelope of each county's edges, as bounds and as a WKB polygon."""
    counties = summarize(Inputs.of(spark, source).layer("edges"), "statefp", "countyfp")
    return counties.drop("row_count").withColumn("envelope", to_wkb(rectangle(*BOUNDS)))


def layer_preview(spark: SparkSession, source: str) -> DataFrame:
    """Preview the area landmarks with the smallest ids, decoding only those rows to WKT."""
    preview = (
        TableInputs(spark, source).table("arealm").orderBy("id").limit(PREVIEW_ROWS)
    )
    decoded = preview.withColumn("geometry", from_wkb("geom"))
    return decoded.select("id", "statefp", "countyfp", to_wkt("geometry").alias("wkt"))


def region_relations(spark: SparkSession, source: Source) -> DataFrame:
    """List the census shapes that intersect the study region, with their spatial relation to it."""
    shapes = Inputs.of(spark, source).layers(*CENSUS_LAYERS)
    return relate_to_region(shapes, polygon_literal(*STUDY_REGION)).selectExpr(
        "layer",
        "id AS shape_id",
        "IF(relation = 'equals', 'within', relation) AS relation",
    )


def edge_density_map(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count edges per pixel over the layer's extent, and save the heat map as a PNG."""
    edges = Inputs.of(spark, source).layer("edges").select("geometry")
    canvas = Canvas(*layer_extent(edges), width=1000, height=600)
    weights = maps.with_max_weight(
        maps.count_per_pixel(maps.outline_pixels(edges, canvas))
    )
    pixels = maps.paint(weights, colors.heat("weight", "max_weight"))
    image = render(pixels, canvas.width, canvas.height)
    save_image(image, output_path(spark, output, "edges.png"))
    return weights.drop("max_weight")


def quad_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Partition the point landmarks into quadtree zones, splitting any that exceed capacity."""
    points = _load_point_landmarks(spark, source)
    assignments = (
        QuadZones.fit(points)
        .assign(points)
        .select("point_id", "quadkey", "depth", "zone_size")
    )
    return partition_by_zone(assignments, "quadkey")


def align_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each water body to the point landmark zones that its bounding box intersects."""
    water = drop_empty_shapes(Inputs.of(spark, source).shapes("areawater", "water_id"))
    aligned = QuadZones.fit(_load_point_landmarks(spark, source)).align(water)
    assignments = aligned.select("water_id", "quadkey", "zone_size")
    return water.select("water_id").join(assignments, "water_id", "left")


def rebalance_layer(spark: SparkSession, source: str) -> DataFrame:
    """Rebalance the edges, which are clustered by county, evenly across 1000 slices."""
    edges = (
        TableInputs(spark, source)
        .table("edges")
        .select("id", "statefp", "countyfp", "geom")
    )
    return rebalance(edges, NUM_SLICES)


def _load_point_landmarks(spark: SparkSession, source: Source) -> DataFrame:
    landmarks = drop_empty_shapes(Inputs.of(spark, source).layer("pointlm"))
    x = F.col("geometry.bbox.xmin").alias("x")
    y = F.col("geometry.bbox.ymin").alias("y")
    return materialize(landmarks.select(F.col("id").alias("point_id"), x, y))
