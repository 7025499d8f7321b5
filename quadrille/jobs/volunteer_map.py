"""Jobs on the volunteer map's layers: buildings, green areas, roads and points of interest."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.expressions import double
from quadrille.functions.geometry import geometry_type_name, vertex_count
from quadrille.functions.measures import centroid
from quadrille.jobs.inputs import Inputs, Source, output_path
from quadrille.operators.extents import Extent
from quadrille.operators.layout import sort_by_zone
from quadrille.operators.spatial_join import distance_join, self_join, spatial_join
from quadrille.plans.stages import materialize
from quadrille.sources.geoparquet import (
    count_row_groups,
    read_geoparquet,
    register_geoparquet,
    write_geoparquet,
)
from quadrille.sql import spatial_sql

ROADSIDE_DISTANCE = 50.0
STUDY_WINDOW = Extent(500_070, 200_210, 520_400, 200_560)
STORED_VIEW = "stored_layer"

_ATTRIBUTES = ("feature_id", "layer", "fclass", "fullname")

log = logging.getLogger(__name__)


def _load_layers(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    inputs = Inputs.of(spark, source)
    return [
        inputs.joinable(name).selectExpr(f"id AS {name}_id", "geometry")
        for name in names
    ]


def _deduplicate_features(shapes: DataFrame) -> DataFrame:
    """Deduplicate features by ID (the first column), assuming duplicates are exact copies."""
    return materialize(shapes.dropDuplicates(shapes.columns[:1]))


def _load_features(spark: SparkSession, source: Source) -> DataFrame:
    features_df = (
        Inputs.of(spark, source).map_features().withColumnRenamed("id", "feature_id")
    )
    return features_df.select(*_ATTRIBUTES, "geometry")


def buildings_touch_roads(spark: SparkSession, source: Source) -> DataFrame:
    """Find roads that touch a building's boundary without intersecting its interior."""
    return spatial_join(*_load_layers(spark, source, "building", "road"), "touches")


def areas_cross_roads(spark: SparkSession, source: Source) -> DataFrame:
    """Find roads that run partly inside and partly outside a green area."""
    return spatial_join(*_load_layers(spark, source, "area", "road"), "crosses")


def pois_within_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Find points of interest within a green area."""
    return spatial_join(*_load_layers(spark, source, "poi", "area"), "within")


def buildings_overlap_areas(spark: SparkSession, source: Source) -> DataFrame:
    """Find buildings that partially overlap a green area."""
    return spatial_join(*_load_layers(spark, source, "building", "area"), "overlaps")


def road_relations(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each pair of intersecting roads as a junction, a crossing or an overlap."""
    roads_df = _deduplicate_features(Inputs.of(spark, source).shapes("road", "id"))
    return (
        self_join(roads_df, "intersects").where("left_id < right_id").drop("distance")
    )


def nearest_road(spark: SparkSession, source: Source) -> DataFrame:
    """For each point of interest, count the roads within 50 units and return the nearest."""
    pois_df, roads_df = map(
        _deduplicate_features, _load_layers(spark, source, "poi", "road")
    )
    nearest_expr = (
        "min(struct(distance, road_id)) FILTER (WHERE road_id IS NOT NULL) AS nearest"
    )
    return (
        distance_join(pois_df, roads_df, ROADSIDE_DISTANCE)
        .unionByName(pois_df.select("poi_id"), allowMissingColumns=True)
        .groupBy("poi_id")
        .agg(F.count("road_id").alias("road_count"), F.expr(nearest_expr))
        .select("poi_id", "road_count", "nearest.distance", "nearest.road_id")
    )


def centroids(spark: SparkSession, source: Source) -> DataFrame:
    """Return each feature's attributes and centroid coordinates."""
    centroids_df = _load_features(spark, source).withColumn(
        "centre", centroid("geometry")
    )
    return centroids_df.select(*_ATTRIBUTES, "centre.x", "centre.y")


def geoparquet_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the map as GeoParquet, then read it back and summarise each row's geometry."""
    output_dir = output_path(spark, output, "volunteer_map")
    write_geoparquet(_load_features(spark, source), output_dir, overwrite=True)
    return read_geoparquet(spark, output_dir).select(
        *_ATTRIBUTES,
        geometry_type_name("geometry").alias("geometry_type"),
        vertex_count("geometry").alias("vertex_count"),
        "geometry.bbox.*",
    )


def geoparquet_window_scan(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    window: Extent = STUDY_WINDOW,
) -> DataFrame:
    """Write the map as GeoParquet sorted by zone and return the features intersecting a window.

    Pass an existing layer as the ``stored_layer`` input to skip the write. The layer is registered
    as a view of that name, and its total and skipped row group counts are logged.
    """
    if isinstance(source, Mapping) and STORED_VIEW in source:
        layer_dir = str(source[STORED_VIEW])
    else:
        layer_dir = output_path(spark, output, "zoned_map")
        sorted_df = sort_by_zone(materialize(_load_features(spark, source)))
        write_geoparquet(sorted_df, layer_dir, overwrite=True, row_groups_by="zone_id")
    total, skipped = count_row_groups(spark, layer_dir, window)
    log.info(
        "%s has %d row groups, of which the window skips %d", layer_dir, total, skipped
    )
    register_geoparquet(spark, STORED_VIEW, layer_dir)
    window_expr = f"ST_PolygonFromEnvelope({', '.join(map(double, window))})"
    query = f"""
        SELECT * EXCEPT (geometry), geometry.bbox.*, ST_Contains({window_expr}, geometry) AS is_contained
        FROM {STORED_VIEW}
        WHERE ST_Intersects({window_expr}, geometry)"""
    return spatial_sql(spark, query)
