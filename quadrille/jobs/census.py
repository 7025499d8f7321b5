"""Spatial joins between the census layers: edges, area landmarks, water bodies and point landmarks.

Jobs that return pairs emit one row per matching pair of input rows, so duplicate input rows
produce duplicate pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.jobs.inputs import Inputs, Source
from quadrille.operators.components import connected_shapes
from quadrille.operators.join_size import estimate_join_sizes
from quadrille.operators.spatial_join import (
    PreparedLayer,
    count_matches,
    distance_join,
    list_matches,
    relation_join,
    self_join,
    spatial_join,
)
from quadrille.plans.stages import materialize

NEIGHBOUR_DISTANCE = 1.0
WATERSIDE_DISTANCE = 50.0

_ID_COLUMNS = {
    "edges": "edge_id",
    "arealm": "landmark_id",
    "areawater": "water_id",
    "pointlm": "point_id",
}


def _load_layer(inputs: Inputs, name: str) -> DataFrame:
    return inputs.joinable(name).selectExpr(f"id AS {_ID_COLUMNS[name]}", "geometry")


def _load_layer_pair(
    spark: SparkSession, source: Source, left: str, right: str
) -> list[DataFrame]:
    return [_load_layer(Inputs.of(spark, source), name) for name in (left, right)]


def _self_join_layer(
    spark: SparkSession, source: Source, name: str, predicate: str
) -> DataFrame:
    pairs = self_join(
        Inputs.of(spark, source).joinable(name).select("id", "geometry"), predicate
    )
    return pairs.select("left_id", "right_id")


def edges_intersect_landmarks(spark: SparkSession, source: Source) -> DataFrame:
    """Find all intersecting pairs of edges and area landmarks."""
    return spatial_join(
        *_load_layer_pair(spark, source, "edges", "arealm"), "intersects"
    )


def landmarks_touch_water(spark: SparkSession, source: Source) -> DataFrame:
    """Find area landmarks that touch a water body without overlapping it."""
    return spatial_join(
        *_load_layer_pair(spark, source, "arealm", "areawater"), "touches"
    )


def edges_cross_landmarks(spark: SparkSession, source: Source) -> DataFrame:
    """Find edges that run partly inside and partly outside an area landmark."""
    return spatial_join(*_load_layer_pair(spark, source, "edges", "arealm"), "crosses")


def edges_cross_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Find edges that cross at interior points (e.g. overpasses); pairs appear in both orders."""
    return _self_join_layer(spark, source, "edges", "crosses")


def edges_cross_water(spark: SparkSession, source: Source) -> DataFrame:
    """Find edges that run partly inside and partly outside a water body."""
    return spatial_join(
        *_load_layer_pair(spark, source, "edges", "areawater"), "crosses"
    )


def water_overlaps_water(spark: SparkSession, source: Source) -> DataFrame:
    """Find water bodies that partially overlap; pairs appear in both orders."""
    return _self_join_layer(spark, source, "areawater", "overlaps")


def landmarks_overlap_landmarks(spark: SparkSession, source: Source) -> DataFrame:
    """Find area landmarks that partially overlap; pairs appear in both orders."""
    return _self_join_layer(spark, source, "arealm", "overlaps")


def points_within_water(spark: SparkSession, source: Source) -> DataFrame:
    """Find point landmarks within a water body, excluding its boundary and holes (islands)."""
    return spatial_join(
        *_load_layer_pair(spark, source, "pointlm", "areawater"), "within"
    )


def landmarks_near_points(spark: SparkSession, source: Source) -> DataFrame:
    """Find area landmarks and point landmarks that are at most one unit apart."""
    return distance_join(
        *_load_layer_pair(spark, source, "arealm", "pointlm"), NEIGHBOUR_DISTANCE
    ).drop("distance")


def water_near_points(spark: SparkSession, source: Source) -> DataFrame:
    """Find water bodies and point landmarks that are at most one unit apart."""
    return distance_join(
        *_load_layer_pair(spark, source, "areawater", "pointlm"), NEIGHBOUR_DISTANCE
    ).drop("distance")


def edges_near_landmarks(spark: SparkSession, source: Source) -> DataFrame:
    """Find edges that pass within one unit of an area landmark."""
    return distance_join(
        *_load_layer_pair(spark, source, "edges", "arealm"), NEIGHBOUR_DISTANCE
    ).drop("distance")


def shape_distances(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distance from each area landmark to every water body within 50 units."""
    return distance_join(
        *_load_layer_pair(spark, source, "arealm", "areawater"), WATERSIDE_DISTANCE
    )


def landmark_water_relations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the topological relation of each area landmark to each water body it intersects."""
    return relation_join(*_load_layer_pair(spark, source, "arealm", "areawater"))


def landmarks_contain_shapes(spark: SparkSession, source: Source) -> DataFrame:
    """List the points, edges and water bodies that each area landmark contains."""
    inputs = Inputs.of(spark, source)
    features = inputs.layers("pointlm", "edges", "areawater")
    features = features.selectExpr("layer", "id AS shape_id", "geometry")
    return spatial_join(_load_layer(inputs, "arealm"), features, "contains")


def edges_by_landmark(spark: SparkSession, source: Source) -> DataFrame:
    """For each area landmark with a match, list the ids of all edges that intersect it."""
    matches = list_matches(
        *_load_layer_pair(spark, source, "edges", "arealm"), "intersects", of="edge_id"
    )
    return matches.toDF("landmark_id", "edge_ids", "edge_count")


def water_crossings_by_county(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct edges, edges crossing water and water bodies crossed per county."""
    inputs = Inputs.of(spark, source)
    edges = inputs.joinable("edges").select("statefp", "countyfp", "id", "geometry")
    crossings = spatial_join(edges, _load_layer(inputs, "areawater"), "crosses")
    return (
        crossings.unionByName(edges.drop("geometry"), allowMissingColumns=True)
        .groupBy("statefp", "countyfp")
        .agg(
            F.count_distinct("id").alias("edge_count"),
            F.expr(
                "count(DISTINCT id) FILTER (WHERE water_id IS NOT NULL) AS crossing_edges"
            ),
            F.count_distinct("water_id").alias("waters_crossed"),
        )
    )


def water_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Count the points within, edges crossing and landmarks touching each water body.

    The water layer is prepared once and reused for all three joins.
    """
    inputs = Inputs.of(spark, source)
    water = _load_layer(inputs, "areawater")
    metrics = {
        "points_within": ("pointlm", "within"),
        "edges_crossing": ("edges", "crosses"),
        "landmarks_touching": ("arealm", "touches"),
    }
    counts = water.select("water_id")
    with PreparedLayer(water) as prepared:
        for metric, (layer, predicate) in metrics.items():
            matches = count_matches(inputs.joinable(layer), prepared, predicate)
            counts = counts.unionByName(
                matches.toDF("water_id", metric), allowMissingColumns=True
            )
        totals = (F.sum(metric).alias(metric) for metric in metrics)
        return materialize(counts.fillna(0).groupBy("water_id").agg(*totals))


def connected_waters(spark: SparkSession, source: Source) -> DataFrame:
    """Group water bodies into systems by computing their connected components."""
    components = connected_shapes(Inputs.of(spark, source).layer("areawater"), "id")
    return components.toDF("water_id", "system_id", "system_size")


def join_size_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of joining edges with landmarks, water bodies and themselves."""
    inputs = Inputs.of(spark, source)
    layers = {name: inputs.joinable(name) for name in ("arealm", "areawater", "edges")}
    return estimate_join_sizes(layers["edges"], layers)
