"""Density-based clustering of points (DBSCAN; Ester, Kriegel, Sander and Xu, 1996)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.operators.components import connected_components
from quadrille.operators.point_join import points_in_discs
from quadrille.plans.skew import lookup_join
from quadrille.plans.stages import materialize, ensure_parallelism

# Grid cell width in radii. Just under 1 / sqrt(2), so any two points in a cell are neighbours.
_CLIQUE_SIDE = 0.7


def density_clusters(
    points: DataFrame, id_column: str, radius: float, min_points: int
) -> DataFrame:
    """Add ``neighbour_count``, ``point_role`` and ``cluster_id`` to points with unique ids.

    A point's neighbours are the points strictly closer than ``radius``, including itself. A point
    with at least ``min_points`` neighbours is 'core', any other neighbour of a core point is
    'border', and the rest are 'noise'. A cluster's id is its smallest core point id; a border
    point takes the smallest cluster id among its core neighbours.

    Points are first deduplicated by location, and core points are connected per grid cell rather
    than pairwise, so no shuffle grows with the number of pairs.
    """
    locations = materialize(
        points.groupBy("x", "y").agg(
            F.count("*").alias("weight"), F.min(id_column).alias("id")
        )
    )
    locations = materialize(
        _find_neighbours(locations.drop("weight"), locations.drop("id"), radius)
        .groupBy("x", "y", "id")
        .agg(F.sum("weight").alias("neighbour_count"))
        .withColumn("is_core", F.col("neighbour_count") >= min_points)
    )
    labelled = locations.join(
        _assign_cluster_ids(locations, radius), ["x", "y"], "left"
    ).selectExpr(
        "* EXCEPT (id, is_core)",
        "IF(is_core, 'core', IF(cluster_id IS NULL, 'noise', 'border')) AS point_role",
    )
    return lookup_join(points, materialize(labelled), ["x", "y"])


def _find_neighbours(points: DataFrame, centres: DataFrame, radius: float) -> DataFrame:
    return points_in_discs(ensure_parallelism(points), centres, radius, inclusive=False)


def _assign_cluster_ids(locations: DataFrame, radius: float) -> DataFrame:
    """Return the ``cluster_id`` of each location that has a core neighbour."""
    grid_cell = F.array(
        *(F.floor(F.col(axis) / (_CLIQUE_SIDE * radius)) for axis in "xy")
    )
    core_points = locations.where("is_core").withColumn("square", grid_cell)
    representatives = materialize(
        core_points.groupBy("square").agg(F.min("id").alias("leader"))
    )
    core_points = lookup_join(core_points, representatives, ["square"]).select(
        "x", "y", "leader"
    )
    # A neighbourhood overlaps at most 4 x 4 grid cells, which bounds the size of collect_set.
    neighbour_cells = materialize(
        _find_neighbours(locations, core_points, radius)
        .groupBy("x", "y", "is_core")
        .agg(F.collect_set("leader").alias("leaders"))
    )
    edges = neighbour_cells.where("is_core").selectExpr(
        "array_min(leaders) AS a", "explode(leaders) AS b"
    )
    nodes = neighbour_cells.select("x", "y", F.explode("leaders").alias("node"))
    return (
        lookup_join(nodes, materialize(connected_components(edges)), ["node"])
        .groupBy("x", "y")
        .agg(F.min("component").alias("cluster_id"))
    )
