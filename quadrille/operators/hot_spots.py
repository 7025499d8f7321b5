"""Deterministic k-means clustering of points with ``x`` and ``y``."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quadrille.functions.expressions import double
from quadrille.operators.extents import Extent, measure_points
from quadrille.plans.stages import materialize, ensure_parallelism

_FIXED_POINT_STEPS = 2**58

Centre = tuple[float, float]


def hot_spots(
    points: DataFrame, grid_size: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Cluster points around ``grid_size`` squared centres, or one per location if there are fewer.

    The result has ``spot_id``, ``x``, ``y``, ``point_count`` and ``squared_error``. Centres are
    initialised to the cell means of a ``grid_size`` by ``grid_size`` grid, and the error never
    increases afterwards. Each iteration over the weighted locations moves the centres to their
    cluster means, and splits the highest-error clusters while there are too few centres.
    Iteration stops when the relative improvement falls below ``tolerance``.
    """
    locations = materialize(points.groupBy("x", "y").agg(F.count("*").alias("weight")))
    count, extent = measure_points(locations, "weight")
    centres = (
        _fit_centres(ensure_parallelism(locations), extent, grid_size, tolerance)
        if count
        else [(0.0, 0.0)]
    )
    centre_x, centre_y = (
        F.element_at(F.lit(list(coords)), F.col("spot_id")) for coords in zip(*centres)
    )
    return (
        _assign_nearest_centre(locations, centres)
        .groupBy("spot_id")
        .agg(
            F.expr("sum(weight) AS point_count"),
            F.expr("sum(weight * error) AS squared_error"),
        )
        .select(
            "spot_id",
            centre_x.alias("x"),
            centre_y.alias("y"),
            "point_count",
            "squared_error",
        )
    )


def _fit_centres(
    locations: DataFrame, extent: Extent, grid_size: int, tolerance: float
) -> list[Centre]:
    def cell_index(axis: str, low: float, high: float) -> Column:
        index = F.floor((F.col(axis) - low) * grid_size / (high - low or 1))
        return F.least(index, F.lit(grid_size - 1))

    side = extent.longer_side
    num_clusters = grid_size**2
    means = _fixed_point_mean("x", extent.xmin, side), _fixed_point_mean(
        "y", extent.ymin, side
    )
    cells = locations.groupBy(
        cell_index("x", extent.xmin, extent.xmax),
        cell_index("y", extent.ymin, extent.ymax),
    )
    centres = sorted({(cell.x, cell.y) for cell in cells.agg(*means).collect()})
    aggregates = [
        *means,
        _fixed_point_mean("error", 0, 2 * side**2),
        F.sum("weight").alias("weight"),
        F.max(F.struct("error", "x", "y")).alias("farthest"),
    ]
    previous_error, converged = math.inf, False
    while True:
        clusters = (
            _assign_nearest_centre(locations, centres)
            .groupBy("spot_id")
            .agg(*aggregates)
            .collect()
        )
        error = math.fsum(cluster.weight * cluster.error for cluster in clusters)
        converged |= error >= previous_error * (
            1 - tolerance * (len(clusters) == num_clusters)
        )
        new_centres = (
            _replace_unused_centres(clusters, centres, num_clusters)
            if converged
            else _update_and_split_centres(clusters, num_clusters)
        )
        if converged and new_centres == centres:
            return centres
        centres, previous_error = new_centres, error


def _update_and_split_centres(clusters: list[Row], num_clusters: int) -> list[Centre]:
    """Return the cluster means, splitting the highest-error clusters if there are too few."""
    centres = {(cluster.x, cluster.y) for cluster in clusters}
    clusters = sorted(
        clusters, key=lambda cluster: (-cluster.weight * cluster.error, cluster.spot_id)
    )
    for cluster in clusters[: num_clusters - len(centres)]:
        dx = cluster.farthest.x - cluster.x
        dy = cluster.farthest.y - cluster.y
        if (dx or dy) and 2 * cluster.weight * cluster.error >= clusters[
            0
        ].weight * clusters[0].error:
            step = min(math.sqrt(cluster.error) / math.hypot(dx, dy), 1)
            centres.add((cluster.x + step * dx, cluster.y + step * dy))
    return sorted(centres)


def _replace_unused_centres(
    clusters: list[Row], centres: list[Centre], num_clusters: int
) -> list[Centre]:
    """Keep the centres of non-empty clusters and reseed the rest with the highest-error points."""
    used_centres = {centres[cluster.spot_id - 1] for cluster in clusters}
    outliers = sorted(
        (c.farthest for c in clusters if c.farthest.error > 0), reverse=True
    )
    return sorted(
        used_centres
        | {(point.x, point.y) for point in outliers[: num_clusters - len(used_centres)]}
    )


def _assign_nearest_centre(locations: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add the nearest centre's ``spot_id`` (lowest on ties) and squared distance as ``error``."""
    offsets = [(f"(x - {double(x)})", f"(y - {double(y)})") for x, y in centres]
    squared_distances = ", ".join(f"{dx} * {dx} + {dy} * {dy}" for dx, dy in offsets)
    return (
        locations.selectExpr("*", f"array({squared_distances}) AS errors")
        .selectExpr("*", "array_min(errors) AS error")
        .selectExpr(
            "* EXCEPT (errors)", "int(array_position(errors, error)) AS spot_id"
        )
    )


def _fixed_point_mean(column: str, min_value: float, span: float) -> Column:
    """Compute a weighted mean using integer sums, so the result is independent of row order."""
    origin = double(min_value)
    unit = double(span / _FIXED_POINT_STEPS or 1)
    quantized = f"CAST(bigint(({column} - {origin}) / {unit}) AS decimal(18, 0))"
    weighted_sum = f"sum({quantized} * CAST(weight AS decimal(15, 0)))"
    approx_mean = f"{origin} + double({weighted_sum}) / sum(weight) * {unit}"
    return F.expr(
        f"IF(min({column}) = max({column}), min({column}), {approx_mean}) AS {column}"
    )
