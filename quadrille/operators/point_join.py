"""Joins points to boxes, discs and polygons using equi-joins that keep the points in the JVM.

Points are rows with double columns ``x`` and ``y``. Boxes are bucketed into size classes, each
with a grid on which a box covers only a few cells, so a layer can mix very different box sizes.
Each point probes one cell per class, which avoids duplicate pairs. Classes whose measured size
fits the broadcast limit are broadcast; the rest use a shuffle join that splits skewed cells.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions import containment
from quadrille.functions.crs import require_same_crs
from quadrille.functions.expressions import double, quoted
from quadrille.operators.filters import drop_empty_shapes
from quadrille.plans.limits import Limits, row_bytes_sql
from quadrille.plans.skew import skew_join
from quadrille.plans.stages import evaluate_once, materialize, small_batches

_LONGER_SIDE_SQL = "greatest(bbox.xmax - bbox.xmin, bbox.ymax - bbox.ymin)"
_INSIDE_BOX_SQL = (
    "x >= bbox.xmin AND x <= bbox.xmax AND y >= bbox.ymin AND y <= bbox.ymax"
)
_SIZE_RATIO = 4
_INDEX_BITS = 26
# Up to this many boxes, merging into a coarser grid is cheaper than probing a separate one.
_RARE_BOXES = 32
# Classes up to this many bytes can use a finer grid, which yields fewer false-positive candidates.
_LIGHT_BYTES, _FINE_CELLS_PER_SIDE = 256 << 10, 4


@dataclass
class _SizeClass:
    """A bucket of boxes with a longer side of at most ``side`` that fit no smaller class."""

    side: float
    size_in_bytes: int

    @property
    def cells_per_side(self) -> int:
        return _FINE_CELLS_PER_SIDE if self.size_in_bytes <= _LIGHT_BYTES else 1

    @property
    def gridded_bytes(self) -> int:
        return self.size_in_bytes * (self.cells_per_side + 1) ** 2


def points_in_boxes(
    points: DataFrame,
    boxes: DataFrame,
    *,
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join each point to the rows of ``boxes`` whose ``bbox`` contains it, boundary included.

    ``then`` is a row-wise transformation applied inside the join. If it drops a large column of
    ``boxes``, that column is not copied for each matched pair.
    """
    boxes = boxes.where("bbox IS NOT NULL")
    classes = _size_classes(boxes)
    broadcast_ids, shuffle_ids = _split_by_budget(
        classes, Limits.of(boxes.sparkSession).broadcast_bytes
    )
    branches = []
    if broadcast_ids:
        point_cells, box_cells = _assign_grid_cells(
            points, boxes, classes, broadcast_ids
        )
        branches.append(point_cells.join(F.broadcast(box_cells), "_cell"))
    if shuffle_ids:
        branches.append(
            skew_join(
                *_assign_grid_cells(points, boxes, classes, shuffle_ids), ["_cell"]
            )
        )
    matched_dfs = (
        then(branch.where(_INSIDE_BOX_SQL).drop("_cell")) for branch in branches
    )
    return reduce(DataFrame.unionByName, matched_dfs)


def points_in_discs(
    points: DataFrame, centres: DataFrame, radius: float, *, inclusive: bool = True
) -> DataFrame:
    """Join points to the centres within ``radius`` and add a ``distance`` column.

    Both inputs have ``x`` and ``y``; those of ``centres`` become ``centre_x`` and ``centre_y``.
    """
    require_same_crs(points, centres)
    distance_sql = (
        "sqrt((x - centre_x) * (x - centre_x) + (y - centre_y) * (y - centre_y))"
    )
    return (
        points_in_boxes(points, search_discs(centres, radius))
        .selectExpr("* EXCEPT (bbox)", f"{distance_sql} AS distance")
        .where(f"distance {'<=' if inclusive else '<'} {double(radius)}")
    )


def search_discs(centres: DataFrame, radius: float) -> DataFrame:
    """Convert points to search discs with ``centre_x``, ``centre_y`` and an enclosing ``bbox``."""
    if not 0 <= radius < math.inf:
        raise ValueError(f"the radius must be finite and not negative, not {radius}")
    # Pad the box to include points whose distance equals the radius only in floating point.
    padded_radius = double(radius * (1 + 1e-12))
    bbox_sql = f"""struct(x - {padded_radius} AS xmin, y - {padded_radius} AS ymin,
                      x + {padded_radius} AS xmax, y + {padded_radius} AS ymax) AS bbox"""
    valid_centres = centres.where("x IS NOT NULL AND y IS NOT NULL")
    return valid_centres.selectExpr(
        "* EXCEPT (x, y)", "x AS centre_x", "y AS centre_y", bbox_sql
    )


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, *, boundary: bool = True
) -> DataFrame:
    """Join points to the polygons containing them, using an exact point-in-polygon test.

    Boundary points match unless ``boundary`` is false. The polygons' ``geometry`` is dropped.
    """
    require_same_crs(points, polygons)
    strip_at_point = F.expr(containment.strip_at_sql("_strips", "bbox", "y"))
    select_strip = partial(evaluate_once, _strips=strip_at_point)
    candidates = points_in_boxes(
        points, _materialize_strips(polygons), then=select_strip
    )
    comparison_sql = (
        f"!= {containment.OUTSIDE}" if boundary else f"= {containment.INSIDE}"
    )
    location_sql = containment.location_sql("_strips", "x", "y")
    return candidates.where(f"{location_sql} {comparison_sql}").drop("bbox", "_strips")


def count_points(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return ``point_count`` per polygon, grouped by the polygons' non-geometry columns.

    Boundary points are counted, and polygons without points are omitted. Points are pre-aggregated
    by coordinate, so duplicates stay cheap even where many polygons overlap.
    """
    point_counts = points.groupBy("x", "y").agg(F.count("*").alias("_points"))
    group_cols = [quoted(name) for name in polygons.columns if name != "geometry"]
    matched_df = points_in_polygons(point_counts, polygons)
    return matched_df.groupBy(group_cols).agg(F.sum("_points").alias("point_count"))


def _materialize_strips(polygons: DataFrame) -> DataFrame:
    """Materialize the polygons with ``bbox`` and ``_strips`` in place of ``geometry``."""
    # Index before filtering so this step shares a Python worker with upstream geometry decoding.
    indexed_df = drop_empty_shapes(
        polygons.withColumn("geometry", containment.build_strip_index("geometry"))
    )
    fields = {"bbox": F.col("geometry.bbox"), "_strips": F.col("geometry.strips")}
    with small_batches(polygons.sparkSession):
        return materialize(indexed_df.withColumns(fields).drop("geometry"))


def _size_classes(boxes: DataFrame) -> list[_SizeClass]:
    """Return size classes by ascending side length. There are few: at most one per power of 4."""
    # Enforce a minimum size so cell indices stay exact even for zero-extent boxes.
    min_side_sql = f"greatest(abs(bbox.xmin), abs(bbox.ymin), 1e-100) / {2**40}"
    bucket_stats = (
        boxes.selectExpr("bbox", f"{row_bytes_sql(boxes)} AS bytes")
        .groupBy(F.expr(f"ceil(log({_SIZE_RATIO}, {_LONGER_SIDE_SQL}))"))
        .agg(
            F.expr(f"max(greatest({_LONGER_SIDE_SQL}, {min_side_sql})) AS side"),
            F.expr("count(*) AS boxes"),
            F.expr("sum(bytes) AS bytes"),
        )
        .collect()
    )
    classes: list[_SizeClass] = []
    for row in sorted(bucket_stats, key=lambda row: -row.side):
        if classes and (row.boxes <= _RARE_BOXES or 2 * row.side >= classes[0].side):
            classes[0].size_in_bytes += row.bytes
        else:
            classes.insert(0, _SizeClass(row.side, row.bytes))
    return classes or [_SizeClass(1.0, 0)]


def _split_by_budget(
    classes: list[_SizeClass], budget: int
) -> tuple[list[int], list[int]]:
    """Split class indices into as many as fit the broadcast ``budget`` and the rest to shuffle."""
    broadcast_ids, shuffle_ids = [], []
    for size_in_bytes, class_id in sorted(
        (c.gridded_bytes, i) for i, c in enumerate(classes)
    ):
        budget -= size_in_bytes
        (broadcast_ids if budget >= 0 else shuffle_ids).append(class_id)
    return broadcast_ids, shuffle_ids


def _assign_grid_cells(
    points: DataFrame, boxes: DataFrame, classes: list[_SizeClass], class_ids: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Explode points and boxes to one row per overlapping ``_cell`` in the given size classes."""
    cell_sizes = [double(c.side / c.cells_per_side) for c in classes]
    probe_keys = (
        _cell_key(i, f"floor(x / {cell_sizes[i]})", f"floor(y / {cell_sizes[i]})")
        for i in class_ids
    )
    point_cells = points.selectExpr(
        "*", f"explode(array({', '.join(probe_keys)})) AS _cell"
    )

    when_clauses = " ".join(
        f"WHEN {_LONGER_SIDE_SQL} <= {double(c.side)} THEN {i}"
        for i, c in enumerate(classes)
    )
    box_cells = boxes.selectExpr("*", f"CASE {when_clauses} END AS _class").where(
        F.col("_class").isin(class_ids)
    )
    cell_size = f"array({', '.join(cell_sizes)})[_class]"
    for axis in "xy":
        cell_range = f"sequence(floor(bbox.{axis}min / {cell_size}), floor(bbox.{axis}max / {cell_size}))"
        box_cells = box_cells.selectExpr("*", f"explode({cell_range}) AS _{axis}")
    join_key = _cell_key("_class", "_x", "_y")
    return point_cells, box_cells.selectExpr(
        "* EXCEPT (_class, _x, _y)", f"{join_key} AS _cell"
    )


def _cell_key(size_class: int | str, column: str, row: str) -> str:
    """Build SQL for a cell's integer join key.

    Keys of distant cells may collide; the bounding box filter removes the false matches.
    """
    span = 2**_INDEX_BITS
    return f"({size_class} * {span}L + ({column} & {span - 1})) * {span} + ({row} & {span - 1})"
