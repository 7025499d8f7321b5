"""Partitions points (rows with ``x`` and ``y``) into quadtree zones with bounded row counts.

A quadrant is identified by its quadkey, with one digit per level: 0 south-west, 1 south-east,
2 north-west, 3 north-east. Its *node* ID is the quadkey prefixed with 1 and parsed in base 4, so
shifting a node ID right by two bits gives its parent.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadrille.functions.expressions import double
from quadrille.operators.extents import Extent, measure_points
from quadrille.operators.filters import drop_empty_shapes
from quadrille.plans.skew import broadcast_if_few_rows
from quadrille.plans.stages import materialize

MAX_DEPTH = 16


@dataclass(frozen=True)
class QuadZones:
    """A quadtree partitioning that subdivides only quadrants exceeding the point capacity."""

    extent: Extent

    table: DataFrame
    """``node``, ``quadkey``, ``depth`` and ``zone_size`` of each non-empty zone."""

    max_zones: int

    @classmethod
    def fit(cls, points: DataFrame, parts: int = 64) -> Self:
        """Subdivide until each zone has at most 1 / ``parts`` of the points or is at MAX_DEPTH."""
        count, extent = measure_points(points)
        capacity = math.ceil(count / parts)
        parent_window = Window.partitionBy(F.shiftright("node", 2))
        zones = (
            _with_leaf_node(points.select("x", "y"), extent)
            .groupBy("_leaf")
            .count()
            .selectExpr("count", f"explode({_ancestors('_leaf')}) AS node")
            .groupBy("node")
            .agg(F.sum("count").alias("zone_size"))
            .withColumn("parent_size", F.sum("zone_size").over(parent_window))
            .where(f"node = 1 OR parent_size > {capacity}")
            .where(f"zone_size <= {capacity} OR node >= {4**MAX_DEPTH}")
            .selectExpr("node", "substr(conv(node, 10, 4), 2) AS quadkey", "zone_size")
            .selectExpr("node", "quadkey", "length(quadkey) AS depth", "zone_size")
        )
        # Fewer than `parts` quadrants per level can exceed capacity, and each has four children.
        return cls(extent, materialize(zones), max_zones=4 * parts * MAX_DEPTH)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``quadkey``, ``depth`` and ``zone_size`` to the points used in :meth:`fit`."""
        return (
            _with_leaf_node(points, self.extent)
            .selectExpr("* EXCEPT (_leaf)", f"explode({_ancestors('_leaf')}) AS node")
            .join(broadcast_if_few_rows(self.table, self.max_zones), "node")
            .drop("node")
        )

    def align(self, layer: DataFrame) -> DataFrame:
        """Join each row of another layer to every zone that its bounding box overlaps.

        A box covers at most 2 x 2 quadrants at the level matching its size. Any overlapping zone
        is inside one of these or is an ancestor of one, which allows an equi-join on node ID.
        """
        zones = self.table.selectExpr(
            "*",
            "bigint(conv('0' || translate(quadkey, '0123', '0101'), 2, 10)) AS _zone_column",
            "bigint(conv('0' || translate(quadkey, '0123', '0011'), 2, 10)) AS _zone_row",
            f"{MAX_DEPTH} - depth AS _zone_shift",
            f"explode({_ancestors('node')}) AS _node",
        )
        return (
            self._quadrants_around(layer)
            .join(
                broadcast_if_few_rows(zones, self.max_zones * (MAX_DEPTH + 1)), "_node"
            )
            .where("_shift = _own_shift OR _node = node")
            .where("_zone_column BETWEEN _west >> _zone_shift AND _east >> _zone_shift")
            .where("_zone_row BETWEEN _south >> _zone_shift AND _north >> _zone_shift")
            .select(*layer.columns, "quadkey", "depth", "zone_size")
        )

    def _quadrants_around(self, layer: DataFrame) -> DataFrame:
        """Explode each box to the ``_node`` IDs it overlaps, from its size level up to the root."""
        xmin, ymin, xmax, ymax = map(double, self.extent)
        west, south = _finest_cell(
            "geometry.bbox.xmin", "geometry.bbox.ymin", self.extent
        )
        east, north = _finest_cell(
            "geometry.bbox.xmax", "geometry.bbox.ymax", self.extent
        )
        return (
            drop_empty_shapes(layer)
            .where(f"geometry.bbox.xmax >= {xmin} AND geometry.bbox.xmin <= {xmax}")
            .where(f"geometry.bbox.ymax >= {ymin} AND geometry.bbox.ymin <= {ymax}")
            .selectExpr(
                "*",
                f"{west} _west",
                f"{south} _south",
                f"{east} _east",
                f"{north} _north",
            )
            .selectExpr(
                "*",
                "length(bin(greatest(_east - _west, _north - _south))) AS _own_shift",
            )
            .selectExpr("*", f"explode(sequence(_own_shift, {MAX_DEPTH})) AS _shift")
            .selectExpr(
                "*", "explode(sequence(_west >> _shift, _east >> _shift)) AS _column"
            )
            .selectExpr(
                "*", "explode(sequence(_south >> _shift, _north >> _shift)) AS _row"
            )
            .selectExpr("*", f"{_node(f'{MAX_DEPTH} - _shift')} AS _node")
        )


def _finest_cell(x: str, y: str, extent: Extent) -> tuple[str, str]:
    """Build SQL for the column and row indices of a position at MAX_DEPTH."""

    def cell_index_sql(value: str, low: float, high: float) -> str:
        if high == low:
            return "0L"
        scaled_sql = (
            f"({value} - {double(low)}) * {2**MAX_DEPTH} / {double(high - low)}"
        )
        return f"greatest(0, least({2**MAX_DEPTH - 1}, floor({scaled_sql})))"

    return cell_index_sql(x, extent.xmin, extent.xmax), cell_index_sql(
        y, extent.ymin, extent.ymax
    )


def _node(depth: str) -> str:
    """Build SQL for a node ID at ``depth`` by bit-interleaving ``_column`` and ``_row``."""
    digits = (
        f"((_column & {1 << bit}) + 2 * (_row & {1 << bit}) << {bit})"
        for bit in range(MAX_DEPTH)
    )
    return f"(1L << 2 * ({depth})) + {' + '.join(digits)}"


def _with_leaf_node(points: DataFrame, extent: Extent) -> DataFrame:
    column, row = _finest_cell("x", "y", extent)
    cells = points.selectExpr("*", f"{column} AS _column", f"{row} AS _row")
    return cells.selectExpr(
        "* EXCEPT (_column, _row)", f"{_node(str(MAX_DEPTH))} AS _leaf"
    )


def _ancestors(node: str) -> str:
    """Build a SQL array of the node and its ancestors, zero-padded past the root."""
    return f"array({', '.join(f'shiftright({node}, {2 * k})' for k in range(MAX_DEPTH + 1))})"
