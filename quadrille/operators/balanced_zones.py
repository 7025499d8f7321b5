"""Partition points (rows with ``x`` and ``y``) into rectangular zones of similar row count."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.expressions import double
from quadrille.functions.geometry import boxes_intersect
from quadrille.operators.filters import drop_empty_shapes
from quadrille.plans.stages import local_table

_ZONE_COLUMNS = (
    "zone_id int, xmin double, ymin double, xmax double, ymax double, zone_size long"
)
_BINS_PER_ZONE = 4
_QUANTILE_ACCURACY_PER_BIN = 8
# A split with at least this fraction on its smaller side ranks the same as a median split.
_BALANCE_THRESHOLD = 0.45


@dataclass(frozen=True)
class BalancedZones:
    """Rectangles that tile the points' bounding box and hold similar numbers of points.

    A zone's west and south bounds are inclusive. Its east and north bounds are exclusive, except
    on the boundary of the overall bounding box.
    """

    table: DataFrame
    """One row per zone, with ``zone_id``, the four bounds and the exact ``zone_size``."""

    zone_sql: str
    """SQL expression that maps ``x`` and ``y`` to a ``zone_id``."""

    @classmethod
    def fit(cls, points: DataFrame, num_zones: int = 64) -> Self:
        """Split the most populated zone at its median until there are ``num_zones`` zones.

        Splits are computed on a quantile-binned histogram, which takes two passes over the data
        and whose size depends only on ``num_zones``. Excluding its most frequent location, no
        zone exceeds twice the target size; a few extra zones are added if needed to ensure this.
        """
        root = _histogram(points, _BINS_PER_ZONE * num_zones)
        if root is None:
            return cls(local_table(points.sparkSession, [], _ZONE_COLUMNS), "0")
        leaves, max_zone_size = [root], math.ceil(2 * root.load / num_zones)
        while len(leaves) < 2 * num_zones:
            leaves.sort(key=lambda leaf: leaf.divisible)
            if leaves[-1].divisible <= (
                max_zone_size if len(leaves) >= num_zones else 1
            ):
                break
            leaves += leaves.pop().split()
        rows = [
            (zone_id, *leaf.bounds, leaf.load) for zone_id, leaf in enumerate(leaves)
        ]
        return cls(
            local_table(points.sparkSession, rows, _ZONE_COLUMNS), root.zone_sql(leaves)
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's ``zone_id`` and ``zone_size``."""
        sizes = F.broadcast(self.table.select("zone_id", "zone_size"))
        return points.withColumn("zone_id", F.expr(self.zone_sql)).join(
            sizes, "zone_id"
        )

    def align(self, layer: DataFrame) -> DataFrame:
        """Replicate each shape to every zone its bounding box intersects, without a shuffle.

        Adds ``zone_id`` and ``zone_size``. Boundaries are inclusive, so a point in a shape always
        shares a zone with that shape.
        """
        return self.reached_by(drop_empty_shapes(layer), "geometry.bbox")

    def reached_by(self, df: DataFrame, bbox: str) -> DataFrame:
        """Like :meth:`align`, but use the bounding boxes in the column named by ``bbox``."""
        zones = self.table.agg(F.collect_list(F.struct("*"))).scalar()
        intersecting_zones = F.filter(
            "_zones", lambda zone: boxes_intersect(zone, bbox)
        )
        return (
            df.withColumn("_zones", zones)
            .withColumn("_zones", F.explode(intersecting_zones))
            .selectExpr("* EXCEPT (_zones)", "_zones.zone_id", "_zones.zone_size")
        )


class _Block:
    """A rectangle of histogram bins: the bin ``edges`` along x and y, and counts in ``loads``.

    ``piles`` holds the counts of bins that cover a single location and so cannot be split.
    """

    def __init__(
        self,
        edges: list[np.ndarray],
        counts: np.ndarray,
        unsplittable_counts: np.ndarray,
    ):
        self.edges = edges
        self.loads = counts
        self.piles = unsplittable_counts
        self.bounds = [
            float(axis_edges[end]) for end in (0, -1) for axis_edges in edges
        ]
        self.load = int(counts.sum())
        self.divisible = self.load - int(unsplittable_counts.max())
        self.cut: tuple[int, _Block, _Block] | None = None

    def split(self) -> list["_Block"]:
        """Split at the median, preferring the longer axis unless that is much less balanced."""
        counts = self.loads.copy()
        counts.flat[self.piles.argmax()] -= self.piles.max()
        candidates = []
        for axis, edges in enumerate(self.edges):
            cumulative_counts = np.append(0, counts.sum(axis=1 - axis).cumsum())
            smaller_side = np.minimum(
                cumulative_counts, self.divisible - cumulative_counts
            )
            balance = min(smaller_side.max(), _BALANCE_THRESHOLD * self.divisible)
            candidates.append(
                (balance, edges[-1] - edges[0], axis, int(smaller_side.argmax()))
            )
        balance, _, axis, split_index = max(candidates)
        if balance == 0:
            self.divisible = 0
            return [self]
        children = [
            self._part(axis, 0, split_index),
            self._part(axis, split_index, counts.shape[axis]),
        ]
        self.cut = axis, *children
        return children

    def zone_sql(self, leaves: list["_Block"]) -> str:
        """Build SQL that traverses the splits to find the index of a point's leaf in ``leaves``."""
        if self.cut is None:
            return str(leaves.index(self))
        axis, low, high = self.cut
        condition = f"{'xy'[axis]} < {double(high.edges[axis][0])}"
        return f"IF({condition}, {low.zone_sql(leaves)}, {high.zone_sql(leaves)})"

    def _part(self, axis: int, start: int, stop: int) -> "_Block":
        edges, bins = list(self.edges), range(start, stop)
        edges[axis] = edges[axis][start : stop + 1]
        return _Block(edges, self.loads.take(bins, axis), self.piles.take(bins, axis))


def _histogram(points: DataFrame, num_bins: int) -> _Block | None:
    """Count points exactly on a grid of approximate quantiles; return None for empty input."""
    probabilities = ", ".join(double(k / num_bins) for k in range(1, num_bins))

    def quantiles_sql(axis: str) -> str:
        inner = f"percentile_approx({axis}, array({probabilities}), {_QUANTILE_ACCURACY_PER_BIN * num_bins})"
        return f"array(min({axis})) || {inner} || array(max({axis})) AS {axis}"

    quantiles = points.selectExpr(quantiles_sql("x"), quantiles_sql("y")).first()
    if quantiles.x is None:
        return None
    edges = [_bin_edges(np.array(values)) for values in quantiles]
    splits = [[-math.inf, *axis_edges[:-1].tolist(), math.inf] for axis_edges in edges]
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=["x", "y"], outputCols=["column", "row"]
    )
    # Adding zero normalises -0.0 to 0.0 so that both sort the same way.
    binned = bucketizer.transform(points.selectExpr("x + 0 AS x", "y + 0 AS y"))
    column, row, count = map(
        np.array, binned.groupBy("column", "row").count().toArrow().columns
    )
    bin_counts = np.zeros([len(axis_edges) - 1 for axis_edges in edges], np.int64)
    bin_counts[column.astype(int) - 1, row.astype(int) - 1] = count
    is_single_value = (
        np.nextafter(axis_edges[:-1], np.inf) >= axis_edges[1:] for axis_edges in edges
    )
    return _Block(edges, bin_counts, bin_counts * np.outer(*is_single_value))


def _bin_edges(quantiles: np.ndarray) -> np.ndarray:
    """Return bin edges at the quantiles; a value that spans several quantiles gets its own bin."""
    values, counts = np.unique(quantiles + 0.0, return_counts=True)
    frequent = values[counts > 1]
    low = values[0]
    high = values[-1]
    edges = np.union1d(
        values, np.nextafter(frequent, np.where(frequent < high, np.inf, -np.inf))
    )
    return np.concatenate([[low], edges[(low < edges) & (edges < high)], [high]])
