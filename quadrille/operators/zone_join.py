"""Shuffle-free joins between a large point table and other layers, bucketed by zone.

The points are written once, bucketed by their balanced zone. Any number of other layers can then
be bucketed the same way, with each geometry replicated to every zone its bounding box intersects.
Spark reads the matching buckets of two such layers in one task. Each point belongs to exactly one
zone, so the results need no deduplication.

A zone with too many points for one task is split into *tiles* at the coordinate quantiles. A tile
that is still too large (a hotspot such as a taxi rank) is salted. A point's ``zone_part`` encodes
its tile and salt, and is always 0 if the zones are small enough.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrille.functions.crs import require_same_crs, srid_of, with_srid
from quadrille.functions.expressions import quoted
from quadrille.functions.geometry import box, point, to_wkb
from quadrille.kernels.matching import JoinCondition
from quadrille.operators.balanced_zones import BalancedZones
from quadrille.operators.filters import with_boxed_wkb
from quadrille.operators.spatial_join import spatial_join_by_keys
from quadrille.plans.grid import BOX_COLUMNS
from quadrille.plans.limits import Limits, task_count_for_rows
from quadrille.plans.skew import broadcast_if_small, lookup_join, salt
from quadrille.plans.stages import materialize
from quadrille.sources.buckets import read_buckets, write_buckets

ZONE_KEYS = ["zone_id", "zone_part"]

# Each zone part is held as decoded geometries, which use several times the memory of narrow rows.
_NARROW_ROWS_PER_POINT = 4
_REACH_KEY = "reach"


@dataclass(frozen=True)
class ZonedPoints:
    """A point table bucketed by zone, with methods to co-bucket and join other layers."""

    zones: BalancedZones

    points: DataFrame
    """One row per point, with ZONE_KEYS and its ``geometry`` as WKB."""

    tiling: "_Tiling"
    buckets: int

    @classmethod
    def store(cls, points: DataFrame, path: str, zones: int = 64) -> Self:
        """Fit zones to the ``x`` and ``y`` columns, and write the bucketed points to ``path``.

        The input is scanned several times. Rows with a null coordinate are dropped.
        """
        spark = points.sparkSession
        points = points.where("x IS NOT NULL AND y IS NOT NULL")
        fitted_zones = BalancedZones.fit(points, zones)
        num_points = fitted_zones.table.selectExpr(
            "coalesce(sum(zone_size), 0)"
        ).first()[0]
        bbox_cols = dict(zip(BOX_COLUMNS, map(F.col, "xyxy")))
        zoned = points.withColumns(
            {"zone_id": F.expr(fitted_zones.zone_sql), **bbox_cols}
        )
        tiling = _Tiling.fit(zoned, fitted_zones, usual_size=2 * num_points / zones)
        tiled = tiling.place(zoned, once=True).withColumn(
            "geometry", to_wkb(point("x", "y"))
        )
        num_buckets = task_count_for_rows(spark, num_points)
        write_buckets(
            with_srid(tiled, srid_of(points, "x")), path, ZONE_KEYS, num_buckets
        )
        return cls(fitted_zones, read_buckets(spark, path), tiling, num_buckets)

    def align(self, layer: DataFrame, path: str, reach: float = 0.0) -> DataFrame:
        """Write a layer to ``path`` with the same bucketing as the points, and read it back.

        Each geometry is replicated to every zone and part within distance ``reach`` (inclusive) of
        its bounding box. Null and empty geometries, and those outside all zones, are dropped.
        """
        require_same_crs(self.points, layer)
        boxed = with_boxed_wkb(layer, "_box").withColumn(
            "_box", _expand_bbox(F.col("_box"), reach)
        )
        bounds = (f"_box.{name[1:]} AS {name}" for name in BOX_COLUMNS)
        zoned = self.zones.reached_by(boxed, "_box")
        tiled = self.tiling.place(
            zoned.selectExpr("* EXCEPT (_box, zone_size)", *bounds)
        )
        annotated = tiled.withMetadata("zone_part", {_REACH_KEY: float(reach)})
        write_buckets(annotated, path, ZONE_KEYS, self.buckets)
        return read_buckets(layer.sparkSession, path)

    def join(
        self, aligned: DataFrame, predicate: str | JoinCondition = "intersects"
    ) -> DataFrame:
        """Return the pairs that satisfy "point ``predicate`` geometry", with both sides' columns."""
        _validate_reach(aligned, predicate)
        return spatial_join_by_keys(self.points, aligned, ZONE_KEYS, predicate).drop(
            "zone_part"
        )

    def count(
        self, aligned: DataFrame, predicate: str | JoinCondition = "intersects"
    ) -> DataFrame:
        """Count :meth:`join` matches as ``point_count``, by zone and the layer's attributes."""
        _validate_reach(aligned, predicate)
        points = self.points.select(*ZONE_KEYS, "geometry")
        counts = spatial_join_by_keys(
            points, aligned, ZONE_KEYS, predicate, counting=True
        )
        keys = map(quoted, counts.drop("zone_part", "matches").columns)
        return counts.groupBy(*keys).agg(F.sum("matches").alias("point_count"))


@dataclass(frozen=True)
class _Tiling:
    """Splits each zone into ``side`` vertical strips, and each strip into ``side`` tiles."""

    side: int = 1
    cuts: tuple[DataFrame, ...] = ()

    overfull: DataFrame | None = None
    """The skewed tiles that need salting."""

    @classmethod
    def fit(cls, zoned: DataFrame, zones: BalancedZones, usual_size: float) -> Self:
        max_points = max(
            Limits.of(zoned.sparkSession).task_rows // _NARROW_ROWS_PER_POINT, 1
        )
        if zones.table.where(F.col("zone_size") > max_points).isEmpty():
            return cls()
        tiling = cls(side=math.ceil(math.sqrt(usual_size / max_points)))
        probabilities = [i / tiling.side for i in range(1, tiling.side)]
        for axis in "xy" if probabilities else "":
            quantiles = F.array_distinct(
                F.percentile_approx(axis, probabilities, 32 * tiling.side)
            )
            splits = (
                tiling._tiled(zoned).groupBy(ZONE_KEYS).agg(quantiles.alias("_cuts"))
            )
            tiling = replace(
                tiling, cuts=(*tiling.cuts, broadcast_if_small(materialize(splits)))
            )
        num_salts = F.ceil(F.count("*") / max_points).alias("_slices")
        skewed_tiles = (
            tiling._tiled(zoned).groupBy(ZONE_KEYS).agg(num_salts).where("_slices > 1")
        )
        return replace(tiling, overfull=materialize(skewed_tiles))

    def place(self, zoned: DataFrame, once: bool = False) -> DataFrame:
        """Explode each bounding box to its ``zone_part`` values; ``once`` picks a single salt."""
        df = self._tiled(zoned).drop(*BOX_COLUMNS)
        if self.overfull is None:
            return df
        salted = df.withColumn("_slice", salt(df, 1 << 30))
        df = lookup_join(salted, self.overfull, ZONE_KEYS, "left")
        num_salts_sql = "coalesce(_slices, 1)"
        salt_sql = (
            f"_slice % {num_salts_sql}"
            if once
            else f"explode(sequence(0, {num_salts_sql} - 1))"
        )
        zone_part = F.col("zone_part") + F.col("_slice") * self.side**2
        result = df.withColumn("_slice", F.expr(salt_sql)).withColumn(
            "zone_part", zone_part
        )
        return result.drop("_slice", "_slices")

    def _tiled(self, zoned: DataFrame) -> DataFrame:
        df = zoned.withColumn("zone_part", F.lit(0).cast("long"))
        for axis, splits in zip("xy", self.cuts):
            first_tile, last_tile = (
                f"zone_part * {self.side} + size(filter(_cuts, cut -> cut <= _{axis}{bound}))"
                for bound in ("min", "max")
            )
            tiles = F.expr(f"explode(sequence({first_tile}, {last_tile}))")
            df = df.join(splits, ZONE_KEYS).withColumn("zone_part", tiles).drop("_cuts")
        return df


def _expand_bbox(bbox: Column, reach: float) -> Column:
    return box(
        bbox.xmin - reach, bbox.ymin - reach, bbox.xmax + reach, bbox.ymax + reach
    )


def _validate_reach(aligned: DataFrame, predicate: str | JoinCondition) -> None:
    max_distance = aligned.schema["zone_part"].metadata.get(_REACH_KEY, 0)
    if isinstance(predicate, JoinCondition) and predicate.reach > max_distance:
        raise ValueError(
            f"the layer was aligned with a reach of {max_distance}, not {predicate.reach}"
        )
