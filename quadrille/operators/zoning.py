"""Shared spatial partitioning, so a layer of any geometry type is shuffled once for all its joins.

    zoning = Zoning.fit([roads, lakes], f"{path}/zones")
    roads, lakes = zoning.store(roads, f"{path}/roads"), zoning.store(lakes, f"{path}/lakes")
    bridges = spatial_join(roads, lakes, "crosses")

Zones are square cells, subdivided where the layers are dense. They are saved as a table, so a
later application can partition more layers the same way and join them with those already stored.
Zoning affects only the query plan, never the results: the outermost zones are unbounded, a zone
that a later layer overloads is salted, and geometries that span too many zones are joined
separately.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.crs import resolve_common_srid, srid_of
from quadrille.functions.expressions import double
from quadrille.operators.spatial_join import (
    Side,
    materialize_boxed_layer,
    estimate_task_count,
)
from quadrille.plans.grid import BOX_COLUMNS, Grid
from quadrille.plans.limits import row_bytes_sql
from quadrille.plans.stages import materialize
from quadrille.sources.boxed import BoxedLayer
from quadrille.sources.tables import read_table, replace_table
from quadrille.sources.zoned import ZonedLayer


@dataclass(frozen=True)
class Zoning:
    """A partitioning of the whole plane into zones, which are grouped into buckets."""

    grid: Grid
    buckets: int
    srid: int

    fingerprint: str
    """A hash of the zones, so that layers stay aligned when refitting produces the same zones."""

    @classmethod
    def fit(cls, layers: Sequence[Side], path: str) -> Self:
        """Fit zones to the combined data distribution of ``layers`` and save them to ``path``.

        If a layer will also be stored, use :func:`materialize_boxed_layer` to read it only once.
        """
        if not layers:
            raise ValueError("zones need at least one layer to be fitted to")
        boxed = list(map(_get_boxed_rows, layers))
        spark = boxed[0].sparkSession
        srid = resolve_common_srid(set(map(srid_of, boxed)))
        row_sizes = materialize(
            reduce(DataFrame.union, map(_estimate_row_loads, boxed))
        )
        grid = Grid.over(row_sizes)
        num_buckets = estimate_task_count(spark, grid.total_bytes)
        if oversized_split := grid.without_oversized(row_sizes):
            row_sizes = row_sizes.where(f"NOT {oversized_split[0]}")
            grid = oversized_split[1]
        splits = grid.refined(row_sizes).as_table(spark)
        replace_table(
            splits.withMetadata("level", {"buckets": num_buckets, "srid": srid}), path
        )
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load the zones saved to ``path`` by this or an earlier application."""
        splits = read_table(spark, path)
        if (
            "level" not in splits.columns
            or "buckets" not in splits.schema["level"].metadata
        ):
            raise ValueError(f"{path} holds no zones")
        metadata = splits.schema["level"].metadata
        fingerprint = splits.selectExpr("hex(bit_xor(xxhash64(*)))").first()[0]
        return cls(
            Grid.from_table(splits), metadata["buckets"], metadata["srid"], fingerprint
        )

    def store(
        self, layer: Side, path: str, reach: float = 0.0, max_copies: int = 64
    ) -> ZonedLayer:
        """Write a layer to ``path``, bucketed by these zones, overwriting any existing layer.

        It can then be joined with any other such layer without a shuffle, on any predicate or on a
        distance of up to ``reach``. No geometry is stored more than ``max_copies`` times. Duplicate
        rows are preserved; rows with a null, empty or undecodable geometry are dropped.
        """
        if not 0 <= reach < math.inf or max_copies < 1:
            raise ValueError(
                f"cannot store {max_copies} copies with a reach of {reach}"
            )
        boxed = _get_boxed_rows(layer)
        resolve_common_srid({self.srid, srid_of(boxed)})
        narrow, wide = self.grid.part_by_spread(_with_bounds(boxed, reach), max_copies)
        parts = (df.drop(*BOX_COLUMNS) for df in (self.grid.cover(narrow), wide))
        return ZonedLayer.write(*parts, path, self.fingerprint, reach, self.buckets)


def _get_boxed_rows(layer: Side) -> DataFrame:
    return (
        layer if isinstance(layer, BoxedLayer) else materialize_boxed_layer(layer)
    ).rows


def _estimate_row_loads(boxed: DataFrame) -> DataFrame:
    size_sql = f"{row_bytes_sql(boxed)} AS _bytes"
    return _with_bounds(boxed).selectExpr("true AS _left", size_sql, *BOX_COLUMNS)


def _with_bounds(boxed: DataFrame, reach: float = 0.0) -> DataFrame:
    margins = map(double, (-reach, -reach, reach, reach))
    bounds = (
        f"_box.{name[1:]} + {margin} AS {name}"
        for name, margin in zip(BOX_COLUMNS, margins)
    )
    return boxed.selectExpr("*", *bounds)
