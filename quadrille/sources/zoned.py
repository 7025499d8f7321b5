"""Layers bucketed by zone, so that joins between them shuffle neither side.

They are written by :class:`quadrille.operators.zoning.Zoning`. A geometry is replicated to every
zone that its bounding box intersects; the replica in the zone of the box's south-west corner is
the primary. A *wide* geometry, which would need too many replicas, is stored once with no zone.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.expressions import ColumnOrName
from quadrille.plans.grid import CELL_COLUMNS
from quadrille.plans.limits import row_bytes_sql
from quadrille.plans.skew import salt
from quadrille.sources.boxed import BoxedLayer
from quadrille.sources.buckets import read_buckets, write_buckets

_PLACEMENT_COLUMNS = [*CELL_COLUMNS, "_starts_x", "_starts_y"]
_INTERNAL_COLUMNS = [*_PLACEMENT_COLUMNS, "_shape_bytes"]
_IS_WIDE = "_size = 0"


@dataclass(frozen=True)
class ZonedLayer(BoxedLayer):
    """A bucketed layer that can be used on either side of any spatial join.

    Two layers with the same zoning are joined zone by zone, without a shuffle. For any other input,
    or a distance greater than either layer's ``reach``, the primary replicas use a regular join.
    """

    copies: DataFrame
    """All bucketed rows, including replicas."""

    zoning: str
    """The fingerprint of the zone layout."""

    reach: float
    """The distance by which bounding boxes were expanded before zone assignment."""

    @classmethod
    def write(
        cls,
        zoned_df: DataFrame,
        wide: DataFrame,
        folder: str,
        zoning: str,
        buffer_distance: float,
        num_buckets: int,
    ) -> Self:
        """Write the grid-assigned replicas in ``zoned_df`` and the ``wide`` rows as one table."""
        wide_placement = [
            F.lit(0.0),
            salt(wide, 1 << 30),
            F.lit(0).cast("long"),
            F.lit(True),
            F.lit(True),
        ]
        df = zoned_df.unionByName(
            wide.withColumns(dict(zip(_PLACEMENT_COLUMNS, wide_placement)))
        )
        df = df.withColumn("_shape_bytes", F.octet_length("geometry"))
        annotated_df = df.withMetadata(
            "_shape_bytes", {"zoning": zoning, "reach": float(buffer_distance)}
        )
        write_buckets(annotated_df, folder, CELL_COLUMNS, num_buckets)
        return cls.open(zoned_df.sparkSession, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the layer that this or an earlier application wrote to ``folder``. Reads no rows."""
        replicas_df = read_buckets(spark, folder)
        if "_shape_bytes" not in replicas_df.columns:
            raise ValueError(f"{folder} holds no zoned layer")
        metadata = replicas_df.schema["_shape_bytes"].metadata
        return cls._of(replicas_df, metadata["zoning"], metadata["reach"])

    def select(self, *columns: ColumnOrName) -> Self:
        """Project the layer to the given columns, always retaining the geometry."""
        projected_df = self.copies.select(
            *columns, "geometry", "_box", *_INTERNAL_COLUMNS
        )
        return self._of(projected_df, self.zoning, self.reach)

    def where(self, condition: ColumnOrName) -> Self:
        """Filter the layer. The condition is pushed down to the scan."""
        return self._of(self.copies.where(condition), self.zoning, self.reach)

    def shares_zones(self, other: object, distance: float = 0.0) -> bool:
        """Return whether every pair of the layers' geometries within ``distance`` shares a zone."""
        has_same_zoning = isinstance(other, ZonedLayer) and other.zoning == self.zoning
        return has_same_zoning and distance <= max(self.reach, other.reach)

    def members(self) -> DataFrame:
        """Return the zoned replicas. Their ``_bytes`` can be summed without reading geometries."""
        zoned_df = self.copies.where(f"NOT {_IS_WIDE}").drop("_box")
        size_sql = (
            f"_shape_bytes + {row_bytes_sql(zoned_df.drop('geometry'))} AS _bytes"
        )
        return zoned_df.selectExpr("* EXCEPT (_shape_bytes)", size_sql)

    def part(self, wide: bool) -> BoxedLayer:
        """Return either the wide geometries or all the others, with replicas deduplicated."""
        return BoxedLayer(
            _drop_replicas(self.copies.where(_IS_WIDE if wide else f"NOT {_IS_WIDE}"))
        )

    @classmethod
    def _of(cls, replicas_df: DataFrame, zoning: str, buffer_distance: float) -> Self:
        return cls(_drop_replicas(replicas_df), replicas_df, zoning, buffer_distance)


def _drop_replicas(replicas_df: DataFrame) -> DataFrame:
    return replicas_df.where("_starts_x AND _starts_y").drop(*_INTERNAL_COLUMNS)
