"""Layers stored as WKB with precomputed bounding boxes, the format that spatial joins need."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from quadrille.functions.expressions import ColumnOrName
from quadrille.functions.geometry import box, boxes_intersect

Window = tuple[float, float, float, float]


@dataclass(frozen=True)
class BoxedLayer:
    """A layer that is cheap to rescan, so spatial joins do not materialize it.

    Apply projections and filters before joining, using only deterministic expressions.
    """

    rows: DataFrame
    """Rows that have a geometry, with ``geometry`` as WKB and its bounding box in ``_box``."""

    def select(self, *columns: ColumnOrName) -> Self:
        """Select the given columns, keeping the geometry and its bounding box."""
        return replace(self, rows=self.rows.select(*columns, "geometry", "_box"))

    def where(self, condition: ColumnOrName) -> Self:
        """Filter rows by a condition, which is pushed down to the scan."""
        return replace(self, rows=self.rows.where(condition))

    def meeting(self, window: Window) -> Self:
        """Filter to rows whose bounding box intersects ``window``."""
        return self.where(boxes_intersect("_box", box(*window)))
