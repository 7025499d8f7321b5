"""Columnar representation of a batch of geometries as flat NumPy arrays.

Positions are stored as complex numbers, x + iy, so one array holds both coordinates and NumPy's
lexicographic ordering of complex numbers (by x, then y) sorts positions along any straight line.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quadrille.kernels.boxes import GroupedBoxIndex, merged, boxes_from_corners
from quadrille.kernels.ragged import counts_to_offsets

# Geometry type codes from the Simple Features standard.
POINT = 1
LINE = 2
POLYGON = 3
MULTI_POINT = 4
MULTI_LINE = 5
MULTI_POLYGON = 6
BOUNDS = ("xmin", "ymin", "xmax", "ymax")


@dataclass(frozen=True)
class Shapes:
    """A batch of geometries stored with nested offsets: shapes -> parts -> paths -> positions.

    A path is a point, a line or a polygon ring, and is never empty. Kind 0 marks a null shape.
    """

    kind: np.ndarray
    part_offsets: np.ndarray
    path_offsets: np.ndarray
    position_offsets: np.ndarray
    positions: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> "Shapes":
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        kind, _, values = column.flatten()
        offsets = []
        for _ in range(3):
            offsets.append(
                counts_to_offsets(values.value_lengths().fill_null(0).to_numpy())
            )
            values = values.flatten()
        positions = np.empty(len(values), complex)
        positions.real, positions.imag = (axis.to_numpy() for axis in values.flatten())
        return cls(kind.fill_null(0).to_numpy(), *offsets, positions)

    def to_arrow(self) -> pa.StructArray:
        values = pa.StructArray.from_arrays(
            [self.positions.real, self.positions.imag], ["x", "y"]
        )
        for offsets in (self.position_offsets, self.path_offsets, self.part_offsets):
            values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
        boxes = self.boxes()
        bbox = pa.StructArray.from_arrays(
            list(boxes), BOUNDS, mask=pa.array(np.isnan(boxes[0]))
        )
        fields = [pa.array(self.kind, pa.int8()), bbox, values]
        null_mask = pa.array(self.kind == 0)
        return pa.StructArray.from_arrays(
            fields, ["kind", "bbox", "coords"], mask=null_mask
        )

    def shape_paths(self) -> np.ndarray:
        """Return the offsets of each shape's paths."""
        return self.path_offsets[self.part_offsets]

    def shape_positions(self) -> np.ndarray:
        """Return the offsets of each shape's positions."""
        return self.position_offsets[self.shape_paths()]

    def boxes(self) -> np.ndarray:
        """Return each shape's bounding box, or NaN for null and empty shapes."""
        offsets = self.shape_positions()
        non_empty = np.flatnonzero(np.diff(offsets))
        boxes = np.full((4, len(self.kind)), np.nan)
        boxes[:, non_empty] = merged(
            boxes_from_corners(self.positions, self.positions), offsets[non_empty]
        )
        return boxes

    def fans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fan triangulation of each path, with one triangle per vertex.

        Each is (path's first vertex, vertex, next vertex); a path's last vertex is its own next.
        """
        starts = self.position_offsets[:-1]
        stops = self.position_offsets[1:]
        next_positions = np.roll(self.positions, -1)
        next_positions[stops - 1] = self.positions[stops - 1]
        return (
            np.repeat(self.positions[starts], stops - starts),
            self.positions,
            next_positions,
        )

    def fan_areas(self) -> np.ndarray:
        """Return the fan triangles' signed areas. A counterclockwise ring has a positive sum."""
        apex, a, b = self.fans()
        a, b = a - apex, b - apex
        return (a.real * b.imag - a.imag * b.real) / 2


class Outlines:
    """Shapes decomposed into line segments from ``start`` to ``end``.

    Consecutive duplicate vertices are skipped; a zero-length path yields one zero-length segment.
    """

    def __init__(self, shapes: Shapes):
        _, positions, next_positions = shapes.fans()
        first = shapes.position_offsets[:-1]
        last = shapes.position_offsets[1:] - 1
        segment_mask = positions != next_positions
        segment_mask[first[~np.logical_or.reduceat(segment_mask, first)]] = True
        path_segments = counts_to_offsets(segment_mask)[shapes.position_offsets]

        self.dimension = (shapes.kind - 1) % 3
        self.boxes = shapes.boxes()
        self.start = positions[segment_mask]
        self.end = next_positions[segment_mask]
        self.offsets = path_segments[shapes.shape_paths()]
        self.segments = GroupedBoxIndex(
            boxes_from_corners(self.start, self.end), self.offsets
        )
        # Path p starts at endpoint 2p, with segment first_segment[p], and ends at endpoint 2p + 1.
        endpoints = np.column_stack([positions[first], positions[last]]).ravel()
        self.tips = GroupedBoxIndex(
            boxes_from_corners(endpoints, endpoints), 2 * shapes.shape_paths()
        )
        self.first_segment = path_segments[:-1]
