"""Exact rasterization of geometries, each onto its own pixel grid.

Positions along an axis are encoded as integer *places*: 2k on the boundary before pixel k, and
2k + 1 strictly inside it. A segment changes place only at its endpoints and boundary crossings, so
its pixels are those at and immediately after these events. Places that are ambiguous in floating
point are recomputed with exact rational arithmetic.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadrille.kernels import wkb
from quadrille.kernels.ragged import expand_ranges
from quadrille.kernels.shapes import Outlines, Shapes

PIXEL = "struct<px: int, py: int, width: int, height: int>"

_ROUNDING_TOLERANCE = 2.0**-48


def pixelize(
    shapes: pa.Array, widths: pa.Array, heights: pa.Array, extents: pa.Array
) -> pa.Array:
    """Return the distinct pixels covered by the points and paths of each geometry.

    This Arrow function accepts geometry structs or WKB. A row gets an empty list if its geometry,
    grid size or extent is null or empty.
    """
    outlines = Outlines(_decode_shapes(shapes))
    west, south, east, north = _decode_shapes(extents).boxes()
    width, height = (
        size.fill_null(0).cast(pa.int64()).to_numpy() for size in (widths, heights)
    )
    row = np.repeat(np.arange(len(shapes)), np.diff(outlines.offsets))
    is_valid = (np.isfinite(west + south + east + north) & (width > 0) & (height > 0))[
        row
    ]
    row, ends = row[is_valid], np.stack(
        (outlines.start[is_valid], outlines.end[is_valid])
    )
    with np.errstate(all="ignore"):
        x_axis = _Axis(ends.real, west[row], east[row], width[row])
        y_axis = _Axis(-ends.imag, -north[row], -south[row], height[row])
        events = [
            (np.arange(len(row)), x_axis.places[end], y_axis.places[end])
            for end in (0, 1)
        ]
        events.append(x_axis.crossings(y_axis))
        segment, y_places, x_places = y_axis.crossings(x_axis)
    events.append((segment, x_places, y_places))
    events += [
        (s, x_axis.after(s, u), y_axis.after(s, v))
        for s, u, v in events[:1] + events[2:]
    ]

    segment, u, v = map(np.concatenate, zip(*events))
    visible = x_axis.shows(segment, u) & y_axis.shows(segment, v)
    row = row[segment[visible]]
    px, py = np.minimum(u[visible] // 2, width[row] - 1), np.minimum(
        v[visible] // 2, height[row] - 1
    )
    table = pa.table({"row": row, "px": px, "py": py})
    table = (
        table.group_by(table.column_names, use_threads=False)
        .aggregate([])
        .sort_by("row")
    )
    row, px, py = (column.to_numpy() for column in table.columns)
    fields = [pc.cast(field, pa.int32()) for field in (px, py, width[row], height[row])]
    pixels = pa.StructArray.from_arrays(fields, ["px", "py", "width", "height"])
    return pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(len(shapes) + 1)), pixels
    )


def _decode_shapes(shapes: pa.Array) -> Shapes:
    is_struct = pa.types.is_struct(shapes.type)
    return (
        Shapes.from_arrow(shapes) if is_struct else wkb.decode(shapes.cast(pa.binary()))
    )


class _Axis:
    """Segment endpoints (``ends``) along one axis, on grids spanning ``low`` to ``high``.

    A zero-length extent has a single boundary, and only coordinates exactly on it are visible.
    """

    def __init__(
        self, ends: np.ndarray, low: np.ndarray, high: np.ndarray, pixels: np.ndarray
    ):
        self.ends = ends
        self.low = low
        self.high = high
        self.pixels = pixels
        self.last_place = np.where(high > low, 2 * pixels, 0)
        self.direction = np.sign(ends[1] - ends[0]).astype(np.int64)
        self.scaled = (ends - low) * pixels / np.where(high > low, high - low, 1)
        all_segments = np.arange(len(low))
        self.places = [self._place(all_segments, scaled) for scaled in self.scaled]
        for end, k in np.argwhere(
            _is_near_pixel_boundary(self.scaled, np.abs(self.scaled)) & (ends != low)
        ):
            self.places[end][k] = self._exact_place(k, self._exact(k)[end])

    def shows(self, segments: np.ndarray, places: np.ndarray) -> np.ndarray:
        return (places >= 0) & (places <= self.last_place[segments])

    def after(self, segments: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Advance places on a boundary into the next pixel in each segment's direction."""
        return places + self.direction[segments] * (places % 2 == 0)

    def crossings(self, other: "_Axis") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the segment index and places on both axes for this axis's boundary crossings."""
        first = np.minimum(*self.places) // 2 + 1
        last = (np.maximum(*self.places) - 1) // 2
        segments, boundaries = expand_ranges(first, np.maximum(last - first + 1, 0))
        (u0, u1), (v0, v1) = self.scaled[:, segments], other.scaled[:, segments]
        v_cross = v0 + (boundaries - u0) / (u1 - u0) * (v1 - v0)
        magnitude = (abs(v0) + abs(v1)) * (1 + (abs(u0) + abs(u1)) / abs(u1 - u0))
        is_parallel = other.direction[segments] == 0
        places = np.where(
            is_parallel, other.places[0][segments], other._place(segments, v_cross)
        )
        for n in np.flatnonzero(
            _is_near_pixel_boundary(v_cross, magnitude) & ~is_parallel
        ):
            (u0, u1), (v0, v1) = self._exact(segments[n]), other._exact(segments[n])
            v_exact = v0 + (int(boundaries[n]) - u0) / (u1 - u0) * (v1 - v0)
            places[n] = other._exact_place(segments[n], v_exact)
        return segments, 2 * boundaries, places

    def _place(self, segments: np.ndarray, scaled: np.ndarray) -> np.ndarray:
        place = np.floor(scaled) + np.ceil(scaled)
        return np.clip(place, -1, self.last_place[segments] + 1).astype(np.int64)

    def _exact(self, k: int) -> list[Fraction]:
        low = Fraction(self.low[k])
        length = Fraction(self.high[k]) - low or 1
        return [
            (Fraction(end) - low) * int(self.pixels[k]) / length
            for end in self.ends[:, k]
        ]

    def _exact_place(self, k: int, scaled: Fraction) -> int:
        return max(
            -1, min(math.floor(scaled) + math.ceil(scaled), int(self.last_place[k]) + 1)
        )


def _is_near_pixel_boundary(scaled: np.ndarray, magnitude: np.ndarray) -> np.ndarray:
    """Flag values within rounding error of a pixel boundary, relative to ``magnitude``."""
    return ~(np.abs(scaled - np.rint(scaled)) > _ROUNDING_TOLERANCE * magnitude)
