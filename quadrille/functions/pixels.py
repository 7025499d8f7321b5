"""SQL expressions for rasterizing geometries.

The expressions work in pixel space, where u runs right from 0 to the canvas width and v runs down
from 0 to its height. Pixel (px, py) covers px <= u < px + 1 and py <= v < py + 1; the last column
and the last row also include the canvas boundary.
"""

from dataclasses import dataclass

from quadrille.functions.expressions import double, integers, let
from quadrille.functions.geometry import each_segment_sql
from quadrille.kernels.shapes import POLYGON


@dataclass(frozen=True)
class Canvas:
    """A north-up grid of ``width`` by ``height`` pixels covering a map extent.

    With ``swap_axes``, north is to the right and east is up. All other fields also accept SQL
    expressions. Methods take and return SQL expression strings.
    """

    xmin: float | str
    ymin: float | str
    xmax: float | str
    ymax: float | str
    width: int | str
    height: int | str
    swap_axes: bool = False

    def shows(self, x: str, y: str) -> str:
        """Check whether a point is within the canvas extent, boundary included."""
        return self.meets(x, y, x, y)

    def meets(self, xmin: str, ymin: str, xmax: str, ymax: str) -> str:
        """Check whether a bounding box intersects the canvas extent."""
        west, south, east, north = self._bounds()
        overlaps_x = f"{xmax} >= {west} AND {xmin} <= {east}"
        return f"({overlaps_x} AND {ymax} >= {south} AND {ymin} <= {north})"

    def locate(self, x: str, y: str) -> tuple[str, str]:
        """Convert map coordinates to (u, v) in pixel space; 0 along a zero-length axis."""
        # Special-case the far boundary: rounding in the division could miss the exact canvas size.
        u, v = (
            f"""CASE WHEN {length} = 0 THEN 0D WHEN {offset} = {length} THEN {num_pixels}
                     ELSE {offset} * {num_pixels} / {length} END"""
            for offset, length, num_pixels in self._axes(x, y)
        )
        return u, v

    def pixel(self, x: str, y: str) -> tuple[str, str]:
        """Convert map coordinates to pixel indices (px, py), clamped to the canvas."""
        px, py = (
            _clamp_pixel_sql(
                f"try_divide({offset} * {num_pixels}, {length})", num_pixels
            )
            for offset, length, num_pixels in self._axes(x, y)
        )
        return px, py

    def outline(self, geom: str) -> str:
        """Rasterize a geometry's points, lines or rings to distinct pixel ids (py * width + px)."""
        bounds = [f"{geom}.bbox.{bound}" for bound in ("xmin", "ymin", "xmax", "ymax")]
        first, last = (
            self._number(*self.pixel(*corner)) for corner in (bounds[:2], bounds[2:])
        )
        in_bounds = f"{self.shows(*bounds[:2])} AND {self.shows(*bounds[2:])}"
        pixel_ids = (
            f"flatten(transform({self._segments(geom, 'u')}, s -> {self._trace()}))"
        )
        return f"""CASE WHEN {in_bounds} AND {first} = {last} THEN array({first})
                        WHEN {self.meets(*bounds)} THEN array_distinct({pixel_ids})
                        ELSE array() END"""

    def fill(self, geom: str) -> str:
        """Return runs (py, first_px, last_px) of pixels whose centres are in or on a polygon."""
        bounds = [f"{geom}.bbox.{bound}" for bound in ("xmin", "ymin", "xmax", "ymax")]
        bottom, top = (self.locate(*corner)[1] for corner in (bounds[:2], bounds[2:]))
        v = "(py + 0.5D)"
        crossings = f"""sort_array(transform(filter(met, s -> s.v1 > {v}),
            s -> s.u0 + ({v} - s.v0) * (s.u1 - s.u0) / (s.v1 - s.v0)))"""
        interior_spans = f"transform({integers('1', 'size(us) DIV 2')}, k -> slice(us, 2 * k - 1, 2))"
        # Edges ending on the scanline are not crossings, but pixel centres on them still count.
        boundary_spans = f"""transform(filter(met, s -> s.v1 = {v}),
            s -> sort_array(array(s.u1, IF(s.v0 = s.v1, s.u0, s.u1))))"""
        first, last = _pixel_centre_range_sql("span[0]", "span[1]", self.width)
        spans = f"""sort_array(transform({let("us", crossings, interior_spans)} || {boundary_spans},
            span -> struct({first} AS first_px, {last} AS last_px)))"""
        run_start = "greatest(s.first_px, array_max(slice(spans, 1, k).last_px) + 1)"
        run = f"struct(py, {run_start} AS first_px, s.last_px AS last_px)"
        runs = let("spans", spans, f"transform(spans, (s, k) -> {run})")
        row_runs = let("met", f"filter(edges, s -> s.v0 <= {v} AND s.v1 >= {v})", runs)
        all_runs = let(
            "edges",
            self._segments(geom, "v"),
            f"flatten(transform(rows, py -> {row_runs}))",
        )
        return let(
            "rows",
            integers(*_pixel_centre_range_sql(top, bottom, self.height)),
            f"""IF(size(rows) > 0 AND {geom}.kind % {POLYGON} = 0 AND {self.meets(*bounds)},
                   filter({all_runs}, run -> run.first_px <= run.last_px),
                   array())""",
        )

    def _bounds(self) -> list[str]:
        bounds = (self.xmin, self.ymin, self.xmax, self.ymax)
        return [bound if isinstance(bound, str) else double(bound) for bound in bounds]

    def _axes(self, x: str, y: str) -> list[tuple[str, str, int | str]]:
        """Return (point offset, extent length, pixel count) for the u and v axes."""
        west, south, east, north = self._bounds()
        if self.swap_axes:
            x, y, west, south, east, north = y, x, south, west, north, east
        u_axis = f"({x} - {west})", f"({east} - {west})", self.width
        return [u_axis, (f"({north} - {y})", f"({north} - {south})", self.height)]

    def _number(self, px: str, py: str) -> str:
        return f"(bigint({py}) * {self.width} + {px})"

    def _segments(self, geom: str, sort_axis: str) -> str:
        """Return segments as (u0, v0, u1, v1), with endpoints ascending along ``sort_axis``."""
        u, v = self.locate("p.x", "p.y")
        segment = f"""IF(a.{sort_axis} <= b.{sort_axis},
                         struct(a.u AS u0, a.v AS v0, b.u AS u1, b.v AS v1),
                         struct(b.u AS u0, b.v AS v0, a.u AS u1, a.v AS v1))"""
        projected_path = f"transform(IF(size(path) = 1, path || path, path), p -> struct({u} u, {v} v))"
        segments = let("placed", projected_path, each_segment_sql("placed", segment))
        return f"flatten(transform(flatten({geom}.coords), path -> {segments}))"

    def _trace(self) -> str:
        """Rasterize segment ``s``, emitting the rows between its entry and exit in each column."""

        def interpolate_v(u: str) -> str:
            return f"s.v0 + ({u} - s.u0) * (s.v1 - s.v0) / (s.u1 - s.u0)"

        entry_exit = f"""struct(IF(s.u0 >= px, s.v0, {interpolate_v("px")}) AS entry,
                             IF(s.u1 <= px + 1, s.v1, {interpolate_v("px + 1")}) AS exit)"""
        # An exit point on the column's right edge belongs to the next column.
        exits_right = f"s.u1 >= px + 1 AND px < {self.width} - 1"
        top = f"""IF(c.exit = {self.height} AND c.exit < c.entry AND {exits_right},
                     c.entry, least(c.entry, c.exit))"""
        bottom = f"IF(c.exit > c.entry AND {exits_right}, ceil(c.exit) - 1, greatest(c.entry, c.exit))"
        rows = _pixel_range_sql(top, bottom, self.height)
        column_pixels = f"transform({rows}, py -> {self._number('px', 'py')})"
        columns = _pixel_range_sql("s.u0", "s.u1", self.width)
        return f"flatten(transform({columns}, px -> {let('c', entry_exit, column_pixels)}))"


def _clamp_pixel_sql(position: str, num_pixels: int | str) -> str:
    return f"int(least({num_pixels} - 1, greatest(0, {position})))"


def _pixel_range_sql(low: str, high: str, num_pixels: int | str) -> str:
    """Build SQL for the indices of the pixels along one axis that overlap ``[low, high]``."""
    span = f"sequence({_clamp_pixel_sql(low, num_pixels)}, {_clamp_pixel_sql(high, num_pixels)})"
    return f"IF({high} >= 0 AND {low} <= {num_pixels}, {span}, array())"


def _pixel_centre_range_sql(
    low: str, high: str, num_pixels: int | str
) -> tuple[str, str]:
    """Build SQL for the first and last pixel along one axis whose centre is in ``[low, high]``."""
    first = f"int(least({num_pixels}, greatest(0, ceil({low} - 0.5D))))"
    return first, f"int(greatest(-1, least({num_pixels} - 1, floor({high} - 0.5D))))"
