"""Builds polygons from rings classified as shells or holes by winding order, as in shapefiles."""

from dataclasses import replace

import numpy as np

from quadrille.kernels.boxes import GroupedBoxIndex
from quadrille.kernels.ragged import expand_ranges, counts_to_offsets
from quadrille.kernels.shapes import MULTI_POLYGON, POLYGON, Outlines, Shapes
from quadrille.kernels.topology import EQUALS, WITHIN, Pairs, relate

_NO_SHELL = -1


def assemble_shapes(shapes: Shapes) -> Shapes:
    """Assemble single- or multi-part geometries from input in which each path is a separate part.

    Clockwise rings are shells. Any other ring becomes a hole of the smallest enclosing shell in
    the same geometry, or is dropped if there is none. Open rings are closed.
    """
    shape_idx, path_idx = expand_ranges(
        shapes.part_offsets[:-1], np.diff(shapes.part_offsets)
    )
    is_ring = shapes.kind[shape_idx] == POLYGON
    shapes = _close_rings(shapes, is_ring)
    signed_area = np.add.reduceat(shapes.fan_areas(), shapes.position_offsets[:-1])
    shell_idx = np.where(is_ring & (signed_area >= 0), _NO_SHELL, path_idx)
    if len(holes := np.flatnonzero(shell_idx == _NO_SHELL)):
        enclosed_holes, enclosing_shells = _find_enclosing_shells(
            shapes, holes, shape_idx, signed_area
        )
        shell_idx[enclosed_holes] = enclosing_shells

    order = np.lexsort((shell_idx != path_idx, shell_idx))
    order = order[shell_idx[order] != _NO_SHELL]
    lengths = np.diff(shapes.position_offsets)[order]
    part_counts = np.bincount(
        shape_idx[shell_idx == path_idx], minlength=len(shapes.kind)
    )
    promote_to_multi = (part_counts > 1) & (shapes.kind <= POLYGON)
    return Shapes(
        kind=shapes.kind + (MULTI_POLYGON - POLYGON) * promote_to_multi,
        part_offsets=counts_to_offsets(part_counts),
        path_offsets=np.append(np.flatnonzero(shell_idx[order] == order), len(order)),
        position_offsets=counts_to_offsets(lengths),
        positions=shapes.positions[
            expand_ranges(shapes.position_offsets[order], lengths)[1]
        ],
    )


def _close_rings(shapes: Shapes, is_ring: np.ndarray) -> Shapes:
    offsets = shapes.position_offsets
    first = shapes.positions[offsets[:-1]]
    last = shapes.positions[offsets[1:] - 1]
    is_open = is_ring & (first != last)
    positions = np.insert(shapes.positions, offsets[1:][is_open], first[is_open])
    return replace(
        shapes,
        positions=positions,
        position_offsets=offsets + counts_to_offsets(is_open),
    )


def _find_enclosing_shells(
    shapes: Shapes, holes: np.ndarray, shape_idx: np.ndarray, signed_area: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the holes enclosed by a shell of the same geometry, and each one's smallest shell."""
    path_offsets = shapes.path_offsets
    rings = Outlines(
        replace(
            shapes, kind=np.full(len(signed_area), POLYGON), part_offsets=path_offsets
        )
    )
    box_index = GroupedBoxIndex(rings.boxes, shapes.part_offsets)
    matches = []
    for k, candidates in box_index.search(shape_idx[holes], rings.boxes[:, holes]):
        pairs = Pairs(rings, rings, holes[k], candidates).take(
            signed_area[candidates] < 0
        )
        pairs = pairs.take(np.isin(relate(pairs), (WITHIN, EQUALS)))
        matches.append((pairs.i, pairs.j))
    hole_idx, shell_idx = (np.concatenate(column) for column in zip(*matches))
    area_order = np.lexsort((shell_idx, -signed_area[shell_idx]))
    enclosed_holes, first_idx = np.unique(hole_idx[area_order], return_index=True)
    return enclosed_holes, shell_idx[area_order[first_idx]]
