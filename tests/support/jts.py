"""Reference spatial joins over whole layers, using the JTS library bundled with PySpark."""

from functools import cache
from typing import NamedTuple

import numpy as np

from tests.support import tables

RELATIONS_BY_PREDICATE = {
    "contains": {"contains", "equals"},
    "within": {"within", "equals"},
}


class Pair(NamedTuple):
    left: dict
    right: dict
    relation: str
    distance: float

    @property
    def ids(self):
        return self.left["id"], self.right["id"]


@cache
def _read_geometries(spark, folder, name):
    reader = spark._jvm.org.locationtech.jts.io.WKBReader()
    return [
        (row, reader.read(row["geom"]))
        for row in tables.read_rows_with_shapes(folder, name)
    ]


def _relation_name(de9im: str, dimensions: tuple[int, int]) -> str:
    left_outside = de9im[2] + de9im[5] != "FF"
    right_outside = de9im[6:8] != "FF"
    if de9im[0] == "F":
        return "disjoint" if de9im[1] + de9im[3:5] == "FFF" else "touches"
    if not left_outside or not right_outside:
        return "contains" if left_outside else "within" if right_outside else "equals"
    return "overlaps" if dimensions == (int(de9im[0]),) * 2 else "crosses"


@cache
def pairs(spark, folder, left: str, right: str, reach: float = 0) -> list[Pair]:
    """Return all row pairs within distance ``reach``, comparing every pair of bounding boxes."""
    right_geometries = _read_geometries(spark, folder, right)
    bboxes = np.array([row["shape"].bounds for row, _ in right_geometries]).reshape(
        -1, 4
    )
    matches = []
    for left_row, left_geom in _read_geometries(spark, folder, left):
        bbox_min, bbox_max = np.reshape(left_row["shape"].bounds, (2, 2))
        is_candidate = (
            (bboxes[:, :2] <= bbox_max + reach) & (bboxes[:, 2:] >= bbox_min - reach)
        ).all(axis=1)
        for right_row, right_geom in (
            right_geometries[k] for k in np.flatnonzero(is_candidate)
        ):
            dimensions = left_row["shape"].dimension, right_row["shape"].dimension
            relation = _relation_name(
                left_geom.relate(right_geom).toString(), dimensions
            )
            if relation != "disjoint":
                matches.append(Pair(left_row, right_row, relation, 0.0))
            elif reach and (distance := left_geom.distance(right_geom)) <= reach:
                matches.append(Pair(left_row, right_row, relation, distance))
    return matches


def matching_pairs(spark, folder, left: str, predicate: str, right: str) -> list[Pair]:
    """Return the pairs that satisfy ``predicate``; 'near' means a distance of at most 1."""
    if predicate == "near":
        return pairs(spark, folder, left, right, 1)
    relations = RELATIONS_BY_PREDICATE.get(predicate, {predicate})
    intersecting = pairs(spark, folder, left, right)
    return [
        pair
        for pair in intersecting
        if predicate == "intersects" or pair.relation in relations
    ]
