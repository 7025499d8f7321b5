"""Reference readers that load the input tables as Python values without using Quadrille."""

import math
import re
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq

from tests.support import brute_force
from tests.support.shapes import Shape, parse_wkb

MAP_LAYERS = ("building", "area", "road", "poi")
CONTIGUOUS_US_BOUNDS = (-126.790180, 24.863836, -64.630926, 50.0)


@cache
def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.execute(statement).fetchall()


@cache
def layer(folder, name):
    """Return a layer's rows, each with its ``id`` and decoded ``shape``."""
    if name in MAP_LAYERS:
        return [row for row in layer(folder, "map_features") if row["layer"] == name]
    return [
        {**row, "id": next(iter(row.values())), "shape": parse_wkb(row["geom"])}
        for row in table(folder, name)
    ]


def read_rows_with_shapes(folder, name):
    return [row for row in layer(folder, name) if row["shape"] and row["shape"].parts]


def number(text):
    if text and re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
        return float(text) if math.isfinite(float(text)) else None


@cache
def pickups(folder):
    """Return the trips with valid pickup coordinates, adding (lon, lat) under the ``at`` key."""
    trips = (
        {**t, "at": (number(t["lon"]), number(t["lat"]))}
        for t in table(folder, "trips")
    )
    return [
        t
        for t in trips
        if all(t["at"]) and abs(t["at"][0]) <= 180 and abs(t["at"][1]) <= 85
    ]


def read_csv_numbers(folder, name):
    lines = (row for row in table(folder, "csv_lines") if row["layer"] == name)
    return {
        row["line_id"]: list(map(number, (row["line_text"] or "").split(",")))
        for row in lines
    }


@cache
def csv_points(folder):
    parsed_lines = read_csv_numbers(folder, "points").items()
    return {
        line_id: tuple(n[:2])
        for line_id, n in parsed_lines
        if len(n) >= 2 and None not in n[:2]
    }


@cache
def csv_polygons(folder):
    return {
        line_id: Shape(3, [[list(zip(n[::2], n[1::2]))]])
        for line_id, n in read_csv_numbers(folder, "polygons").items()
        if None not in n and len(n) >= 8 and len(n) % 2 == 0 and n[:2] == n[-2:]
    }


def covering(positions, polygons):
    """Yield every (point index, polygon index) pair where the polygon covers the point."""
    positions = list(positions)
    xs, ys = np.array(positions).reshape(-1, 2).T
    for j, shape in enumerate(polygons):
        xmin, ymin, xmax, ymax = shape.bounds
        for i in np.flatnonzero(
            (xs >= xmin) & (xs <= xmax) & (ys >= ymin) & (ys <= ymax)
        ).tolist():
            if brute_force.locate(positions[i], shape) != brute_force.EXTERIOR:
                yield i, j


@cache
def pickups_in_landmarks(folder):
    trips = pickups(folder)
    landmarks = read_rows_with_shapes(folder, "city_landmarks")
    matches = covering(
        (trip["at"] for trip in trips), (row["shape"] for row in landmarks)
    )
    return [(trips[i], landmarks[j]["id"]) for i, j in matches]
