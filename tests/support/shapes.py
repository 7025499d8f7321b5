"""Pure-Python geometries with per-shape WKT parsing and WKB encoding and decoding."""

import ast
import io
import math
import random
import re
import struct
from typing import NamedTuple

import pyarrow as pa

from quadrille.functions.geometry import from_wkb

KINDS = [
    "POINT",
    "LINESTRING",
    "POLYGON",
    "MULTIPOINT",
    "MULTILINESTRING",
    "MULTIPOLYGON",
]


class Shape(NamedTuple):
    kind: int
    parts: list

    @property
    def dimension(self):
        return (self.kind - 1) % 3

    @property
    def paths(self):
        return [path for part in self.parts for path in part]

    @property
    def vertices(self):
        return [vertex for path in self.paths for vertex in path]

    @property
    def segments(self):
        return [
            segment for path in self.paths for segment in zip(path, path[1:] or path)
        ]

    @property
    def bounds(self):
        return compute_bounds(self.vertices)


def compute_bounds(vertices):
    if not vertices:
        return (None,) * 4
    xs, ys = zip(*vertices)
    return min(xs), min(ys), max(xs), max(ys)


def rectangle(xmin, ymin, xmax, ymax):
    return Shape(
        3, [[[(xmin, ymin), (xmin, ymax), (xmax, ymax), (xmax, ymin), (xmin, ymin)]]]
    )


def parse_wkt(text):
    type_name, body = re.fullmatch(r"([A-Z]+)\s*(.*)", text).groups()
    kind = KINDS.index(type_name) + 1
    if body == "EMPTY":
        return Shape(kind, [])
    list_text = body.replace("(", "[").replace(")", "]")
    coords = ast.literal_eval(re.sub(r"([-\d.E]+) ([-\d.E]+)", r"(\1, \2)", list_text))
    parts = coords if kind > 3 else [coords]
    return Shape(kind, parts if kind % 3 == 0 else [[path] for path in parts])


def write_wkb(shape, order="<"):
    def pack_with_count(members):
        return struct.pack(f"{order}I", len(members)) + b"".join(members)

    def pack_vertices(path):
        return [struct.pack(f"{order}dd", *vertex) for vertex in path]

    header = struct.pack(f"{order}BI", order == "<", shape.kind)
    if shape.kind > 3:
        return header + pack_with_count(
            [write_wkb(Shape(shape.kind - 3, [p]), order) for p in shape.parts]
        )
    if shape.kind == 3:
        return header + pack_with_count(
            [pack_with_count(pack_vertices(ring)) for ring in shape.paths]
        )
    if shape.kind == 2:
        return header + pack_with_count(pack_vertices(shape.vertices))
    return header + pack_vertices(shape.vertices or [(math.nan, math.nan)])[0]


def parse_wkb(data):
    """Parse WKB into a shape, or return None if the input is missing or truncated."""
    stream = io.BytesIO(data or b"")

    def unpack(fmt):
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_shape():
        order = "<" if unpack("B")[0] else ">"
        (kind,) = unpack(f"{order}I")

        def read_list(read_item):
            return [read_item() for _ in range(*unpack(f"{order}I"))]

        def read_path():
            return read_list(lambda: unpack(f"{order}dd"))

        if kind > 3:
            return Shape(
                kind,
                [part for member in read_list(read_shape) for part in member.parts],
            )
        paths = (
            [[unpack(f"{order}dd")]]
            if kind == 1
            else [read_path()] if kind == 2 else read_list(read_path)
        )
        return Shape(
            kind,
            [paths] if paths and paths[0] and not math.isnan(paths[0][0][0]) else [],
        )

    try:
        return read_shape()
    except struct.error:
        return None


def shape_from_struct(value):
    """Convert a Spark geometry struct, collected as a dict, to a shape."""
    if value is None:
        return None
    parts = [
        [[(v["x"], v["y"]) for v in path] for path in part] for part in value["coords"]
    ]
    return Shape(value["kind"], parts)


def as_wkb(shape):
    """Convert a shape or WKT string to WKB. Bytes and None are returned unchanged."""
    shape = parse_wkt(shape) if isinstance(shape, str) else shape
    return write_wkb(shape) if isinstance(shape, Shape) else shape


def create_layer(spark, shapes, id_column="id"):
    """Create a layer DataFrame, using each shape's list index as its id."""
    columns = [
        pa.array(range(len(shapes)), pa.int64()),
        pa.array(map(as_wkb, shapes), pa.binary()),
    ]
    wkb_df = spark.createDataFrame(pa.table(columns, [id_column, "wkb"]))
    return wkb_df.select(id_column, from_wkb("wkb").alias("geometry"))


def create_points_df(spark, positions, id_column="id"):
    """Create a DataFrame with ``x`` and ``y`` columns, using each point's list index as its id."""
    axes = [
        pa.array([point[axis] for point in positions], pa.float64()) for axis in (0, 1)
    ]
    ids = pa.array(range(len(positions)), pa.int64())
    return spark.createDataFrame(pa.table([ids, *axes], [id_column, "x", "y"]))


def random_shape(rng: random.Random, extent=0, size=4):
    """Generate a valid shape on a small integer grid, so touches and shared edges are common."""
    x = rng.randint(-extent, extent)
    y = rng.randint(-extent, extent)

    def random_vertex(min_dx=0, max_dx=size):
        return x + rng.randint(min_dx, max_dx), y + rng.randint(0, size)

    def random_line():
        path = [random_vertex() for _ in range(rng.randint(2, 4))]
        return (
            random_line() if len(set(path)) == 1 else path + path[: rng.random() < 0.15]
        )

    def random_triangle(*dx_range):
        (ax, ay), (bx, by), (cx, cy) = ring = [
            random_vertex(*dx_range) for _ in range(3)
        ]
        is_collinear = (bx - ax) * (cy - ay) == (by - ay) * (cx - ax)
        return random_triangle(*dx_range) if is_collinear else ring + ring[:1]

    shell = rectangle(x, y, x + size, y + size).paths[0]
    hole = [
        (x + rng.randint(0, 1), y + 1),
        (x + size - 1, y + 1),
        (x + 2, y + size - 1),
    ]
    return rng.choice(
        [
            lambda: Shape(1, [[[random_vertex()]]]),
            lambda: Shape(2, [[random_line()]]),
            lambda: Shape(3, [[random_triangle()]]),
            lambda: Shape(3, [[hole + hole[:1]]]),
            lambda: Shape(3, [[shell, hole + hole[:1]]]),
            lambda: Shape(4, [[[random_vertex()]], [[random_vertex()]]]),
            lambda: Shape(5, [[random_line()], [random_line()]]),
            lambda: Shape(
                6,
                [
                    [random_triangle(0, size // 2 - 1)],
                    [random_triangle(size // 2, size)],
                ],
            ),
        ]
    )()
