"""Shapefile writers for tests and a record-by-record reference reader independent of Quadrille."""

import struct
from functools import cache
from itertools import accumulate, batched

from tests.support import brute_force, tables
from tests.support.shapes import Shape, compute_bounds

# Contents of the .prj files for EPSG:4326 and EPSG:3857.
WGS_84 = (
    'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137,298.257223563]],'
    'PRIMEM["Greenwich",0],UNIT["Degree",0.0174532925199433]]'
)
MERCATOR = (
    f'PROJCS["WGS_1984_Web_Mercator_Auxiliary_Sphere",{WGS_84},UNIT["Meter",1.0]]'
)


def shp_record(shape_type, paths=()):
    vertices = [vertex for path in paths for vertex in path]
    coordinates = b"".join(struct.pack("<dd", *vertex) for vertex in vertices)
    if shape_type % 10 in (0, 1):
        return struct.pack("<i", shape_type) + coordinates
    starts = [0, *accumulate(map(len, paths))][:-1]
    counts = (
        [len(vertices)]
        if shape_type % 10 == 8
        else [len(paths), len(vertices), *starts]
    )
    box = compute_bounds(vertices or [(0, 0)])
    return struct.pack(f"<i4d{len(counts)}i", shape_type, *box, *counts) + coordinates


def shp_file(records, box=(0, 0, 0, 0)):
    body = b"".join(
        struct.pack(">ii", k, len(r) // 2) + r for k, r in enumerate(records, start=1)
    )
    header = struct.pack(">i20xi", 9994, 50 + len(body) // 2) + struct.pack(
        "<i4x4d32x", 1000, *box
    )
    return header + body


def dbf_file(fields, rows, deleted=(), encoding="latin-1"):
    """Build a DBF file from (name, type code, width, decimals) fields and rows of strings."""
    sizes = len(rows), 33 + 32 * len(fields), 1 + sum(field[2] for field in fields)
    data = struct.pack("<B3xIHH20x", 3, *sizes)
    for name, type_code, width, decimals in fields:
        data += struct.pack(
            "<11sc4xBB14x", name.encode(), type_code.encode(), width, decimals
        )
    data += b"\r"
    for record_no, row in enumerate(rows, start=1):
        data += b"*" if record_no in deleted else b" "
        data += b"".join(
            text.encode(encoding).ljust(field[2]) for text, field in zip(row, fields)
        )
    return data + b"\x1a"


def write_folder(root, file_sets):
    """Write rows of the shapefile table as files under ``root``."""
    for row in file_sets:
        (root / row["base_path"]).parent.mkdir(parents=True, exist_ok=True)
        for extension in ("shp", "shx", "dbf", "prj", "cpg"):
            if (content := row.get(extension)) is not None:
                content = content.encode() if isinstance(content, str) else content
                (root / f"{row['base_path']}.{extension}").write_bytes(content)


def _read_shp(data):
    file_code, num_words = struct.unpack_from(">i20xi72x", data)
    if file_code != 9994 or 2 * num_words > len(data):
        raise struct.error
    offset = 100
    while offset < 2 * num_words:
        content = data[offset + 8 :][
            : 2 * struct.unpack_from(">i", data, offset + 4)[0]
        ]
        offset += 8 + len(content)
        (shape_type,) = struct.unpack_from("<i", content)
        if shape_type < 3:
            yield shape_type, (
                [[struct.unpack_from("<dd", content, 4)]] if shape_type else []
            )
            continue
        num_parts, num_points = struct.unpack_from("<ii", content, 36)
        starts = [*struct.unpack_from(f"<{num_parts}i", content, 44), num_points]
        vertices = list(
            batched(
                struct.unpack_from(f"<{2 * num_points}d", content, 44 + 4 * num_parts),
                2,
            )
        )
        yield shape_type, [vertices[a:b] for a, b in zip(starts, starts[1:])]


def _read_dbf(data, encoding):
    num_records, header_size, record_size = struct.unpack_from("<4xIHH20x", data)
    if header_size + num_records * record_size > len(data):
        raise struct.error
    fields = [
        struct.unpack_from("<11sc4xB", data, offset)
        for offset in range(32, header_size - 32, 32)
    ]
    for start in range(
        header_size, header_size + num_records * record_size, record_size
    ):
        values, offset = {}, start + 1
        for name, type_code, width in fields:
            text = data[offset : offset + width].decode(encoding).rstrip(" ")
            values[name.rstrip(b"\0").decode()] = type_code.decode(), text
            offset += width
        yield data[start] == ord("*"), values


class Record(dict):
    def text(self, name):
        return self["values"].get(name, ("", ""))[1] or None

    @property
    def id(self):
        return tables.number(self.text("ID"))

    @property
    def vertices(self):
        return [vertex for path in self["paths"] for vertex in path]

    @property
    def shape(self):
        parts = [[path] for path in self["paths"]]
        if self["shape_type"] == 5:
            parts = [part for part in parts if brute_force.ring_area(part[0]) < 0]
            for hole in (
                ring for ring in self["paths"] if brute_force.ring_area(ring) >= 0
            ):
                enclosing = [part for part in parts if _encloses(part[0], hole)]
                if enclosing:
                    min(
                        enclosing, key=lambda part: -brute_force.ring_area(part[0])
                    ).append(hole)
        kind = (self["shape_type"] + 1) // 2
        return Shape(kind + 3 * (len(parts) > 1), parts) if kind else None


def _encloses(shell, hole):
    return all(
        brute_force.locate(v, Shape(3, [[shell]])) != brute_force.EXTERIOR for v in hole
    )


def read_set(row):
    """Parse a shapefile table row and return its status and records, including deleted ones."""
    if row["shp"] is None or row["dbf"] is None:
        return "missing_file", []
    status = "bad_shp"
    try:
        shapes = list(_read_shp(row["shp"]))
        status = "bad_dbf"
        is_utf8 = (row["cpg"] or "").strip().upper() == "UTF-8"
        attributes = list(_read_dbf(row["dbf"], "utf-8" if is_utf8 else "latin-1"))
    except struct.error:
        return status, []
    if len(shapes) != len(attributes):
        return "count_mismatch", []
    return "ok", [
        Record(
            row,
            record_no=k + 1,
            shape_type=kind,
            paths=paths,
            deleted=deleted,
            values=values,
        )
        for k, ((kind, paths), (deleted, values)) in enumerate(zip(shapes, attributes))
    ]


@cache
def records(folder, layer=None):
    file_sets = (
        row
        for row in tables.table(folder, "shape_files")
        if layer in (None, row["layer"])
    )
    return [
        record
        for row in file_sets
        for record in read_set(row)[1]
        if not record["deleted"]
    ]
