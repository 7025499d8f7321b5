"""Read splits of records from a shapefile's main file (.shp) and attribute table (.dbf)."""

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quadrille.kernels.ragged import batch_slices, expand_ranges, counts_to_offsets
from quadrille.kernels.shapes import LINE, MULTI_POINT, POINT, POLYGON, Shapes
from quadrille.kernels.wkb import unaligned

_FILE_CODE = 9994
_SHP_HEADER_BYTES = 100
_RECORD_HEADER_BYTES = 8
_DBF_BLOCK_BYTES = 32
_END_OF_FIELDS = 0x0D
_DELETED = ord("*")

# Shapefile shape type codes. Z variants add 10 and M variants add 20; Z and M values are ignored.
_NULL = 0
_POINT = 1
_POLYLINE = 3
_POLYGON = 5
_MULTIPOINT = 8
_KINDS = {_POINT: POINT, _POLYLINE: LINE, _POLYGON: POLYGON, _MULTIPOINT: MULTI_POINT}
_KNOWN_TYPES = [_NULL, *(base + variant for base in _KINDS for variant in (0, 10, 20))]


class InvalidShapefileError(Exception):
    """Raised when a shapefile cannot be read. The message is a status code such as ``bad_shp``."""


class TableHeader(NamedTuple):
    """The header of a .dbf file. Each field is a (name, type code, width, decimals) tuple."""

    record_count: int
    header_bytes: int
    record_bytes: int
    fields: list[tuple[str, str, int, int]]

    @classmethod
    def read(cls, dbf: pa.NativeFile, encoding: str) -> "TableHeader":
        if dbf.size() < _DBF_BLOCK_BYTES:
            raise InvalidShapefileError("bad_dbf")
        count, header_bytes, record_bytes = struct.unpack("<4xIHH", dbf.read_at(12, 0))
        if not _DBF_BLOCK_BYTES <= header_bytes <= dbf.size() - count * record_bytes:
            raise InvalidShapefileError("bad_dbf")
        header, fields = dbf.read_at(header_bytes, 0), []
        for offset in range(
            _DBF_BLOCK_BYTES, header_bytes - _DBF_BLOCK_BYTES + 1, _DBF_BLOCK_BYTES
        ):
            if header[offset] == _END_OF_FIELDS:
                break
            name, type_code, width, decimals = struct.unpack_from(
                "<11sB4xBB", header, offset
            )
            name = name.split(b"\0")[0].decode(encoding, "replace")
            fields.append((name, chr(type_code), width, decimals))
        if 1 + sum(width for _, _, width, _ in fields) > record_bytes:
            raise InvalidShapefileError("bad_dbf")
        return cls(count, header_bytes, record_bytes, fields)

    def records(
        self, dbf: pa.NativeFile, first: int, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Read a range of records and return a non-deleted mask and one row of field bytes each."""
        data = dbf.read_at(
            count * self.record_bytes, self.header_bytes + first * self.record_bytes
        )
        rows = np.frombuffer(data, np.uint8).reshape(count, self.record_bytes)
        return rows[:, 0] != _DELETED, rows[:, 1:]

    def attributes(self, rows: np.ndarray) -> pa.Array:
        """Convert each row of field bytes to a list of (name, type, raw bytes) structs."""
        widths = np.array([width for _, _, width, _ in self.fields], np.int64)
        field_idx = np.tile(np.arange(len(widths)), len(rows))
        offsets = counts_to_offsets(widths[field_idx]).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(rows[:, : widths.sum()].tobytes()),
        ]
        columns = [
            pa.array([f[k] for f in self.fields], pa.string()).take(field_idx)
            for k in (0, 1)
        ]
        columns.append(pa.Array.from_buffers(pa.binary(), len(field_idx), buffers))
        entries = pa.StructArray.from_arrays(columns, ["name", "type", "raw"])
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1) * len(widths), entries)


class RecordSplit(NamedTuple):
    """A byte range of a .shp file that holds consecutive records."""

    start: int
    stop: int
    first_record: int
    records: int


def plan_splits(
    shp: pa.NativeFile, split_bytes: int, shx: bytes | None = None
) -> list[RecordSplit]:
    """Partition a .shp file into splits of about ``split_bytes`` without decoding any records.

    Boundaries come from the .shx index if it matches the file, otherwise from the record headers.
    """
    if shp.size() < _SHP_HEADER_BYTES:
        raise InvalidShapefileError("bad_shp")
    file_code, length_words = struct.unpack(">i20xI", shp.read_at(28, 0))
    offset = _SHP_HEADER_BYTES
    end = 2 * length_words
    splits = []
    record_count = 0
    if file_code != _FILE_CODE or not offset <= end <= shp.size():
        raise InvalidShapefileError("bad_shp")
    if index_splits := _splits_from_index(shp, end, split_bytes, shx or b""):
        return index_splits
    while offset < end:
        if end - offset < _RECORD_HEADER_BYTES:
            raise InvalidShapefileError("bad_shp")
        record_bytes = _RECORD_HEADER_BYTES + 2 * int.from_bytes(
            shp.read_at(4, offset + 4), "big"
        )
        if offset + record_bytes > end:
            raise InvalidShapefileError("bad_shp")
        record_offsets = _find_record_offsets(
            shp.read_at(min(end - offset, max(split_bytes, record_bytes)), offset)
        )
        splits.append(
            RecordSplit(
                offset,
                offset + record_offsets[-1],
                record_count,
                len(record_offsets) - 1,
            )
        )
        offset = splits[-1].stop
        record_count = record_count + splits[-1].records
    return splits


def read_split(shp: pa.NativeFile, split: RecordSplit) -> tuple[np.ndarray, Shapes]:
    """Read the shape type and stored paths of each record in a split."""
    data = shp.read_at(split.stop - split.start, split.start)
    offsets = np.array(_find_record_offsets(data))
    if (offsets[-1], len(offsets) - 1) != (len(data), split.records):
        raise InvalidShapefileError("bad_shp")
    # Pad the buffer so that reading the count fields of a short record stays in bounds.
    padded = np.frombuffer(data + bytes(48), np.uint8)
    return _decode_records(padded, offsets[:-1] + _RECORD_HEADER_BYTES, offsets[1:])


def _splits_from_index(
    shp: pa.NativeFile, end: int, split_bytes: int, shx: bytes
) -> list[RecordSplit]:
    entries = shx[_SHP_HEADER_BYTES:]
    length_words = np.frombuffer(entries, ">u4", len(entries) // 8 * 2)[1::2]
    sizes = _RECORD_HEADER_BYTES + 2 * length_words.astype(np.int64)
    offsets = _SHP_HEADER_BYTES + counts_to_offsets(sizes)
    record_ranges = (
        (batch.start, batch.stop) for batch in batch_slices(sizes, split_bytes)
    )
    splits = [
        RecordSplit(int(offsets[a]), int(offsets[b]), a, b - a)
        for a, b in record_ranges
    ]
    headers = (
        struct.pack(">II", split.first_record + 1, length_words[split.first_record])
        for split in splits
    )
    is_valid = offsets[-1] == end and all(
        shp.read_at(8, s.start) == h for s, h in zip(splits, headers)
    )
    return splits if is_valid else []


def _find_record_offsets(data: bytes) -> list[int]:
    """Return the boundary offsets of the complete records at the start of ``data``."""
    offsets = [0]
    while (content_start := offsets[-1] + _RECORD_HEADER_BYTES) <= len(data):
        end = content_start + 2 * int.from_bytes(
            data[content_start - 4 : content_start], "big"
        )
        if end > len(data):
            break
        offsets.append(end)
    return offsets


def _decode_records(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, Shapes]:
    """Decode the shape types and paths of the records at byte ranges ``starts`` to ``ends``.

    After the shape type, a point stores only x and y. Other shapes store a 32-byte bounding box,
    their counts, each path's first vertex index (lines and polygons only) and then the vertices.
    """
    uint32_view = unaligned(data, "<u4")
    shape_type, first_count, second_count = (
        uint32_view[starts + k].astype(np.int64) for k in (0, 36, 40)
    )
    base_type = shape_type % 10
    type_masks = [base_type == _NULL, base_type == _POINT, base_type == _MULTIPOINT]
    path_counts = np.select(type_masks, [0, 1, first_count], first_count)
    vertex_counts = np.select(type_masks, [0, 1, first_count], second_count)
    coord_starts = starts + np.select(type_masks, [4, 4, 40], 44 + 4 * path_counts)
    if (
        not np.isin(shape_type, _KNOWN_TYPES).all()
        or (coord_starts + 16 * vertex_counts > ends).any()
    ):
        raise InvalidShapefileError("bad_shp")

    path_record, path_start = expand_ranges(0, path_counts)
    has_parts = np.isin(base_type[path_record], (_POLYLINE, _POLYGON))
    path_start[has_parts] = uint32_view[
        starts[path_record[has_parts]] + 44 + 4 * path_start[has_parts]
    ]
    offsets = np.append(
        counts_to_offsets(vertex_counts)[path_record] + path_start, vertex_counts.sum()
    )
    lengths = np.diff(offsets)
    if (lengths < 0).any() or (
        offsets[counts_to_offsets(path_counts)] != counts_to_offsets(vertex_counts)
    ).any():
        raise InvalidShapefileError("bad_shp")
    vertex_record, vertex_idx = expand_ranges(0, vertex_counts)
    positions = unaligned(data, "<c16")[coord_starts[vertex_record] + 16 * vertex_idx]
    if not np.isfinite(positions).all():
        raise InvalidShapefileError("bad_shp")

    path_record = path_record[lengths > 0]
    lengths = lengths[lengths > 0]
    kind = np.select([base_type == code for code in _KINDS], list(_KINDS.values()))
    part_offsets = counts_to_offsets(np.bincount(path_record, minlength=len(starts)))
    shapes = Shapes(
        kind,
        part_offsets,
        np.arange(len(lengths) + 1),
        counts_to_offsets(lengths),
        positions,
    )
    return shape_type, shapes
