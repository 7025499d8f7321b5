"""Task-side reading of a single shapefile set, either whole or in record splits (runs)."""

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from quadrille.kernels.shapefile import (
    InvalidShapefileError,
    RecordSplit,
    TableHeader,
    plan_splits,
    read_split,
)
from quadrille.kernels.shapes import Shapes
from quadrille.sources.files import open_file, read_bytes_if_exists

RUN_BYTES = 8 << 20
OUTSIDE_WINDOW = "outside_window"
UTF8_PATTERN = r"(?i)^\s*UTF-?8\s*$"

# The role of each file in a set, keyed by extension.
ROLE_BY_EXTENSION = {
    "shp": "shp",
    "shx": "shx",
    "dbf": "dbf",
    "prj": "prj",
    "cpg": "cpg",
    "cst": "cpg",
}

# A .shp file starts with this file code; the bounding box follows 32 bytes after it.
_FILE_CODE = struct.pack(">i", 9994)
_CODE_AND_BOX = "<4s32x4d"


class ReadOptions(NamedTuple):
    """The field projection and spatial filter to apply to each set."""

    fields: Sequence[str] | None = None
    """Case-insensitive names of the fields to decode, or None for all fields."""

    window: Sequence[float] | None = None
    """xmin, ymin, xmax and ymax. Skips sets and records whose bounding boxes do not intersect it."""

    def reaches(self, bbox: Sequence) -> np.ndarray:
        """Return whether a bounding box, or each box in an array, intersects the window."""
        xmin, ymin, xmax, ymax = self.window
        return (
            (bbox[0] <= xmax)
            & (bbox[1] <= ymax)
            & (bbox[2] >= xmin)
            & (bbox[3] >= ymin)
        )

    def narrow(self, header: TableHeader) -> tuple[TableHeader, np.ndarray]:
        """Return the header pruned to the selected fields, and their byte indices in a record."""
        names = None if self.fields is None else {name.upper() for name in self.fields}
        field_mask = [
            names is None or name.upper() in names for name, *_ in header.fields
        ]
        widths = np.array([width for _, _, width, _ in header.fields], np.int64)
        fields = [
            field
            for field, is_selected in zip(header.fields, field_mask)
            if is_selected
        ]
        return header._replace(fields=fields), np.flatnonzero(
            np.repeat(field_mask, widths)
        )


class Records(NamedTuple):
    """The records of one split. ``kept`` marks non-deleted records that pass the window filter."""

    numbers: np.ndarray
    shape_types: np.ndarray
    shapes: Shapes
    live: np.ndarray
    kept: np.ndarray

    header: TableHeader
    field_bytes: np.ndarray
    """One row per ``kept`` record, with the raw bytes of the fields in ``header``."""


class SetFiles(NamedTuple):
    """The files of one set, each given as bytes or as a path."""

    shp: bytes | str | None
    dbf: bytes | str | None
    shx: bytes | str | None = None
    is_utf8: bool = False

    @property
    def encoding(self) -> str:
        return "utf-8" if self.is_utf8 else "latin-1"

    def runs(
        self, selection: ReadOptions, run_bytes: int = RUN_BYTES
    ) -> list[RecordSplit]:
        """Plan at least one record split, or raise InvalidShapefileError with the skip reason."""
        if self.shp is None:
            raise InvalidShapefileError("missing_file")
        with open_file(self.shp) as shp:
            if selection.window and shp.size() >= (
                size := struct.calcsize(_CODE_AND_BOX)
            ):
                file_code, *bbox = struct.unpack(_CODE_AND_BOX, shp.read_at(size, 0))
                if file_code == _FILE_CODE and not selection.reaches(bbox):
                    raise InvalidShapefileError(OUTSIDE_WINDOW)
            if self.dbf is None:
                raise InvalidShapefileError("missing_file")
            index = read_bytes_if_exists(self.shx) if shp.size() > run_bytes else None
            return plan_splits(shp, run_bytes, index) or [RecordSplit(0, 0, 0, 0)]

    def header(self) -> TableHeader:
        """Read the header of the .dbf attribute table."""
        with open_file(self.dbf or b"") as dbf:
            return TableHeader.read(dbf, self.encoding)

    def read(
        self, splits: list[RecordSplit], total_records: int, selection: ReadOptions
    ) -> Iterator[Records]:
        """Yield the records of each given split. ``total_records`` is the count for the whole set.

        If any of the splits is corrupt, InvalidShapefileError is raised before the first is yielded.
        """
        with open_file(self.shp) as shp, open_file(self.dbf) as dbf:
            for split in reversed(splits):
                first_decoded = read_split(shp, split)
            header = TableHeader.read(dbf, self.encoding)
            if header.record_count != total_records:
                raise InvalidShapefileError("count_mismatch")
            pruned_header, byte_indices = selection.narrow(header)
            for split in splits:
                shape_types, shapes = (
                    first_decoded if split is splits[0] else read_split(shp, split)
                )
                live_mask, rows = header.records(dbf, split.first_record, split.records)
                keep_mask = (
                    live_mask & selection.reaches(shapes.boxes())
                    if selection.window
                    else live_mask
                )
                record_numbers = split.first_record + 1 + np.arange(split.records)
                field_bytes = rows[keep_mask].take(byte_indices, axis=1)
                yield Records(
                    record_numbers,
                    shape_types,
                    shapes,
                    live_mask,
                    keep_mask,
                    pruned_header,
                    field_bytes,
                )
