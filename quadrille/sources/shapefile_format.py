"""Spark data source that lazily reads a folder of shapefile sets in place.

    spark.read.format("shapefile").load(folder, columns="STATEFP,NAME", window="-106,28,-83,43")

Rows have ``base_path``, ``record_no``, one typed column per field, and ``geometry`` in the CRS
declared by the .prj files. A user-specified schema selects columns by name and avoids reading
every header; its ``geometry`` may be binary, to get WKB. The options are:

``columns``
    comma-separated fields to decode; defaults to the union of the fields of all sets
``window``
    xmin, ymin, xmax and ymax; skips sets and records whose bounding boxes do not intersect it
``partition_bytes``
    target bytes per task, which reads several small sets or a record range of a large one
``mode``
    DROPMALFORMED skips malformed sets, and FAILFAST raises an error on the first one

A set is never partially read: corruption that only one of a large set's tasks can detect fails
the job. Like Spark's built-in sources, this one lists its folder non-recursively during planning.
:meth:`quadrille.sources.shapefile.Shapefiles.from_folder` plans and audits whole directory trees
on the executors.
"""

import datetime
import math
import posixpath
import re
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)
from pyspark.sql.datasource import DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema

from quadrille.functions.attributes import field_type, merge_field_types
from quadrille.functions.crs import (
    SRID_KEY,
    UNKNOWN,
    resolve_common_srid,
    parse_prj_srid,
)
from quadrille.functions.geometry import GEOMETRY
from quadrille.functions.numbers import NUMBER
from quadrille.kernels import wkb
from quadrille.kernels.ragged import batch_slices
from quadrille.kernels.rings import assemble_shapes
from quadrille.kernels.shapefile import InvalidShapefileError
from quadrille.plans.stages import Batches, coalesce_batches
from quadrille.sources.files import FolderSource, list_entries, read_text
from quadrille.sources.shapefile_sets import (
    OUTSIDE_WINDOW,
    ROLE_BY_EXTENSION,
    RUN_BYTES,
    UTF8_PATTERN,
    Records,
    ReadOptions,
    SetFiles,
)

_PARTITION_BYTES = 64 << 20
_OPENING_COST_BYTES = _BATCH_BYTES = 1 << 20
_SPARK_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
}
_BOOLEAN_VALUES = dict.fromkeys("TtYy", True) | dict.fromkeys("FfNn", False)


class _ShapefileSet(NamedTuple):
    base_path: str
    locations: dict[str, str]
    size: int

    def files(self) -> SetFiles:
        is_utf8 = re.search(UTF8_PATTERN, read_text(self.locations.get("cpg")) or "")
        return SetFiles(*map(self.locations.get, ("shp", "dbf", "shx")), bool(is_utf8))

    def declarations(self) -> tuple[list[tuple], int]:
        """Return the set's field definitions and SRID."""
        try:
            return self.files().header().fields, parse_prj_srid(
                read_text(self.locations.get("prj"))
            )
        except InvalidShapefileError:
            return [], UNKNOWN


class _ShapefilePartition(NamedTuple):
    """One of ``count`` equal ranges of a set's splits. The task resolves the split offsets."""

    of: _ShapefileSet
    number: int
    count: int


class ShapefileSource(FolderSource):
    """Data source for the ``shapefile`` format."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def schema(self) -> StructType:
        with ThreadPoolExecutor() as pool:
            declarations = list(
                pool.map(_ShapefileSet.declarations, _list_sets(self.location()))
            )
        fields = {field for set_fields, _ in declarations for field in set_fields}
        types = merge_field_types(
            (name, field_type(type_code, decimals))
            for name, type_code, _, decimals in fields
        )
        if "columns" in self.options:
            known_types = {name.upper(): dtype for name, dtype in types.items()}
            names = filter(None, map(str.strip, self.options["columns"].split(",")))
            types = {name: known_types.get(name.upper(), "string") for name in names}
        schema = (
            StructType().add("base_path", StringType()).add("record_no", IntegerType())
        )
        for name, dtype in types.items():
            schema.add(name, _SPARK_TYPES[dtype])
        srid = resolve_common_srid({srid for _, srid in declarations})
        return schema.add("geometry", GEOMETRY, metadata={SRID_KEY: srid})

    def reader(self, schema: StructType) -> DataSourceReader:
        window = self.options.get("window") and list(
            map(float, self.options["window"].split(","))
        )
        if window and len(window) != 4:
            raise ValueError("the window must be given as xmin,ymin,xmax,ymax")
        return _ShapefileReader(
            self.location(),
            to_arrow_schema(schema),
            ReadOptions(schema.names, window),
            int(self.options.get("partition_bytes", _PARTITION_BYTES)),
            self.options.get("mode", "").upper() == "FAILFAST",
        )


# The window is an option rather than a pushed-down filter, because Spark 4.1 retains the filters
# that one query pushes into a Python source and applies them to later queries on the same DataFrame.
@dataclass
class _ShapefileReader(DataSourceReader):
    location: str
    schema: pa.Schema
    selection: ReadOptions
    partition_bytes: int
    fail_fast: bool

    def partitions(self) -> list[InputPartition]:
        parts = []
        for file_set in _list_sets(self.location):
            num_parts = max(1, math.ceil(file_set.size / self.partition_bytes))
            parts += (
                _ShapefilePartition(file_set, index, num_parts)
                for index in range(num_parts)
            )
        costs = [part.of.size // part.count + _OPENING_COST_BYTES for part in parts]
        bins = [
            parts[span]
            for span in batch_slices(np.array(costs, np.int64), self.partition_bytes)
        ]
        return list(map(InputPartition, bins or [[]]))

    def read(self, partition: InputPartition) -> Batches:
        batches = (
            batch for part in partition.value for batch in self._read_share(part)
        )
        return coalesce_batches(batches, _BATCH_BYTES)

    def _read_share(self, part: _ShapefilePartition) -> Batches:
        files, task_splits = part.of.files(), []
        try:
            splits = files.runs(
                self.selection, min(RUN_BYTES, self.partition_bytes // 4)
            )
            start, stop = (
                len(splits) * (part.number + offset) // part.count for offset in (0, 1)
            )
            if task_splits := splits[start:stop]:
                for records in files.read(
                    task_splits, sum(split.records for split in splits), self.selection
                ):
                    columns = self._columns(part.of.base_path, records, files.encoding)
                    yield pa.record_batch(list(columns), schema=self.schema)
        except InvalidShapefileError as error:
            is_partial_read = (
                str(error) == "bad_shp" and task_splits and task_splits != splits
            )
            if is_partial_read or (self.fail_fast and str(error) != OUTSIDE_WINDOW):
                raise ValueError(f"{part.of.base_path} is broken: {error}") from None

    def _columns(
        self, base_path: str, records: Records, encoding: str
    ) -> Iterator[pa.Array]:
        bytes_by_field = {}
        offset = 0
        num_rows = len(records.field_bytes)
        for name, _, width, _ in records.header.fields:
            bytes_by_field.setdefault(
                name.upper(), records.field_bytes[:, offset : offset + width]
            )
            offset += width
        for field in self.schema:
            if field.name == "base_path":
                yield pa.repeat(base_path, num_rows)
            elif field.name == "record_no":
                yield pa.array(records.numbers[records.kept], field.type)
            elif field.name == "geometry":
                shapes = assemble_shapes(records.shapes)
                column = (
                    wkb.encode(shapes)
                    if field.type == pa.binary()
                    else shapes.to_arrow()
                )
                yield column.filter(records.kept).cast(field.type)
            elif (
                raw := bytes_by_field.get(field.name.upper())
            ) is not None and raw.size:
                yield _parse_column(raw, encoding, field.type)
            else:
                yield pa.nulls(num_rows, field.type)


def _list_sets(location: str) -> list[_ShapefileSet]:
    locations = defaultdict(dict)
    sizes = defaultdict(int)
    for path, _, size in list_entries(location):
        base_path, extension = posixpath.splitext(path)
        if size is not None and (role := ROLE_BY_EXTENSION.get(extension[1:].lower())):
            locations[base_path][role] = path
            sizes[base_path] += size
    base_paths = sorted(
        path for path, files in locations.items() if files.keys() & {"shp", "dbf"}
    )
    return [_ShapefileSet(path, locations[path], sizes[path]) for path in base_paths]


def _parse_column(raw: np.ndarray, encoding: str, dtype: pa.DataType) -> pa.Array:
    """Parse a field from one row of bytes per record. Each distinct value is parsed only once."""
    buffers = [None, pa.py_buffer(raw.tobytes())]
    encoded = pa.Array.from_buffers(
        pa.binary(raw.shape[1]), len(raw), buffers
    ).dictionary_encode()
    values = [
        _parse(value, encoding, dtype) for value in encoded.dictionary.to_pylist()
    ]
    return pa.array(values, dtype).take(encoded.indices)


def _parse(raw: bytes, encoding: str, dtype: pa.DataType) -> object:
    """Parse one value with the same rules as :func:`quadrille.functions.attributes.cast_attribute`."""
    try:
        text = raw.decode(encoding).rstrip(" ")
        if dtype == pa.string():
            return text or None
        text = text.lstrip(" ")
        if dtype == pa.bool_():
            return _BOOLEAN_VALUES.get(text)
        if dtype == pa.date32():
            return (
                datetime.date.fromisoformat(text)
                if re.fullmatch("[0-9]{8}", text)
                else None
            )
        if not re.fullmatch(NUMBER, text) or not math.isfinite(float(text)):
            return None
        return (
            pa.scalar(int(Decimal(text)), dtype)
            if pa.types.is_integer(dtype)
            else float(text)
        )
    except (ValueError, OverflowError):
        return None
