"""GeoParquet 1.1 sink that writes WKB columns, a bbox column for each, and ``geo`` metadata.

    layer.write.format("geoparquet").mode("overwrite").save(folder)

Every geometry column is written with its own CRS, and a binary column named ``geometry`` is
treated as WKB. In 'append' mode, the columns and their CRSs must match the existing layer.
The ``row_groups_by`` option starts a new row group whenever that column's value changes; the
column itself is not written.

Spark's Parquet writer cannot add the metadata, so each task uses PyArrow to write its file to a
:class:`quadrille.sources.drafts.StagedWrite`. Only files from task attempts that Spark accepts
are committed. A failed job leaves the existing layer intact and removes its staged files.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.datasource import DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema

from quadrille.functions.crs import SRID_KEY, UNKNOWN, to_projjson
from quadrille.functions.geometry import BOX, GEOMETRY, encode_wkb, measure_wkb
from quadrille.kernels.shapes import BOUNDS
from quadrille.plans.stages import Batches, coalesce_batches
from quadrille.sources.drafts import (
    StagedWrite,
    PendingCommit,
    publish_all,
    read_summary,
)
from quadrille.sources.files import FolderSource, locate

_ROW_GROUP_BYTES = 64 << 20


class GeoParquetSink(FolderSource):
    """Write-only data source for the ``geoparquet`` format."""

    @classmethod
    def name(cls) -> str:
        return "geoparquet"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        mode = "overwrite" if overwrite else "append"
        return LayerWriter(
            self.location(), schema, mode, self.options.get("row_groups_by")
        )


@dataclass
class WriteTaskResult(WriterCommitMessage):
    """A task's staged file name and row count. ``name`` is None for an empty partition."""

    name: str | None
    rows: int


class LayerWriter(DataSourceArrowWriter):
    """Handles a single layer write. ``mode`` is 'overwrite', 'append' or 'error'."""

    def __init__(
        self,
        location: str,
        schema: StructType,
        mode: str,
        row_groups_by: str | None = None,
        crs: dict | None = None,
    ):
        fields = [field for field in schema.toNullable() if field.name != row_groups_by]
        self.shapes = [field.name for field in fields if _is_geometry_field(field)]
        if not self.shapes:
            raise ValueError("GeoParquet needs at least one geometry column")
        self.schema = _file_schema(fields, self.shapes, crs)
        self.row_groups_by = row_groups_by
        self.draft = StagedWrite(location)
        self.append = mode == "append" and not self.draft.is_first
        if mode == "error" and not self.draft.is_first:
            raise FileExistsError(f"{location} already holds a layer")
        if self.append and not self._continues(read_summary(location)):
            raise ValueError(
                f"{location} holds a layer with other columns or coordinate systems"
            )
        self.draft.open()

    def write(self, iterator: Batches) -> WriteTaskResult:
        """Write a partition, buffering only the current row group and without copying it."""
        if (first_batch := next(filter(len, iterator), None)) is None:
            return WriteTaskResult(None, 0)
        batches = chain([first_batch], iterator)
        runs = (
            _group_consecutive_batches(batches, self.row_groups_by)
            if self.row_groups_by
            else [batches]
        )
        encoded_runs = (map(self._as_stored, run) for run in runs)
        groups = (
            coalesce_batches(run, _ROW_GROUP_BYTES, pa.Table.from_batches)
            for run in encoded_runs
        )
        return self._write_file(chain.from_iterable(groups))

    def commit(self, messages: Sequence[WriteTaskResult]) -> None:
        publish_all([self.release(messages)])

    def release(self, results: Sequence[WriteTaskResult]) -> PendingCommit:
        """Prepare a commit of the accepted tasks' files, or of one empty file if there are none."""
        file_names = [result.name for result in results if result.name]
        file_names = file_names or [self._write_file(iter(())).name]
        return PendingCommit(
            self.draft, dict(enumerate(file_names)), self.schema, self.append
        )

    def abort(self, messages: Sequence[WriteTaskResult | None] = ()) -> None:
        self.draft.discard()

    def _continues(self, existing_schema: pa.Schema | None) -> bool:
        if existing_schema is None or not existing_schema.equals(self.schema):
            return False
        return existing_schema.metadata.get(b"geo") == self.schema.metadata[b"geo"]

    def _as_stored(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(batch.schema.names, batch.columns))
        for name in self.shapes:
            if (geometries := columns[name]).type == pa.binary():
                columns[f"{name}_bbox"] = measure_wkb(geometries)
            else:
                columns |= {
                    name: encode_wkb(geometries),
                    f"{name}_bbox": geometries.flatten()[1],
                }
        return pa.record_batch(
            [columns[name] for name in self.schema.names], schema=self.schema
        )

    def _write_file(self, row_groups: Iterator[pa.Table]) -> WriteTaskResult:
        filesystem, staging_dir = locate(self.draft.hidden)
        file_name, row_count = uuid.uuid4().hex, 0
        # IDs, geometries and bounds are high-cardinality, so dictionary encoding wastes memory.
        string_cols = [
            field.name for field in self.schema if pa.types.is_string(field.type)
        ]
        path = f"{staging_dir}/{file_name}"
        with pq.ParquetWriter(
            path, self.schema, filesystem, use_dictionary=string_cols
        ) as writer:
            for row_group in row_groups:
                writer.write_table(row_group)
                row_count += len(row_group)
                # Free this row group so it is not retained while the next one is buffered.
                del row_group
        return WriteTaskResult(file_name, row_count)


def _is_geometry_field(field: StructField) -> bool:
    type_name = field.dataType.simpleString()
    return type_name == GEOMETRY.simpleString() or (field.name, type_name) == (
        "geometry",
        "binary",
    )


def _file_schema(
    fields: list[StructField], geom_cols: list[str], crs: dict | None
) -> pa.Schema:
    schema, column_metadata = StructType(), {}
    for field in fields:
        schema.add(
            field.name, BinaryType() if field.name in geom_cols else field.dataType
        )
        if field.name in geom_cols:
            column_metadata[field.name] = {
                "encoding": "WKB",
                "geometry_types": [],
                "crs": crs or to_projjson(field.metadata.get(SRID_KEY, UNKNOWN)),
                "covering": {
                    "bbox": {bound: [f"{field.name}_bbox", bound] for bound in BOUNDS}
                },
            }
    for name in geom_cols:
        if f"{name}_bbox" in schema.names:
            raise ValueError(
                f"rename the column {name}_bbox; the box of {name} is stored there"
            )
        schema.add(f"{name}_bbox", BOX)
    primary = "geometry" if "geometry" in geom_cols else geom_cols[0]
    geo = {"version": "1.1.0", "primary_column": primary, "columns": column_metadata}
    return to_arrow_schema(schema).with_metadata({"geo": json.dumps(geo)})


def _group_consecutive_batches(batches: Batches, column: str) -> Iterator[Batches]:
    def split_by_key() -> Batches:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[column]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    return (
        run
        for _, run in groupby(split_by_key(), lambda batch: batch[column][0].as_py())
    )
