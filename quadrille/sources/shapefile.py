"""Read shapefile sets as DataFrames, from a folder or from a table of binary file contents.

A set is loaded completely or skipped, and a malformed set never fails the job. Python tasks only
split the files into records; Spark decodes and casts the attribute values.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from quadrille.functions.attributes import (
    get_attribute,
    field_type,
    cast_attribute,
    merge_field_types,
)
from quadrille.functions.crs import (
    UNKNOWN,
    declared_srid,
    resolve_common_srid,
    srid_of,
    with_srid,
)
from quadrille.functions.geometry import BOX, from_wkb, is_polygonal, polygon
from quadrille.kernels import wkb
from quadrille.kernels.rings import assemble_shapes
from quadrille.kernels.shapefile import InvalidShapefileError, RecordSplit
from quadrille.plans.stages import (
    evaluate_once,
    materialize,
    small_batches,
    ensure_parallelism,
)
from quadrille.sources.files import (
    repartition_work,
    decode_files,
    list_files,
    qualify_path,
    read_text,
)
from quadrille.sources.shapefile_sets import (
    OUTSIDE_WINDOW,
    ROLE_BY_EXTENSION,
    RUN_BYTES,
    UTF8_PATTERN,
    Records,
    ReadOptions,
    SetFiles,
)

_COUNT_COLUMNS = ("record_count", "deleted_count", "null_shape_count")
_REPORT_COLUMNS = ("status", *_COUNT_COLUMNS, "fields")
_RECORD_COLUMNS = (
    "record_no",
    "shape_type",
    "vertex_count",
    "bounds",
    "wkb",
    "attributes",
)
_DECODED_COLUMNS = f"""status string, record_count int, deleted_count int, null_shape_count int,
    fields array<struct<name: string, type: string, width: int, decimals: int>>,
    record_no int, shape_type int, vertex_count int, bounds {BOX.simpleString()}, wkb binary,
    attributes array<struct<name: string, type: string, raw: binary>>"""
_RUN_COLUMNS = (
    "run struct<start: long, stop: long, first_record: long, records: long>, total long"
)
_STATUSES_BY_SEVERITY = (
    "ok",
    "count_mismatch",
    "bad_dbf",
    "bad_shp",
    "missing_file",
    OUTSIDE_WINDOW,
)
_IS_IN_DEGREES = r"""prj RLIKE r'(?is)^\s*GEO(GCS|GCRS|DCRS)\b.*UNIT\s*\[\s*"degree"'"""
_DECODED_ATTRIBUTES = """transform(attributes, a -> struct(
    a.name AS name,
    a.type AS type,
    rtrim(IF(is_utf8, try_validate_utf8(string(a.raw)), decode(a.raw, 'ISO-8859-1'))) AS text))"""


@dataclass(frozen=True)
class Shapefiles:
    """A collection of shapefile sets, re-read on each use unless materialized by :meth:`stored`."""

    decoded: DataFrame
    """Records of the valid sets, mixed with report rows, which have a non-null ``status``."""

    reports: DataFrame
    """One validation report per set, or per split if ``in_runs`` is true."""

    in_runs: bool = False
    is_audited: bool = False
    is_stored: bool = False

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        keep: Sequence[str] = ("base_path",),
        selection: ReadOptions = ReadOptions(),
    ) -> Self:
        """Read sets from a table or stream with ``shp``, ``dbf``, ``cpg`` and optionally ``prj``.

        The columns in ``keep`` are passed through to the audit and to every record.
        """
        prj = F.col("prj") if "prj" in table.columns else F.lit("")
        sets_df = ensure_parallelism(
            table.select(*keep, "shp", "dbf", *_sidecar_metadata_columns(prj))
        )
        validated_df = _decode_sets(sets_df, keep, selection, with_records=False)
        return cls(
            _decode_sets(sets_df, keep, selection), _select_reports(validated_df)
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        run_bytes: int = RUN_BYTES,
        in_degrees: bool = False,
        keep: Sequence[str] = ("base_path",),
        selection: ReadOptions = ReadOptions(),
    ) -> Self:
        """Lazily read all sets under a folder in place, identifying each by ``base_path``.

        Tasks discover the sets and plan record splits, which later tasks decode, so no file has
        to fit in memory. All splits of a large set are validated before any is decoded.
        ``keep`` may also include ``layer``, the name of the set's parent folder. With
        ``in_degrees``, a .prj file that declares other units raises ValueError.
        """
        sets_df = _find_sets(spark, folder)
        mismatch = (
            in_degrees
            and sets_df.where(f"trim(prj) != '' AND NOT {_IS_IN_DEGREES}").first()
        )
        if mismatch:
            raise ValueError(
                f"{mismatch.base_path} is not in degrees, but in {mismatch.prj[:60]}"
            )
        sets_df = sets_df.select("*", *_sidecar_metadata_columns(F.col("prj"))).drop(
            "prj", "cpg"
        )
        splits_df = decode_files(
            sets_df,
            partial(_split_into_runs, selection, run_bytes),
            sets_df.columns,
            _RUN_COLUMNS,
        )
        splits_df = repartition_work(splits_df, "base_path", "run")

        validated_df = _decode_sets(
            splits_df.where("run IS NOT NULL"), ["base_path"], selection, False
        )
        invalid_df = _aggregate_reports(_select_reports(validated_df)).where(
            "status != 'ok'"
        )
        flagged_df = splits_df.join(
            invalid_df.selectExpr("base_path", "status AS fault"), "base_path", "left"
        )
        decoded_df = _decode_sets(
            repartition_work(flagged_df, "base_path", "run"), keep, selection
        )
        return cls(
            decoded_df,
            _select_reports(_decode_sets(splits_df, keep, selection, False)),
            in_runs=True,
        )

    def audited(self) -> Self:
        """Eagerly validate every set once, materializing the reports but not the records."""
        if self.is_audited:
            return self
        with small_batches(self.reports.sparkSession):
            return replace(self, reports=materialize(self.reports), is_audited=True)

    def stored(self) -> Self:
        """Eagerly decode and materialize every set, for jobs that read the records repeatedly."""
        if self.is_stored:
            return self
        with small_batches(self.decoded.sparkSession):
            decoded_df = materialize(self.decoded)
        reports_df = self.reports if self.is_audited else _select_reports(decoded_df)
        return replace(
            self,
            decoded=decoded_df,
            reports=reports_df,
            is_audited=True,
            is_stored=True,
        )

    def audit(self) -> DataFrame:
        """Return one row per set with its ``status``, plus counts and ``fields`` if it is 'ok'.

        The other statuses are 'missing_file', 'bad_shp', 'bad_dbf', 'count_mismatch' and, when the
        bounding box in the header does not intersect the selected window, 'outside_window'.
        """
        return self._per_set().drop("srid")

    def skipped(self) -> DataFrame:
        """Return the skipped sets, with the reason in ``status``."""
        return self.audit().where("status != 'ok'").drop(*_COUNT_COLUMNS, "fields")

    def records(self) -> DataFrame:
        """Return the selected records of the valid sets, excluding those marked deleted.

        ``record_no`` is 1-based and counts deleted records too. ``vertex_count`` and ``bounds``
        describe the stored vertices, and ``attributes`` lists (name, type, text) for each selected
        field in the set's own header. The shape is returned as both ``geometry`` and ``wkb``,
        and ``srid`` identifies the set's declared CRS.
        """
        records_df = self.decoded.where("status IS NULL").drop(*_REPORT_COLUMNS)
        columns = {
            "attributes": F.expr(_DECODED_ATTRIBUTES),
            "geometry": from_wkb("wkb"),
        }
        return records_df.withColumns(columns).drop("is_utf8")

    def srid(self, assume: int = UNKNOWN) -> int:
        """Return the common SRID of the valid sets, using ``assume`` for those that declare none.

        Sets with different SRIDs cannot form one layer and raise an error.
        """
        return resolve_common_srid(
            {row.srid or assume for row in self._declared} or {assume}
        )

    def shapes(self, *columns: str | Column, assume: int = UNKNOWN) -> DataFrame:
        """Select the given record columns plus ``geometry`` as WKB, ready for spatial joins."""
        shapes_df = self.records().select(*columns, F.col("wkb").alias("geometry"))
        return with_srid(shapes_df, self.srid(assume))

    def layer(self, assume: int = UNKNOWN) -> DataFrame:
        """Return the records with one typed column per field, and ``geometry`` in :meth:`srid`."""
        records_df = self.records().drop(
            "shape_type", "vertex_count", "bounds", "wkb", "srid"
        )
        layer_df = records_df.withColumns(self.field_columns()).drop("attributes")
        return with_srid(layer_df, self.srid(assume))

    def field_columns(self) -> dict[str, Column]:
        """Map each selected field found in any set to a typed expression over :meth:`records`.

        A field whose declared type differs between sets is widened to a common type.
        """
        fields = (row for row in self._declared if row.name is not None)
        types = merge_field_types(
            (row.name, field_type(row.type, row.decimals)) for row in fields
        )
        return {name: get_attribute(name, dtype) for name, dtype in types.items()}

    @cached_property
    def _declared(self) -> list[Row]:
        """The distinct SRIDs and field definitions of the valid sets."""
        valid_df = self._per_set().where("status = 'ok'")
        return (
            valid_df.select("srid", F.inline_outer("fields"))
            .drop("width")
            .distinct()
            .collect()
        )

    def _per_set(self) -> DataFrame:
        return _aggregate_reports(self.reports) if self.in_runs else self.reports


def explode_attributes(df: DataFrame) -> DataFrame:
    """Return one row per record and field, with the value in the column for the field's type."""
    type_code = F.col("field_type")
    text = F.col("text")
    value_columns = {
        "text_value": F.when(
            ~type_code.isin("N", "F", "D", "L"), cast_attribute(text, "string")
        ),
        "number_value": F.when(
            type_code.isin("N", "F"), cast_attribute(text, "double")
        ),
        "date_value": F.when(type_code == "D", cast_attribute(text, "date")),
        "flag_value": F.when(type_code == "L", cast_attribute(text, "boolean")),
    }
    exploded_df = df.select(
        "*", F.inline("attributes").alias("field_name", "field_type", "text")
    )
    return exploded_df.withColumns(value_columns).drop("attributes", "text")


def explode_polygons(df: DataFrame) -> DataFrame:
    """Explode polygonal geometries into one row per polygon, with a 1-based ``polygon_no``."""
    exploded_df = df.where(is_polygonal("geometry")).select(
        "*", F.posexplode("geometry.coords").alias("polygon_no", "_rings")
    )
    numbered_df = exploded_df.withColumn("polygon_no", F.col("polygon_no") + 1)
    polygons_df = evaluate_once(numbered_df, geometry=polygon("_rings")).drop("_rings")
    return with_srid(polygons_df, srid_of(df))


def _sidecar_metadata_columns(prj: Column) -> list[Column]:
    """Derive the ``is_utf8`` and ``srid`` columns from a set's sidecar files."""
    is_utf8 = F.coalesce(F.col("cpg").rlike(UTF8_PATTERN), F.lit(False))
    return [is_utf8.alias("is_utf8"), declared_srid(prj).alias("srid")]


def _find_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per set with its file paths, total size and sidecar contents."""

    def path_for_role(role: str) -> Column:
        patterns = ", ".join(
            f"'%.{ext}'"
            for ext, ext_role in ROLE_BY_EXTENSION.items()
            if ext_role == role
        )
        return F.expr(
            f"min(file_path) FILTER (WHERE file_path ILIKE ANY ({patterns})) AS {role}"
        )

    def read_sidecars(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_text, paths.to_pylist()), pa.string())

    root = qualify_path(spark, folder)
    read_udf = F.arrow_udf(read_sidecars, StringType())
    subfolder = F.regexp_extract(
        F.substr("base_path", F.lit(len(root) + 2)), "(?s)^(.*)/", 1
    )
    layer = F.when(subfolder != "", subfolder).otherwise(root.rpartition("/")[2])
    base_path = F.regexp_replace("file_path", r"\.[^./]*$", "")
    return (
        repartition_work(
            list_files(spark, folder).withColumn("base_path", base_path), "base_path"
        )
        .groupBy("base_path")
        .agg(
            *map(path_for_role, dict.fromkeys(ROLE_BY_EXTENSION.values())),
            F.sum("byte_count").alias("size"),
        )
        .where("shp IS NOT NULL OR dbf IS NOT NULL")
        .withColumns({"cpg": read_udf("cpg"), "prj": read_udf("prj"), "layer": layer})
    )


def _decode_sets(
    sets_df: DataFrame,
    passthrough_cols: Sequence[str],
    selection: ReadOptions,
    with_records: bool = True,
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_DECODED_COLUMNS))

    def decode(row: dict) -> Iterator[list[pa.Array]]:
        for batch in _read_set(row, selection, with_records):
            num_rows = len(next(iter(batch.values())))
            yield [
                pa.array(batch.get(f.name, pa.nulls(num_rows, f.type)), f.type)
                for f in schema
            ]

    return decode_files(
        sets_df, decode, [*passthrough_cols, "is_utf8", "srid"], _DECODED_COLUMNS
    )


def _select_reports(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where("status IS NOT NULL").drop("is_utf8", *_RECORD_COLUMNS)


def _aggregate_reports(df: DataFrame) -> DataFrame:
    """Aggregate the per-split reports into one per set, keeping the most severe status."""
    worst_status = (
        f"max_by(status, array_position(array{_STATUSES_BY_SEVERITY}, status))"
    )
    agg_sql = {name: f"int(sum({name}))" for name in _COUNT_COLUMNS} | {
        "fields": "first(fields)"
    }
    aggs_if_valid = (
        F.expr(f"IF({worst_status} = 'ok', {sql}, NULL) {name}")
        for name, sql in agg_sql.items()
    )
    return df.groupBy(df.drop(*_REPORT_COLUMNS).columns).agg(
        F.expr(f"{worst_status} status"), *aggs_if_valid
    )


def _get_set_files(row: dict) -> SetFiles:
    return SetFiles(row["shp"], row["dbf"], row.get("shx"), row["is_utf8"])


def _split_into_runs(
    selection: ReadOptions, run_bytes: int, row: dict
) -> Iterator[list[pa.Array]]:
    """Yield a large set's splits with its total record count, or one null split for other sets."""
    try:
        splits = (
            _get_set_files(row).runs(selection, run_bytes)
            if row["size"] > run_bytes
            else []
        )
    except InvalidShapefileError:
        splits = []
    total_records = sum(split.records for split in splits)
    splits = splits if len(splits) > 1 else [None]
    split_type = pa.struct(dict.fromkeys(RecordSplit._fields, pa.int64()))
    yield [pa.array(splits, split_type), pa.repeat(total_records, len(splits))]


def _read_set(row: dict, selection: ReadOptions, with_records: bool) -> Iterator[dict]:
    """Yield the record columns of a set, or of the split in ``run``, then the report columns."""
    files = _get_set_files(row)
    counts = np.zeros((len(_COUNT_COLUMNS), 1), np.int32)
    try:
        if row.get("fault"):
            raise InvalidShapefileError(row["fault"])
        splits = (
            [RecordSplit(**row["run"])] if row.get("run") else files.runs(selection)
        )
        total_records = (
            row["total"] if row.get("run") else sum(split.records for split in splits)
        )
        for records in files.read(splits, total_records, selection):
            live_mask = records.live
            counts[:, 0] += (
                len(live_mask),
                (~live_mask).sum(),
                (live_mask & (records.shape_types == 0)).sum(),
            )
            if with_records and records.kept.any():
                yield _record_columns(records)
        yield dict(
            zip(_COUNT_COLUMNS, counts), status=["ok"], fields=[records.header.fields]
        )
    except InvalidShapefileError as error:
        yield {"status": [str(error)]}


def _record_columns(records: Records) -> dict[str, pa.Array]:
    unfiltered_columns = {
        "record_no": pa.array(records.numbers),
        "shape_type": pa.array(records.shape_types),
        "vertex_count": pa.array(np.diff(records.shapes.shape_positions())),
        "bounds": records.shapes.to_arrow().flatten()[1],
        "wkb": wkb.encode(assemble_shapes(records.shapes)),
    }
    columns = {
        name: column.filter(records.kept) for name, column in unfiltered_columns.items()
    }
    return columns | {"attributes": records.header.attributes(records.field_bytes)}
