"""Read, write and inspect GeoParquet layers."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import cached_property
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.crs import DEGREES, from_projjson, with_srid
from quadrille.functions.expressions import quoted
from quadrille.functions.geometry import (
    BOX,
    make_geometry,
    box,
    bbox_from_wkb,
    boxes_intersect,
    from_wkb,
)
from quadrille.kernels.shapes import BOUNDS
from quadrille.plans.stages import Batches, evaluate_once, small_batches
from quadrille.sources.boxed import BoxedLayer, Window
from quadrille.sources.drafts import (
    PendingCommit,
    current_parts_glob,
    publish_all,
    read_summary,
)
from quadrille.sources.files import decode_files, open_file, qualify_path
from quadrille.sources.geoparquet_format import LayerWriter, WriteTaskResult

_BOUNDS_COLUMNS = ", ".join(f"{bound} double" for bound in BOUNDS)
_ROW_GROUP_COLUMNS = (
    f"row_count long, byte_count long, shape_count long, {_BOUNDS_COLUMNS}"
)
_BOUNDS_AGGREGATES = [f"{bound[1:]}({bound})" for bound in BOUNDS]


def write_geoparquet(
    layer: DataFrame,
    folder: str,
    *,
    crs: dict | None = None,
    overwrite: bool = False,
    row_groups_by: str | None = None,
) -> int:
    """Write ``layer`` in the ``geoparquet`` format and return the number of rows written.

    ``crs`` is PROJJSON that overrides the layer's CRS. The write fails if the directory already
    contains a layer and ``overwrite`` is not set, or if it contains any unrelated files.
    """
    options = {"crs": crs, "row_groups_by": row_groups_by}
    return write_layers({folder: layer}, overwrite=overwrite, **options)[folder]


def write_layers(
    layers: Mapping[str, DataFrame],
    *,
    overwrite: bool = False,
    along_with: Sequence[PendingCommit] = (),
    **options,
) -> dict[str, int]:
    """Write several layers like :func:`write_geoparquet`, committing none if any write fails.

    ``along_with`` lists other pending commits, such as a report, to publish with the layers.
    """
    mode = "overwrite" if overwrite else "error"
    staged = {}
    with ExitStack() as stack:
        for folder, layer in layers.items():
            location = qualify_path(layer.sparkSession, folder)
            writer = LayerWriter(location, layer.schema, mode, **options)
            stack.callback(writer.abort)
            staged[folder] = writer, _write_staged_files(layer, writer)
        pending_commits = [
            writer.release(results) for writer, results in staged.values()
        ]
        publish_all([*pending_commits, *along_with])
    return {
        folder: sum(r.rows for r in results) for folder, (_, results) in staged.items()
    }


class LayerStats(NamedTuple):
    """Statistics for a stored layer. ``byte_count`` is the uncompressed size."""

    row_count: int
    byte_count: int
    shape_count: int
    extent: Window | None


class LayerFiles:
    """The files of a GeoParquet layer, stored as a directory or a single file."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = read_summary(qualify_path(spark, folder))
        self.spark = spark
        self.folder = folder
        self.pattern = current_parts_glob(schema)
        if schema is None and (first_file := self._paths().first()):
            with open_file(first_file.path) as file:
                schema = pq.read_schema(file)
        if schema is None or b"geo" not in (schema.metadata or {}):
            raise ValueError(f"{folder} is not GeoParquet: it has no geo metadata")
        self.geo = json.loads(schema.metadata[b"geo"])
        self.primary = self.geo["primary_column"]
        self.srids = {}
        self.boxes = {}
        for name, metadata in self.geo["columns"].items():
            # GeoParquet defaults to longitude/latitude when a column omits its CRS.
            self.srids[name] = (
                from_projjson(metadata["crs"]) if "crs" in metadata else DEGREES
            )
            if "covering" in metadata:
                self.boxes[name] = metadata["covering"]["bbox"]["xmin"][0]

    def scan(self) -> DataFrame:
        """Read the raw Parquet columns without decoding geometries."""
        return self.spark.read.parquet(self.folder, pathGlobFilter=self.pattern)

    def decode(self, df: DataFrame, *names: str) -> DataFrame:
        """Decode the named WKB columns (all by default) to geometries with their declared CRS."""
        for name in names or self.srids:
            df = with_srid(
                df.withColumn(name, from_wkb(quoted(name))), self.srids[name], name
            )
        return df

    def stored_box(self) -> Column | None:
        """Return the primary geometry's bounding box column, or None if it is not stored."""
        return (
            F.col(quoted(self.boxes[self.primary]))
            if self.primary in self.boxes
            else None
        )

    def row_groups(self) -> DataFrame:
        """Return each row group's counts and geometry bounds from the Parquet footers.

        ``shape_count`` is null when a footer has no bounding box statistics.
        """
        bbox_paths = [f"{self.boxes.get(self.primary)}.{bound}" for bound in BOUNDS]

        def read_footer(row: dict) -> Iterator[list[pa.Array]]:
            with open_file(row["path"]) as file:
                footer = pq.read_metadata(file)
            for row_group in map(footer.row_group, range(footer.num_row_groups)):
                shape_count, bounds = _box_statistics(row_group, bbox_paths)
                counts = row_group.num_rows, row_group.total_byte_size, shape_count
                count_arrays = [pa.array([count], pa.int64()) for count in counts]
                yield count_arrays + [
                    pa.array([bound], pa.float64()) for bound in bounds
                ]

        return decode_files(self._paths(), read_footer, ["path"], _ROW_GROUP_COLUMNS)

    @cached_property
    def stats(self) -> LayerStats:
        """Layer statistics from the Parquet footers, falling back to the bounding box column.

        Geometries are only decoded if neither is available.
        """
        sums = (f"coalesce(sum({name}), 0)" for name in LayerStats._fields[:3])
        count_missing = "count_if(shape_count IS NULL)"
        totals = (
            self.row_groups()
            .selectExpr(count_missing, *sums, *_BOUNDS_AGGREGATES)
            .first()
        )
        groups_without_stats, row_count, byte_count, shape_count, *bounds = totals
        if groups_without_stats:
            bbox_df = StoredLayer.of(self).rows.select("_box.*")
            shape_count, *bounds = bbox_df.selectExpr(
                "count(*)", *_BOUNDS_AGGREGATES
            ).first()
        return LayerStats(
            row_count, byte_count, shape_count, tuple(bounds) if shape_count else None
        )

    def _paths(self) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", self.pattern
        )
        return reader.load(self.folder).select("path")


@dataclass(frozen=True)
class StoredLayer(BoxedLayer):
    """A GeoParquet layer that can be read in place as either side of a spatial join.

    The join is planned from the Parquet footers and stored bounding boxes. It does not copy the
    layer, and prunes row groups outside the other side's extent.
    """

    files: LayerFiles

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open a layer from a directory or file, naming its primary geometry ``geometry``."""
        return cls.of(LayerFiles(spark, folder))

    @classmethod
    def of(cls, files: LayerFiles) -> Self:
        df, bbox = files.scan(), files.stored_box()
        if secondary_cols := files.srids.keys() - {files.primary}:
            df = files.decode(df, *secondary_cols)
        if bbox is None:
            df = evaluate_once(df, _box=bbox_from_wkb(quoted(files.primary)))
        else:
            df = df.withColumn("_box", box(*(bbox[b].cast("double") for b in BOUNDS)))
        df = df.drop(*files.boxes.values()).withColumnRenamed(files.primary, "geometry")
        valid_df = df.where("_box.xmin <= _box.xmax AND NOT isnan(_box.xmax)")
        return cls(with_srid(valid_df, files.srids[files.primary]), files)


def read_geoparquet(
    spark: SparkSession, folder: str, window: Window | None = None
) -> DataFrame:
    """Read GeoParquet, decoding each WKB column with its declared CRS.

    ``window`` (xmin, ymin, xmax, ymax) filters to rows whose primary geometry's bounding box
    intersects it. If the files have bounding box columns, non-matching row groups are pruned.
    """
    files = LayerFiles(spark, folder)
    raw_df, bbox = files.scan(), files.stored_box()
    if window and bbox is not None:
        raw_df = raw_df.where(boxes_intersect(bbox, box(*window)))
    layer = files.decode(raw_df)
    if window and bbox is None:
        layer = layer.where(
            boxes_intersect(f"{quoted(files.primary)}.bbox", box(*window))
        )
    return layer.drop(*files.boxes.values())


def register_geoparquet(spark: SparkSession, view: str, folder: str) -> None:
    """Register :func:`read_geoparquet` output as a temp view with primary column ``geometry``.

    The geometry uses the stored bounding box, so spatial SQL predicates can prune row groups.
    """
    files = LayerFiles(spark, folder)
    layer = files.decode(files.scan())
    primary = files.primary
    bbox = files.stored_box()
    if bbox is not None and layer.schema[files.boxes[primary]].dataType == BOX:
        # Pushdown only works through non-null structs, so handle rows with no bbox separately.
        geometry = F.col(quoted(primary))
        with_bbox_df = layer.withColumn(
            primary, make_geometry(geometry.kind, bbox, geometry.coords)
        )
        layer = with_bbox_df.where(bbox.xmin.isNotNull()).union(
            layer.where(bbox.xmin.isNull())
        )
    layer = layer.drop(*files.boxes.values()).withColumnRenamed(primary, "geometry")
    with_srid(layer, files.srids[primary]).createOrReplaceTempView(view)


def count_row_groups(
    spark: SparkSession, folder: str, window: Window
) -> tuple[int, int]:
    """Return the total row group count and how many can be pruned by statistics for ``window``."""
    is_pruned = (F.col("shape_count") == 0) | ~boxes_intersect(
        box(*BOUNDS), box(*window)
    )
    row_groups_df = LayerFiles(spark, folder).row_groups()
    return tuple(row_groups_df.agg(F.count("*"), F.count_if(is_pruned)).first())


def geo_metadata(spark: SparkSession, folder: str) -> dict:
    """Return the ``geo`` metadata of a GeoParquet file or directory."""
    return LayerFiles(spark, folder).geo


def _write_staged_files(layer: DataFrame, writer: LayerWriter) -> list[WriteTaskResult]:
    """Run the write tasks directly, since Spark takes seconds to start a Python data source."""
    column_names = layer.columns
    result_schema = pa.schema({"name": pa.string(), "rows": pa.int64()})

    def write_partition(batches: Batches) -> Batches:
        result = writer.write(batch.rename_columns(column_names) for batch in batches)
        yield pa.RecordBatch.from_pylist([asdict(result)], result_schema)

    renamed_df = layer.toDF(*(f"_{i}" for i in range(len(column_names))))
    with small_batches(layer.sparkSession):
        results = renamed_df.mapInArrow(
            write_partition, "name string, rows long"
        ).collect()
    return [WriteTaskResult(*row) for row in results]


def _box_statistics(
    group: pq.RowGroupMetaData, bbox_paths: list[str]
) -> tuple[int | None, list]:
    """Return a row group's non-null bbox count and extent, where footer statistics exist."""
    chunks = map(group.column, range(group.num_columns))
    stats_by_path = {chunk.path_in_schema: chunk.statistics for chunk in chunks}
    xmin, ymin, xmax, ymax = bbox_stats = [
        stats_by_path.get(path) for path in bbox_paths
    ]
    if all(stats is not None and stats.has_null_count for stats in bbox_stats):
        if xmin.null_count == group.num_rows:
            return 0, [None] * 4
        if all(stats.has_min_max for stats in bbox_stats):
            return group.num_rows - xmin.null_count, [
                xmin.min,
                ymin.min,
                xmax.max,
                ymax.max,
            ]
    return None, [None] * 4
