"""Job input readers for a folder of Parquet tables or a mapping of names to raw files."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import reduce

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.crs import require_same_crs
from quadrille.functions.geometry import from_wkb
from quadrille.functions.projection import is_projectable
from quadrille.plans.stages import new_warehouse_path, materialize, ensure_parallelism
from quadrille.sources import csv, geotiff
from quadrille.sources.files import list_files, locate, qualify_path, read_files
from quadrille.sources.shapefile import Shapefiles
from quadrille.sources.shapefile_sets import OUTSIDE_WINDOW, ReadOptions

Source = str | Mapping[str, str]

CENSUS_LAYERS = ("edges", "arealm", "areawater", "pointlm")
MAP_LAYERS = ("building", "area", "road", "poi")
CSV_FIELDS = {
    "trips": ("trip_id", "lon", "lat"),
    "site_points": ("point_id", "x", "y"),
    "site_boxes": ("box_id", "x1", "y1", "x2", "y2"),
}

_FEATURE = "fclass string, fullname string, geom binary"
SCHEMAS = {
    **dict.fromkeys(
        CENSUS_LAYERS, f"id bigint, statefp string, countyfp string, {_FEATURE}"
    ),
    "map_features": f"feature_id bigint, layer string, {_FEATURE}",
    "city_landmarks": f"landmark_id bigint, {_FEATURE}",
    "trips": "trip_id bigint, lon string, lat string, pickup_at timestamp",
    "site_points": "point_id bigint, x string, y string",
    "site_boxes": "box_id bigint, x1 string, y1 string, x2 string, y2 string",
    "csv_lines": "line_id bigint, layer string, line_text string",
    "shape_files": "base_path string, layer string, modified_at timestamp,"
    " shp binary, dbf binary, prj string, cpg string",
    "raster_files": "file_path string, modified_at timestamp, file_bytes binary",
}

_MAX_WARNING_EXAMPLES = 20
_TEXT_FIELDS = ("statefp", "countyfp", "fclass", "fullname")

log = logging.getLogger(__name__)


class Inputs(ABC):
    """Common interface for reading job inputs, regardless of storage format."""

    @staticmethod
    def of(spark: SparkSession, source: Source) -> "Inputs":
        """Return a table reader for a folder, or a file reader for a name-to-path mapping."""
        return (
            FileInputs(spark, source)
            if isinstance(source, Mapping)
            else TableInputs(spark, source)
        )

    @abstractmethod
    def layer(self, name: str) -> DataFrame:
        """Read a census, map or 'city_landmarks' layer as ``id``, attributes and ``geometry``."""

    @abstractmethod
    def fields(self, name: str, id_column: str, *columns: str) -> DataFrame:
        """Read the unparsed leading fields of 'trips', 'site_points' or 'site_boxes'."""

    @abstractmethod
    def lines(self, *layers: str) -> DataFrame:
        """Read ``line_id``, ``layer`` and ``line_text`` for the given CSV layers (default: all)."""

    @abstractmethod
    def shapefiles(
        self, layer: str | None = None, *, in_degrees: bool = False, **kwargs
    ) -> Shapefiles:
        """Return the shapefile sets for one layer, or all sets if no layer is given.

        ``kwargs`` (``keep`` and ``selection``) are forwarded to :class:`Shapefiles`.
        With ``in_degrees``, reject a folder whose sets declare a CRS that is not in degrees.
        """

    @abstractmethod
    def raster_files(self, with_bytes: bool = False) -> DataFrame:
        """Return raster files as input for :mod:`quadrille.sources.geotiff`, with ``modified_at``.

        Files are read in place where possible, unless ``with_bytes`` requests their contents.
        """

    def named(self, name: str) -> DataFrame:
        """Read any layer or CSV input by name, in the form used for views."""
        readers = {
            "points": self.points,
            "rectangles": self.rectangles,
            "polygons": self.polygons,
        }
        if name in CSV_FIELDS:
            return self.fields(name, *CSV_FIELDS[name])
        return readers[name]() if name in readers else self.layer(name)

    @abstractmethod
    def joinable(self, name: str) -> DataFrame:
        """Read a :meth:`layer` for spatial joins, with standard columns and ``geometry`` as WKB."""

    def shapes(self, name: str, id_alias: str) -> DataFrame:
        """Select a layer's ``id``, renamed to ``id_alias`` for joining, and its ``geometry``."""
        return self.layer(name).selectExpr(f"id AS {id_alias}", "geometry")

    def layers(self, *names: str) -> DataFrame:
        """Union the given layers, adding a ``layer`` column that identifies each row's source."""
        layer_dfs = [
            self.layer(name).withColumn("layer", F.lit(name)) for name in names
        ]
        require_same_crs(*layer_dfs)
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), layer_dfs
        )

    def map_features(self) -> DataFrame:
        """Read all crowdsourced map layers."""
        return self.layers(*MAP_LAYERS)

    def points(self) -> DataFrame:
        """Return ``line_id``, ``x`` and ``y`` for each valid line of the point file."""
        return csv.points(self.lines("points").drop("layer")).where("x IS NOT NULL")

    def rectangles(self) -> DataFrame:
        """Return ``line_id`` and ``geometry`` for each valid line of the rectangle file."""
        return csv.rectangles(self.lines("rectangles").drop("layer")).where(
            "geometry IS NOT NULL"
        )

    def polygons(self) -> DataFrame:
        """Return ``line_id`` and ``geometry`` for each valid line of the polygon file."""
        return csv.polygons(self.lines("polygons").drop("layer")).where(
            "geometry IS NOT NULL"
        )

    def pickups(self) -> DataFrame:
        """Return ``trip_id``, ``x`` and ``y`` (in degrees) for trips with valid coordinates."""
        return parse_valid_pickups(
            ensure_parallelism(self.fields("trips", "trip_id", "lon", "lat"))
        )


class TableInputs(Inputs):
    """Reader for a folder with a ``<name>.parquet`` file or directory for each table in SCHEMAS."""

    def __init__(self, spark: SparkSession, folder: str):
        if isinstance(folder, Mapping):
            raise ValueError("this job reads a folder of tables, not raw files")
        self.spark, self.folder = spark, folder

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, bytes_per_batch: int = 256 << 30) -> DataFrame:
        """Read a table as a streaming file source."""
        filesystem, path = locate(
            qualify_path(self.spark, f"{self.folder}/{name}.parquet")
        )
        # File streams require a directory or a glob, so match a single file with a glob.
        is_file = filesystem.get_file_info(path).type == fs.FileType.File
        reader = self.spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
        extension = "{parquet}" if is_file else "parquet"
        return reader.schema(SCHEMAS[name]).parquet(f"{self.folder}/{name}.{extension}")

    def layer(self, name: str) -> DataFrame:
        return _decode_geometry(self.joinable(name))

    def joinable(self, name: str) -> DataFrame:
        if name in MAP_LAYERS:
            return _standardize_columns(
                self.table("map_features").where(F.col("layer") == name).drop("layer")
            )
        if name not in (*CENSUS_LAYERS, "city_landmarks"):
            raise ValueError(f"there is no layer named {name!r}")
        return _standardize_columns(self.table(name))

    def map_features(self) -> DataFrame:
        return _decode_geometry(
            _standardize_columns(ensure_parallelism(self.table("map_features")))
        )

    def fields(self, name: str, id_column: str, *columns: str) -> DataFrame:
        return self.table(name).select(id_column, *columns)

    def lines(self, *layers: str) -> DataFrame:
        lines = self.table("csv_lines")
        return lines.where(F.col("layer").isin(*layers)) if layers else lines

    def shapefiles(
        self, layer: str | None = None, *, in_degrees: bool = False, **kwargs
    ) -> Shapefiles:
        all_sets = self.table("shape_files")
        selected_sets = all_sets.where(F.col("layer") == layer) if layer else all_sets
        return Shapefiles.from_table(selected_sets, **kwargs)

    def raster_files(self, with_bytes: bool = False) -> DataFrame:
        return self.table("raster_files")


class FileInputs(Inputs):
    """Reader for raw files, with paths keyed by input name.

    Headerless CSV: points, rectangles, polygons, trips, site_points, site_boxes.
    Shapefile folders: the census and map layers, city_landmarks, districts, routes, places and
    shapefiles. A GeoTIFF folder: rasters. A GeoParquet folder: stored_layer.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[str, str]):
        self.spark, self.paths = spark, paths

    def path(self, name: str) -> str:
        """Return the path configured for an input."""
        if name not in self.paths:
            raise ValueError(f"this job needs a path for the input {name!r}")
        return str(self.paths[name])

    def layer(self, name: str) -> DataFrame:
        return _normalize_shapefile_schema(
            self.shapefiles(name, in_degrees=name == "city_landmarks").layer()
        )

    def joinable(self, name: str) -> DataFrame:
        read_options = ReadOptions(fields=("id", *_TEXT_FIELDS))
        dataset = self.shapefiles(
            name, in_degrees=name == "city_landmarks", selection=read_options
        )
        fields = (
            column.alias(field) for field, column in dataset.field_columns().items()
        )
        return _normalize_shapefile_schema(
            dataset.shapes("base_path", "record_no", *fields)
        )

    def fields(self, name: str, id_column: str, *columns: str) -> DataFrame:
        lines = csv.read_lines(self.spark, self.path(name))
        return csv.parse_named_fields(lines, *columns).withColumnRenamed(
            "line_id", id_column
        )

    def lines(self, *layers: str) -> DataFrame:
        layer_dfs = (
            csv.read_lines(self.spark, self.path(layer)).select(
                F.lit(layer), "line_text"
            )
            for layer in layers or self.paths
        )
        lines_with_ids = reduce(DataFrame.union, layer_dfs).select(
            F.monotonically_increasing_id(), "*"
        )
        return lines_with_ids.toDF("line_id", "layer", "line_text")

    def shapefiles(self, layer: str | None = None, **kwargs) -> Shapefiles:
        folder = self.path(layer or "shapefiles")
        dataset = Shapefiles.from_folder(self.spark, folder, **kwargs).audited()
        invalid_sets = dataset.skipped().where(F.col("status") != OUTSIDE_WINDOW)
        _warn_skipped(
            "broken shapefile sets", invalid_sets.select("base_path", "status")
        )
        return dataset

    def raster_files(self, with_bytes: bool = False) -> DataFrame:
        file_listing = materialize(list_files(self.spark, self.path("rasters")))
        _warn_skipped(
            "unsupported TIFF files",
            geotiff.unsupported(file_listing).select("file_path"),
        )
        return (
            read_files(self.spark, self.path("rasters")) if with_bytes else file_listing
        )


def parse_valid_pickups(trips: DataFrame) -> DataFrame:
    """Parse ``lon`` and ``lat`` into ``x`` and ``y``, dropping trips with invalid coordinates."""
    renamed = trips.withColumnsRenamed({"lon": "x", "lat": "y"})
    return csv.cast_numeric_columns(renamed, "x", "y").where(has_valid_coordinates())


def has_valid_coordinates() -> Column:
    """Check that ``x`` and ``y`` are nonzero and projectable. Taxi meters report 0 if unknown."""
    return F.expr("x != 0 AND y != 0") & is_projectable("x", "y")


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output`` if given, otherwise a new warehouse path ending in ``name``."""
    return new_warehouse_path(spark, name) if output is None else str(output)


def _standardize_columns(df: DataFrame) -> DataFrame:
    return df.toDF("id", *df.columns[1:-1], "geometry")


def _normalize_shapefile_schema(records: DataFrame) -> DataFrame:
    """Lowercase the column names and add defaults for missing standard columns."""
    layer = records.toDF(*(column.lower() for column in records.columns))
    defaults = {"id": F.xxhash64("base_path", "record_no")}
    defaults |= dict.fromkeys(_TEXT_FIELDS, F.lit(None).cast("string"))
    return layer.withColumns(
        {k: v for k, v in defaults.items() if k not in layer.columns}
    )


def _decode_geometry(layer: DataFrame) -> DataFrame:
    return layer.withColumn("geometry", from_wkb("geometry"))


def _warn_skipped(description: str, skipped: DataFrame) -> None:
    skipped = materialize(skipped)
    if examples := [": ".join(row) for row in skipped.take(_MAX_WARNING_EXAMPLES)]:
        log.warning(
            "leaving out %d %s, such as %s",
            skipped.count(),
            description,
            ", ".join(examples),
        )
