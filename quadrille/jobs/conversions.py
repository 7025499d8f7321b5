"""Convert a collection of shapefile sets to GeoParquet layers."""

from collections import defaultdict
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.attributes import (
    DBF_TYPE_MAP,
    cast_attribute,
    widest_common_type,
)
from quadrille.functions.crs import with_srid
from quadrille.functions.expressions import quoted
from quadrille.jobs.inputs import Inputs, Source, output_path
from quadrille.kernels.shapes import BOUNDS
from quadrille.plans.stages import local_table, scratch_table
from quadrille.sources.geoparquet import LayerFiles, write_layers
from quadrille.sources.tables import drafted_table

_CATALOG_SCHEMA = """layer string, srid int, field_name string, value_count long, row_count long,
    shape_count long, xmin double, ymin double, xmax double, ymax double"""
_RESERVED_COLUMNS = ("base_path", "record_no", "geometry", "geometry_bbox")


class _Field(NamedTuple):
    """A DBF field name with its output column name and data type."""

    name: str
    column: str
    kind: str


class _Layer(NamedTuple):
    name: str
    srid: int
    key: int
    fields: list[_Field]


def shapefile_to_geoparquet(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Convert shapefiles to one GeoParquet layer per directory and CRS, and return a catalog.

    Layers are written to ``layer-<name>-<srid>`` under ``output``, and skipped shapefile sets are
    reported in ``skipped_sets``. A failed run overwrites none of these. Each record keeps its
    geometry, ``base_path`` and ``record_no``, and gets one typed column per field in its layer.
    If field names differ only in case, the later column gets an underscore suffix.

    The catalog is computed from the written files without decoding geometries. It has one row per
    layer and field, with the field's ``value_count`` and the layer's ``row_count``,
    ``shape_count`` and bounds.
    """
    root = output_path(spark, output, "converted_layers")
    shapefiles = (
        Inputs.of(spark, source).shapefiles(keep=("base_path", "layer")).audited()
    )
    records = shapefiles.records().select(
        *("base_path", "record_no", "layer", "srid"),
        F.col("wkb").alias("geometry"),
        F.transform("attributes", _validate_field).alias("attributes"),
        F.xxhash64("layer", "srid").alias("key"),
    )
    with (
        scratch_table(records, partition_by=["key"]) as staged,
        drafted_table(
            shapefiles.skipped().drop("layer"), f"{root}/skipped_sets", "csv"
        ) as report,
    ):
        layers = {
            f"{root}/layer-{quote(layer.name, safe='')}-{layer.srid}": layer
            for layer in _discover_layers(staged)
        }
        dfs_by_path = {
            path: _select_layer_rows(layer, staged) for path, layer in layers.items()
        }
        write_layers(dfs_by_path, overwrite=True, along_with=[report])
    catalogs = (
        _build_catalog(LayerFiles(spark, path), layer) for path, layer in layers.items()
    )
    return reduce(DataFrame.union, catalogs, local_table(spark, [], _CATALOG_SCHEMA))


def _validate_field(entry: Column) -> Column:
    """Return a field's name, text (null if invalid for its DBF type) and inferred SQL type."""
    dbf_type, text = entry["type"], entry["text"]
    type_map = F.create_map(
        *(F.lit(item) for pair in DBF_TYPE_MAP.items() for item in pair)
    )
    sql_type = F.coalesce(type_map[dbf_type], F.lit("string"))
    sql_types = dict.fromkeys(["string", *DBF_TYPE_MAP.values()])
    is_valid = F.coalesce(
        *(F.when(sql_type == t, cast_attribute(text, t).isNotNull()) for t in sql_types)
    )
    is_integer = cast_attribute(text, "bigint").eqNullSafe(
        cast_attribute(text, "double")
    )
    return F.struct(
        entry["name"].alias("name"),
        F.when(is_valid, text).alias("text"),
        F.when((dbf_type == "N") & is_integer, "bigint")
        .otherwise(sql_type)
        .alias("kind"),
    )


def _discover_layers(records: DataFrame) -> list[_Layer]:
    entries = records.select("layer", "srid", "key", F.inline_outer("attributes")).drop(
        "text"
    )
    types_by_layer = defaultdict(lambda: defaultdict(set))
    for *layer_id, name, sql_type in entries.distinct().collect():
        types_by_layer[tuple(layer_id)][name].add(sql_type)
    layers = []
    for layer_id, field_types in sorted(types_by_layer.items()):
        layers.append(_Layer(*layer_id, []))
        used_names = {"", *_RESERVED_COLUMNS}
        for name in sorted(field_types.keys() - {None}):
            column = name
            while column.lower() in used_names:
                column += "_"
            used_names.add(column.lower())
            layers[-1].fields.append(
                _Field(name, column, widest_common_type(field_types[name]))
            )
    return layers


def _select_layer_rows(layer: _Layer, records: DataFrame) -> DataFrame:
    def extract_value(field: _Field) -> Column:
        matching_entries = F.filter(
            "attributes", lambda entry: entry["name"] == field.name
        )
        raw_values = F.array_compact(matching_entries["text"])
        return F.get(
            F.transform(raw_values, lambda text: cast_attribute(text, field.kind)), 0
        )

    field_cols = (extract_value(field).alias(field.column) for field in layer.fields)
    layer_df = records.where(F.col("key") == layer.key)
    return with_srid(
        layer_df.select("base_path", "record_no", *field_cols, "geometry"), layer.srid
    )


def _build_catalog(files: LayerFiles, layer: _Layer) -> DataFrame:
    counts = (
        F.struct(F.lit(field.name), F.count(quoted(field.column)))
        for field in layer.fields
    )
    bbox = files.stored_box()
    agg_funcs = (F.min, F.min, F.max, F.max)
    stats = files.scan().agg(
        F.array(*counts)
        .cast("array<struct<name: string, values: long>>")
        .alias("fields"),
        F.count("*").alias("rows"),
        F.count(bbox["xmin"]).alias("shapes"),
        *(
            agg_func(bbox[bound]).alias(bound)
            for agg_func, bound in zip(agg_funcs, BOUNDS)
        ),
    )
    layer_cols = F.lit(layer.name), F.lit(files.srids[files.primary])
    return stats.select(*layer_cols, F.inline("fields"), "rows", "shapes", *BOUNDS)
