"""Jobs that process a folder of GeoTIFF scenes. Invalid or unsupported files are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.raster import TILE_WINDOW, add_band, georeference, num_bands
from quadrille.jobs.inputs import Inputs, Source, output_path
from quadrille.operators import rasters
from quadrille.plans.stages import materialize
from quadrille.sources import geotiff
from quadrille.sources.tables import read_table, replace_table
from quadrille.sql import register_functions

IMAGE, HEIGHT = "image.tif", "height.tif"

# The lateral view keeps Spark from decoding each file a second time for the filter.
_DESCRIBE_RASTERS_SQL = """
    SELECT file_path,
           RS_Metadata(raster) AS metadata,
           RS_GeoReference(raster) AS georeference,
           RS_NumBands(raster) AS num_bands,
           RS_NumBands(RS_AddBand(raster, raster, 1)) AS num_bands_after_adding
    FROM raster_folder LATERAL VIEW explode(array(RS_HeaderFromGeoTiff(file_bytes))) AS raster
    WHERE raster IS NOT NULL
"""


def raster_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """List every file with its size and whether it is a usable GeoTIFF."""
    return geotiff.inspect_files(Inputs.of(spark, source).raster_files())


def raster_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """List each raster's dimensions, geotransform, SRID, band count and georeference text."""
    metadata_fields = (
        "ulx",
        "uly",
        "width",
        "height",
        "scale_x",
        "scale_y",
        "skew_x",
        "skew_y",
        "srid",
    )
    return geotiff.read_headers(_load_raster_files(spark, source)).select(
        "file_path",
        *(f"raster.{name}" for name in metadata_fields),
        num_bands("raster").alias("num_bands"),
        georeference("raster").alias("georeference"),
    )


def raster_sql_metadata(spark: SparkSession, source: Source) -> DataFrame:
    """Describe each raster before and after adding a band, using only the SQL functions."""
    register_functions(spark)
    _load_raster_files(spark, source, with_bytes=True).createOrReplaceTempView(
        "raster_folder"
    )
    return spark.sql(_DESCRIBE_RASTERS_SQL)


def geotiff_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the rasters to Parquet as georeferenced tiles, and return one row per tile and band."""
    tiles = geotiff.read_tiles(_load_raster_files(spark, source))
    table_path = output_path(spark, output, "tiles")
    replace_table(tiles, table_path)
    return rasters.bands(read_table(spark, table_path)).select(
        "file_path",
        "band_no",
        *(f"raster.{name}" for name in TILE_WINDOW),
        "cell_type",
        "cells",
    )


def raster_add_band(spark: SparkSession, source: Source) -> DataFrame:
    """Append a copy of each raster's first band, and return one record per band and raster row."""
    strips = geotiff.read_strips(_load_raster_files(spark, source))
    cell_rows = rasters.cell_rows(
        strips.withColumn("raster", add_band("raster", "raster"))
    )
    return cell_rows.select(
        "file_path", "band_no", "row_no", "num_bands", "nodata", "cells"
    )


def raster_stack_bands(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append each scene's height raster to its image, returning one record per band and raster row.

    Scenes whose two rasters differ in size are skipped and reported as CSV in ``output``. For raw
    file input, only the paths are joined, and large scenes are stacked across multiple tasks.
    """
    scene = F.regexp_replace("file_path", "/[^/]*$", "")
    files = _load_raster_files(spark, source).withColumn("scene", scene)
    pairs = materialize(
        geotiff.pair_files(
            _filter_by_file_name(files, IMAGE),
            _filter_by_file_name(files, HEIGHT),
            "scene",
        )
    )
    mismatches = geotiff.find_size_mismatches(pairs).select(
        "scene", "size", "source_size"
    )
    replace_table(
        mismatches, output_path(spark, output, "mismatched_scenes"), kind="csv"
    )
    stacked = rasters.cell_rows(geotiff.read_stacked(pairs))
    return stacked.select("scene", "band_no", "row_no", "num_bands", "cells")


def raster_values_at_points(spark: SparkSession, source: Source) -> DataFrame:
    """Sample every raster's band values at each CSV point."""
    tiles = geotiff.read_tiles(_load_raster_files(spark, source))
    values = rasters.sample_rasters_at_points(Inputs.of(spark, source).points(), tiles)
    return values.select(
        "line_id", "file_path", "band_no", "col_no", "row_no", "cell_value"
    )


def raster_zonal_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute zonal statistics of terrain height for each CSV polygon."""
    height_tiles = geotiff.read_tiles(
        _filter_by_file_name(_load_raster_files(spark, source), HEIGHT)
    )
    summary = rasters.zonal_statistics(
        Inputs.of(spark, source).polygons(), height_tiles
    )
    return summary.toDF(
        "polygon_id", "cell_count", "min_height", "max_height", "mean_height"
    )


def _load_raster_files(
    spark: SparkSession, source: Source, with_bytes: bool = False
) -> DataFrame:
    return (
        Inputs.of(spark, source)
        .raster_files(with_bytes)
        .drop("modified_at", "byte_count")
    )


def _filter_by_file_name(files: DataFrame, name: str) -> DataFrame:
    return files.where(F.col("file_path").endswith(f"/{name}"))
