"""Registers custom data sources for use by name in Spark readers, writers and SQL."""

from pyspark.sql import SparkSession

from quadrille.sources.files import qualify_path
from quadrille.sources.geoparquet_format import GeoParquetSink
from quadrille.sources.shapefile_format import ShapefileSource


def register_formats(spark: SparkSession) -> None:
    """Register the ``shapefile`` source and the ``geoparquet`` sink on a session."""
    for source in (ShapefileSource, GeoParquetSink):
        subclass = type(
            source.__name__, (source,), {"working_folder": qualify_path(spark, ".")}
        )
        spark.dataSource.register(subclass)
