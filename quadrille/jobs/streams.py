"""Streaming jobs that incrementally update an output table.

Each job processes all available input and returns the output table. Rerunning with the same
``output`` reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from quadrille.functions.pixels import Canvas
from quadrille.jobs.inputs import TableInputs, output_path, parse_valid_pickups
from quadrille.operators.extents import layer_extent
from quadrille.sources.shapefile import Shapefiles, get_attribute
from quadrille.streaming import feeds

MAP_PIXELS = 256


def stream_density_map(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update a pickup density map over the extent of the city's landmarks."""
    tables = TableInputs(spark, source)
    canvas = Canvas(
        *layer_extent(tables.layer("city_landmarks")), MAP_PIXELS, MAP_PIXELS
    )
    pickups_df = parse_valid_pickups(tables.stream("trips"))
    return feeds.density_map(
        pickups_df, canvas, output_path(spark, output, "density")
    ).catch_up()


def stream_landmark_hours(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count distinct trips per landmark and hour, including late-arriving trips."""
    tables = TableInputs(spark, source)
    stream = feeds.hourly_visits(
        parse_valid_pickups(tables.stream("trips")),
        tables.shapes("city_landmarks", "landmark_id"),
        visitor="trip_id",
        time="pickup_at",
        folder=output_path(spark, output, "landmark_hours"),
    )
    return stream.catch_up().withColumnRenamed("visitors", "trip_count")


def stream_raster_catalog(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Catalogue incoming GeoTIFF files with per-band statistics."""
    files_df = TableInputs(spark, source).stream("raster_files")
    stream = feeds.raster_catalog(
        files_df, output_path(spark, output, "raster_catalog")
    )
    return stream.catch_up().selectExpr(
        "file_path", "band_no", "* EXCEPT (file_path, band_no, modified_at)"
    )


def stream_shapefile_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest record for each district, regardless of shapefile arrival order.

    The stored table also includes each district's geometry.
    """
    files_df = (
        TableInputs(spark, source).stream("shape_files").where("layer = 'districts'")
    )
    updates_df = (
        Shapefiles.from_table(files_df, keep=["base_path", "modified_at"])
        .records()
        .select(
            get_attribute("ID", "bigint").alias("district_id"),
            *("base_path", "modified_at", "record_no"),
            get_attribute("STATEFP").alias("statefp"),
            get_attribute("COUNTYFP").alias("countyfp"),
            get_attribute("NAME").alias("district_name"),
            *("vertex_count", "geometry"),
        )
        .where("district_id IS NOT NULL")
    )
    order_by = ["modified_at", "base_path", "record_no"]
    stream = feeds.upsert_stream(
        updates_df, output_path(spark, output, "districts"), ["district_id"], order_by
    )
    return stream.catch_up().drop("record_no", "geometry")
