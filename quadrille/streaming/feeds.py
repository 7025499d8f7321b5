"""Streaming ingestion of points, rasters and shapefiles into stored tables.

Each stream keeps its table and checkpoint under one folder. When restarted with the same folder,
it resumes from the checkpoint without losing or duplicating rows. State is stored on disk in
RocksDB unless the session configures another state store provider.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quadrille.functions.pixels import Canvas
from quadrille.operators import maps
from quadrille.operators.point_join import points_in_polygons
from quadrille.operators.rasters import band_statistics
from quadrille.sources import geotiff
from quadrille.streaming.keyed_table import UpsertTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamDefinition:
    """An unstarted streaming query and a callable that reads its output table."""

    spark: SparkSession
    writer: DataStreamWriter
    table: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that updates the table every ``interval`` until it is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self.table()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.writer.trigger(**trigger)
        conf = self.spark.conf
        if conf.get(_STATE_STORE, None) is not None:
            return writer.start()
        # The query copies the session config at startup, so the override can be unset afterwards.
        conf.set(_STATE_STORE, _ROCKSDB)
        try:
            return writer.start()
        finally:
            conf.unset(_STATE_STORE)


def density_map(points: DataFrame, canvas: Canvas, folder: str) -> StreamDefinition:
    """Define a stream that counts points per pixel. State holds at most one row per pixel."""
    counts_df = maps.count_per_pixel(maps.point_pixels(points.select("x", "y"), canvas))
    return upsert_stream(counts_df, folder, keys=maps.PIXEL_COLUMNS, rank=["weight"])


def hourly_visits(
    points: DataFrame,
    areas: DataFrame,
    visitor: str,
    time: str,
    folder: str,
    max_delay: str | None = None,
) -> StreamDefinition:
    """Define a stream that counts distinct visitors per polygon and UTC hour, as ``visitors``.

    Polygons are keyed by their non-geometry columns. By default there is no watermark, so late
    rows always count and state retains every visit. A ``max_delay`` such as "7 days" sets a
    watermark that bounds the state, at the cost of dropping rows that arrive later than that.
    """
    keys = [name for name in areas.columns if name != "geometry"]
    events_df = points.where(F.col(time).isNotNull()).select("x", "y", visitor, time)
    if max_delay is not None:
        events_df = events_df.withWatermark(time, max_delay)
    counts_df = (
        points_in_polygons(events_df, areas)
        .select(*keys, F.window(time, "1 hour").alias("hour"), visitor)
        .dropDuplicates()
        .groupBy(*keys, "hour")
        .agg(F.count("*").alias("visitors"))
        .select(*keys, F.col("hour.start").alias("hour_start"), "visitors")
    )
    return upsert_stream(
        counts_df, folder, keys=[*keys, "hour_start"], rank=["visitors"]
    )


def raster_catalog(files: DataFrame, folder: str) -> StreamDefinition:
    """Define a stream that records size, SRID and statistics per band of each usable GeoTIFF."""

    def summarize_bands(batch_df: DataFrame) -> DataFrame:
        enriched_df = batch_df.select(
            "*", "raster.width", "raster.height", "raster.srid"
        )
        return band_statistics(enriched_df, enriched_df.drop("raster").columns)

    tiles_df = geotiff.read_tiles(files)
    return upsert_stream(
        tiles_df,
        folder,
        ["file_path", "band_no"],
        ["modified_at"],
        per_batch=summarize_bands,
    )


def upsert_stream(
    df: DataFrame,
    folder: str,
    keys: Sequence[str],
    rank: Sequence[str],
    per_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamDefinition:
    """Define a stream that keeps the highest-``rank`` row per key, regardless of arrival order.

    ``per_batch`` is a stateless transformation applied to each micro-batch before the upsert.
    """
    table = UpsertTable(f"{folder}/table", per_batch(df).schema, keys, rank)
    writer = (
        df.writeStream.option("checkpointLocation", f"{folder}/progress")
        .outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: table.upsert(per_batch(batch_df), batch_id)
        )
    )
    return StreamDefinition(
        df.sparkSession, writer, lambda: table.read(df.sparkSession)
    )
