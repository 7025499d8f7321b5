"""Render a per-county atlas of the census layers using SQL views."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.crs import require_same_crs
from quadrille.jobs.inputs import CENSUS_LAYERS, Inputs, Source, output_path
from quadrille.operators.spatial_join import estimate_task_count
from quadrille.plans.skew import broadcast_if_small
from quadrille.plans.stages import materialize, new_scratch_path, ensure_parallelism
from quadrille.sources.buckets import read_buckets, write_buckets
from quadrille.sources.images import save_images
from quadrille.sql import spatial_sql

PAGE_PIXELS = 256

# Estimated bytes a task must sort for a page with every pixel set.
_FULL_PAGE_BYTES = 128 * PAGE_PIXELS**2

_EXTENTS_SQL = """
    SELECT statefp, countyfp,
           ST_PolygonFromEnvelope(min(xmin), min(ymin), max(xmax), max(ymax)) AS extent
    FROM (SELECT statefp, countyfp, inline(array(ST_BoxOfWKB(geometry))) FROM atlas_landmarks)
    WHERE xmin IS NOT NULL
    GROUP BY statefp, countyfp
"""
_PIXELS_SQL = f"""
    SELECT shape.statefp, shape.countyfp, pixel
    FROM atlas_shapes shape
    JOIN atlas_extents page ON shape.statefp <=> page.statefp AND shape.countyfp <=> page.countyfp
    LATERAL VIEW explode(ST_Pixelize(geometry, {PAGE_PIXELS}, {PAGE_PIXELS}, extent)) AS pixel
"""
# All pages are the same size, so shuffle only the pixel index instead of the full struct.
_WEIGHTS_SQL = f"""
    SELECT statefp, countyfp, pixel.py * {PAGE_PIXELS} + pixel.px AS pixel_no, count(*) AS weight
    FROM atlas_pixels
    GROUP BY ALL
"""
_PIXEL_FROM_INDEX_SQL = f"""named_struct(
    'px', pixel_no % {PAGE_PIXELS}, 'py', int(pixel_no DIV {PAGE_PIXELS}),
    'width', {PAGE_PIXELS}, 'height', {PAGE_PIXELS})"""
# A county has at most one row per pixel, which bounds the size of both the window partition
# and the group aggregated into each image.
_INTENSITIES_SQL = """
    SELECT *, int(255 * weight DIV max_weight) AS intensity
    FROM (SELECT *, max(weight) OVER (PARTITION BY statefp, countyfp) AS max_weight
          FROM atlas_weights)
"""
_IMAGES_SQL = """
    SELECT statefp, countyfp, ST_Render(pixel, color) AS png
    FROM (SELECT *, ST_Colorize(intensity, 255, 'red') AS color FROM atlas_shades)
    GROUP BY statefp, countyfp
"""
_PIXEL_LISTING_SQL = (
    "SELECT statefp, countyfp, pixel.px, pixel.py, weight, intensity FROM atlas_shades"
)


def county_atlas(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Render each county's lines, outlines and points within the extent of its area landmarks.

    A pixel's ``weight`` is the number of rows rasterized to it, and its ``intensity`` is scaled to
    a maximum of 255 per county. Null state or county codes form their own groups, and counties
    without area landmarks get no page. Pages are saved in ``output`` as
    ``statefp=<code>,countyfp=<code>.png``. The temp views ``atlas_extents``, ``atlas_pixels``,
    ``atlas_weights``, ``atlas_shades`` and ``atlas_images`` remain registered.
    """
    inputs = Inputs.of(spark, source)
    keys = ("statefp", "countyfp")
    layers = {
        name: inputs.joinable(name).select("geometry", *keys) for name in CENSUS_LAYERS
    }
    require_same_crs(*layers.values())
    layers["arealm"].createOrReplaceTempView("atlas_landmarks")
    ensure_parallelism(
        reduce(DataFrame.union, layers.values())
    ).createOrReplaceTempView("atlas_shapes")
    extents = materialize(spatial_sql(spark, _EXTENTS_SQL))
    broadcast_if_small(extents).createOrReplaceTempView("atlas_extents")
    spatial_sql(spark, _PIXELS_SQL).createOrReplaceTempView("atlas_pixels")
    bucketed = _bucket_by_page(
        spark.sql(_WEIGHTS_SQL), list(keys), pages=extents.count()
    )
    weights = bucketed.selectExpr(*keys, f"{_PIXEL_FROM_INDEX_SQL} AS pixel", "weight")
    weights.createOrReplaceTempView("atlas_weights")
    spark.sql(_INTENSITIES_SQL).createOrReplaceTempView("atlas_shades")
    spark.sql(_IMAGES_SQL).createOrReplaceTempView("atlas_images")

    filename_parts = (F.concat_ws("=", F.lit(key), F.url_encode(key)) for key in keys)
    output_dir = output_path(spark, output, "atlas")
    save_images(
        spark.table("atlas_images"), output_dir, F.concat_ws(",", *filename_parts)
    )
    return spark.sql(_PIXEL_LISTING_SQL)


def _bucket_by_page(weights: DataFrame, keys: list[str], pages: int) -> DataFrame:
    """Bucket the weights by page to avoid a shuffle when computing intensities and rendering."""
    spark = weights.sparkSession
    scratch_dir = new_scratch_path(spark, "atlas_weights")
    write_buckets(
        weights, scratch_dir, keys, estimate_task_count(spark, pages * _FULL_PAGE_BYTES)
    )
    return read_buckets(spark, scratch_dir)
