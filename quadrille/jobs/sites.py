"""Jobs on a site's points and rectangular plots, parsed from CSV fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.geometry import envelope, point, rectangle, vertices
from quadrille.jobs.inputs import Inputs, Source, output_path
from quadrille.operators.density_clusters import density_clusters
from quadrille.operators.extents import Extent, envelope_agg
from quadrille.operators.filters import within_window
from quadrille.operators.point_join import points_in_boxes, points_in_discs
from quadrille.plans.stages import evaluate_once, ensure_parallelism
from quadrille.sources import csv
from quadrille.sources.geoparquet import read_geoparquet, write_geoparquet
from quadrille.sql import register_functions

WINDOW = Extent(1, 101, 501, 601)
NEIGHBOUR_DISTANCE = 2.0
# Valid site coordinates have at most four integer digits; larger values are data entry errors.
COORDINATE_LIMIT = 10_000
MIN_CORE_NEIGHBOURS = 4

_CORNER_COLUMNS = ("x1", "y1", "x2", "y2")

_BOX_SHAPES_SQL = """
    CREATE OR REPLACE TEMP VIEW box_shapes AS
    SELECT box_id, ST_PolygonFromEnvelope(x1, y1, x2, y2) AS box
    FROM box_corners
    WHERE x1 != x2 AND y1 != y2
"""
_BOXES_AND_WINDOW_SQL = f"""
    CREATE OR REPLACE TEMP VIEW boxes_and_window AS
    SELECT *, ST_PolygonFromEnvelope{tuple(WINDOW)} AS frame FROM box_shapes
"""
_BOX_RELATIONS_SQL = """
    SELECT box_id,
           ST_Intersects(box, frame) AS is_intersecting,
           ST_Within(box, frame) AS is_within,
           ST_Contains(box, frame) AS is_containing,
           ST_Touches(box, frame) AS is_touching,
           ST_Overlaps(box, frame) AS is_overlapping,
           ST_Distance(box, frame) AS distance,
           ST_DWithin(box, frame, 1) AS is_near
    FROM boxes_and_window
"""


def window_contains_join(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join the boxes within the window to the points they contain and write them as GeoParquet.

    The files have two geometry columns, ``box`` and ``point``. The result is read back from them.
    """
    boxes_df = evaluate_once(
        _load_site_boxes(spark, source), geometry=rectangle(*_CORNER_COLUMNS)
    )
    window_boxes_df = within_window(boxes_df, WINDOW).select("box_id", "geometry.bbox")
    xmin, ymin, xmax, ymax = WINDOW
    in_window = F.col("x").between(xmin, xmax) & F.col("y").between(ymin, ymax)
    pairs_df = (
        points_in_boxes(
            _load_site_points(spark, source).where(in_window), window_boxes_df
        )
        .where("x NOT IN (bbox.xmin, bbox.xmax) AND y NOT IN (bbox.ymin, bbox.ymax)")
        .select(
            "box_id",
            "point_id",
            envelope("bbox").alias("box"),
            point("x", "y").alias("point"),
        )
    )
    output_dir = output_path(spark, output, "plot_points")
    written_count = write_geoparquet(pairs_df, output_dir, overwrite=True)
    stored_df = read_geoparquet(spark, output_dir)
    if (read_count := stored_df.count()) != written_count:
        raise RuntimeError(
            f"{output_dir} holds {read_count} rows, but the join gave {written_count}"
        )
    return stored_df.selectExpr(
        "box_id",
        "point_id",
        "box.bbox.*",
        "point.bbox.xmin AS x",
        "point.bbox.ymin AS y",
    )


def point_distance_join(spark: SparkSession, source: Source) -> DataFrame:
    """Find all ordered pairs of points less than 2 units apart, including self-pairs."""
    points_df = _load_site_points(spark, source)
    left, right = (
        points_df.withColumnRenamed("point_id", name)
        for name in ("left_id", "right_id")
    )
    pairs_df = points_in_discs(
        ensure_parallelism(left), right, NEIGHBOUR_DISTANCE, inclusive=False
    )
    return pairs_df.select("left_id", "right_id", "distance")


def point_envelope(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exterior ring of the envelope of all points, one row per vertex."""
    ring_df = _load_site_points(spark, source).agg(
        vertices(envelope_agg(point("x", "y"))).alias("ring")
    )
    return ring_df.selectExpr("posexplode(ring)").selectExpr(
        "pos + 1 AS vertex_no", "col.x", "col.y"
    )


def point_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster the points by density and label unclustered points as noise."""
    clustered_df = density_clusters(
        _load_site_points(spark, source),
        "point_id",
        NEIGHBOUR_DISTANCE,
        MIN_CORE_NEIGHBOURS,
    )
    return clustered_df.select(
        "point_id", "neighbour_count", "point_role", "cluster_id"
    )


def box_window_relations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each box's spatial relations and distance to the window using SQL temp views."""
    register_functions(spark)
    _load_site_boxes(spark, source).createOrReplaceTempView("box_corners")
    spark.sql(_BOX_SHAPES_SQL)
    spark.sql(_BOXES_AND_WINDOW_SQL)
    return spark.sql(_BOX_RELATIONS_SQL)


def _load_site_points(spark: SparkSession, source: Source) -> DataFrame:
    raw_df = Inputs.of(spark, source).fields("site_points", "point_id", "x", "y")
    return csv.cast_numeric_columns(raw_df, "x", "y", below=COORDINATE_LIMIT).dropna()


def _load_site_boxes(spark: SparkSession, source: Source) -> DataFrame:
    raw_df = Inputs.of(spark, source).fields("site_boxes", "box_id", *_CORNER_COLUMNS)
    return csv.cast_numeric_columns(
        raw_df, *_CORNER_COLUMNS, below=COORDINATE_LIMIT
    ).dropna()
