"""Spatial filters on a layer's shapes. None of them requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quadrille.functions import containment
from quadrille.functions.crs import srid_of, with_srid
from quadrille.functions.expressions import (
    apply_sql_expr,
    double,
    let,
    quoted,
    make_struct,
)
from quadrille.functions.geometry import (
    bbox_from_wkb,
    boxes_intersect,
    each_segment_sql,
    to_wkb,
)
from quadrille.functions.predicates import relation, get_predicate_relations
from quadrille.kernels.shapes import POINT, POLYGON
from quadrille.operators.extents import Extent
from quadrille.plans.stages import evaluate_once


def drop_empty_shapes(layer: DataFrame) -> DataFrame:
    """Drop rows whose shape is null or empty.

    Spark would push a plain filter below the projection that decodes the shapes, decoding them
    twice. Using ``explode`` blocks predicate pushdown for this and any later filter on the shapes;
    filters on other columns are still pushed down to the scan.
    """
    geometry_sql = (
        "explode(IF(geometry.bbox IS NULL, NULL, array(geometry))) AS geometry"
    )
    non_empty = layer.selectExpr(
        *(geometry_sql if c == "geometry" else quoted(c) for c in layer.columns)
    )
    return with_srid(non_empty, srid_of(layer))


def with_boxed_wkb(layer: DataFrame, bbox_column: str = "bbox") -> DataFrame:
    """Like :func:`drop_empty_shapes`, but return WKB ``geometry`` and a separate bbox column.

    This format takes about a third of the space. The input ``geometry`` may already be WKB.
    """
    if layer.schema["geometry"].dataType != BinaryType():
        layer = with_srid(
            evaluate_once(layer, geometry=to_wkb("geometry")), srid_of(layer)
        )
    with_bbox = layer.withColumn(bbox_column, bbox_from_wkb("geometry"))
    return with_bbox.withColumn(
        bbox_column,
        F.expr(f"explode(IF({bbox_column} IS NULL, NULL, array({bbox_column})))"),
    )


def within_window(layer: DataFrame, window: Extent) -> DataFrame:
    """Return rows whose shape is covered by the window and intersects its interior.

    The bounding box check is a plain filter, so scans of a stored layer can use it to skip
    row groups.
    """
    west, south, east, north = map(double, window)

    def bbox_inside_sql(op: str) -> str:
        return f"""{west} {op} geometry.bbox.xmin AND geometry.bbox.xmax {op} {east}
               AND {south} {op} geometry.bbox.ymin AND geometry.bbox.ymax {op} {north}"""

    # A shape that touches the boundary is still contained, unless it lies entirely on it.
    on_boundary = f"a.x = b.x AND a.x IN ({west}, {east}) OR a.y = b.y AND a.y IN ({south}, {north})"
    segments = each_segment_sql("(slice(path, 1, 1) || path)", f"NOT ({on_boundary})")
    has_interior_segment = (
        f"exists(flatten(geometry.coords), path -> array_contains({segments}, true))"
    )
    has_area = f"""geometry.kind % {POLYGON} = 0
        AND geometry.bbox.xmin < geometry.bbox.xmax AND geometry.bbox.ymin < geometry.bbox.ymax"""
    intersects_interior = (
        f"{bbox_inside_sql('<')} OR {has_area} OR {has_interior_segment}"
    )
    return layer.where(bbox_inside_sql("<=")).where(intersects_interior)


def relate_to_region(
    layer: DataFrame, region: Column, predicate: str = "intersects"
) -> DataFrame:
    """Return rows where "shape ``predicate`` region" holds, adding their spatial ``relation``.

    For a polygon region, only lines, polygons and multipoints whose bounding box intersects its
    boundary are sent to Python; all other rows are passed as nulls.
    """
    relation_col = F.col("relation")
    matches_predicate = relation_col.isin(*get_predicate_relations(predicate))
    candidates = layer.where(boxes_intersect("geometry.bbox", region["bbox"]))
    prefiltered = evaluate_once(candidates, relation=_relation_by_box(region)).where(
        relation_col.isNull() | matches_predicate
    )
    exact_relation = relation(
        *(F.when(relation_col.isNull(), shape) for shape in (F.col("geometry"), region))
    )
    return evaluate_once(
        prefiltered, relation=F.coalesce(relation_col, exact_relation)
    ).where(matches_predicate)


def _relation_by_box(region: Column) -> Column:
    """Derive a shape's relation to a polygon region from the shape's bounding box.

    Applies to points and to shapes whose bounding box is disjoint from the region's boundary.
    The result is null otherwise.
    """
    bbox = "pair.bbox"
    region_bbox = "pair.region.bbox"
    has_area = f"""pair.region.kind % {POLYGON} = 0
        AND {region_bbox}.xmin < {region_bbox}.xmax AND {region_bbox}.ymin < {region_bbox}.ymax"""
    can_use_corner = f"pair.kind = {POINT} OR {containment.edges_disjoint_from_box_sql('edges', bbox)}"
    corner_relation = f"""CASE {containment.location_sql("edges", f"{bbox}.xmin", f"{bbox}.ymin")}
        WHEN {containment.INSIDE} THEN 'within'
        WHEN {containment.OUTSIDE} THEN 'disjoint' ELSE 'touches' END"""
    edges = containment.edges_sql("pair.region")
    relation_sql = let("edges", edges, f"IF({can_use_corner}, {corner_relation}, NULL)")
    pair = make_struct(
        kind=F.col("geometry.kind"), bbox=F.col("geometry.bbox"), region=region
    )
    return apply_sql_expr(f"IF({has_area}, {relation_sql}, NULL)", pair=pair)
