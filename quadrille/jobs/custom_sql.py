"""Run user-supplied spatial SQL against layers registered as temp views."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.jobs.inputs import Inputs, Source
from quadrille.sql import Pairing, register_pairs, spatial_sql
from quadrille.sql.statements import is_query

_format_layer_query = "SELECT id, geometry FROM {}".format

EXAMPLE_VIEWS = {
    "streets": "edges",
    "landmarks": "arealm",
    "water": "areawater",
    "spots": "pointlm",
    "buildings": "building",
    "roads": "road",
}
EXAMPLE_PAIRS = {
    "crossings": Pairing(
        _format_layer_query("streets"), "crosses", _format_layer_query("landmarks")
    ),
    "waterside": Pairing(
        _format_layer_query("water"),
        "dwithin",
        _format_layer_query("spots"),
        distance=1,
    ),
    "frontages": Pairing(
        _format_layer_query("buildings"), "touches", "SELECT geometry FROM roads"
    ),
}
EXAMPLE_STATEMENTS = (
    "SELECT left_id, right_id FROM crossings",
    "SELECT left_id, right_id, distance FROM waterside",
    "SELECT DISTINCT left_id FROM frontages",
)


def custom_spatial_sql(
    spark: SparkSession,
    source: Source,
    statements: Sequence[str] = EXAMPLE_STATEMENTS,
    views: Mapping[str, str] = EXAMPLE_VIEWS,
    pairs: Mapping[str, Pairing] = EXAMPLE_PAIRS,
) -> DataFrame:
    """Register ``views`` as temp views and return each statement's ``row_count``.

    Each view is defined by an input name or a query over earlier views. Each entry in ``pairs``
    registers a spatial join as an additional view. Rows and columns excluded by these queries are
    pruned before the join.
    """
    inputs = Inputs.of(spark, source)
    for view_name, definition in views.items():
        df = (
            spatial_sql(spark, definition)
            if is_query(definition)
            else inputs.named(definition)
        )
        df.createOrReplaceTempView(view_name)
    for view_name, join_spec in pairs.items():
        register_pairs(spark, view_name, join_spec)
    row_counts = (
        spatial_sql(spark, query).agg(F.lit(query), F.count("*"))
        for query in statements
    )
    return reduce(DataFrame.union, row_counts).toDF("statement", "row_count")
