"""Spatial joins as temporary views, and a guard against Cartesian joins in SQL statements."""

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject, is_instance_of
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quadrille.operators.spatial_join import (
    Side,
    distance_join,
    spatial_join,
    with_prefix,
)
from quadrille.sql.functions import register_functions

_NESTED_LOOP_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
_UNSUPPORTED_UDF_ERROR = "UNSUPPORTED_SQL_UDF_USAGE"
_COMMAND_CLASS = "org.apache.spark.sql.catalyst.plans.logical.Command"


class Pairing(NamedTuple):
    """A spatial join specification: two layers and a predicate, e.g. roads, 'crosses', lakes.

    Each side is a view name or a query with a ``geometry`` column. A layer can also be passed
    directly, which avoids copying a stored layer or shuffling two layers partitioned by the same
    zones. The 'dwithin' predicate matches geometries at most ``distance`` apart.
    """

    left: str | Side
    predicate: str
    right: str | Side
    distance: float = 0.0


def is_query(text: str) -> bool:
    """Return whether ``text`` is a SQL query rather than a single identifier."""
    return len(text.split()) > 1


def register_pairs(spark: SparkSession, view: str, pairing: Pairing) -> None:
    """Register the spatial join of two layers as the temporary view ``view``.

    The view has all input columns except ``geometry``, prefixed with ``left_`` and ``right_``,
    plus ``distance`` for 'dwithin'. Nothing is pushed down through the join, so pass a layer as
    a query to get predicate pushdown and column pruning on its scan.
    """
    left = with_prefix(_layer(spark, pairing.left), "left_")
    right = with_prefix(_layer(spark, pairing.right), "right_")
    if pairing.predicate.lower() == "dwithin":
        joined_df = distance_join(left, right, pairing.distance)
    else:
        joined_df = spatial_join(left, right, pairing.predicate)
    joined_df.createOrReplaceTempView(view)


def spatial_sql(
    spark: SparkSession, statement: str, *, allow_cross_join: bool = False
) -> DataFrame:
    """Run ``spark.sql`` with spatial functions registered, rejecting Cartesian joins by default.

    Spark evaluates a spatial join predicate on every pair of rows. Such statements are rejected
    before execution; query a view created by :func:`register_pairs` instead. A join is allowed
    if one side is known to have at most one row, such as a query window or a global aggregate.

    Constant geometries can be built inside a lateral call, where plain Spark requires a subquery.
    """
    register_functions(spark)
    try:
        if not allow_cross_join:
            _reject_cartesian_join(spark, statement)
        return spark.sql(statement)
    except AnalysisException as error:
        for call in (
            error.getQueryContext()
            if error.getCondition() == _UNSUPPORTED_UDF_ERROR
            else ()
        ):
            prefix, suffix = (
                statement[: call.startIndex()],
                statement[call.stopIndex() + 1 :],
            )
            if statement == prefix + call.fragment() + suffix and not prefix.endswith(
                "(SELECT "
            ):
                rewritten_sql = f"{prefix}(SELECT {call.fragment()}){suffix}"
                return spatial_sql(
                    spark, rewritten_sql, allow_cross_join=allow_cross_join
                )
        raise


def _layer(spark: SparkSession, side: str | Side) -> Side:
    if not isinstance(side, str):
        return side
    return spatial_sql(spark, side) if is_query(side) else spark.table(side)


def _reject_cartesian_join(spark: SparkSession, statement: str) -> None:
    parsed_plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    if parsed_plan.nodeName() == "CompoundBody":
        raise ValueError(
            "a script cannot be checked before it runs; pass one statement at a time"
        )
    if _has_cartesian_join(spark, parsed_plan):
        raise ValueError(
            "this statement would compare all pairs of rows; see register_pairs"
        )


def _has_cartesian_join(spark: SparkSession, plan: JavaObject) -> bool:
    """Check a statement's physical plan for Cartesian joins without executing it.

    ``EXPLAIN`` is insufficient: it does not plan the query inside a command such as ``INSERT``.
    """
    skip_mode = spark._jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
    execution = spark._jsparkSession.sessionState().executePlan(plan, skip_mode)
    if is_instance_of(
        spark.sparkContext._gateway, execution.analyzed(), _COMMAND_CLASS
    ):
        subqueries = execution.analyzed().innerChildren()
    else:
        subqueries = execution.optimizedPlan().subqueriesAll()
    in_plan = any(map(_is_many_to_many, _walk_plan(execution.sparkPlan())))
    return in_plan or any(
        _has_cartesian_join(spark, query) for query in _iter_scala_seq(subqueries)
    )


def _is_many_to_many(node: JavaObject) -> bool:
    if node.nodeName() not in _NESTED_LOOP_JOINS:
        return False
    row_bounds = (
        side.maxRows() for side in _iter_scala_seq(node.logicalLink().get().children())
    )
    return not any(bound.isDefined() and bound.get() <= 1 for bound in row_bounds)


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    yield plan
    for child in _iter_scala_seq(plan.children()):
        yield from _walk_plan(child)


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    iterator = sequence.iterator()
    while iterator.hasNext():
        yield iterator.next()
