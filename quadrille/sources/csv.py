"""Parse points, rectangles and polygons from headerless CSV.

The parsers take a DataFrame with a ``line_text`` column and preserve all other columns. Malformed
lines produce nulls instead of errors, so they can be counted or filtered out.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.functions.expressions import ColumnOrName, as_column
from quadrille.functions.geometry import polygon, rectangle
from quadrille.functions.numbers import parse_double
from quadrille.plans.stages import evaluate_once, ensure_parallelism

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_RING_SQL = """IF(size(numbers) >= 8 AND size(numbers) % 2 = 0
              AND size(array_compact(numbers)) = size(numbers)
              AND numbers[0] = element_at(numbers, -2) AND numbers[1] = element_at(numbers, -1),
              transform(sequence(0, size(numbers) - 2, 2),
                        k -> struct(numbers[k] AS x, numbers[k + 1] AS y)),
              NULL)"""


def read_lines(
    spark: SparkSession, path: str, num_partitions: int | None = None
) -> DataFrame:
    """Read text files into ``line_id`` and ``line_text`` columns.

    The IDs are unique, and stable as long as the files and Spark's split size do not change.
    """
    lines_df = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line_text"),
    )
    return lines_df.repartition(num_partitions) if num_partitions else lines_df


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into string fields, removing enclosing quotes. Empty fields become null."""
    line = as_column(line)

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*),")
    )
    fields = F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
    return F.transform(fields, lambda field: F.when(field != "", field))


def scan(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with ``field_count`` and ``fields``, and drop blank lines."""
    return (
        lines_df.where("trim(line_text) != ''")
        .withColumn("line_text", split_fields("line_text"))
        .selectExpr(
            "* EXCEPT (line_text)", "size(line_text) field_count", "line_text AS fields"
        )
    )


def parse_named_fields(lines_df: DataFrame, *names: str, offset: int = 0) -> DataFrame:
    """Replace ``line_text`` with named string columns for the fields starting at ``offset``."""
    # Quote-aware splitting is only needed when a quoted comma in a preceding field could shift
    # the positions.
    fields = (
        split_fields("line_text")
        if offset
        else F.split("line_text", ",", len(names) + 1)
    )
    columns = {name: F.get("line_text", offset + i) for i, name in enumerate(names)}
    return (
        lines_df.withColumn("line_text", fields).withColumns(columns).drop("line_text")
    )


def cast_numeric_columns(
    df: DataFrame, *names: str, below: float = math.inf
) -> DataFrame:
    """Cast string columns to double; invalid values and those not under ``below`` become null."""
    return evaluate_once(df, **{name: parse_double(name, below) for name in names})


def points(lines_df: DataFrame, offset: int = 0) -> DataFrame:
    """Parse ``x`` and ``y`` from two fields at ``offset``; both are null if either is invalid."""
    parsed_df = cast_numeric_columns(
        parse_named_fields(lines_df, "x", "y", offset=offset), "x", "y"
    )
    return parsed_df.withColumns(
        {axis: F.expr(f"IF(x + y IS NULL, NULL, {axis})") for axis in "xy"}
    )


def rectangles(lines_df: DataFrame) -> DataFrame:
    """Parse a rectangle ``geometry`` from the first four fields, read as two opposite corners."""
    corners = ("x1", "y1", "x2", "y2")
    parsed_df = cast_numeric_columns(parse_named_fields(lines_df, *corners), *corners)
    return evaluate_once(parsed_df, geometry=rectangle(*corners)).drop(*corners)


def polygons(lines_df: DataFrame) -> DataFrame:
    """Parse a polygon ``geometry`` from lines that form a closed ring of at least four x,y pairs."""
    coordinates = F.transform(
        F.split("line_text", ","), lambda field: parse_double(field)
    )
    rings_df = (
        ensure_parallelism(lines_df)
        .withColumn("numbers", coordinates)
        .withColumn("ring", F.expr(_RING_SQL))
    )
    polygons_df = evaluate_once(rings_df, geometry=polygon(F.array("ring")))
    return polygons_df.drop("line_text", "numbers", "ring")
