"""Helpers for building Spark SQL expression strings.

Complex expressions over nested arrays are written as SQL strings so that a column function and
its SQL equivalent can share one implementation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName | float) -> Column:
    """Coerce a column, column name or numeric literal to a Column."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def make_struct(**fields: Column) -> Column:
    """Build a struct column from named fields."""
    return F.named_struct(*(F.lit(part) for field in fields.items() for part in field))


def double(value: float) -> str:
    """Format a value as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def integers(first: str, last: str) -> str:
    """Build SQL for the inclusive range from ``first`` to ``last``; empty if ``last < first``."""
    return f"IF({first} <= {last}, sequence({first}, {last}), array())"


def apply_sql_expr(sql_expr: str, **binding: ColumnOrName) -> Column:
    """Evaluate a SQL expression, binding its one free variable to the column passed by keyword."""
    ((name, column),) = binding.items()
    return F.call_function(
        "transform", F.array(column), F.expr(f"{name} -> {sql_expr}")
    )[0]
