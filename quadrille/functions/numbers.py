"""Strict parsing of numeric strings. Anything other than a finite decimal number becomes null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.functions.expressions import ColumnOrName, as_column

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "1d" and hexadecimal.
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_PATTERN = rf"^ *{NUMBER} *\z"


def parse_double(text: ColumnOrName, abs_limit: float = math.inf) -> Column:
    """Parse ``text`` as a double; null if invalid or if its magnitude is at least ``abs_limit``."""
    text = as_column(text)
    value = text.try_cast("double")
    return F.when((F.abs(value) < abs_limit) & text.rlike(NUMBER_PATTERN), value)


def parse_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse ``text`` as a decimal, rounding half away from zero; null if invalid or on overflow."""
    text = as_column(text)
    # Short-circuit tiny values: a decimal cast expands extreme exponents digit by digit first.
    rounds_to_zero = text.rlike("[eE]") & (
        F.abs(text.try_cast("double")) < 10.0 ** -(scale + 1)
    )
    normalized = F.when(rounds_to_zero, "0").otherwise(text)
    return F.when(
        text.rlike(NUMBER_PATTERN), normalized.try_cast(f"decimal({precision},{scale})")
    )
