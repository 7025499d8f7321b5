"""Typed access to a shapefile record's ``attributes``, an array of (name, type, text) structs."""

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadrille.functions.numbers import parse_decimal, parse_double

# Maps DBF field type codes to Spark types. Any other code is read as a string.
DBF_TYPE_MAP = {"N": "double", "F": "double", "D": "date", "L": "boolean"}

_DATE_PATTERN = r"^ *(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})$"


def field_type(type_code: str, decimals: int) -> str:
    """Return the Spark type for a DBF field's type code and decimal count."""
    return (
        "bigint"
        if (type_code, decimals) == ("N", 0)
        else DBF_TYPE_MAP.get(type_code, "string")
    )


def widest_common_type(types: set[str]) -> str:
    """Return a common type that all the given types can be widened to."""
    if len(types) == 1:
        return min(types)
    return "double" if types == {"bigint", "double"} else "string"


def merge_field_types(fields: Iterable[tuple[str, str]]) -> dict[str, str]:
    """Merge field definitions by case-insensitive name, widening conflicting types."""
    canonical_names = {}
    types_by_name = defaultdict(set)
    for name, data_type in sorted(fields):
        types_by_name[canonical_names.setdefault(name.upper(), name)].add(data_type)
    return {name: widest_common_type(types) for name, types in types_by_name.items()}


def get_attribute(name: str, data_type: str = "string") -> Column:
    """Look up a field case-insensitively and apply :func:`cast_attribute`; null if missing."""
    # Match with a regex because the first call to Spark's upper takes seconds on each executor.
    entries = F.filter(
        "attributes", lambda entry: entry["name"].rlike(f"(?iu)^{re.escape(name)}$")
    )
    return F.get(
        F.transform(entries["text"], lambda text: cast_attribute(text, data_type)), 0
    )


def cast_attribute(text: Column, data_type: str) -> Column:
    """Cast a field's text to string, bigint, double, date or boolean; null if blank or invalid."""
    match data_type:
        case "string":
            return F.when(text != "", text)
        case "bigint":
            return parse_decimal(text, 38, 10).try_cast("bigint")
        case "double":
            return parse_double(text)
        case "date":
            iso_date = F.regexp_replace(text, _DATE_PATTERN, "$1-$2-$3")
            return F.when(text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))
        case "boolean":
            flag = F.trim(text)
            return F.when(flag.isin(*"TtYy"), True).when(flag.isin(*"FfNn"), False)
    raise ValueError(f"a shapefile field cannot be read as {data_type}")
