"""Size limits for operators, and helpers for estimating row sizes."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from quadrille.functions.expressions import quoted

_WORD_BYTES = 8
_HEADROOM = 8


@dataclass(frozen=True)
class Limits:
    """Per-task size limits. They affect query plans, never results.

    Each can be set in the session config, for example ``spark.quadrille.cell_bytes``.
    """

    broadcast_bytes: int = 64 << 20
    """Maximum bytes to broadcast to the executors."""

    cell_bytes: int = 64 << 20
    """Maximum bytes per cell in a spatial join; cells over the limit are split."""

    batch_bytes: int = 1 << 20
    """Approximate maximum bytes per batch sent to Python when reading geometries for storage."""

    task_rows: int = 2_000_000
    """Maximum number of narrow rows per key in one task."""

    task_pairs: int = 50_000_000
    """Maximum number of row pairs compared per join key in one task."""

    raster_cells: int = 1 << 22
    """Approximate maximum number of raster cells that one task decodes at once."""

    stream_slices: int = 16
    """Number of salt buckets for every streaming join key, as hot keys are not known in advance."""

    @classmethod
    def of(cls, spark: SparkSession) -> "Limits":
        """Read the limits from the session config, falling back to the defaults."""
        overrides = {
            f.name: spark.conf.get(f"spark.quadrille.{f.name}", None)
            for f in fields(cls)
        }
        return cls(
            **{
                name: int(value)
                for name, value in overrides.items()
                if value is not None
            }
        )


def task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and keeps tasks well under the narrow-row limit."""
    min_tasks = _HEADROOM * row_count // Limits.of(spark).task_rows
    return max(min_tasks, spark.sparkContext.defaultParallelism)


def row_bytes_sql(df: DataFrame) -> str:
    """Build SQL estimating a row's size in memory, including nested and variable-length values."""
    return " + ".join(
        _bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )


def _bytes_sql(expr: str, data_type: DataType) -> str:
    if (fixed_size := _fixed_bytes(data_type)) is not None:
        return f"{fixed_size}L"
    if isinstance(data_type, StructType):
        size_sql = " + ".join(
            _bytes_sql(f"{expr}.{quoted(f.name)}", f.dataType) for f in data_type
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        size_sql = _bytes_sql(f"map_entries({expr})", ArrayType(entry_type))
    elif not isinstance(data_type, ArrayType):
        size_sql = f"octet_length({expr})"
    elif (fixed_size := _fixed_bytes(data_type.elementType)) is not None:
        size_sql = f"{fixed_size}L * array_size({expr})"
    else:
        size_sql = f"aggregate({expr}, 0L, (n, e) -> n + {_bytes_sql('e', data_type.elementType)})"
    return f"{_WORD_BYTES} + coalesce({size_sql}, 0L)"


def _fixed_bytes(data_type: DataType) -> int | None:
    if isinstance(data_type, StructType):
        sizes = [_fixed_bytes(field.dataType) for field in data_type]
        return None if None in sizes else 2 * _WORD_BYTES + sum(sizes)
    is_variable_length = isinstance(
        data_type, StringType | BinaryType | ArrayType | MapType
    )
    return None if is_variable_length else _WORD_BYTES
