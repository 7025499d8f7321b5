"""Equi-joins that handle data skew by salting hot keys or broadcasting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from quadrille.functions.expressions import quoted
from quadrille.plans.limits import Limits, row_bytes_sql
from quadrille.plans.stages import materialize

SLICE_COLUMNS = ["_left_slice", "_right_slice"]
_NARROW_ROW_BYTES = 128


def skew_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join two DataFrames, salting each hot key across as many tasks as its row pairs require.

    Spark's built-in skew handling is based on bytes, so it misses keys where a few megabytes per
    side produce billions of pairs. Here each side of a hot key is split into salt buckets
    (slices), and every left/right slice pair gets its own join key. Inner joins are supported,
    as are left joins if the right keys are unique.

    The left side may be a stream. In that case all keys are salted, since any could become hot.
    """
    if left.isStreaming:
        num_slices = Limits.of(left.sparkSession).stream_slices
        left = left.withColumn("_slice", salt(left, num_slices))
        right = right.withColumn(
            "_slice", F.explode(F.expr(f"sequence(0L, {num_slices - 1})"))
        )
        return _join_salted(left, right, keys, ["_slice"], how)
    hot_keys_df = materialize(_find_hot_keys(left, right, keys))
    if not (hot_key_count := hot_keys_df.count()):
        return left.join(right, keys, how)
    hot_keys_df = broadcast_if_few_rows(hot_keys_df, hot_key_count)
    left = _salt_rows(left, hot_keys_df, keys, own="_left", other="_right")
    right = _salt_rows(right, hot_keys_df, keys, own="_right", other="_left")
    return _join_salted(left, right, keys, SLICE_COLUMNS, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed rows to a materialized lookup table with unique keys.

    Broadcast the lookup table if its measured size fits the limit; otherwise use a skew join.
    """
    if _fits_broadcast_limit(lookup_df, least_row_bytes=_NARROW_ROW_BYTES):
        return df.join(F.broadcast(lookup_df), keys, how)
    return skew_join(df, lookup_df, keys, how)


def broadcast_if_few_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` narrow rows (a few numbers each) fit the limit."""
    can_broadcast = (
        row_count * _NARROW_ROW_BYTES <= Limits.of(df.sparkSession).broadcast_bytes
    )
    return F.broadcast(df) if can_broadcast else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure a materialized DataFrame of any row width and add a broadcast hint if it fits."""
    return F.broadcast(df) if _fits_broadcast_limit(df) else df


def salt(df: DataFrame, num_buckets: Column | int) -> Column:
    """Return a hash-based salt in ``[0, num_buckets)`` that is stable across task retries.

    Duplicate rows are only guaranteed the same salt within one input partition.
    """
    atomic_cols = [
        quoted(f.name) for f in df.schema if isinstance(f.dataType, AtomicType)
    ]
    return F.pmod(F.xxhash64(F.spark_partition_id(), *atomic_cols), F.lit(num_buckets))


def _join_salted(
    left: DataFrame, right: DataFrame, keys: list[str], salt_cols: list[str], how: str
) -> DataFrame:
    # An explicit partition count stops AQE from coalescing the small salted partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.repartition(num_partitions, *keys, *salt_cols) for df in (left, right)
    )
    return left.join(right, keys + salt_cols, how).drop(*salt_cols)


def _fits_broadcast_limit(df: DataFrame, least_row_bytes: int = 0) -> bool:
    row_bytes = f"greatest({row_bytes_sql(df)}, {least_row_bytes}L)"
    total_bytes = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
    return total_bytes <= Limits.of(df.sparkSession).broadcast_bytes


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the join keys that exceed the per-task limits, with the slice count for each side."""
    limits = Limits.of(left.sparkSession)

    def count_slices(own: str, other: str) -> Column:
        rows_per_slice = F.greatest(
            limits.task_pairs / F.col(other), F.lit(math.isqrt(limits.task_pairs))
        )
        return F.ceil(
            F.col(own) / F.least(rows_per_slice, F.lit(limits.task_rows))
        ).alias(f"{own}_slices")

    return (
        left.select(*keys, F.lit(True).alias("_is_left"))
        .union(right.select(*keys, F.lit(False)))
        .groupBy(keys)
        .agg(
            F.expr("greatest(count_if(_is_left), 1) AS _left"),
            F.expr("greatest(count_if(NOT _is_left), 1) AS _right"),
        )
        .select(*keys, count_slices("_left", "_right"), count_slices("_right", "_left"))
        .where("_left_slices * _right_slices > 1")
    )


def _salt_rows(
    df: DataFrame, hot_keys_df: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Salt each row into one slice of its side and replicate it per slice of the other side."""
    own_slices, other_slices = (
        F.coalesce(f"{side}_slices", F.lit(1)) for side in (own, other)
    )
    return (
        df.withColumn(f"{own}_slice", salt(df, 1 << 30))
        .join(hot_keys_df, keys, "left")
        .withColumn(f"{own}_slice", F.col(f"{own}_slice") % own_slices)
        .withColumn(f"{other}_slice", F.explode(F.sequence(F.lit(0), other_slices - 1)))
        .drop("_left_slices", "_right_slices")
    )
