"""Repartitions and sorts DataFrames ahead of writes or expensive transformations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.operators.balanced_zones import BalancedZones
from quadrille.plans.limits import Limits
from quadrille.plans.skew import salt


def partition_by_zone(df: DataFrame, zone_col: str) -> DataFrame:
    """Repartition by zone, salting zones whose ``zone_size`` exceeds the per-task row limit."""
    num_buckets = F.ceil(F.col("zone_size") / Limits.of(df.sparkSession).task_rows)
    return df.repartition(zone_col, salt(df, num_buckets)).sortWithinPartitions(
        zone_col
    )


def sort_by_zone(layer: DataFrame, num_zones: int = 64) -> DataFrame:
    """Sort a layer by the balanced ``zone_id`` of each bounding box centre, then south to north.

    Large zones span multiple partitions. Rows without a bounding box get a null zone and sort
    first.
    """
    centre = {
        axis: F.expr(f"(geometry.bbox.{axis}min + geometry.bbox.{axis}max) / 2")
        for axis in "xy"
    }
    centres_df = layer.select(
        F.struct("*").alias("row"), *(col.alias(axis) for axis, col in centre.items())
    )
    zone_sql = BalancedZones.fit(centres_df.where("x IS NOT NULL"), num_zones).zone_sql
    zoned_df = centres_df.selectExpr("*", f"IF(x IS NULL, NULL, {zone_sql}) AS zone_id")
    salted_df = zoned_df.withColumn("salt", salt(zoned_df, 1 << 30))
    partitioned_df = salted_df.repartitionByRange("zone_id", "y", "salt")
    return partitioned_df.sortWithinPartitions("zone_id", "y").select(
        "row.*", "zone_id"
    )


def rebalance(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition round-robin into ``num_partitions`` and add the partition ID as ``slice_no``."""
    return df.repartition(num_partitions).withColumn("slice_no", F.spark_partition_id())
