"""Spatial joins between the four census layers, co-partitioned by zone.

The layers are read from the ``zoned_census`` input if provided, which is the ``output`` of an
earlier run of either job. Otherwise the zones and layers are first written to the job's ``output``.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.jobs.census import NEIGHBOUR_DISTANCE
from quadrille.jobs.inputs import CENSUS_LAYERS, Inputs, Source, output_path
from quadrille.operators.spatial_join import (
    materialize_boxed_layer,
    count_matches,
    distance_join,
)
from quadrille.operators.zoning import Zoning
from quadrille.sources.zoned import ZonedLayer

# Maps each output count column to the (layer, spatial predicate) joined against the water bodies.
WATER_COUNT_JOINS = {
    "crossing_edges": ("edges", "crosses"),
    "touching_landmarks": ("arealm", "touches"),
    "overlapping_waters": ("areawater", "overlaps"),
    "points_within": ("pointlm", "within"),
}


def zoned_landmark_neighbours(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Join each area landmark to the edges, water bodies and points within one unit, by zone.

    Rows have ``landmark_id``, the neighbour's ``layer`` and ``neighbour_id``, and the ``distance``.
    Duplicate input rows produce duplicate pairs.
    """
    layers = _store_zoned_layers(spark, source, output)
    landmarks = layers.pop("arealm").select(F.col("id").alias("landmark_id"))
    neighbour_layers = (
        layer.select(F.lit(name).alias("layer"), F.col("id").alias("neighbour_id"))
        for name, layer in layers.items()
    )
    return reduce(
        DataFrame.union,
        (
            distance_join(landmarks, layer, NEIGHBOUR_DISTANCE)
            for layer in neighbour_layers
        ),
    )


def zoned_water_tallies(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count features that cross, touch, overlap or lie within each water body, joining by zone.

    Each water body with a geometry gets one row: ``water_id`` and the WATER_COUNT_JOINS columns.
    """
    layers = _store_zoned_layers(spark, source, output)
    water = layers["areawater"].select(F.col("id").alias("water_id"))
    counts_df = water.rows.select("water_id")
    for count_col, (name, predicate) in WATER_COUNT_JOINS.items():
        matches_df = count_matches(layers[name], water, predicate).withColumnRenamed(
            "matches", count_col
        )
        counts_df = counts_df.unionByName(matches_df, allowMissingColumns=True)
    totals = (
        F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col)
        for count_col in WATER_COUNT_JOINS
    )
    return counts_df.groupBy("water_id").agg(*totals)


def _store_zoned_layers(
    spark: SparkSession, source: Source, output: str | None
) -> dict[str, ZonedLayer]:
    if isinstance(source, Mapping) and (root := source.get("zoned_census")):
        return {
            name: ZonedLayer.open(spark, f"{root}/{name}") for name in CENSUS_LAYERS
        }
    inputs, root = Inputs.of(spark, source), output_path(spark, output, "zoned_census")
    layers = {
        name: materialize_boxed_layer(inputs.joinable(name)) for name in CENSUS_LAYERS
    }
    zoning = Zoning.fit(list(layers.values()), f"{root}/zones")
    return {
        name: zoning.store(layer, f"{root}/{name}", NEIGHBOUR_DISTANCE)
        for name, layer in layers.items()
    }
