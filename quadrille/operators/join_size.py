"""Estimates spatial join cardinality by sampling grid cells instead of running the full join."""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.expressions import double
from quadrille.operators.filters import with_boxed_wkb
from quadrille.operators.spatial_join import spatial_join
from quadrille.plans import sampling
from quadrille.plans.skew import broadcast_if_few_rows
from quadrille.plans.stages import local_table, materialize

_SQUARE_KEYS = ["x", "y"]
_SHAPES_PER_SQUARE_SIDE = 2


def estimate_join_sizes(
    layer: DataFrame,
    other_layers: Mapping[str, DataFrame],
    tolerance: float = 0.15,
    sample_size: int = 20_000,
) -> DataFrame:
    """Return ``estimated_pairs``, the size of each ``other_layer``'s intersects join to ``layer``.

    The plane is divided into square grid cells, and an exact join runs on about ``sample_size``
    of them. Cells are sampled in proportion to the upper bound on their pair count, so dense
    areas and very large geometries are not missed. Apart from counting rows per cell, the cost
    does not grow with the input size. The sample grows until estimates are within ``tolerance``.
    """

    @cache
    def prepare_layer(df: DataFrame) -> DataFrame:
        return materialize(with_boxed_wkb(df.select("geometry")))

    tagged_dfs = (
        prepare_layer(df).withColumn("other_layer", F.lit(name))
        for name, df in other_layers.items()
    )
    right_df = reduce(DataFrame.union, tagged_dfs)
    estimates = _sample_until_precise(
        prepare_layer(layer), right_df, tolerance, sample_size
    )
    layer_names = local_table(
        layer.sparkSession, [(name,) for name in other_layers], "other_layer string"
    )
    estimate_sql = "bigint(rint(coalesce(pairs, 0))) AS estimated_pairs"
    return layer_names.join(estimates, "other_layer", "left").selectExpr(
        "other_layer", estimate_sql
    )


def _sample_until_precise(
    left_df: DataFrame, right_df: DataFrame, tolerance: float, sample_size: int
) -> DataFrame:
    cell_size = _square_side(left_df.union(right_df.drop("other_layer")))
    left_counts = (
        _explode_to_squares(left_df, cell_size)
        .groupBy(_SQUARE_KEYS)
        .agg(F.count("*").alias("own"))
    )
    cell_counts = (
        _explode_to_squares(right_df, cell_size)
        .groupBy("other_layer", *_SQUARE_KEYS)
        .count()
        .join(left_counts, _SQUARE_KEYS)
    )
    upper_bounds = materialize(
        cell_counts.selectExpr(
            "other_layer", *_SQUARE_KEYS, "double(own) * count AS bound"
        )
    )
    quotas = dict(
        upper_bounds.groupBy("other_layer").agg(F.sum("bound") / sample_size).collect()
    )
    while True:
        estimates = materialize(
            _estimate_pair_counts(
                left_df, right_df, _sample_squares(upper_bounds, quotas), cell_size
            )
        )
        layer_stats = {
            row.other_layer: (row.pairs, row.variance) for row in estimates.collect()
        }
        growth_factors = {
            name: sampling.required_sample_growth(
                *layer_stats.get(name, (0, 0)), quota, tolerance
            )
            for name, quota in quotas.items()
            if quota > 1
        }
        if max(growth_factors.values(), default=1) == 1:
            return estimates
        quotas |= {
            name: quotas[name] / factor for name, factor in growth_factors.items()
        }


def _square_side(df: DataFrame) -> str:
    """Return a cell size, as a SQL literal, at which the average bounding box spans few cells."""
    boxes = df.select("bbox.*")
    typical_size_sql = f"""greatest(avg(xmax - xmin + ymax - ymin) / 2,
                           sqrt(avg((xmax - xmin) * (ymax - ymin))),
                           max(greatest(abs(xmin), abs(ymin))) / {2**40})"""
    return double(
        _SHAPES_PER_SQUARE_SIDE
        * (boxes.selectExpr(f"float({typical_size_sql})").first()[0] or 1)
    )


def _explode_to_squares(df: DataFrame, cell_size: str) -> DataFrame:
    for axis in _SQUARE_KEYS:
        first, last = (
            f"floor(bbox.{axis}{bound} / {cell_size})" for bound in ("min", "max")
        )
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS {axis}")
    return df


def _sample_squares(upper_bounds: DataFrame, quotas: dict[str, float]) -> DataFrame:
    """Draw one shared sample of grid cells that is large enough for every ``other_layer``."""
    quotas_df = local_table(
        upper_bounds.sparkSession, quotas.items(), "other_layer string, quota double"
    )
    candidates = upper_bounds.join(F.broadcast(quotas_df), "other_layer")
    layer_samples = sampling.sample_by_hash(
        candidates, _SQUARE_KEYS, F.col("bound") / F.col("quota")
    )
    sampled_cells = materialize(
        layer_samples.groupBy(_SQUARE_KEYS).agg(F.max("chance").alias("chance"))
    )
    return broadcast_if_few_rows(sampled_cells, sampled_cells.count())


def _estimate_pair_counts(
    left_df: DataFrame, right_df: DataFrame, sampled_cells: DataFrame, cell_size: str
) -> DataFrame:
    """Return the estimated pair count (``pairs``) and its ``variance`` per ``other_layer``."""

    def filter_and_deduplicate(df: DataFrame, alias: str) -> DataFrame:
        """Return distinct geometries in sampled cells, with a struct of bbox and row count."""
        return (
            _explode_to_squares(df, cell_size)
            .join(sampled_cells, _SQUARE_KEYS, "semi")
            .groupBy(*df.columns, *_SQUARE_KEYS)
            .agg(F.count("*").alias("copies"))
            .dropDuplicates(df.columns)
            .selectExpr(*df.drop("bbox").columns, f"struct(bbox.*, copies) AS {alias}")
        )

    left_sample = filter_and_deduplicate(left_df, "a")
    right_sample = filter_and_deduplicate(right_df, "b")
    # Assign each pair to the cell containing the south-west corner of its bbox intersection.
    reference_cell = (
        F.expr(f"floor(greatest(a.{axis}min, b.{axis}min) / {cell_size}) AS {axis}")
        for axis in _SQUARE_KEYS
    )
    return (
        spatial_join(left_sample, right_sample, "intersects")
        .groupBy("other_layer", *reference_cell)
        .agg(F.expr("sum(a.copies * b.copies) AS pairs"))
        .join(sampled_cells, _SQUARE_KEYS)
        .groupBy("other_layer")
        .agg(
            F.expr("sum(pairs / chance) AS pairs"),
            F.expr("sum(pow(pairs / chance, 2) * (1 - chance)) AS variance"),
        )
    )
