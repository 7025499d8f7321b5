"""Two numbered suites of spatial joins that report only counts, for benchmarking a cluster.

Joins in a batch share one shuffle and finish together. To time a single join, run it alone.
"""

import logging
import time
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrille.jobs.census import NEIGHBOUR_DISTANCE
from quadrille.jobs.inputs import Inputs, Source
from quadrille.kernels.matching import JoinCondition
from quadrille.operators.spatial_join import (
    materialize_boxed_layer,
    count_matches,
    near,
)
from quadrille.plans.stages import local_table
from quadrille.sources.boxed import BoxedLayer

Layers = Mapping[str, BoxedLayer]

log = logging.getLogger(__name__)


class Join(NamedTuple):
    """A spatial join ``first <predicate> second``, where 'near' means at most one unit apart."""

    first: str
    predicate: str
    second: str

    @property
    def layers(self) -> set[str]:
        return {self.first, self.second}

    @property
    def condition(self) -> str | JoinCondition:
        return near(NEIGHBOUR_DISTANCE) if self.predicate == "near" else self.predicate


Joins = dict[int, Join]

PAIR_JOINS = {
    1: Join("edges", "intersects", "arealm"),
    2: Join("areawater", "touches", "arealm"),
    3: Join("edges", "crosses", "arealm"),
    4: Join("edges", "crosses", "edges"),
    5: Join("edges", "crosses", "areawater"),
    6: Join("areawater", "overlaps", "areawater"),
    7: Join("arealm", "overlaps", "arealm"),
    8: Join("pointlm", "within", "areawater"),
    9: Join("edges", "near", "arealm"),
    10: Join("areawater", "near", "pointlm"),
    11: Join("building", "touches", "road"),
    12: Join("area", "crosses", "road"),
    13: Join("poi", "within", "area"),
    14: Join("building", "overlaps", "area"),
}

GROUP_JOINS = {
    1: Join("edges", "intersects", "arealm"),
    2: Join("arealm", "touches", "areawater"),
    3: Join("edges", "crosses", "arealm"),
    4: Join("edges", "crosses", "edges"),
    5: Join("edges", "crosses", "areawater"),
    6: Join("areawater", "overlaps", "areawater"),
    7: Join("arealm", "overlaps", "arealm"),
    8: Join("pointlm", "within", "areawater"),
    9: Join("road", "touches", "building"),
    10: Join("road", "crosses", "area"),
    11: Join("poi", "within", "area"),
    12: Join("building", "overlaps", "area"),
}

_MAX_CONCURRENT_BATCHES = 4


def numbered_join_counts(
    spark: SparkSession, source: Source, numbers: Iterable[int] = PAIR_JOINS
) -> DataFrame:
    """Run the selected pair joins and count the matching row pairs for each."""
    return _run_batches(
        spark,
        source,
        _batch_by_shared_layer(select_joins(PAIR_JOINS, numbers)),
        count_pairs,
    )


def numbered_group_counts(
    spark: SparkSession, source: Source, numbers: Iterable[int] = GROUP_JOINS
) -> DataFrame:
    """Run the selected grouped joins and count the distinct matched ids in each second layer."""
    return _run_batches(
        spark,
        source,
        _batch_by_shared_layer(select_joins(GROUP_JOINS, numbers)),
        count_groups,
    )


def select_joins(suite: Mapping[int, Join], numbers: Iterable[int]) -> Joins:
    """Select joins by number, raising ValueError if none are given or any is unknown."""
    numbers = list(numbers)
    if not numbers or set(numbers) - set(suite):
        raise ValueError(
            f"join numbers run from {min(suite)} to {max(suite)}; got {numbers}"
        )
    return {number: suite[number] for number in numbers}


def count_pairs(joins: Joins, layers: Layers) -> DataFrame:
    """Count matching row pairs per join, omitting joins with no matches."""
    return _count_join_matches(joins, layers).toDF("join_no", "pair_count")


def count_groups(joins: Joins, layers: Layers) -> DataFrame:
    """Count distinct matched ids in each join's second layer, omitting joins with no matches."""
    # Shapefile layers can have different id types, and a shuffle supports only one id type.
    joins_by_id_type = {}
    for number, join in joins.items():
        joins_by_id_type.setdefault(layers[join.second].rows.schema["id"].dataType, {})[
            number
        ] = join
    groups = (
        _count_join_matches(batch, layers, "id").select("join_no")
        for batch in joins_by_id_type.values()
    )
    return (
        reduce(DataFrame.union, groups)
        .groupBy("join_no")
        .agg(F.count("*").alias("group_count"))
    )


def _count_join_matches(joins: Joins, layers: Layers, *group_columns: str) -> DataFrame:
    join_inputs = {name: layer.select(*group_columns) for name, layer in layers.items()}
    join_specs = {
        number: (join.first, join.condition, join.second)
        for number, join in joins.items()
    }
    return count_matches(join_inputs, join_inputs, join_specs)


def _batch_by_shared_layer(joins: Joins) -> list[Joins]:
    """Group joins into batches so that joins sharing a layer are in the same batch."""
    batches = []
    for number, join in joins.items():
        overlapping = [
            b
            for b in batches
            if any(join.layers & other.layers for other in b.values())
        ]
        batches = [batch for batch in batches if batch not in overlapping]
        batches.append(
            {n: other for b in overlapping for n, other in b.items()} | {number: join}
        )
    return batches


def _run_batches(
    spark: SparkSession,
    source: Source,
    batches: list[Joins],
    count_fn: Callable[[Joins, Layers], DataFrame],
) -> DataFrame:
    """Read each layer once, run batches concurrently, and log counts as each batch finishes."""
    inputs = Inputs.of(spark, source)
    layer_names = sorted(
        {name for batch in batches for join in batch.values() for name in join.layers}
    )

    @inheritable_thread_target(spark)
    def load_layer(name: str) -> BoxedLayer:
        return materialize_boxed_layer(inputs.joinable(name).select("id", "geometry"))

    @inheritable_thread_target(spark)
    def run_batch(joins: Joins) -> DataFrame:
        start_time = time.monotonic()
        counts = count_fn(joins, layers)
        counts_by_join = dict.fromkeys(joins, 0) | dict(counts.collect())
        elapsed = time.monotonic() - start_time
        for number, count in counts_by_join.items():
            log.info(
                "join %d, %s: %d in %.1f s",
                number,
                " ".join(joins[number]),
                count,
                elapsed,
            )
        return local_table(spark, counts_by_join.items(), counts.schema.toDDL())

    with ThreadPoolExecutor(_MAX_CONCURRENT_BATCHES) as pool:
        layers = dict(zip(layer_names, pool.map(load_layer, layer_names)))
        return reduce(DataFrame.union, pool.map(run_batch, batches))
