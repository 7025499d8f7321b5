"""Bivariate Ripley's K and L, which measure clustering of events around sites relative to chance.

Sites and events are points with ``x`` and ``y`` in the same plane. With A the area of the events'
bounding box, K(d) = pairs within d * A / (sites * events), without edge correction, and
L(d) = sqrt(K(d) / pi). Independent layers give L(d) = d.

Both are evaluated at ``steps`` evenly spaced distances up to ``reach`` times the box's longer side.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrille.functions.expressions import double
from quadrille.operators.extents import Extent, measure_points
from quadrille.operators.point_join import points_in_discs
from quadrille.plans import sampling
from quadrille.plans.stages import local_table, materialize, ensure_parallelism

# Number of random groups a sample is split into to estimate the variance of its total.
_SAMPLE_PARTS = 64
# Steps share a sample if it is at most this many times the size their largest distance requires.
_SHARED_GROWTH = 4


def ripley_curve(
    sites: DataFrame,
    events: DataFrame,
    by: Sequence[str] = (),
    reach: float = 0.01,
    steps: int = 10,
) -> DataFrame:
    """Compute exact pair counts and L per site group, using one join at the largest distance."""
    locations = _places(events)
    event_count, extent = measure_points(locations, weight="events")
    radii = _radii(extent, reach, steps)
    # Aggregate pairs by site coordinates, which are cheaper to hash than the grouping columns.
    sites = materialize(sites.groupBy(*by, "x", "y").agg(F.count("*").alias("sites")))
    ring_counts = (
        points_in_discs(
            ensure_parallelism(locations), sites.select("x", "y").distinct(), radii[-1]
        )
        .selectExpr("centre_x AS x", "centre_y AS y", "events", _first_step_sql(radii))
        .groupBy("x", "y", "first_step")
        .agg(F.sum("events").alias("count"))
    )
    # Union the site rows back in to count the sites and retain groups that have no pairs.
    return (
        sites.join(ring_counts, ["x", "y"])
        .unionByName(sites, allowMissingColumns=True)
        .where(F.lit(event_count > 0))
        .selectExpr("*", _explode_steps_sql(radii))
        .groupBy(*by, "step", "distance")
        .agg(
            F.expr("sum(IF(count IS NULL, sites, 0)) AS site_count"),
            F.expr("sum(IF(first_step <= step, sites * count, 0)) AS pair_count"),
        )
        .selectExpr(
            "*", _observed_l_sql("pair_count", "site_count", event_count, extent)
        )
        .selectExpr("*", "observed_l - distance AS difference")
        .selectExpr("*", "IF(difference > 0, 'Co-located', 'Dispersed') AS status")
    )


def estimate_ripley_curve(
    sites: DataFrame,
    events: DataFrame,
    reach: float = 0.1,
    steps: int = 10,
    tolerance: float = 0.05,
    sample_size: int = 30_000,
) -> DataFrame:
    """Compute ``estimated_pairs`` and L from an event sample that does not scale with the input.

    Locations are sampled in proportion to their event count. The sample grows until every
    estimate is within ``tolerance``, falling back to all events if necessary.
    """
    sites = materialize(sites.select("x", "y"))
    locations = _places(events)
    site_count, (event_count, extent) = sites.count(), measure_points(
        locations, weight="events"
    )
    radii = _radii(extent, reach, steps)
    pair_counts, pending_steps, sampling_interval = (
        [0] * steps,
        steps,
        max(1, event_count // sample_size),
    )
    while pending_steps:
        rows = _estimate_pair_counts(
            sites, locations, radii[:pending_steps], sampling_interval
        ).collect()
        estimates = [(0, 0)] * (pending_steps - len(rows)) + [
            row[1:] for row in sorted(rows)
        ]
        pair_counts[:pending_steps] = (total for total, _ in estimates)
        growth = [
            sampling.required_sample_growth(
                *estimate, sampling_interval * site_count, tolerance
            )
            for estimate in estimates
        ]
        # Short distances need the largest sample, but are also the cheapest to recompute.
        pending_steps = max(
            (k + 1 for k, g in enumerate(growth) if g > 1 and sampling_interval > 1),
            default=0,
        )
        sampling_interval = max(
            1,
            int(
                sampling_interval
                / min(max(growth), _SHARED_GROWTH * growth[pending_steps - 1])
            ),
        )
    curve = zip(range(1, steps + 1), radii, accumulate(pair_counts, max))
    return (
        local_table(
            sites.sparkSession, curve, "step int, distance double, estimated_pairs long"
        )
        .where(F.lit(site_count > 0 and event_count > 0))
        .selectExpr(
            "*",
            _observed_l_sql("estimated_pairs", str(site_count), event_count, extent),
        )
    )


def _places(events: DataFrame) -> DataFrame:
    """Count ``events`` per location, so that duplicate coordinates are tested only once."""
    return materialize(events.groupBy("x", "y").agg(F.count("*").alias("events")))


def _estimate_pair_counts(
    sites: DataFrame, locations: DataFrame, radii: list[float], sampling_interval: int
) -> DataFrame:
    """Return estimated ``pairs`` and the estimate's ``variance`` for each step that has pairs."""
    sample = sampling.sample_by_hash(
        locations, ["x", "y"], F.col("events") / sampling_interval
    ).selectExpr(
        "x",
        "y",
        f"greatest(events, {sampling_interval}) AS weight",
        f"IF(chance < 1, pmod(hash(x, y), {_SAMPLE_PARTS}), -1) AS part",
    )
    sampled_pairs = "IF(part < 0, 0D, pairs)"
    variance_numerator = (
        f"{_SAMPLE_PARTS} * sum(pow({sampled_pairs}, 2)) - pow(sum({sampled_pairs}), 2)"
    )
    return (
        points_in_discs(ensure_parallelism(sample), sites, radii[-1])
        .groupBy("part", F.expr(_first_step_sql(radii)))
        .agg(F.sum("weight").alias("pairs"))
        .selectExpr("*", f"explode(sequence(first_step, {len(radii)})) AS step")
        .groupBy("part", "step")
        .agg(F.sum("pairs").alias("pairs"))
        .groupBy("step")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.expr(
                f"greatest(0, {variance_numerator}) / {_SAMPLE_PARTS - 1} AS variance"
            ),
        )
    )


def _radii(extent: Extent, reach: float, steps: int) -> list[float]:
    return [step * (reach * extent.longer_side / steps) for step in range(1, steps + 1)]


def _first_step_sql(radii: list[float]) -> str:
    cases = (
        f"WHEN distance <= {double(r)} THEN {k}" for k, r in enumerate(radii, start=1)
    )
    return f"CASE {' '.join(cases)} END AS first_step"


def _explode_steps_sql(radii: list[float]) -> str:
    steps = (
        f"struct({k} AS step, {double(r)} AS distance)"
        for k, r in enumerate(radii, start=1)
    )
    return f"inline(array({', '.join(steps)}))"


def _observed_l_sql(
    pair_count_sql: str, site_count_sql: str, event_count: int, extent: Extent
) -> str:
    k = f"try_divide({pair_count_sql} * {double(extent.area)}, {site_count_sql} * {double(event_count)})"
    return f"sqrt({k} / pi()) AS observed_l"
