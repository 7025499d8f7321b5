"""Deterministic probability-proportional-to-size (PPS) sampling for estimating totals.

A unit whose size reaches the *threshold* is always sampled; a smaller one is sampled with
probability size / threshold. Dividing each sampled value by its inclusion probability gives an
unbiased estimate of the total (Horvitz and Thompson, 1952) that never misses a large unit.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STANDARD_ERRORS = 5
# A subset with this many expected draws is almost certain to appear in the sample.
_UNSEEN_DRAWS = 15
_LARGEST_STEP = 64


def sample_by_hash(df: DataFrame, keys: list[str], probability: Column) -> DataFrame:
    """Sample rows by hashing ``keys``, adding the inclusion probability as ``chance``."""
    uniform_hash = F.pmod(F.xxhash64(*keys), F.lit(2**52)) / 2**52
    return df.withColumn("chance", F.least(probability, F.lit(1.0))).where(
        uniform_hash < F.col("chance")
    )


def required_sample_growth(
    total: float, variance: float, max_contribution: float, tolerance: float
) -> float:
    """Return the factor by which the sample must grow for ``total`` to be within ``tolerance``.

    Return 1 if it is already large enough. ``max_contribution`` is the most that a single unit
    with inclusion probability below 1 can add to the estimate.
    """
    error = _STANDARD_ERRORS * math.sqrt(variance) + _UNSEEN_DRAWS * max_contribution
    if error <= tolerance * total:
        return 1
    return (
        min(_LARGEST_STEP, 2 * error / (tolerance * total)) if total else _LARGEST_STEP
    )
