"""Fair rates for groups of very different size: each group's rate is pulled towards the common one
as far as its few rows demand. The true rates are taken to follow a beta distribution, fitted by
maximum likelihood to the counts of all groups.

The likelihood depends on the groups only through how many of them have a given number of positives,
of negatives and of rows. N rows give at most about sqrt(2N) different numbers, so these histograms
stay small (1.5 million entries for a trillion rows) and are all that leaves the cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_GOLDEN = (5 ** 0.5 - 1) / 2


class Prior(NamedTuple):
    """A beta distribution by its mean and weight (a + b). Weight 0: a group's own rate says it all;
    infinite weight: all groups share one rate."""

    mean: float
    weight: float


def log_rising(x: float, k: np.ndarray) -> np.ndarray:
    """log(x (x+1) ... (x+k-1)), by Stirling's series after moving x up by 8; exact to about 1e-12."""
    i = np.arange(8)
    moved = np.log((x + i) / (x + k[:, None] + i)).sum(axis=1)
    y = x + 8
    tail = lambda z: 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5)
    return moved + (y - 0.5) * np.log1p(k / y) + k * np.log(y + k) - k + tail(y + k) - tail(y)


def _maximum(f: Callable[[float], float], low: float, high: float, tolerance: float) -> float:
    """Where ``f``, which rises and then falls, is highest between ``low`` and ``high``."""
    a, b = high - _GOLDEN * (high - low), low + _GOLDEN * (high - low)
    fa, fb = f(a), f(b)
    while high - low > tolerance:
        if fa > fb:
            high, b, fb = b, a, fa
            a = high - _GOLDEN * (high - low)
            fa = f(a)
        else:
            low, a, fa = a, b, fb
            b = low + _GOLDEN * (high - low)
            fb = f(b)
    return (low + high) / 2


def fit_prior(positives: np.ndarray, negatives: np.ndarray, totals: np.ndarray) -> Prior:
    """The most likely prior of groups given as histograms: rows of (number, groups with it).

    For a fixed weight the likelihood is concave in the mean; the weight is found on a grid over its
    whole range, then refined. A likelihood that keeps growing towards an end of the range gives the
    prior at that end; where it is flat the larger weight wins."""
    pooled = float((positives[:, 0] * positives[:, 1]).sum() / (totals[:, 0] * totals[:, 1]).sum())
    if pooled in (0.0, 1.0):
        return Prior(pooled, np.inf)
    side = lambda x, histogram: float(log_rising(x, histogram[:, 0]) @ histogram[:, 1])

    def best_mean(weight: float) -> float:
        given = lambda z: side(weight / (1 + np.exp(-z)), positives) + side(weight / (1 + np.exp(z)), negatives)
        centre = np.log(pooled / (1 - pooled))
        return 1 / (1 + np.exp(-_maximum(given, centre - 12, centre + 12, 1e-5)))

    def likelihood(log_weight: float) -> float:
        weight = float(np.exp(log_weight))
        mean = best_mean(weight)
        return side(weight * mean, positives) + side(weight * (1 - mean), negatives) - side(weight, totals)

    grid = np.linspace(np.log(1e-7), np.log(1e7 * totals[:, 0].max()), 40)
    heights = np.array([likelihood(t) for t in grid])
    top = int(np.flatnonzero(heights >= heights.max() - 1e-9 * max(1.0, abs(heights.max())))[-1])
    if top == len(grid) - 1:
        return Prior(pooled, np.inf)
    if top == 0:
        return Prior(pooled, 0.0)
    weight = float(np.exp(_maximum(likelihood, grid[top - 1], grid[top + 1], 1e-4)))
    return Prior(best_mean(weight), weight)


def with_expected_rate(groups: DataFrame, total: str, positive: str) -> DataFrame:
    """``groups`` (one row each, with at least one row counted) with ``expected_rate`` in percent."""
    numbers = F.array(*[F.struct(F.lit(i).alias("kind"), c.alias("number")) for i, c in enumerate(
        [F.col(positive), F.col(total) - F.col(positive), F.col(total)])])
    counted = groups.select(F.inline(numbers)).groupBy("kind", "number").count().toPandas().to_numpy(dtype=float)
    if not len(counted):
        return groups.withColumn("expected_rate", F.lit(None).cast("double"))
    prior = fit_prior(*[counted[counted[:, 0] == kind][:, 1:] for kind in range(3)])
    if np.isinf(prior.weight):
        return groups.withColumn("expected_rate", F.lit(100 * prior.mean))
    return groups.withColumn("expected_rate", 100 * (F.col(positive) + F.lit(prior.mean * prior.weight)) / (F.col(total) + F.lit(prior.weight)))
