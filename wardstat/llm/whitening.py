"""Whitening of embeddings: uncorrelated components of unit variance, from exact integer statistics.

Entries become fixed-point numbers. Each task slices its block of vectors into bit planes, one per
dimension and binary digit, and packs each plane across the rows into 64-bit words. The number of
ones that two planes share, weighted by their digits, adds up to the exact sum of products of two
dimensions. Sums of integers don't depend on their order, so the fit is the same for any
partitioning, and centring loses nothing, however far the vectors lie from zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardstat.llm.common import stored

#: Fixed-point steps in 1, and the largest entry: products then sum up in 38 digits.
SCALE, LARGEST = 256, 2.0 ** 32
RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


class Whitening(NamedTuple):
    """Count and sums of the fitted vectors; axes (columns), variance and share of it by component."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def fixed_point(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the vector in steps of 1/SCALE rounded down; rows with an unusable entry are dropped."""
    vector = embeddings["embedding"]
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST))  # false for NaN
    return embeddings.where(usable & (F.size(vector) > 0)).select(
        embeddings["vec_id"].alias("vec_id"), F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def products(block: np.ndarray) -> np.ndarray:
    """The exact sums over the rows of ``block`` (integers) of the products of any two columns."""
    low = block.min(axis=0)
    shifted = (block - low).T
    digits = int(shifted.max()).bit_length()
    planes = np.zeros((digits, len(shifted), -(-len(block) // 64) * 8), np.uint8)
    for digit in range(digits):
        packed = np.packbits((shifted >> digit & 1).astype(bool), axis=1)
        planes[digit, :, :packed.shape[1]] = packed
    words = planes.view(np.uint64)
    exact = np.int64 if 2 * digits + len(block).bit_length() < 62 else object
    weights = np.array([1 << digit for digit in range(digits)], exact)
    found = np.zeros((len(shifted), len(shifted)), exact)
    for digit in range(digits):
        for i, plane in enumerate(words[digit]):
            ones = np.bitwise_count(words & plane).sum(axis=2, dtype=np.int64).astype(exact)
            found[i] += weights[digit] * (weights @ ones)
    low, sums = low.astype(object), shifted.sum(axis=1).astype(object)
    return found.astype(object) + np.outer(low, sums) + np.outer(sums, low) + len(block) * np.outer(low, low)


def scatter(vectors: DataFrame) -> dict[tuple[int, int], int]:
    """Sums of products of columns i <= j of ``x``, to which a column of ones is appended.

    That column's products are the sums of the others, and their number. Only these totals, one
    per pair of dimensions, reach the driver.
    """
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total += products(np.column_stack([np.stack(batch["x"]), np.ones(len(batch), np.int64)]))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "total": list(map(Decimal, total[i, j]))})

    totals = vectors.mapInPandas(summed, "i int, j int, total decimal(38,0)").groupBy("i", "j").agg(F.sum("total").alias("total"))
    return {(r["i"], r["j"]): int(r["total"]) for r in totals.collect()}


def fit(vectors: DataFrame, components: int) -> Whitening:
    """The leading ``components`` of the covariance of ``x``, whose rows all have one length."""
    totals = scatter(vectors)
    size = max(j for _, j in totals)
    n, sums = totals[size, size], [totals[i, size] for i in range(size)]
    covariance = np.empty((size, size))
    for i in range(size):
        for j in range(i, size):  # centred as integers, then rounded once
            covariance[i, j] = covariance[j, i] = (n * totals[i, j] - sums[i] * sums[j]) / (n * n)
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    values = np.where(values > size * np.finfo(float).eps * max(values[0], 0), values, 0.0)
    trace = np.trace(covariance)
    return Whitening(n, sums, axes, values, values / trace if trace else np.full(len(values), np.nan))


def coordinates(x: Column, model: Whitening) -> Column:
    """A struct of the vector's deviation, sum of (n * x - sums)^2, and its whitened coordinates."""
    n, sums, axes, variances, _ = model
    mean, scale = np.array([s / n for s in sums]), np.sqrt(np.where(variances > 0, variances, np.nan))

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            block = np.stack(batch) if len(batch) else np.empty((0, len(sums)), np.int64)
            furthest = n * int(np.abs(block).max(initial=0)) + max(map(abs, sums))
            exact = np.int64 if len(sums) * furthest ** 2 < 2 ** 63 else object
            off = n * block.astype(exact) - np.array(sums, exact)
            yield pd.DataFrame({"deviation": [Decimal(int(d)) for d in (off * off).sum(axis=1)],
                                "whitened": list((block - mean) @ axes / scale)})

    return of_batches(x)


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Whitened coordinates of ``embeddings`` (vec_id, embedding), a row per vector and component.

    Returns vec_id and the columns of RESULT. The fit counts each distinct vector once. Vectors that
    are null or empty, or hold a null, a non-finite entry or one of LARGEST or more, have no rows,
    nor have those whose length isn't the commonest (of equally common ones the largest). Rows that
    repeat an id come back each. A component without variance has null coordinates; with no
    variance at all, ``explained`` is null too. identity_error tells how far the covariance of the
    coordinates, as computed, is from the identity.
    """
    spark, rows = embeddings.sparkSession, fixed_point(embeddings)
    vectors = stored(rows.select("x").distinct(), "distinct-vectors")
    length = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return rows.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, RESULT.split(", "))])
    fits = F.size("x") == length["length"]
    model = fit(vectors.where(fits), components)

    varied = [i for i, value in enumerate(model.variances) if value > 0]
    fitted = vectors.where(fits).select(coordinates(F.col("x"), model)["whitened"].alias("w"))
    pairs = [(i, j) for i in varied for j in varied if i <= j]
    spread = fitted.agg(F.count("*"), *[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()[1:]
    error = max((abs(s - (i == j)) for s, (i, j) in zip(spread, pairs, strict=True)), default=None)

    known = lambda x: F.when(F.isnan(x), None).otherwise(x)
    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    placed = rows.where(fits).select("vec_id", coordinates(F.col("x"), model).alias("c"))
    return placed.select("vec_id", "c.deviation", F.posexplode("c.whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        known(F.col("value")).alias("whitened"), known(explained[F.col("at")]).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of all embeddings.

    ``deviation`` is null where it doesn't fit into a long; ``wide_deviation`` always has it.
    """
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet")).select(
        "vec_id", "component", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened", "explained",
        "identity_error", F.col("deviation").alias("wide_deviation"))
