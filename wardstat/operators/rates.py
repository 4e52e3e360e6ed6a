"""Outcome rates: row count, positive count and exact half-up percentage per group.

All rate reports are single aggregations with partial (map-side) aggregation before the
shuffle, so the shuffle carries one row per group per task whatever the group sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.functions.numbers import half_up_mean, half_up_percent


def rate_triple(target: str) -> list[Column]:
    """total_encounters, readmitted_count and readmission_rate aggregates of ``target``."""
    return [
        F.count(F.lit(1)).alias("total_encounters"),
        F.coalesce(F.sum(F.col(target).cast("long")), F.lit(0)).alias("readmitted_count"),
    ]


def with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("readmission_rate", half_up_percent("readmitted_count", "total_encounters"))


def outcome_rate(df: DataFrame, target: str, by: Sequence[str | Column] = ()) -> DataFrame:
    """The rate triple over ``df`` or per group of ``by``. An empty input without groups
    gives one row: 0, 0 and a null rate."""
    grouped = df.groupBy(*by).agg(*rate_triple(target)) if by else df.agg(*rate_triple(target))
    return with_rate(grouped)


def ranked_rates(df: DataFrame, target: str, group: str) -> DataFrame:
    """Rates per group, highest rate first, ties by group ascending (nulls last)."""
    return outcome_rate(df, target, [group]).orderBy(
        F.col("readmission_rate").desc_nulls_last(), F.col(group).asc_nulls_last())


def rate_cube(df: DataFrame, target: str, dims: Sequence[str]) -> DataFrame:
    """Rates for every combination of ``dims`` and every subtotal; null means 'all'."""
    return with_rate(df.cube(*dims).agg(*rate_triple(target)))


def stacked_rates(df: DataFrame, target: str, dims: Sequence[tuple[str, Column]],
                  dim_name: str, value_name: str) -> DataFrame:
    """Rates per (dimension, value) for several dimensions from one scan.

    Each row is expanded into one (dimension, value) row per dimension inside the same
    stage, then aggregated once, so all dimensions share the scan and the shuffle.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("d"), value.cast("string").alias("v"))
                      for name, value in dims])
    exploded = df.select(F.inline(pairs), F.col(target))
    return (outcome_rate(exploded, target, ["d", "v"])
            .withColumnRenamed("d", dim_name).withColumnRenamed("v", value_name))


def report_entries(dims: Sequence[tuple[str, Column]]) -> Column:
    """The (report, group_value) pairs a row counts in: 'overall' and one per dimension."""
    named = [("overall", F.lit(None)), *dims]
    return F.array(*[F.struct(F.lit(name).alias("report"), value.cast("string").alias("group_value")) for name, value in named])


def rate_report(df: DataFrame, target: str, dims: Sequence[tuple[str, Column]]) -> DataFrame:
    """An 'overall' row plus one row per group of each dimension, from one scan and one
    aggregation: each row is expanded into an overall entry and one entry per dimension.

    An empty input still yields the overall row (0, 0, null): the aggregated rows are
    outer-joined onto a one-row frame that names the overall entry.
    """
    exploded = df.select(F.inline(report_entries(dims)), F.col(target))
    per_group = exploded.groupBy("report", "group_value").agg(*rate_triple(target))
    spine = df.sparkSession.createDataFrame([("overall", None)], "report string, group_value string")
    cond = (per_group["report"] == spine["report"]) & per_group["group_value"].eqNullSafe(spine["group_value"])
    joined = per_group.join(spine, cond, "full_outer").select(
        F.coalesce(per_group["report"], spine["report"]).alias("report"),
        F.coalesce(per_group["group_value"], spine["group_value"]).alias("group_value"),
        F.coalesce(F.col("total_encounters"), F.lit(0).cast("long")).alias("total_encounters"),
        F.coalesce(F.col("readmitted_count"), F.lit(0).cast("long")).alias("readmitted_count"),
    )
    return with_rate(joined)


def group_means(df: DataFrame, by: Column, by_name: str, measures: Sequence[str],
                count_name: str = "encounters") -> DataFrame:
    """Row count and half-up means (2 places) of integer ``measures`` per group."""
    aggs = [F.count(F.lit(1)).alias(count_name)]
    for m in measures:
        aggs.append(half_up_mean(F.sum(F.col(m).cast("long")), F.count(F.col(m))).alias(f"avg_{m}"))
    return df.groupBy(by.alias(by_name)).agg(*aggs)
