"""Distribution summaries computed from value histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def box_plot(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per group of ``by``: n, q1, median, q3 (linear interpolation at (n-1)p), whiskers at
    the furthest values within 1.5 IQR of the quartiles, and the outlier count.

    Works on the histogram (by, value, count), whose size is the number of distinct values
    per group, never the row count.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(by, value).agg(F.count(F.lit(1)).alias("__c"))
    quart = hist.groupBy(by).agg(
        F.sum("__c").alias("n"),
        F.expr(f"percentile(`{value}`, array(0.25, 0.5, 0.75), __c)").alias("__q"))
    quart = quart.select(by, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                         F.col("__q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    v = F.col(value).cast("double")
    joined = hist.join(quart, by)
    return joined.groupBy(by, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < lo) | (v > hi), F.col("__c"))), F.lit(0)).cast("long").alias("outliers"),
    ).select(by, F.col("n").cast("long").alias("n"), "q1", "median", "q3",
             "lower_whisker", "upper_whisker", "outliers")
