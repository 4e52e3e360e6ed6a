"""Helpers that the corpus operators share: reading, text columns, stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wardstat.session import run_dir

#: White space between words, everywhere in this package: space, tab, line feed, VT, FF, CR.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Parts of an order, or of the unit interval, that are summed up on their own.
PARTS = 1024
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_of(docs: DataFrame) -> Column:
    """The text column; a null text counts as an empty one."""
    return F.coalesce(docs["text"], F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only, so that the result doesn't depend on locale or Unicode version."""
    return F.translate(text, UPPER, LOWER)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the session's shared folder and read it back.

    Cuts the lineage, computes ``df`` once for several consumers and survives lost executors.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt_anew(small: DataFrame) -> DataFrame:
    """Put an exchange of its own below a grouped table that is about to be joined.

    Adaptive execution splits the hot partitions of a join only where both sides are shuffled for
    that join. A side that is grouped by the join key would otherwise reuse the grouping's shuffle.
    """
    return small.hint("rebalance")


def before(rows: DataFrame, group: str, part: Column, order: list[Column | str], value: Column) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the group.

    ``part`` must not fall along the order. Each part is summed on its own and shifted by the sums
    of earlier parts, so that a group with a large share of all rows still spreads over many tasks.
    """
    names, rows = rows.columns, rows.withColumn("part", part).withColumn("value", value)
    upto = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = rows.groupBy(group, "part").agg(F.sum("value").alias("sum")).select(
        group, "part", F.coalesce(F.sum("sum").over(upto), F.lit(0)).alias("shift"))
    inside = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("inside", F.coalesce(F.sum("value").over(inside), F.lit(0))).join(
        shifts, [group, "part"]).select(*names, (F.col("inside") + F.col("shift")).alias("before"))
