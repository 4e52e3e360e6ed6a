"""The range-partitioned previous-row operator against a plain per-key window, with one
key holding most rows so that it spans many partitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardstat.operators.audit import with_previous


def test_previous_row_across_partitions(spark):
    # Made-up rows: key 'hot' holds 600 of 700 versions.
    rows = [("hot", i, f"v{i % 7}") for i in range(600)] + [(f"k{j}", i, f"w{i}") for j in range(50) for i in range(2)]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = with_previous(df, "k", "t", ["v"], num_partitions=16).select(
        "k", "t", F.col("__prev.__o").alias("pt"), F.col("__prev.v").alias("pv"))
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("t").over(w).alias("pt"), F.lag("v").over(w).alias("pv"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert df.repartitionByRange(16, "k", "t").where(F.col("k") == "hot").select(
        F.spark_partition_id()).distinct().count() > 1


def test_previous_row_of_small_keys(spark):
    rows = [(f"k{j}", i, f"w{i}") for j in range(30) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = with_previous(df, "k", "t", ["v"]).select("k", "t", F.col("__prev.__o").alias("pt"))
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("t").over(w).alias("pt"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
