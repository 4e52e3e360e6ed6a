"""Delivery audits: re-sent versions of an encounter and rows that landed late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.session import work_dir


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def batch_date(batch: Column) -> Column:
    """A yyyymmdd batch number as a date; null (never an error) when it is not a valid day.
    Parsing and the conversion back to a date use the same zone, so the day is exact."""
    return F.to_date(F.try_to_timestamp(batch.cast("string"), F.lit("yyyyMMdd")))


def late_rows(df: DataFrame, batch: str = "load_batch", loaded_at: str = "loaded_at") -> DataFrame:
    """Per batch: rows, rows landing after the batch day, the largest delay in days (0 when
    none is late) and the first and last landing time. One partial aggregate per batch."""
    days = F.datediff(utc_date(F.col(loaded_at)), batch_date(F.col(batch)))
    late = days > 0
    return df.groupBy(batch).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, days)), F.lit(0)).cast("int").alias("max_days_late"),
        F.min(loaded_at).alias("first_loaded_at"),
        F.max(loaded_at).alias("last_loaded_at"),
    )


def with_previous(df: DataFrame, key: str, order: str, payload: Sequence[str], prev: str = "__prev",
                  num_partitions: int | None = None) -> DataFrame:
    """Attach to every row the previous row of the same ``key`` in ``order`` (as a struct
    of ``order`` and ``payload``, null for a key's first row). (key, order) must be unique.

    Rows are range-partitioned on (key, order), so a key with very many rows spreads over
    tasks. A window inside each partition pairs neighbours, and a partition's first row takes
    the last row of the preceding non-empty partition when the key continues across the
    boundary (a table of one row per partition).
    """
    row = F.struct(F.col(order).alias("__o"), *[F.col(f"`{c}`") for c in payload])
    work_dir(df.sparkSession)
    n = num_partitions or max(df.sparkSession.sparkContext.defaultParallelism,
                              int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Range boundaries come from a sample, so both uses below must read the same stored partitions.
    ranged = df.repartitionByRange(n, key, order).withColumn("__pid", F.spark_partition_id()).checkpoint(eager=True)
    inside = Window.partitionBy("__pid").orderBy(key, order)
    before = F.lag(F.struct(F.col(key).alias("__k"), row.alias("__r"))).over(inside)
    within = ranged.withColumn(prev, before).withColumn(
        prev, F.when(F.col(f"{prev}.__k") == F.col(key), F.col(f"{prev}.__r")))
    lasts = ranged.groupBy("__pid").agg(
        F.max_by(F.struct(F.col(key).alias("__k"), row.alias("__r")), F.struct(F.col(key), F.col(order))).alias("__last"))
    carry = lasts.select("__pid", F.lag("__last").over(Window.orderBy("__pid")).alias("__carry"))
    joined = within.join(F.broadcast(carry), "__pid", "left")
    from_boundary = F.when(F.col("__carry.__k") == F.col(key), F.col("__carry.__r"))
    return joined.withColumn(prev, F.coalesce(F.col(prev), from_boundary)).drop("__pid", "__carry")


def version_changes(df: DataFrame, key: str, version: str, columns: Sequence[str]) -> DataFrame:
    """For consecutive versions of each key (distinct ``version`` values in order), one row
    per column whose value differs: key, column_name, old_value, new_value and both
    version stamps. Identical repeats and unchanged columns produce nothing.

    Copies of one version are removed first with a partial aggregate, so repeats never
    reach the ordering step; consecutive versions are paired by :func:`with_previous`, so
    no key is confined to one task however many versions it has.
    """
    # Few keys have more than one version; only their wide rows are shuffled.
    resent = (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.min(version).alias("__first"), F.max(version).alias("__last"))
              .where("__first < __last").select(key))
    versions = (df.join(resent, key, "left_semi")
                .groupBy(key, version)
                .agg(*[F.first(F.col(f"`{c}`"), ignorenulls=False).alias(c) for c in columns]))
    paired = with_previous(versions, key, version, columns).where(F.col("__prev").isNotNull())
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"`{c}`").eqNullSafe(F.col("__prev")[c]),
               F.struct(F.lit(c).alias("column_name"),
                        F.col("__prev")[c].cast("string").alias("old_value"),
                        F.col(f"`{c}`").cast("string").alias("new_value")))
        for c in columns]))
    return paired.select(
        key, F.col("__prev.__o").alias("old_loaded_at"), F.col(version).alias("new_loaded_at"),
        F.inline(diffs),
    ).select(key, "column_name", "old_value", "new_value", "old_loaded_at", "new_loaded_at")
