"""Readmission rates that follow the extract stream without reading earlier rows again.

The state store keeps what the versions of each encounter contribute: their landing time, diagnosis
group and whether the patient was readmitted. A newer version takes the old contribution back and
adds its own, so each micro-batch costs as much as the encounters it touches.
The totals of an epoch are those of the epoch before plus its changes, and a replayed epoch writes
the same totals again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.codes import binary_target, diagnosis_group
from wardstat.operators.rates import with_rate
from wardstat.operators.staging import REASONS, assess
from wardstat.operators.upsert import VERSION_KEY, keyed_versions
from wardstat.streaming.ingest import EPOCH, epoch_folder, use_rocksdb_state

GROUP, COUNTS = "primary_diagnosis_group", ["total_encounters", "readmitted_count"]


def contributions(source: DataFrame) -> DataFrame:
    """(key, landed, diagnosis, readmitted) of each delivered version; no diagnosis group means that it
    doesn't count, because it fails the staging checks or has no valid gender."""
    gender = F.col("gender")
    counts = (F.size(REASONS) == 0) & gender.isNotNull() & ~gender.isin(*presets.EXCLUDED_GENDERS)
    return assess(keyed_versions(source), unique_key=False).select(
        VERSION_KEY, F.unix_micros(presets.LOADED_AT_COLUMN).alias("landed"), F.when(counts, diagnosis_group(F.col("diag_1"))).alias("diagnosis"),
        F.when(counts, binary_target("readmitted", presets.READMITTED_30_DAY_LABELS)).cast("long").alias("readmitted"))


def contribution_changes(versions: DataFrame) -> DataFrame:
    """For each encounter that a micro-batch touches, what it contributed before, as negative counts, and
    what it contributes now. The current version is the one that landed last.

    The time of the micro-batch is one value for all its rows, so it tells the versions that have
    just arrived from those that were there before.
    """
    arrived = versions.withColumn("arrived", F.current_timestamp())
    known = arrived.groupBy(VERSION_KEY).agg(F.collect_set(F.struct("landed", "arrived", "diagnosis", "readmitted")).alias("known"))
    before = F.filter("known", lambda v: v["arrived"] != F.current_timestamp())
    count = lambda version, sign: F.struct(version["diagnosis"].alias(GROUP), F.lit(sign).cast("long").alias("total_encounters"),
                                           (version["readmitted"] * sign).alias("readmitted_count"))
    return known.select(F.inline(F.array(count(F.array_max(before), -1), count(F.array_max("known"), 1)))).where(F.col(GROUP).isNotNull())


def read_totals(spark: SparkSession, root: str, epoch: int | None = None) -> DataFrame:
    """The rates as of ``epoch``, the newest by default; copies of a replayed epoch are identical."""
    found = spark.read.parquet(os.path.join(root, "totals", "epoch-*" if epoch is None else f"epoch-{epoch:012d}-*"))
    newest = found.agg(F.max(EPOCH).alias(EPOCH))
    return found.join(F.broadcast(newest), EPOCH).drop(EPOCH).distinct()


def start_running_rates(source: DataFrame, root: str, once: bool = True):
    """Keep the readmission rate per diagnosis group current as rows of the extract arrive."""
    use_rocksdb_state(source.sparkSession)
    changes = contribution_changes(contributions(source))

    def publish(batch: DataFrame, epoch: int) -> None:
        if epoch:
            batch = batch.unionByName(read_totals(batch.sparkSession, root, epoch - 1).select(GROUP, *COUNTS))
        totals = batch.groupBy(GROUP).agg(*[F.sum(c).alias(c) for c in COUNTS]).where("total_encounters > 0")
        with_rate(totals).withColumn(EPOCH, F.lit(epoch).cast("long")).coalesce(1).write.parquet(
            epoch_folder(os.path.join(root, "totals"), epoch))

    writer = changes.writeStream.outputMode("update").option("checkpointLocation", os.path.join(root, "checkpoint")).foreachBatch(publish)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()
