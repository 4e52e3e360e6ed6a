"""Continuous ingest and monitoring of the landing extract with Structured Streaming.

Progress and operator state live in the query's checkpoint folder, so a stopped query
restarts where it left off. Sinks are append-only logs of per-epoch folders: a replayed
epoch writes an identical copy, and every reader collapses copies (latest version per key),
so replays neither lose nor double-count rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.numbers import parse_integer
from wardstat.operators.audit import batch_date, utc_date
from wardstat.operators.checks import integer_in_range_violation
from wardstat.operators.upsert import STATE_COLUMNS, VERSION_KEY, latest_versions
from wardstat.sources.tables import EXTRACT_SCHEMA

EPOCH = "__epoch"

# Keeps operator state in RocksDB on local disk rather than on the JVM heap, so the
# per-encounter state can grow with the table; state is still checkpointed with the query.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already names a provider."""
    current = spark.conf.get(_PROVIDER_KEY, None)
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if current in (None, "", default):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_extract_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing files at ``path`` (a folder, a glob or a single file) as an unbounded
    stream with the declared schema."""
    reader = spark.readStream.schema(EXTRACT_SCHEMA)
    if os.path.isfile(path):
        # The file source lists folders; a one-file glob lets it pick up a single file.
        path = path[:-1] + "[" + path[-1] + "]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def epoch_folder(base: str, epoch_id: int) -> str:
    return os.path.join(base, f"epoch-{epoch_id:012d}-{uuid.uuid4().hex[:8]}")


def _epoch_writer(log_dir: str):
    """foreachBatch sink: append the epoch's rows to the log."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn(EPOCH, F.lit(epoch_id).cast("long")).write.parquet(epoch_folder(log_dir, epoch_id))
    return write


def _run(query_df: DataFrame, log_dir: str, checkpoint: str, mode: str, once: bool):
    use_rocksdb_state(query_df.sparkSession)
    writer = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_epoch_writer(log_dir)))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_current_versions(spark: SparkSession, source: DataFrame, root: str, once: bool = True):
    """Keep the current version of every keyed encounter as rows arrive.

    A streaming ``max_by`` aggregate holds one row per encounter in the state store; in
    update mode each epoch emits the encounters it touched with their current version.
    A late or older version never wins over a newer one.
    """
    k = parse_integer(F.col(presets.KEY_COLUMN), "long")
    keyed = source.where(k.isNotNull()).select(k.alias(VERSION_KEY), *STATE_COLUMNS)
    return _run(latest_versions(keyed), os.path.join(root, "log"), os.path.join(root, "checkpoint"), "update", once)


def read_current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The current versions from the epoch log (copies of replayed epochs collapse)."""
    log = spark.read.parquet(os.path.join(root, "log", "epoch-*")).drop(EPOCH)
    return latest_versions(log)


def batch_quality(source: DataFrame) -> DataFrame:
    """Running check counts per delivery batch (a streaming or static frame)."""
    enc, pat, diag = F.col("encounter_id"), F.col("patient_nbr"), F.col("diag_1")
    late = utc_date(F.col("loaded_at")) > batch_date(F.col("load_batch"))
    lo, hi = presets.STAY_RANGE
    return source.groupBy("load_batch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(enc.isNull() | (enc == "?")).alias("null_encounters"),
        F.count_if(pat.isNull() | (pat == "?")).alias("missing_patients"),
        F.count_if(integer_in_range_violation(F.col("time_in_hospital"), lo, hi)).alias("invalid_stays"),
        F.count_if(diag.isNull() | diag.isin("", "?")).alias("missing_primary_diagnoses"),
        F.count_if(late).alias("late_rows"),
    )


def start_batch_quality(spark: SparkSession, source: DataFrame, root: str, once: bool = True):
    """Monitor check counts per delivery batch; state keeps the running totals."""
    return _run(batch_quality(source), os.path.join(root, "log"), os.path.join(root, "checkpoint"),
                "update", once)


def read_batch_quality(spark: SparkSession, root: str) -> DataFrame:
    """The latest running totals per batch: the row of the highest epoch."""
    log = spark.read.parquet(os.path.join(root, "log", "epoch-*"))
    cols = [c for c in log.columns if c not in ("load_batch", EPOCH)]
    latest = log.groupBy("load_batch").agg(F.max_by(F.struct(*cols), F.col(EPOCH)).alias("__s"))
    return latest.select("load_batch", "__s.*")
