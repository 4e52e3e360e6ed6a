"""Streaming jobs: each runs its stream over every landed file (available-now trigger)
with a durable checkpoint and returns the resulting table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.upsert import quarantined_current, staged_current
from wardstat.session import run_dir
from wardstat.sources.tables import table_path
from wardstat.streaming import ingest, running_rates


def stage_from_stream(spark: SparkSession, source_path: str, root: str) -> DataFrame:
    """Run the ingest stream over every landed file, write the quarantine of current
    versions that fail the staging checks, and return the staged current versions."""
    query = ingest.start_current_versions(spark, ingest.read_extract_stream(spark, source_path), root)
    query.awaitTermination()
    current = ingest.read_current_versions(spark, root)
    quarantined_current(current).write.parquet(os.path.join(root, f"quarantine-{uuid.uuid4().hex[:8]}"))
    return staged_current(current)


def stream_stage_encounters(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Continuous ingest: the staged table kept current from the extract stream."""
    return stage_from_stream(spark, table_path(data_dir, "encounter_extract"), state_dir or run_dir(spark, "stream-stage"))


def stream_rate_by_diagnosis(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Readmission rate per diagnosis group over the current version of each encounter, kept up to date
    with every micro-batch; returns the newest rates, highest first."""
    root = state_dir or run_dir(spark, "stream-rates")
    source = ingest.read_extract_stream(spark, table_path(data_dir, "encounter_extract"))
    running_rates.start_running_rates(source, root).awaitTermination()
    return running_rates.read_totals(spark, root).orderBy(
        F.col("readmission_rate").desc_nulls_last(), F.col("primary_diagnosis_group"))


def stream_batch_quality(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running data-quality counts per delivery batch from the extract stream."""
    root = state_dir or run_dir(spark, "stream-quality")
    source = ingest.read_extract_stream(spark, table_path(data_dir, "encounter_extract"))
    ingest.start_batch_quality(spark, source, root).awaitTermination()
    return ingest.read_batch_quality(spark, root)
