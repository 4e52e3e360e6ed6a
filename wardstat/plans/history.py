"""Every delivered version of each encounter with the time span in which it was current.

The state folder only ever gains versions; spans are worked out on reading. So deliveries may arrive in
any order, or twice: a late older version simply falls between its neighbours.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.operators.audit import with_previous
from wardstat.operators.staging import REASONS, accepted_rows, assess, rejected_rows
from wardstat.operators.upsert import STATE_COLUMNS, VERSION_KEY, keyed_versions
from wardstat.plans import common
from wardstat.plans.incremental import commit, committed, delivered
from wardstat.session import run_dir

LOADED_AT = presets.LOADED_AT_COLUMN


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per encounter and ``loaded_at``; of rows that spell a value differently, always the same one."""
    return versions.groupBy(VERSION_KEY, LOADED_AT).agg(F.min(F.struct(*STATE_COLUMNS)).alias("v")).select(VERSION_KEY, "v.*")


def add_deliveries(spark: SparkSession, raw: DataFrame, root: str) -> None:
    """Store the versions of those batches of ``raw`` that the history under ``root`` lacks, or has in part."""
    known = {b for c in committed(spark, root) for b in c.batches}
    new = [b for b in delivered(raw) if b not in known]
    if new:
        rows = raw.where(F.col(presets.BATCH_COLUMN).isin([b.batch for b in new]))
        commit(spark, root, distinct_versions(keyed_versions(rows)), new)


def version_spans(spark: SparkSession, root: str) -> DataFrame | None:
    """Every stored version, checked as in staging, with ``valid_from`` and ``valid_to``. A version ends when
    the next one lands, even if that one is refused. None before the first delivery."""
    commits = committed(spark, root)
    if not commits:
        return None
    versions = distinct_versions(spark.read.parquet(*[c.folder for c in commits]))
    latest_first = versions.withColumn("newness", -F.unix_micros(LOADED_AT))
    spans = with_previous(latest_first, VERSION_KEY, "newness", [], prev="next").select(
        *STATE_COLUMNS, F.col(LOADED_AT).alias("valid_from"), F.timestamp_micros(-F.col("next.__o")).alias("valid_to"))
    return assess(spans, unique_key=False)


def encounter_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """All versions of all encounters with their time spans, merged into the history under ``state_dir`` (a new
    folder by default). Rows with ``valid_from`` <= t < ``valid_to`` (null: no end) are the staged table as of t.
    Refused versions go to a quarantine table beside it."""
    root = state_dir or run_dir(spark, "history")
    raw = common.extract(spark, data_dir)
    add_deliveries(spark, raw, root)
    assessed = version_spans(spark, root)
    if assessed is None:
        nothing = raw.limit(0).withColumns({"valid_from": F.col(LOADED_AT), "valid_to": F.col(LOADED_AT)})
        assessed = assess(nothing, unique_key=False)
    rejected_rows(assessed.where(F.size(REASONS) > 0)).write.parquet(os.path.join(root, f"quarantine-{uuid.uuid4().hex[:8]}"))
    return accepted_rows(assessed, extra=[presets.BATCH_COLUMN, "valid_from", "valid_to"])
