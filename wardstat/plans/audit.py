"""Delivery audit jobs over the landing extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat import presets
from wardstat.operators import audit
from wardstat.plans import common


def resent_encounter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-level changes between consecutive delivered versions of each encounter."""
    columns = [c for c in presets.EXTRACT_TEXT_COLUMNS if c != "encounter_id"]
    return audit.version_changes(common.extract(spark, data_dir), "encounter_id", "loaded_at", columns)


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: rows, late rows, largest delay and landing-time range."""
    return audit.late_rows(common.extract(spark, data_dir))
