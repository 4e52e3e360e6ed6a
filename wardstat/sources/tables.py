"""Parquet tables of a data folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from wardstat import presets

# Declared schema of the landing extract: 50 text columns, the batch day and landing time.
EXTRACT_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in presets.EXTRACT_TEXT_COLUMNS]
    + [
        StructField(presets.BATCH_COLUMN, IntegerType(), True),
        StructField(presets.LOADED_AT_COLUMN, TimestampType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; a missing path raises instead of yielding an empty frame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing extract with its declared schema (no inference)."""
    return spark.read.schema(EXTRACT_SCHEMA).parquet(table_path(data_dir, "encounter_extract"))
