"""Inputs shared by the jobs: the extract, its staged rows and the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.operators.cleaning import clean_narrow, clean_wide
from wardstat.operators.staging import stage
from wardstat.sources.tables import read_extract, read_table


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(read_extract(spark, data_dir))


def narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_narrow(staged(spark, data_dir))


def wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_wide(read_extract(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
