"""Cleaning jobs: the narrow analysis table (published as a view), the wide table (written
as CSV) and sparse-column dropping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.functions.numbers import parse_integer
from wardstat.operators.cleaning import drop_sparse_columns as drop_sparse
from wardstat.operators.compare import differences
from wardstat.plans import common
from wardstat.session import run_dir
from wardstat.sources.catalog import publish_csv_table, publish_view

CLEAN_VIEW = "v_clean_patient_data"
CLEAN_SCHEMA, WIDE_TABLE = "clean", "clean_encounters_wide"


def build_clean_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13-column clean table from staged rows, published as a SQL view."""
    return publish_view(common.narrow(spark, data_dir), CLEAN_VIEW)


def build_clean_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw column, invalid rows dropped, measures filled, clean gender, target and
    diagnosis group; written as headed CSV. The catalog table ``clean.clean_encounters_wide``
    then reads the new files instead of the last run's. A missing input raises."""
    df = common.wide(spark, data_dir)
    publish_csv_table(df, run_dir(spark, "clean-wide"), CLEAN_SCHEMA, WIDE_TABLE)
    return df


#: Columns of the narrow clean table and the wide table's columns that should agree with them.
COMPARED = {
    "gender_clean": "gender_clean", "length_of_stay": "time_in_hospital", "num_lab_procedures": "num_lab_procedures",
    "num_medications": "num_medications", "number_emergency_visits": "number_emergency",
    "number_inpatient_visits": "number_inpatient", "readmitted_flag_binary": "readmitted_binary",
    "primary_diagnosis_group": "primary_diagnosis_group",
}


def compare_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encounters that only one of the clean tables holds, and values on which the two disagree."""
    return differences(common.narrow(spark, data_dir), common.wide(spark, data_dir), "encounter_id",
                       parse_integer("encounter_id", "long"), COMPARED, ("narrow_value", "wide_value"))


def drop_sparse_columns(spark: SparkSession, data_dir: str, max_missing_pct: float = 90.0) -> DataFrame:
    """The extract without columns whose missing share ('?' or null) exceeds the limit."""
    return drop_sparse(common.extract(spark, data_dir), max_missing_pct)
