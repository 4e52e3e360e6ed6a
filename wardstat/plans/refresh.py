"""The scheduled refresh: every stage from the landing extract to the readmission report in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.checks import enforce_gates
from wardstat.operators.cleaning import clean_narrow
from wardstat.plans import common
from wardstat.plans.analysis import analysis_report
from wardstat.plans.quality import clean_checks, landing_profile, raw_checks
from wardstat.plans.staging import refresh_staging
from wardstat.session import run_dir
from wardstat.sources.catalog import publish_table

REPORTS_SCHEMA = "readmission_reports"
LOG = "position int, stage string, rows_in long, rows_out long, failed_checks long"


def refresh_reports(spark: SparkSession, raw: DataFrame, root: str, schema: str = REPORTS_SCHEMA) -> DataFrame:
    """Stage, profile, check, clean, validate and analyse ``raw``; return what each stage did.

    Each stage publishes its result as a table, which replaces that of the last run, and later
    stages read the published tables. Failed checks of the raw data are only reported. A failed gate
    check of the clean table raises ``ValidationError`` once the validation report is published, so
    that the readmission report of the last good run stays.
    """
    log = []

    def publish(stage: str, rows_in: int, result: DataFrame, table: str, has_checks: bool = False) -> DataFrame:
        written = publish_table(spark, result, root, schema, table)
        failed = written.where(~F.col("passed")).count() if has_checks else None
        log.append((len(log) + 1, stage, rows_in, written.count(), failed))
        return written

    raw_rows = raw.count()
    staging = refresh_staging(spark, raw, root)
    staged_rows = staging["staged_rows"]
    log.append((1, "stage_encounters", raw_rows, staged_rows, None))
    publish("profile_landing_table", raw_rows, landing_profile(raw), "column_profile")
    publish("raw_quality_report", raw_rows, raw_checks(raw), "raw_quality", has_checks=True)
    clean = publish("build_clean_narrow", staged_rows, clean_narrow(staging["staged"]), "clean_encounters")
    clean_rows = log[-1][3]
    enforce_gates(publish("validate_clean_table", clean_rows, clean_checks(clean, raw_rows), "validation", has_checks=True))
    publish("readmission_analysis_report", clean_rows, analysis_report(clean), "readmission_rates")
    return publish_table(spark, spark.createDataFrame(log, LOG).coalesce(1), root, schema, "refresh_log")


def refresh_readmission_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole refresh of all readmission reports; one row per stage."""
    return refresh_reports(spark, common.extract(spark, data_dir), run_dir(spark, "refresh"))
