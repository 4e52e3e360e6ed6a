"""Rates with a statement of how far they can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.modeling.shrinkage import with_expected_rate
from wardstat.operators.bootstrap import rate_intervals
from wardstat.operators.rates import outcome_rate, report_entries
from wardstat.plans import common
from wardstat.plans.analysis import analysis_report, report_dimensions
from wardstat.session import work_dir

TARGET = presets.LABEL_COLUMN


def rate_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis report with a 95% interval around each rate. A patient's encounters resemble each
    other, so whole patients are resampled, not encounters. Empty input: null ends."""
    work_dir(spark)
    clean = common.narrow(spark, data_dir).checkpoint(eager=True)
    entries = clean.select("patient_id", TARGET, F.inline(report_entries(report_dimensions())))
    ends = rate_intervals(entries, "patient_id", TARGET).select(
        F.col("report").alias("r"), F.col("group_value").alias("g"), "low", "high")
    return analysis_report(clean).join(
        ends, (F.col("report") == F.col("r")) & F.col("group_value").eqNullSafe(F.col("g")), "left").drop("r", "g")


def rate_by_diagnosis_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per diagnosis code with the rate to expect of it, highest expectation first.
    A code seen once and readmitted once doesn't top the list: its expected rate stays near the common one."""
    work_dir(spark)
    codes = outcome_rate(common.narrow(spark, data_dir), TARGET, ["primary_diag_code"]).checkpoint(eager=True)
    return with_expected_rate(codes, "total_encounters", "readmitted_count").orderBy(F.desc("expected_rate"), "primary_diag_code")
