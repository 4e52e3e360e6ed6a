"""Staging jobs: the typed staging table, its quarantine, and summaries of staged rows."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.numbers import half_up_mean
from wardstat.operators import checks, profiling
from wardstat.operators.staging import REASONS as REASONS_COLUMN
from wardstat.operators.staging import accepted_rows, assess, rejected_rows
from wardstat.plans import common
from wardstat.session import run_dir
from wardstat.sources.catalog import publish_table

STAGING_SCHEMA = "staging"
log = logging.getLogger(__name__)


def refresh_staging(spark: SparkSession, raw: DataFrame, root: str, schema: str = STAGING_SCHEMA,
                    table: str = "raw_clinical_records", quarantine: str = "rejected_clinical_records") -> dict:
    """Full refresh of the staged table and its quarantine under ``root``.

    Creates the schema when missing, replaces both tables in full and returns the row
    counts (read from the written files, so they are what readers will see).
    """
    # Both tables come from one assessment; keep it for the second write instead of
    # scanning and checking the extract twice.
    needed = [*dict.fromkeys(r for _, r, _, _ in presets.STAGED_LAYOUT), presets.BATCH_COLUMN,
              presets.LOADED_AT_COLUMN]
    assessed = assess(raw.select(*needed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staged = publish_table(spark, accepted_rows(assessed), root, schema, table)
        rejected = publish_table(spark, rejected_rows(assessed), root, schema, quarantine)
    finally:
        assessed.unpersist()
    counts = {"staged_rows": staged.count(), "rejected_rows": rejected.count()}
    log.info("staged %(staged_rows)d rows into %(table)s; %(rejected_rows)d rows quarantined",
             {**counts, "table": f"{schema}.{table}"})
    return {"staged": staged, "rejected": rejected, **counts}


def stage_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the typed staging table from the extract; returns the staged table."""
    result = refresh_staging(spark, common.extract(spark, data_dir), run_dir(spark, "staging"))
    return result["staged"]


def staging_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row staging refuses, with the sorted list of reasons."""
    return rejected_rows(assess(common.extract(spark, data_dir)))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five staged encounters with the smallest keys (a top-k, not a full sort)."""
    return common.staged(spark, data_dir).orderBy("encounter_id").limit(5)


def column_profile_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the staged table on native values: only true nulls are missing and null
    counts as one more distinct value; schema order."""
    prof = profiling.profile(common.staged(spark, data_dir), tokens=(), count_null_as_value=True)
    return prof.orderBy("position")


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged encounters per raw age text with their share of all staged rows."""
    return profiling.distribution(common.staged(spark, data_dir), "age")


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged encounters per raw readmission label with their share of all staged rows."""
    return profiling.distribution(common.staged(spark, data_dir), "readmitted_flag", order=False)


def stay_by_raw_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean length of stay (half up, 2 places) per raw readmission label."""
    df = common.staged(spark, data_dir)
    return df.groupBy("readmitted_flag").agg(
        F.count(F.lit(1)).alias("encounters"),
        half_up_mean(F.sum(F.col("length_of_stay").cast("long")), F.count("length_of_stay")).alias("avg_length_of_stay"))


def inclusion_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged encounters meeting each study eligibility criterion and all together."""
    df = common.staged(spark, data_dir)
    code = F.col("primary_diagnosis_code")
    return checks.criteria_counts(df, [
        ("stay_1_to_14", F.col("length_of_stay").between(1, 14)),
        ("valid_primary_diagnosis", code.isNotNull() & ~code.isin("", "?")),
        ("has_medication", F.col("num_medications") >= 1),
    ])


def staging_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused extract rows per delivery batch and reason code (a row with several reasons
    counts under each), for following data quality batch by batch."""
    rejected = rejected_rows(assess(common.extract(spark, data_dir)))
    return (rejected.select(presets.BATCH_COLUMN, F.explode(REASONS_COLUMN).alias("reason"))
            .groupBy(presets.BATCH_COLUMN, "reason").agg(F.count(F.lit(1)).alias("rows")))
