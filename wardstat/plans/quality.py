"""Profiling and quality-check jobs over the landing extract and the clean table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.nulls import normalize_null_tokens as tokens_to_nulls
from wardstat.operators import checks, profiling
from wardstat.operators.cleaning import wide_keep_condition
from wardstat.operators.partitioning import spread
from wardstat.plans import common
from wardstat.session import run_dir
from wardstat.sources.files import write_csv

TOKENS = presets.PROFILE_NULL_TOKENS


def landing_profile(df: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    prof = profiling.profile(spread(df), tokens=TOKENS, approx_rsd=approx_rsd)
    return profiling.sparsest_first(prof.select(*profiling.PROFILE_COLUMNS))


def profile_landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every extract column, sparsest first, and save it as one headed CSV report."""
    prof = landing_profile(common.extract(spark, data_dir))
    # One row per column: the report is computed once, brought back, written and returned.
    report = spark.createDataFrame(prof.collect(), prof.schema)
    write_csv(report.coalesce(1), os.path.join(run_dir(spark, "profile"), "column_profile"))
    return report


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing profile with HyperLogLog++ distinct counts (1% relative deviation)."""
    return landing_profile(common.extract(spark, data_dir), approx_rsd=0.01)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current landing profile against the saved baseline profile, per column."""
    current = landing_profile(common.extract(spark, data_dir))
    baseline = common.table(spark, data_dir, "profile_baseline")
    return profiling.profile_drift(current, baseline)


def missing_columns_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing profile's columns with missing values, ranked sparsest first."""
    return profiling.missing_ranked(landing_profile(common.extract(spark, data_dir)))


def unpivot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (encounter_id, loaded_at, column_name, col_value) row per row and text column."""
    return profiling.cells(common.extract(spark, data_dir), presets.EXTRACT_TEXT_COLUMNS,
                           ids=["encounter_id", "loaded_at"])


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract with '?', 'None' and '' turned into nulls in every text column."""
    return tokens_to_nulls(common.extract(spark, data_dir), TOKENS, presets.EXTRACT_TEXT_COLUMNS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count (repeats included) and column count of the extract."""
    return profiling.table_shape(common.extract(spark, data_dir))


def key_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct patients and duplicate encounter keys of the extract."""
    return profiling.key_summary(common.extract(spark, data_dir), "encounter_id", "patient_nbr")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every raw value of age and of the readmission label."""
    return profiling.value_counts(common.extract(spark, data_dir), ["age", "readmitted"])


def encounters_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct encounters and rows per patient."""
    return profiling.per_entity(common.extract(spark, data_dir), "patient_nbr", "encounter_id")


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, mean and count of the integer values of each numeric measure."""
    return profiling.numeric_ranges(common.extract(spark, data_dir), presets.EXTRACT_MEASURES)


def raw_checks(raw: DataFrame) -> DataFrame:
    """Every raw-data check of the extract in one aggregate."""
    df = tokens_to_nulls(raw, presets.CLEANING_NULL_TOKENS, presets.EXTRACT_TEXT_COLUMNS)
    enc, pat, gender, diag1 = (F.col(c) for c in ("encounter_id", "patient_nbr", "gender", "diag_1"))
    patterns = dict(presets.IDENTIFIER_PATTERNS)
    lo, hi = presets.STAY_RANGE
    rules = [
        ("null_encounters", enc.isNull()),
        ("null_patients", pat.isNull()),
        ("rows_missing_any_key", enc.isNull() | pat.isNull()),
        ("invalid_stay", checks.integer_in_range_violation(F.col("time_in_hospital"), lo, hi)),
        ("invalid_gender", checks.missing_or_in(gender, [*presets.EXCLUDED_GENDERS, ""])),
        ("missing_primary_diagnosis", checks.missing_or_in(diag1, [""])),
        ("name_pattern_leaks", checks.whole_match(gender, patterns["name"])),
        ("ssn_pattern_leaks", checks.whole_match(diag1, patterns["ssn"])),
        ("zip_code_leaks", checks.whole_match(F.col("age"), patterns["zip"])),
    ]
    duplicates = ("duplicate_encounters",
                  F.count(F.lit(1)) - F.countDistinct(enc) - F.coalesce(F.max(F.when(enc.isNull(), 1).otherwise(0)), F.lit(0)))
    report = checks.run_checks(df, rules, extra=[duplicates])
    order = ["duplicate_encounters"] + [n for n, _ in rules]
    return report.orderBy(F.array_position(F.array(*[F.lit(n) for n in order]), F.col("check")))


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw-data check in one aggregate; reported, never raised."""
    return raw_checks(common.extract(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null encounter key delivered on more than one row, with its row count."""
    return checks.repeated_keys(common.extract(spark, data_dir), "encounter_id")


def identifier_leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier-shaped values (names, SSNs, postcodes) per text column, zeros included."""
    return checks.pattern_counts(common.extract(spark, data_dir), presets.EXTRACT_TEXT_COLUMNS,
                                 presets.IDENTIFIER_PATTERNS)


def clean_checks(clean: DataFrame, raw_rows: int) -> DataFrame:
    """Every check of the clean table, with the rows that cleaning dropped of ``raw_rows``."""
    g, t = F.col("gender_clean"), F.col("readmitted_flag_binary")
    rules = [
        ("invalid_gender", g == "Unknown/Invalid"),
        ("non_binary_target", t.isNull() | ~t.isin(0, 1)),
        ("null_gender", g.isNull()),
        ("null_diagnosis_group", F.col("primary_diagnosis_group").isNull()),
        ("null_age_group", F.col("age_group").isNull()),
        ("negative_measures", (F.col("length_of_stay") < 0) | (F.col("num_lab_procedures") < 0)
         | (F.col("num_medications") < 0)),
    ]
    dropped = ("dropped_rows", F.lit(raw_rows) - F.count(F.lit(1)))
    return checks.run_checks(clean, rules, extra=[dropped],
                             gates=["invalid_gender", "non_binary_target", "null_gender", "null_diagnosis_group"])


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_checks(common.narrow(spark, data_dir), common.extract(spark, data_dir).count())


def validate_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts and check the clean table's domains; raises when a gate fails,
    after the full report was produced."""
    return checks.enforce_gates(validation_report(spark, data_dir))


def row_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows, clean wide rows and their difference, from one scan: cleaning is a
    filter, so its row count is a conditional count over the extract."""
    df = common.extract(spark, data_dir)
    return df.agg(F.count(F.lit(1)).alias("raw_count"),
                  F.count_if(wide_keep_condition()).alias("clean_count")).withColumn(
        "dropped_count", F.col("raw_count") - F.col("clean_count"))


def gender_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clean gender values of the narrow table (a domain check after cleaning)."""
    return common.narrow(spark, data_dir).select("gender_clean").distinct()


def target_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value of the clean 30-day target with its row count."""
    return (common.narrow(spark, data_dir).groupBy("readmitted_flag_binary")
            .agg(F.count(F.lit(1)).alias("counts")))
