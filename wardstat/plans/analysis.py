"""Outcome analysis jobs: readmission rates, means and distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.codes import diagnosis_group, truthy_flag, visit_tier
from wardstat.operators import rates
from wardstat.operators.cleaning import specialty_group
from wardstat.operators.distribution import box_plot
from wardstat.plans import common
from wardstat.plans.codes import lookups
from wardstat.sources.lookups import decode_codes

TARGET = presets.LABEL_COLUMN


def readmission_rate_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which primary diagnosis groups have the highest 30-day readmission rate: raw extract
    → staged → clean → rate per group, highest first."""
    return rates.ranked_rates(common.narrow(spark, data_dir), TARGET, "primary_diagnosis_group")


def report_dimensions() -> list[tuple[str, Column]]:
    """The groupings of the analysis report."""
    return [("age_group", F.col("age_group")),
            ("primary_diagnosis_group", F.col("primary_diagnosis_group")),
            ("emergency_visit_tier", visit_tier("number_emergency_visits"))]


def analysis_report(clean: DataFrame) -> DataFrame:
    """Rate overall, per age group, per diagnosis group and per emergency-visit tier."""
    return rates.rate_report(clean, TARGET, report_dimensions())


def readmission_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate overall, per age group, per diagnosis group and per emergency-visit tier."""
    return analysis_report(common.narrow(spark, data_dir))


def readmission_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates for every combination of age group, gender and admission type with all
    subtotals and the grand total."""
    return rates.rate_cube(common.narrow(spark, data_dir), TARGET,
                           ["age_group", "gender_clean", "admission_type_clean"])


def means_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean stay, lab procedures and medications, readmitted or not."""
    df = common.narrow(spark, data_dir)
    status = F.when(F.col(TARGET) == 1, "Readmitted").otherwise("Not Readmitted")
    return rates.group_means(df, status, "readmission_status",
                             ["length_of_stay", "num_lab_procedures", "num_medications"])


def rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded readmission fractions per age group and per diagnosis group."""
    df = common.narrow(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("group_value"))
                      for d in ("age_group", "primary_diagnosis_group")])
    return (df.select(F.inline(pairs), TARGET)
            .groupBy("dimension", "group_value")
            .agg(F.count(F.lit(1)).alias("encounters"),
                 F.avg(F.col(TARGET).cast("double")).alias("readmission_fraction")))


def rate_by_specialty_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per broad specialty group of the wide clean rows."""
    df = specialty_group(common.wide(spark, data_dir).select("medical_specialty", "readmitted_binary"),
                         common.table(spark, data_dir, "specialty_groups"))
    return rates.ranked_rates(df, "readmitted_binary", "specialty_group")


def rate_by_payer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per payer code of the wide clean rows; a missing code is Unknown."""
    payer = F.coalesce(F.col("payer_code"), F.lit("Unknown")).alias("payer_group")
    return rates.outcome_rate(common.wide(spark, data_dir).select(payer, "readmitted_binary"), "readmitted_binary", ["payer_group"])


def medication_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate by medication change and by whether diabetes medication was prescribed."""
    prescribed = F.when(F.col("diabetes_med").isNotNull(), truthy_flag("diabetes_med")).alias("on_diabetes_med")
    df = common.wide(spark, data_dir).select("change", prescribed, "readmitted_binary")
    return rates.outcome_rate(df, "readmitted_binary", ["change", "on_diabetes_med"])


def rate_by_discharge_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per discharge disposition code with its description.

    The rates are aggregated first; only the (few) aggregated rows meet the lookup.
    """
    grouped = rates.outcome_rate(common.wide(spark, data_dir), "readmitted_binary", ["discharge_disposition_id"])
    decoded = decode_codes(grouped, lookups(spark, data_dir), {"discharge_disposition_id": "description"})
    return decoded.select("discharge_disposition_id", "description", "total_encounters",
                          "readmitted_count", "readmission_rate")


def diagnosis_groups_all_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per diagnosis group for diagnosis positions 1, 2 and 3."""
    df = common.wide(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(i).alias("position"), diagnosis_group(f"diag_{i}").alias("diagnosis_group"))
                      for i in (1, 2, 3)])
    return rates.outcome_rate(df.select(F.inline(pairs), "readmitted_binary"), "readmitted_binary",
                              ["position", "diagnosis_group"])


def drug_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per diabetes drug and prescription status (23 drugs, one scan)."""
    df = common.wide(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(d).alias("drug"), F.col(d).alias("status")) for d in presets.DRUG_COLUMNS])
    return rates.outcome_rate(df.select(F.inline(pairs), "readmitted_binary"), "readmitted_binary",
                              ["drug", "status"])


def outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric measure with the 30-day target, one aggregate;
    null when either side is constant."""
    df = common.narrow(spark, data_dir)
    t = F.col(TARGET).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop(t).alias("vt")]
    for i, m in enumerate(presets.NUMERIC_FEATURES):
        x = F.col(m).cast("double")
        aggs += [F.corr(x, t).alias(f"r{i}"), F.var_pop(x).alias(f"v{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(m).alias("feature"),
        F.when((F.col(f"v{i}") > 0) & (F.col("vt") > 0), F.col(f"r{i}")).alias("correlation"),
        F.col("n").alias("n")) for i, m in enumerate(presets.NUMERIC_FEATURES)])
    return one.select(F.inline(rows))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of prior emergency visits per target value.

    The values are reduced to a histogram (target, value, count) by a partial aggregate;
    exact interpolated quartiles come from ``percentile`` with the counts as frequencies,
    and the whiskers and outliers from one more pass over the histogram.
    """
    return box_plot(common.narrow(spark, data_dir), "number_emergency_visits", TARGET)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of each numeric measure per target value (mergeable sketches,
    rank error at most 1/10000 of n), with exact counts."""
    df = common.narrow(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
                      for m in presets.NUMERIC_FEATURES])
    long = df.select(TARGET, F.inline(pairs))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], 10000)
    return (long.groupBy(TARGET, "measure")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(TARGET, "measure", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                    F.col("q")[2].alias("q3")))


def rate_by_admission_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate per admission source code of the wide clean rows, with the code's
    description; aggregated first, so only the aggregated rows meet the lookup."""
    grouped = rates.outcome_rate(common.wide(spark, data_dir), "readmitted_binary", ["admission_source_id"])
    decoded = decode_codes(grouped, lookups(spark, data_dir), {"admission_source_id": "description"})
    return decoded.select("admission_source_id", "description", "total_encounters",
                          "readmitted_count", "readmission_rate")
