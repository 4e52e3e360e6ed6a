"""Physical plans: no Python UDFs, no shuffle in row-wise cleaning, one scan per fused
report, and the extract scan reads only the columns a job needs."""

from wardstat.plans import analysis, common, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_row_wise(spark, sf):
    plan = _plan(common.wide(spark, sf))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_quality_report_scans_once(spark, sf):
    plan = _plan(quality.raw_quality_report(spark, sf))
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1
    assert "Python" not in plan


def test_flagship_prunes_columns(spark, sf):
    plan = _plan(analysis.readmission_rate_by_diagnosis(spark, sf))
    assert "medical_specialty" not in plan and "metformin" not in plan
    assert "Python" not in plan


LAZY_JOBS = [
    analysis.readmission_rate_by_diagnosis, analysis.readmission_analysis_report, analysis.readmission_rate_cube,
    analysis.means_by_outcome, analysis.rate_series, analysis.rate_by_specialty_group,
    analysis.rate_by_discharge_disposition, analysis.rate_by_admission_source,
    analysis.diagnosis_groups_all_positions, analysis.drug_status_rates, analysis.outcome_correlation,
    analysis.box_stats, analysis.approx_measure_quantiles,
    quality.approx_column_profile, quality.profile_drift, quality.missing_columns_ranked, quality.unpivot_cells,
    quality.normalize_null_tokens, quality.table_shape, quality.key_summary, quality.value_counts,
    quality.encounters_per_patient, quality.numeric_ranges, quality.raw_quality_report, quality.duplicate_keys,
    quality.identifier_leak_scan, quality.row_count_reconcile, quality.gender_domain, quality.target_domain_counts,
]


def test_no_python_evaluation_in_lazy_jobs(spark, small):
    from wardstat.plans import audit, codes, staging

    jobs = LAZY_JOBS + [audit.resent_encounter_changes, audit.late_row_report, codes.load_code_lookups,
                        codes.decode_encounter_codes, codes.unmapped_codes, codes.collapse_specialties,
                        staging.staging_rejections, staging.staging_rejection_summary, staging.preview_rows,
                        staging.age_distribution, staging.outcome_distribution, staging.stay_by_raw_outcome,
                        staging.inclusion_criteria, staging.column_profile_typed]
    for job in jobs:
        plan = _plan(job(spark, small))
        for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (job.__name__, node)


def test_per_patient_counts_pre_aggregate_before_patient_shuffle(spark, small):
    """A patient holding a large share of rows must be spread by encounter first: the plan
    aggregates by (patient, encounter) before any exchange on the patient alone."""
    plan = _plan(quality.encounters_per_patient(spark, small))
    lines = [ln.strip() for ln in plan.splitlines()]
    exchanges = [i for i, ln in enumerate(lines) if "Exchange hashpartitioning" in ln]
    patient_only = [i for i in exchanges if "encounter_id" not in lines[i]]
    both = [i for i in exchanges if "encounter_id" in lines[i] and "patient_nbr" in lines[i]]
    assert patient_only and both
    # Lines are printed top-down, so the (patient, encounter) exchange sits below the patient one.
    assert max(both) > min(patient_only)
    assert "Expand" not in plan
