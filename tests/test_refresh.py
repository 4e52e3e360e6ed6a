"""The scheduled refresh against the single jobs it runs."""

import pytest
from wardstat.plans import analysis, cleaning, common, quality, refresh, staging


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_refresh_logs_what_the_single_jobs_give(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in refresh.refresh_readmission_reports(spark, data_dir).orderBy("position").collect()]
    jobs = [staging.stage_encounters, quality.profile_landing_table, quality.raw_quality_report,
            cleaning.build_clean_narrow, quality.validate_clean_table, analysis.readmission_analysis_report]
    results = [job(spark, data_dir) for job in jobs]
    out = [x.count() for x in results]
    rows_in = [common.extract(spark, data_dir).count()] * 3 + [out[0], out[3], out[3]]
    failed = [x.where("not passed").count() if "passed" in x.columns else None for x in results]
    assert got == [(i + 1, job.__name__, rows_in[i], out[i], failed[i]) for i, job in enumerate(jobs)]
    report = spark.table(f"{refresh.REPORTS_SCHEMA}.readmission_rates")
    assert report.exceptAll(results[5]).count() == 0 and report.count() == out[5]
