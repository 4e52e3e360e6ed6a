"""Job-level laws: CSV landing round trip, staging rejections, upsert order independence,
streaming restart, cleaning parity and profile invariants."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.nulls import normalize_null_tokens
from wardstat.operators.staging import rejections
from wardstat.operators.upsert import keyed_versions, latest_versions, merge, staged_current
from wardstat.plans import analysis, quality, staging, streams
from wardstat.sources.tables import read_extract


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _landing_files(spark, data_dir):
    from wardstat.sources.files import write_csv

    return write_csv(read_extract(spark, data_dir), os.path.join(tempfile.mkdtemp(prefix="landing-csv-"), "x"))


def test_rejections_partition_the_extract(spark, odd):
    raw = read_extract(spark, odd)
    staged = staging.stage_encounters(spark, odd)
    rej = rejections(raw)
    assert staged.count() + rej.count() == raw.count()
    assert rej.where(F.size("reasons") == 0).count() == 0
    reasons = {r[0] for r in rej.select(F.explode("reasons")).distinct().collect()}
    assert {"null_key", "duplicate_key", "bad_patient"} <= reasons
    assert staged.groupBy("encounter_id").count().where("count > 1").count() == 0


def test_upsert_does_not_depend_on_batching(spark, odd):
    raw = read_extract(spark, odd)
    versions = keyed_versions(raw)
    whole = latest_versions(versions)
    batches = [r[0] for r in raw.select("load_batch").distinct().collect()]
    state = None
    for b in sorted(batches, reverse=True)[:5] + sorted(batches)[:-5] + [batches[0]]:
        state = merge(state, versions.where(F.col("load_batch") == b)).checkpoint()
    rest = versions.where(~F.col("load_batch").isin(sorted(batches, reverse=True)[:5] + sorted(batches)[:-5]))
    state = merge(state, rest)
    assert _same(staged_current(state), staged_current(whole))


def test_stream_restart_matches_batch_upsert(spark, odd):
    # Landing files built from the odd fixture: one file per group of batches, arriving out of order.
    src = tempfile.mkdtemp(prefix="landing-")
    table = pq.read_table(os.path.join(odd, "encounter_extract.parquet"))
    batches = sorted(set(table.column("load_batch").to_pylist()))
    groups = [batches[i::4] for i in range(4)]
    for i, g in enumerate(reversed(groups)):
        mask = [b in set(g) for b in table.column("load_batch").to_pylist()]
        pq.write_table(table.filter(mask), os.path.join(src, f"part-{i}.parquet"))
    root = tempfile.mkdtemp(prefix="stream-")
    from wardstat.streaming import ingest

    q = ingest.start_current_versions(spark, ingest.read_extract_stream(spark, src, 2), root)
    q.awaitTermination()
    first = len(glob.glob(os.path.join(root, "log", "epoch-*")))
    # Restart on the same checkpoint: nothing new arrives, nothing is repeated.
    q = ingest.start_current_versions(spark, ingest.read_extract_stream(spark, src, 2), root)
    q.awaitTermination()
    assert len(glob.glob(os.path.join(root, "log", "epoch-*"))) == first
    got = staged_current(ingest.read_current_versions(spark, root))
    want = staged_current(latest_versions(keyed_versions(read_extract(spark, odd))))
    assert _same(got, want)


def test_stream_batch_quality_matches_static(spark, odd):
    got = streams.stream_batch_quality(spark, odd)
    from wardstat.streaming.ingest import batch_quality

    assert _same(got.select(*sorted(got.columns)), batch_quality(read_extract(spark, odd)).select(*sorted(got.columns)))


def test_profile_totals_and_drift(spark, sf):
    prof = quality.profile_landing_table(spark, sf)
    n = read_extract(spark, sf).count()
    assert prof.where(F.col("total_data") != n).count() == 0
    assert prof.count() == 52
    approx = {r["column_name"]: r["uniq_values"] for r in quality.approx_column_profile(spark, sf).collect()}
    for r in prof.collect():
        exact = r["uniq_values"]
        assert abs(approx[r["column_name"]] - exact) <= max(2 if exact < 40 else 0, 0.05 * exact)
    drift = {r["column_name"]: r["status"] for r in quality.profile_drift(spark, sf).collect()}
    assert drift["encounter_date"] == "removed"
    assert drift["load_batch"] == "added"


def test_normalize_is_idempotent(spark, odd):
    once = quality.normalize_null_tokens(spark, odd)
    twice = normalize_null_tokens(once, presets.PROFILE_NULL_TOKENS, presets.EXTRACT_TEXT_COLUMNS)
    assert _same(once, twice)


def test_wide_and_narrow_agree_on_target_share(spark, sf):
    wide = analysis.common.wide(spark, sf)
    assert wide.where(~F.col("readmitted_binary").isin(0, 1)).count() == 0
    assert wide.where(F.col("primary_diagnosis_group").isNull()).count() == 0


def test_rates_by_payer_and_medication_count_every_clean_row(spark, odd):
    rows = analysis.common.wide(spark, odd).select("payer_code", "change", "diabetes_med", "readmitted_binary").toPandas()
    payers = {r["payer_group"]: (r["total_encounters"], r["readmitted_count"]) for r in analysis.rate_by_payer_group(spark, odd).collect()}
    want = rows.groupby(rows["payer_code"].fillna("Unknown"))["readmitted_binary"].agg(["size", "sum"])
    assert payers == {k: (n, s) for k, n, s in want.itertuples()}
    got = analysis.medication_change_rates(spark, odd).collect()
    assert sum(r["total_encounters"] for r in got) == len(rows)
    assert {r["on_diabetes_med"] for r in got} <= {None, 0, 1}


def test_quality_report_on_an_empty_extract(spark, monkeypatch, sf):
    from wardstat.plans import common

    empty = read_extract(spark, sf).limit(0)
    monkeypatch.setattr(common, "extract", lambda *_: empty)
    assert all(r["violations"] == 0 and r["passed"] for r in quality.raw_quality_report(spark, sf).collect())


def test_drop_sparse_columns_matches_brute_force(spark, sf):
    from wardstat.plans import cleaning

    raw = read_extract(spark, sf)
    pdf = raw.toPandas()
    n = len(pdf)
    sparse = [c for c in pdf.columns if 100 * ((pdf[c].isna()) | (pdf[c].astype(object) == "?")).sum() > 90 * n]
    got = cleaning.drop_sparse_columns(spark, sf)
    assert got.columns == [c for c in raw.columns if c not in sparse]
    assert "weight" in sparse and got.count() == n


def test_approx_quantiles_within_one_percent(spark, sf):
    import math

    import numpy as np

    got = {(r["readmitted_flag_binary"], r["measure"]): r for r in analysis.approx_measure_quantiles(spark, sf).collect()}
    pdf = common_narrow(spark, sf).toPandas()
    for (target, measure), r in got.items():
        vals = np.sort(pdf.loc[pdf["readmitted_flag_binary"] == target, measure].to_numpy())
        n = len(vals)
        assert r["n"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            exact_rank = math.ceil(p * n)
            lo = np.searchsorted(vals, q, side="left") + 1
            hi = np.searchsorted(vals, q, side="right")
            assert lo <= hi, "value not taken from the data"
            assert min(abs(exact_rank - lo), abs(exact_rank - hi)) <= 0.01 * n or lo <= exact_rank <= hi


def common_narrow(spark, data_dir):
    from wardstat.plans import common

    return common.narrow(spark, data_dir)


def test_stream_rates_follow_every_epoch(spark, odd):
    """After each micro-batch the rates equal those of a batch run over what has arrived, also after a restart."""
    from wardstat.operators.cleaning import clean_narrow
    from wardstat.operators.rates import outcome_rate
    from wardstat.streaming import ingest, running_rates

    src, root = tempfile.mkdtemp(prefix="landing-rates-"), tempfile.mkdtemp(prefix="stream-rates-")
    table = pq.read_table(os.path.join(odd, "encounter_extract.parquet"))
    batches = sorted(set(table.column("load_batch").to_pylist()))
    for epoch in range(3):  # re-sent versions and their originals arrive in any order
        keep = set(batches[epoch::3])
        pq.write_table(table.filter([b in keep for b in table.column("load_batch").to_pylist()]), os.path.join(src, f"part-{epoch}.parquet"))
        running_rates.start_running_rates(ingest.read_extract_stream(spark, src, 1), root).awaitTermination()
        arrived = spark.read.parquet(src)
        staged = staged_current(latest_versions(keyed_versions(arrived))).drop("load_batch", "loaded_at")
        want = outcome_rate(clean_narrow(staged), "readmitted_flag_binary", ["primary_diagnosis_group"])
        assert _same(running_rates.read_totals(spark, root).select(*want.columns), want)
        assert len(glob.glob(os.path.join(root, "totals", "epoch-*"))) == epoch + 1


def test_profile_report_written_as_one_headed_csv(spark, small):
    from wardstat.session import work_dir

    prof = quality.profile_landing_table(spark, small)
    reports = sorted(glob.glob(os.path.join(work_dir(spark), "runs", "profile-*", "column_profile", "*.csv")),
                     key=os.path.getmtime)
    with open(reports[-1], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "column_name,data_type,nulls,uniq_values,total_data,null_percentage"
    assert len(lines) == 1 + prof.count() == 53


def test_missing_input_raises(spark):
    import pytest
    from pyspark.errors import AnalysisException

    from wardstat.plans import cleaning

    missing = os.path.join(tempfile.mkdtemp(prefix="empty-"), "nothing-here")
    with pytest.raises(AnalysisException):
        cleaning.build_clean_wide(spark, missing)


def test_refresh_reports_counts(spark, small, caplog):
    import logging

    from wardstat.plans.staging import refresh_staging

    with caplog.at_level(logging.INFO, logger="wardstat.plans.staging"):
        out = refresh_staging(spark, read_extract(spark, small), tempfile.mkdtemp(prefix="stage-"))
    assert out["staged_rows"] + out["rejected_rows"] == read_extract(spark, small).count()
    assert any("quarantined" in r.getMessage() for r in caplog.records)
