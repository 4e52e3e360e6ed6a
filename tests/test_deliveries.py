"""Jobs over deliveries, the comparison of the clean tables, the shareable copy and the reports of
the fitted models, against brute force over the same rows."""

import pytest
from pyspark.sql import functions as F

from wardstat.operators.cleaning import clean_narrow
from wardstat.operators.compare import differences
from wardstat.operators.upsert import keyed_versions, latest_versions, staged_current
from wardstat.plans import cleaning, common, deliveries, models


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_rate_history_equals_a_fresh_load_of_the_first_batches(spark, folder, request):
    raw = common.extract(spark, request.getfixturevalue(folder)).persist()
    history = {r[0]: tuple(r)[1:] for r in deliveries.rate_history(raw).collect()}
    batches = sorted(r[0] for r in raw.select("load_batch").distinct().collect() if r[0] is not None)
    assert sorted(history) == batches
    for batch in {*batches[:3], *batches[::max(1, len(batches) // 5)], batches[-1]}:
        state = staged_current(latest_versions(keyed_versions(raw.where(F.col("load_batch") <= batch))))
        rows = clean_narrow(state).agg(F.count("*"), F.coalesce(F.sum("readmitted_flag_binary"), F.lit(0))).first()
        assert history[batch][:2] == tuple(rows)
        assert history[batch][2] == (pytest.approx(100 * rows[1] / rows[0], abs=0.0051) if rows[0] else None)


def test_newest_batches_hold_a_fifth_at_most(spark):
    rows = spark.createDataFrame([(b,) for b, n in ((1, 5), (2, 3), (3, 1), (4, 1)) for _ in range(n)], "load_batch int")
    marked = {tuple(r) for r in deliveries.mark_newest(rows).distinct().collect()}
    assert marked == {(1, False), (2, False), (3, True), (4, True)}


def test_outcomes_of_new_rows_do_not_change_their_scores(spark, small, tmp_path):
    scored = deliveries.score_new_deliveries(spark, small)
    got = {r["encounter_id"]: r["probability"] for r in scored.collect()}
    new = [r[0] for r in scored.select("load_batch").distinct().collect()]
    assert got and list(got.values()) == sorted(got.values(), reverse=True)
    other = F.when(F.col("readmitted") == "<30", "NO").when(F.col("readmitted") == "NO", "<30").otherwise(F.col("readmitted"))
    swapped = F.when(F.col("load_batch").isin(new), other).otherwise(F.col("readmitted"))
    common.extract(spark, small).withColumn("readmitted", swapped).write.parquet(f"{tmp_path}/encounter_extract.parquet")
    again = {r["encounter_id"]: r["probability"] for r in deliveries.score_new_deliveries(spark, str(tmp_path)).collect()}
    assert again == pytest.approx(got, rel=1e-3)


def test_differences_of_two_tables(spark):
    left = spark.createDataFrame([(1, "a", 5), (2, "b", None), (3, "c", 1), (None, "x", 1)], "id long, s string, n int")
    right = spark.createDataFrame([(" 1", "A", 5), ("2", "b", 0), ("4", "d", 1), ("4", "e", 2), ("x", "y", 1)], "id string, s string, m int")
    found = differences(left, right, "id", F.col("id").try_cast("long"), {"s": "s", "n": "m"})
    assert sorted(map(tuple, found.collect())) == [
        (1, "s", "a", "A"), (2, "n", None, "0"), (3, "presence", "present", "absent"), (4, "presence", "absent", "present")]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_clean_tables_compared(spark, folder, request):
    data = request.getfixturevalue(folder)
    found = cleaning.compare_clean_tables(spark, data).toPandas()
    assert not found.duplicated(["encounter_id", "field"]).any()
    narrow = {r[0] for r in common.narrow(spark, data).select("encounter_id").collect()}
    wide = {r[0] for r in common.wide(spark, data).select(F.col("encounter_id").try_cast("long")).collect()} - {None}
    assert set(found.loc[found.field == "presence", "encounter_id"]) == narrow ^ wide


def test_reports_of_the_fitted_models(spark, small, monkeypatch):
    scored = models.score_test_rows(spark, small).checkpoint()
    monkeypatch.setattr(models, "score_test_rows", lambda *_: scored)
    rows = scored.toPandas()
    curves = models.model_threshold_curves(spark, small).toPandas()
    reports = models.model_classification_reports(spark, small).toPandas()
    for name, own in rows.groupby("model"):
        actual = own["readmitted_flag_binary"]
        curve = curves[curves["model"] == name].sort_values("threshold", ascending=False)
        assert len(curve) == own["probability"].nunique() + 1
        for point in curve.itertuples():
            above = actual[own["probability"] >= point.threshold]
            assert (point.true_positives, point.false_positives) == ((above == 1).sum(), (above == 0).sum())
        assert curve["tpr"].iloc[-1] == curve["fpr"].iloc[-1] == 1
        report = reports[reports["model"] == name].set_index("label")
        assert len(report) == 5 and report.loc["accuracy", "f1"] == pytest.approx((actual == own["predicted"]).mean())
        for a in (0, 1):
            for p in (0, 1):
                assert report.loc[str(a), f"predicted_{p}"] == ((actual == a) & (own["predicted"] == p)).sum()
