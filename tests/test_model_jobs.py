"""Model jobs on real rows: exact split sizes, held-out quality, determinism, and the
agreement of layout, scaling, encoding and importances."""

import math

import pytest
from pyspark.sql import functions as F
from wardstat.plans import common, models


@pytest.fixture(scope="module")
def narrow_counts(spark, small):
    rows = common.narrow(spark, small).groupBy("readmitted_flag_binary").count().collect()
    return {r[0]: r[1] for r in rows}


def test_layout_scaling_and_encoding_agree(spark, small):
    layout = models.feature_layout(spark, small).orderBy("position").collect()
    names = [r["feature"] for r in layout]
    assert names[:5] == ["length_of_stay", "num_lab_procedures", "num_medications",
                         "number_emergency_visits", "number_inpatient_visits"]
    cat = [r for r in layout if r["block"] == "categorical"]
    for col in ("age_group", "gender_clean", "admission_type_clean", "primary_diagnosis_group"):
        values = [r["feature"][len(col) + 1:] for r in cat if r["source_column"] == col]
        assert values == sorted(values)
    scaled = models.standard_scale(spark, small)
    train = scaled.where(F.col("split") == "train")
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in names[:5]],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in names[:5]]).first()
    for c in names[:5]:
        assert abs(stats[f"m_{c}"]) < 1e-9
        assert stats[f"s_{c}"] == pytest.approx(1.0, abs=1e-9) or stats[f"s_{c}"] == 0
    hot = models.one_hot_encode(spark, small)
    assert sorted(r[0] for r in hot.select("feature").distinct().collect()) == sorted(r["feature"] for r in cat)
    per_row = hot.where(F.col("split") == "train").groupBy("encounter_id").agg(F.sum("indicator").alias("k"))
    assert per_row.where(F.col("k") != 4).count() == 0


def test_models_beat_chance_and_forest_is_repeatable(spark, small):
    cmp = {r["model"]: r for r in models.train_readmission_models(spark, small).collect()}
    assert set(cmp) == {"logistic_regression", "random_forest"}
    for r in cmp.values():
        assert r["roc_auc"] > 0.5
        assert r["test_rows"] > 0 and r["train_rows"] > 3 * r["test_rows"]
    imp = models.feature_importance(spark, small).collect()
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)
    assert [r["rank"] for r in imp] == list(range(1, len(imp) + 1))
    again = models.feature_importance(spark, small).collect()
    assert [(r["feature"], r["importance"]) for r in imp] == [(r["feature"], r["importance"]) for r in again]
    top = models.top_features(spark, small).collect()
    assert [(r["feature"], r["importance"]) for r in top] == [(r["feature"], r["importance"]) for r in imp[:10]]


def test_scored_rows_are_test_rows(spark, small):
    scored = models.score_test_rows(spark, small)
    split = models.stratified_split_job(spark, small)
    test_ids = split.where(F.col("split") == "test").select("encounter_id")
    assert scored.select("encounter_id").distinct().exceptAll(test_ids).count() == 0
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert scored.where(F.col("predicted") != F.when(F.col("probability") > 0.5, 1).otherwise(0)).count() == 0
    assert scored.count() == 2 * test_ids.count()


def test_boosted_trees_beat_chance(spark, small):
    r = models.boosted_trees_job(spark, small).first()
    assert r["test_auc"] > 0.5
