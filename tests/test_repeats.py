"""Rows with a repeated key are found exactly, and rows with a key of their own stay where they are."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.operators.repeats import mark_repeats
from wardstat.plans import staging


def test_repeats_match_brute_force(spark):
    keys = [None, None, "a", "a", "b", "", *[str(i % 900) for i in range(1000)]]
    found = mark_repeats(spark.createDataFrame(list(enumerate(keys)), "id int, k string"), F.col("k"), "again").collect()
    times = Counter(keys)
    assert sorted((r["id"], r["again"]) for r in found) == [(i, k is not None and times[k] > 1) for i, k in enumerate(keys)]


def _shuffled(plan) -> int:
    """Bytes that the exchanges of an executed plan dealt out."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _shuffled(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _shuffled(plan.plan())
    own = plan.metrics().apply("dataSize").value() if name == "ShuffleExchangeExec" else 0
    return own + sum(_shuffled(plan.children().apply(i)) for i in range(plan.children().size()))


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory):
    """20,000 encounters made up for the test, every hundredth delivered twice."""
    root = str(tmp_path_factory.mktemp("extract"))
    texts = {c: F.lit("1") for c in presets.EXTRACT_TEXT_COLUMNS} | {
        "encounter_id": F.col("id").cast("string"), "patient_nbr": F.col("id").cast("string"), "gender": F.lit("Female"),
        "age": F.lit("[70-80)"), "diag_1": F.lit("428"), "readmitted": F.lit("NO")}
    ids = spark.range(20_000).union(spark.range(0, 20_000, 100))
    ids.select(*[v.alias(c) for c, v in texts.items()], F.lit(20260105).alias("load_batch"),
               F.lit("2026-01-05").cast("timestamp").alias("loaded_at")).write.parquet(f"{root}/encounter_extract.parquet")
    return root


@pytest.mark.parametrize("job", [staging.staging_rejections, staging.age_distribution], ids=lambda job: job.__name__)
def test_only_keys_are_shuffled(spark, extract, job):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more repeated keys than Spark would broadcast
    try:
        result = job(spark, extract)
        assert result.collect()
        assert _shuffled(result._jdf.queryExecution().executedPlan()) < 100 * 20_200
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
