"""Does a treatment go with fewer readmissions? Comparison of patients who were equally likely to get it."""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.modeling.features import FeatureLayout, fit_layout
from wardstat.modeling.models import fit, logistic_regression
from wardstat.operators.cleaning import clean_narrow
from wardstat.operators.matching import matched_pairs
from wardstat.operators.staging import accepted_rows, assess
from wardstat.plans import common
from wardstat.plans.models import KEY, LABEL, training_rows
from wardstat.session import run_dir, work_dir

#: Largest difference of scores in a pair, in standard deviations of all scores.
CALIPER = 0.2
PAIRS = ("treated_encounter_id long, control_encounter_id long, treated_score double, control_score double, "
         "treated_readmitted int, control_readmitted int")


def feature_differences(rows: DataFrame, layout: FeatureLayout) -> dict[str, float]:
    """Each feature's mean over treated less that over control rows (treated, features)."""
    means = {r["treated"]: r["mean"].toArray() for r in rows.groupBy("treated").agg(Summarizer.mean(F.col("features")).alias("mean")).collect()}
    return dict(zip(layout.names(), (means[1] - means[0]).tolist(), strict=True)) if len(means) == 2 else {}


def matched_medication_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of an encounter with changed diabetes medication and one without that was as likely to see a change.

    The likelihood comes from a logistic regression on all features; outcomes play no part in the choice
    of pairs. Written beside the pairs: ``balance``, each feature's difference between the sides before
    and after pairing, in its standard deviations, and ``outcome``, both readmission rates over the pairs.
    Without encounters of both kinds there are no pairs.
    """
    work_dir(spark)
    out = run_dir(spark, "matched-medication")
    staged = accepted_rows(assess(common.extract(spark, data_dir)), extra=["change"])
    treated = F.when(F.col("change") == "Ch", 1).when(F.col("change") == "No", 0)
    clean = clean_narrow(staged, keep=["change"]).withColumn("treated", treated).where("treated is not null").checkpoint(eager=True)
    sides = {r["treated"]: r["count"] for r in clean.groupBy("treated").count().collect()}
    if len(sides) < 2:
        return spark.createDataFrame([], PAIRS)

    layout, n = fit_layout(clean, presets.NUMERIC_FEATURES, presets.CATEGORICAL_FEATURES), sum(sides.values())
    with training_rows(clean, layout, n, "treated") as features:
        model = fit(logistic_regression(n, "treated"), layout, features)
        score = vector_to_array("rawPrediction")[1].alias("score")
        scored = model.transform(clean).select(F.col(KEY).alias("key"), F.col("patient_id").alias("person"),
                                               (F.col("treated") == 1).alias("treated"), score, F.col(LABEL).alias("readmitted")).checkpoint(eager=True)
        pairs = matched_pairs(scored, CALIPER * scored.agg(F.stddev_pop("score")).first()[0])
        columns = [F.col(f"{side}.{c}").alias(f"{side}_{name}") for c, name in (("key", KEY), ("score", "score"), ("readmitted", "readmitted"))
                   for side in ("treated", "control")]
        pairs.select(*columns).write.parquet(os.path.join(out, "pairs"))
        pairs = spark.read.schema(PAIRS).parquet(os.path.join(out, "pairs"))

        paired = pairs.select(F.explode(F.array("treated_encounter_id", "control_encounter_id")).alias(KEY))
        deviations = dict(zip(layout.names(), features.agg(Summarizer.std(F.col("features"))).first()[0].toArray().tolist(), strict=True))
        before, after = feature_differences(features, layout), feature_differences(features.join(paired, KEY), layout)
    in_deviations = lambda found, name: found[name] / deviations[name] if found and deviations[name] else None
    balance = [(name, in_deviations(before, name), in_deviations(after, name)) for name in layout.names()]
    spark.createDataFrame(balance, "feature string, before double, after double").write.parquet(os.path.join(out, "balance"))
    rates = [(100 * F.avg(f"{side}_readmitted")).alias(f"{side}_rate") for side in ("treated", "control")]
    pairs.agg(F.count("*").alias("pairs"), *rates).withColumn("difference", F.col("treated_rate") - F.col("control_rate")).write.parquet(
        os.path.join(out, "outcome"))
    return pairs
