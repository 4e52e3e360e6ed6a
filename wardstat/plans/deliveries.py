"""Jobs that follow the extract delivery by delivery: how each one moved the readmission rate, and
which patients of the newest ones are at risk."""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.numbers import half_up_percent
from wardstat.modeling.features import fit_layout
from wardstat.modeling.models import fit, logistic_regression
from wardstat.operators.cleaning import clean_narrow
from wardstat.operators.staging import accepted_rows, assess
from wardstat.operators.upsert import VERSION_KEY, keyed_versions, latest_versions, staged_current
from wardstat.plans import common
from wardstat.plans.models import training_rows
from wardstat.session import run_dir

BATCH, LOADED_AT, LABEL = presets.BATCH_COLUMN, presets.LOADED_AT_COLUMN, presets.LABEL_COLUMN
#: Largest share of the encounters, in percent, that counts as new.
NEWEST_PERCENT = 20


def rate_history(raw: DataFrame) -> DataFrame:
    """Per delivery batch: encounters, readmissions and their rate as they stood after it.

    Each batch is credited with what it changed: for every encounter whose current version it
    replaced, the new version's contribution less the old one's. A version that fails the checks
    contributes nothing. An encounter has one row per batch at most, and the running totals go over
    one row per batch.
    """
    versions = keyed_versions(raw).where(F.col(BATCH).isNotNull())
    clean = clean_narrow(accepted_rows(assess(versions, unique_key=False), extra=[BATCH, LOADED_AT]), keep=[BATCH, LOADED_AT])
    state = lambda counted, readmitted: F.struct(
        F.col(LOADED_AT), counted.cast("long").alias("counted"), readmitted.cast("long").alias("readmitted")).alias("state")
    states = versions.select(F.col(VERSION_KEY).alias("key"), BATCH, state(F.lit(0), F.lit(0))).union(
        clean.select("encounter_id", BATCH, state(F.lit(1), F.col(LABEL))))
    newest = states.groupBy("key", BATCH).agg(F.max("state").alias("state"))

    delivered = Window.partitionBy("key").orderBy(BATCH)
    after = F.max("state").over(delivered.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("state").over(delivered.rowsBetween(Window.unboundedPreceding, -1))
    moved = newest.select(BATCH, after.alias("after"), before.alias("before")).select(BATCH, *[
        (F.col(f"after.{c}") - F.coalesce(F.col(f"before.{c}"), F.lit(0))).alias(c) for c in ("counted", "readmitted")])
    batches = raw.where(F.col(BATCH).isNotNull()).select(BATCH).distinct().select(
        BATCH, F.lit(0).cast("long").alias("counted"), F.lit(0).cast("long").alias("readmitted"))
    changes = moved.union(batches).groupBy(BATCH).agg(F.sum("counted").alias("counted"), F.sum("readmitted").alias("readmitted"))
    upto = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(BATCH, F.sum("counted").over(upto).alias("total_encounters"),
                            F.sum("readmitted").over(upto).alias("readmitted_count"))
    return totals.withColumn("readmission_rate", half_up_percent("readmitted_count", "total_encounters"))


def rate_history_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readmission rate as each delivery left it, corrections of earlier encounters included."""
    return rate_history(common.extract(spark, data_dir))


def mark_newest(rows: DataFrame, percent: int = NEWEST_PERCENT) -> DataFrame:
    """Add ``is_new``: whether a row's batch and all later ones hold at most ``percent`` of the rows."""
    later = Window.orderBy(F.col(BATCH).desc()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(0))
    batches = rows.groupBy(BATCH).agg(F.count(F.lit(1)).alias("n")).select(
        F.col(BATCH).alias("batch"), (100 * F.sum("n").over(later) <= percent * F.sum("n").over(everything)).alias("is_new"))
    return rows.join(batches, F.col(BATCH).eqNullSafe(F.col("batch"))).drop("batch")


def score_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission probability of the encounters in the newest deliveries, highest first.

    Scaling, encoding and the logistic regression are fitted on all earlier encounters only, so the
    outcomes of the scored ones play no part. The model with its preprocessing and the scored list
    are saved side by side.
    """
    out = run_dir(spark, "new-deliveries")
    current = staged_current(latest_versions(keyed_versions(common.extract(spark, data_dir))))
    rows = mark_newest(clean_narrow(current, keep=[BATCH])).checkpoint(eager=True)
    old, new = rows.where(~F.col("is_new")), rows.where("is_new")
    layout, n_old = fit_layout(old, presets.NUMERIC_FEATURES, presets.CATEGORICAL_FEATURES), old.count()
    with training_rows(old, layout, n_old) as train:
        model = fit(logistic_regression(n_old, LABEL), layout, train)
    model.save(os.path.join(out, "model"))
    scored = model.transform(new).select("encounter_id", "patient_id", BATCH, vector_to_array("probability")[1].alias("probability"))
    scored.write.parquet(os.path.join(out, "scores"))
    return spark.read.schema(scored.schema).parquet(os.path.join(out, "scores")).orderBy(F.desc("probability"), "encounter_id")
