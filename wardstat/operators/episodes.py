"""Readmissions worked out from admission and discharge times.

A patient who is moved to another ward or hospital isn't readmitted. So stays that overlap or touch
form one episode of care, and only the gap up to the patient's next episode tells a readmission.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PATIENT, ADMITTED, DISCHARGED = "patient_nbr", "admitted_at", "discharged_at"
READMISSION_HOURS = 30 * 24


def assess_stays(stays: DataFrame) -> DataFrame:
    """Each stay once, with ``reasons`` to refuse it (empty if it is accepted)."""
    checks = [F.when(F.col(PATIENT).isNull(), F.lit("null_patient")),
              F.when(F.col(DISCHARGED) < F.col(ADMITTED), F.lit("discharged_before_admitted"))]
    return stays.dropDuplicates(["stay_id"]).withColumn("reasons", F.array_compact(F.array(*checks)))


def _latest(stays: DataFrame, value: Column, upto: int, name: str) -> DataFrame:
    """Add the largest ``value`` among the patient's stays in order of admission, up to the current
    one (``upto`` 0) or the one before (-1).

    Days are summed up first and shifted by earlier days, so that a placeholder patient with a large
    share of all stays still spreads over many tasks.
    """
    stays = stays.withColumn("__day", F.to_date(ADMITTED)).withColumn("__value", value)
    earlier = Window.partitionBy(PATIENT).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = stays.groupBy(PATIENT, "__day").agg(F.max("__value").alias("__most")).select(
        PATIENT, "__day", F.max("__most").over(earlier).alias("__before"))
    same_day = Window.partitionBy(PATIENT, "__day").orderBy(ADMITTED, "stay_id").rowsBetween(Window.unboundedPreceding, upto)
    return stays.withColumn("__inside", F.max("__value").over(same_day)).join(days, [PATIENT, "__day"]).withColumn(
        name, F.greatest("__inside", "__before")).drop("__day", "__value", "__inside", "__before")


def care_episodes(stays: DataFrame) -> DataFrame:
    """One row per episode of accepted ``stays``: patient, admitted_at, discharged_at (null while a stay
    lasts), stays, next_admitted_at, and readmitted: '<30', '>30', 'NO', or null before the discharge."""
    endless = F.lit("9999-12-31").cast("timestamp")
    ends = _latest(stays.select("stay_id", PATIENT, ADMITTED, DISCHARGED), F.coalesce(DISCHARGED, endless), -1, "last_end")
    opens = F.when(F.col("last_end").isNull() | (F.col(ADMITTED) > F.col("last_end")), F.col(ADMITTED))
    episodes = _latest(ends, opens, 0, "opened_at").groupBy(PATIENT, "opened_at").agg(
        F.when(F.count(DISCHARGED) == F.count("*"), F.max(DISCHARGED)).alias(DISCHARGED), F.count("*").alias("stays"))
    # A patient's episodes don't overlap, so their number is bounded by the time span.
    following = F.lead("opened_at").over(Window.partitionBy(PATIENT).orderBy("opened_at"))
    hours = F.timestamp_diff("SECOND", F.col(DISCHARGED), F.col("next_admitted_at")) / 3600
    return episodes.withColumn("next_admitted_at", following).select(
        PATIENT, F.col("opened_at").alias(ADMITTED), DISCHARGED, "stays", "next_admitted_at",
        F.when(F.col(DISCHARGED).isNull(), None).when(F.col("next_admitted_at").isNull(), "NO")
        .when(hours <= READMISSION_HOURS, "<30").otherwise(">30").alias("readmitted"))
