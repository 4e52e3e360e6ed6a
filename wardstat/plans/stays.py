"""Readmissions derived from the admission log, for hospitals that deliver no readmission label."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.numbers import half_up_percent
from wardstat.operators.episodes import assess_stays, care_episodes
from wardstat.plans import common
from wardstat.session import run_dir

log = logging.getLogger(__name__)

#: The same episodes in plain window functions.
DERIVE_READMISSIONS_SQL = """
WITH accepted AS (
    SELECT DISTINCT stay_id, patient_nbr, admitted_at, discharged_at, coalesce(discharged_at, TIMESTAMP '9999-12-31') AS ends
    FROM hospital_stays
    WHERE patient_nbr IS NOT NULL AND (discharged_at IS NULL OR discharged_at >= admitted_at)
), opened AS (
    SELECT *, CASE WHEN admitted_at <= max(ends) OVER (PARTITION BY patient_nbr ORDER BY admitted_at, stay_id
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
    FROM accepted
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY patient_nbr ORDER BY admitted_at, stay_id ROWS UNBOUNDED PRECEDING) AS episode FROM opened
), episodes AS (
    SELECT patient_nbr, min(admitted_at) AS admitted_at,
           CASE WHEN count(discharged_at) = count(*) THEN max(discharged_at) END AS discharged_at, count(*) AS stays
    FROM numbered GROUP BY patient_nbr, episode
), followed AS (
    SELECT *, lead(admitted_at) OVER (PARTITION BY patient_nbr ORDER BY admitted_at) AS next_admitted_at FROM episodes
)
SELECT *, CASE WHEN discharged_at IS NULL THEN NULL WHEN next_admitted_at IS NULL THEN 'NO'
               WHEN next_admitted_at <= discharged_at + INTERVAL 720 HOUR THEN '<30' ELSE '>30' END AS readmitted
FROM followed
"""


def derive_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every episode of care and whether a readmission within 30 days followed it.

    Refused stays go to a quarantine table with their reasons; the readmission rate over all
    discharged episodes is written beside it and logged.
    """
    root = run_dir(spark, "readmissions")
    assess_stays(common.table(spark, data_dir, "hospital_stays")).write.parquet(os.path.join(root, "assessed"))
    assessed = spark.read.parquet(os.path.join(root, "assessed"))
    assessed.where(F.size("reasons") > 0).write.parquet(os.path.join(root, "quarantine"))
    care_episodes(assessed.where(F.size("reasons") == 0)).write.parquet(os.path.join(root, "episodes"))
    episodes = spark.read.parquet(os.path.join(root, "episodes"))
    rate = episodes.where("discharged_at is not null").agg(
        F.count("*").alias("discharged_episodes"), F.count_if(F.col("readmitted") == "<30").alias("readmitted_within_30_days")).withColumn(
        "readmission_rate", half_up_percent(F.col("readmitted_within_30_days"), F.col("discharged_episodes")))
    rate.write.parquet(os.path.join(root, "rate"))
    log.info("30-day readmission rate: %s", spark.read.parquet(os.path.join(root, "rate")).first())
    return episodes
