"""Empty inputs: counts of zero, null rates and no failures."""

from pyspark.sql import functions as F
from wardstat.operators import rates


def test_empty_rate_reports(spark):
    df = spark.createDataFrame([], "g string, y int, v int")
    rep = rates.rate_report(df, "y", [("g", F.col("g"))]).collect()
    assert [(r["report"], r["group_value"], r["total_encounters"], r["readmitted_count"], r["readmission_rate"])
            for r in rep] == [("overall", None, 0, 0, None)]
    assert rates.ranked_rates(df, "y", "g").count() == 0
    overall = rates.outcome_rate(df, "y").first()
    assert (overall["total_encounters"], overall["readmitted_count"], overall["readmission_rate"]) == (0, 0, None)
