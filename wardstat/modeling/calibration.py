"""Calibration of a risk score: the never falling function of the score closest to the outcomes."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_calibration(rows: DataFrame, score: str, label: str) -> IsotonicRegressionModel:
    """Fit on at least one row. Rows are first reduced to one weighted point per distinct score, so the
    fit grows with the number of different scores, not of rows. Between scores the model interpolates."""
    points = rows.groupBy(F.col(score).alias("score")).agg(
        F.avg(F.col(label).cast("double")).alias("share"), F.count("*").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="calibrated").fit(points)


def calibrate(model: IsotonicRegressionModel, rows: DataFrame, score: str, name: str) -> DataFrame:
    """``rows`` with the calibrated probability of ``score`` as column ``name``."""
    return model.copy().setFeaturesCol(score).setPredictionCol(name).transform(rows)
