"""Modelling jobs: split, preprocessing, classifiers and their evaluation."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.modeling import metrics
from wardstat.modeling.features import FeatureLayout, fit_layout, with_features
from wardstat.modeling.models import boosted_trees, fit, logistic_regression, random_forest
from wardstat.modeling.risk import score_encounters
from wardstat.modeling.split import stratified_split
from wardstat.plans import common
from wardstat.session import run_dir, work_dir

LABEL = presets.LABEL_COLUMN
KEY = "encounter_id"
MODELS = ("logistic_regression", "random_forest")
#: Training rows in a partition. The number of partitions follows from the rows alone, not from the
#: cluster, which is part of what makes a fitted forest reproducible.
PARTITION_ROWS = 250_000


@contextmanager
def training_rows(rows: DataFrame, layout: FeatureLayout, count: int, label: str = LABEL) -> Iterator[DataFrame]:
    """Rows with their feature vector, for one fit.

    The plain columns are kept, which take a fraction of the vectors' space; the optimisers keep what they
    need in a form of their own. Partitions and order depend on the keys alone: a forest draws its samples
    by position, so refitting gives the same model on any cluster."""
    partitions = max(8, -(-count // PARTITION_ROWS))
    columns = [c for c, _, _ in layout.numeric] + [c for c, _ in layout.categorical]
    kept = rows.select(KEY, label, *columns).repartition(partitions, KEY).sortWithinPartitions(KEY).persist()
    try:
        yield with_features(kept, layout).select(KEY, label, "features")
    finally:
        kept.unpersist()


class Prepared:
    """The split clean rows (stored once by the split), the fitted layout and the feature frames."""

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = presets.SPLIT_SEED):
        work_dir(spark)
        self.split = stratified_split(common.narrow(spark, data_dir), LABEL, KEY, presets.TEST_FRACTION, seed)
        self.train = self.split.where(F.col("split") == "train")
        self.test = self.split.where(F.col("split") == "test")
        self.layout: FeatureLayout = fit_layout(self.train, presets.NUMERIC_FEATURES, presets.CATEGORICAL_FEATURES)
        counts = {r["split"]: r["n"] for r in self.split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
        self.n_train, self.n_test = counts.get("train", 0), counts.get("test", 0)

    def fit(self, estimator) -> PipelineModel:
        with training_rows(self.train, self.layout, self.n_train) as train:
            return fit(estimator, self.layout, train)


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact seeded 80/20 split of the clean rows that keeps class shares."""
    work_dir(spark)
    return stratified_split(common.narrow(spark, data_dir), LABEL, KEY, presets.TEST_FRACTION,
                            presets.SPLIT_SEED).select(KEY, LABEL, "split")


def feature_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered feature names, blocks and source columns shared by all models."""
    p = Prepared(spark, data_dir)
    return spark.createDataFrame(p.layout.rows(), "position int, feature string, block string, source_column string")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features standardised with training-row statistics, for every row."""
    p = Prepared(spark, data_dir)
    return p.split.select(KEY, "split", *p.layout.numeric_columns())


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indicator row per row and training category of each categorical feature."""
    p = Prepared(spark, data_dir)
    items = F.array(*[F.struct(F.lit(name).alias("feature"), expr.cast("int").alias("indicator"))
                      for _, name, expr in p.layout.indicator_columns()])
    return p.split.select(KEY, "split", F.inline(items))


def _fit_logistic(p: Prepared):
    return p.fit(logistic_regression(p.n_train, LABEL))


def logistic_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic regression, one row per feature plus the intercept."""
    p = Prepared(spark, data_dir)
    lr = _fit_logistic(p).stages[-1]
    rows = list(zip(p.layout.names(), [float(x) for x in lr.coefficients.toArray()]))
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _fit_forest(p: Prepared):
    return p.fit(random_forest(LABEL))


def score_rows(model, rows: DataFrame, name: str) -> DataFrame:
    """Test rows scored by ``model``: probability of class 1 and the class it implies."""
    prob = F.least(F.greatest(vector_to_array(F.col("probability"))[1], F.lit(0.0)), F.lit(1.0))
    return (model.transform(rows)
            .select(KEY, F.lit(name).alias("model"), F.col(LABEL), prob.alias("probability"))
            .withColumn("predicted", F.when(F.col("probability") > 0.5, 1).otherwise(0)))


def _auc_value(scored: DataFrame) -> float | None:
    return metrics.roc_auc(scored, LABEL, "probability").first()["auc"]


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100-tree forest's test AUC with the split sizes."""
    p = Prepared(spark, data_dir)
    auc = _auc_value(score_rows(_fit_forest(p), p.test, "random_forest"))
    return spark.createDataFrame([(100, p.n_train, p.n_test, auc)],
                                 "num_trees int, train_rows long, test_rows long, test_auc double")


def boosted_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gradient-boosted tree classifier's test AUC with the split sizes."""
    p = Prepared(spark, data_dir)
    auc = _auc_value(score_rows(p.fit(boosted_trees(LABEL)), p.test, "boosted_trees"))
    return spark.createDataFrame([(p.n_train, p.n_test, auc)], "train_rows long, test_rows long, test_auc double")


def _both_scored(spark, data_dir, save_to: str | None = None):
    p = Prepared(spark, data_dir)
    models = {"logistic_regression": _fit_logistic(p), "random_forest": _fit_forest(p)}
    if save_to:
        for name, m in models.items():
            m.save(os.path.join(save_to, name))
    scored = None
    for name, m in models.items():
        s = score_rows(m, p.test, name)
        scored = s if scored is None else scored.unionByName(s)
    return p, scored


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of readmission and predicted class per test encounter and model."""
    return _both_scored(spark, data_dir)[1]


def _by_model(spark: SparkSession, data_dir: str, evaluate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``evaluate`` applied to each model's scored test rows, under the model's name."""
    scored = score_test_rows(spark, data_dir).checkpoint(eager=True)
    parts = [evaluate(scored.where(F.col("model") == name)).select(F.lit(name).alias("model"), "*") for name in MODELS]
    return reduce(DataFrame.unionByName, parts)


def model_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall points of both fitted models at every distinct test probability."""
    return _by_model(spark, data_dir, lambda rows: metrics.threshold_curve(rows, LABEL, "probability"))


def model_classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of both fitted models on the test rows, with
    the confusion matrix in the rows of the classes."""
    def report(rows: DataFrame) -> DataFrame:
        cells = metrics.confusion_matrix(rows, LABEL, "predicted").groupBy(F.col("actual").cast("string").alias("label")).agg(
            *[F.sum(F.when(F.col("predicted") == p, F.col("row_count"))).alias(f"predicted_{p}") for p in (0, 1)])
        return metrics.classification_report(rows, LABEL, "predicted").join(cells, "label", "left")

    return _by_model(spark, data_dir, report)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's normalised impurity importances, ranked, per layout feature."""
    p = Prepared(spark, data_dir)
    forest = _fit_forest(p).stages[-1]
    imp = [float(x) for x in forest.featureImportances.toArray()]
    pairs = sorted(zip(p.layout.names(), imp), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(pairs)],
                                 "rank int, feature string, importance double")


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important forest features."""
    return feature_importance(spark, data_dir).where(F.col("rank") <= 10).orderBy("rank")


def train_readmission_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, preprocess, fit both models, save them with their preprocessing, and compare
    them on test rows; the comparison table is written next to the models."""
    out = run_dir(spark, "models")
    p, scored = _both_scored(spark, data_dir, save_to=out)
    scored = scored.persist()
    rows = []
    for name in MODELS:
        s = scored.where(F.col("model") == name)
        auc = _auc_value(s)
        rep = {r["label"]: r for r in metrics.classification_report(s, LABEL, "predicted").collect()}
        rows.append((name, p.n_train, p.n_test, auc, rep["accuracy"]["f1"], rep["1"]["precision"],
                     rep["1"]["recall"], rep["1"]["f1"]))
    scored.unpersist()
    result = spark.createDataFrame(rows, "model string, train_rows long, test_rows long, roc_auc double, "
                                         "accuracy double, precision_1 double, recall_1 double, f1_1 double")
    result.write.parquet(os.path.join(out, "comparison"))
    return result


def additive_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capped additive risk score of every clean encounter."""
    return score_encounters(common.narrow(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the additive risk score against the 30-day label."""
    return metrics.roc_auc(additive_risk_score(spark, data_dir), LABEL, "risk_score")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the additive risk score at every distinct threshold."""
    return metrics.roc_curve(additive_risk_score(spark, data_dir), LABEL, "risk_score")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the additive risk score at every distinct threshold."""
    return metrics.pr_curve(additive_risk_score(spark, data_dir), LABEL, "risk_score")


def _risk_predictions(spark, data_dir):
    s = additive_risk_score(spark, data_dir)
    return s.withColumn("predicted", F.when(F.col("risk_score") > 0.5, 1).otherwise(0))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrix of the additive risk score at 0.5."""
    return metrics.confusion_matrix(_risk_predictions(spark, data_dir), LABEL, "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the risk score at 0.5."""
    return metrics.classification_report(_risk_predictions(spark, data_dir), LABEL, "predicted")
