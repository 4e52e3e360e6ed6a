"""Classifiers for 30-day readmission on the fitted feature layout (MLlib estimators)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame

from wardstat.modeling.features import FEATURES, FeatureLayout


def logistic_regression(n_train: int, label: str, max_iter: int = 500, tol: float = 1e-12) -> LogisticRegression:
    """L2 logistic regression minimising 0.5·|w|² + Σ log-loss (C = 1, intercept free).

    MLlib minimises mean log-loss + regParam/2·|w|², so regParam = 1/n gives the same
    minimiser; standardization is off so the penalty applies to the coefficients as given.
    """
    return LogisticRegression(featuresCol=FEATURES, labelCol=label, regParam=1.0 / max(n_train, 1),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=max_iter, tol=tol, family="binomial")


def random_forest(label: str, num_trees: int = 100, max_depth: int = 10, seed: int = 42) -> RandomForestClassifier:
    """Bootstrap forest with Gini impurity and √p features per split.

    Each pass finds a row's nodes anew from the trees grown so far: cached node ids would take
    four bytes a row and tree, several times over, which is more than the rows themselves.
    """
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=label, numTrees=num_trees, maxDepth=max_depth,
                                  impurity="gini", featureSubsetStrategy="sqrt", bootstrap=True,
                                  subsamplingRate=1.0, seed=seed, cacheNodeIds=False, maxMemoryInMB=1024)


def boosted_trees(label: str, max_iter: int = 60, max_depth: int = 5, step: float = 0.1, seed: int = 42) -> GBTClassifier:
    """Gradient-boosted trees with log-loss.

    Node ids aren't cached here either: finding a row's node in a tree this flat takes less time than
    storing the ids anew at every level. The trees are the same.
    """
    return GBTClassifier(featuresCol=FEATURES, labelCol=label, lossType="logistic", maxIter=max_iter,
                         maxDepth=max_depth, stepSize=step, seed=seed, cacheNodeIds=False, maxMemoryInMB=1024)


def fit(estimator, layout: FeatureLayout, train_features: DataFrame) -> PipelineModel:
    """Fit ``estimator`` on rows that already carry ``features`` and return a pipeline
    model holding the preprocessing stages and the fitted classifier, so it can be saved
    and applied to raw clean rows."""
    model = estimator.fit(train_features)
    return PipelineModel(stages=[*layout.stages(), model])

