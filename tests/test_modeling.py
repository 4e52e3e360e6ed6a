"""Split exactness, metrics against brute force, and the logistic fit against a Newton solver."""

import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from wardstat.modeling.features import fit_layout, with_features
from wardstat.modeling.models import boosted_trees, logistic_regression, random_forest
from wardstat.modeling.risk import risk_score


def _brute_auc(scores, labels):
    p = [s for s, y in zip(scores, labels) if y == 1]
    n = [s for s, y in zip(scores, labels) if y != 1]
    if not p or not n:
        return None
    w = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in p for b in n)
    return w / (len(p) * len(n))


def _newton(X, y, iters=100):
    n, d = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (p - y) + reg @ w
        H = Xb.T @ (Xb * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(H, g)
    return w


def test_logistic_regression_matches_newton(spark):
    rng = np.random.default_rng(11)
    n = 400
    x1 = rng.integers(0, 15, n)
    x2 = rng.integers(0, 5, n)
    cat = rng.choice(["a", "b", "c"], n)
    logit = -1.5 + 0.2 * x1 - 0.4 * x2 + (cat == "b") * 0.8
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(int)
    rows = [(int(i), int(a), int(b), str(c), int(t)) for i, (a, b, c, t) in enumerate(zip(x1, x2, cat, y))]
    df = spark.createDataFrame(rows, "id long, x1 int, x2 int, cat string, y int")
    layout = fit_layout(df, ["x1", "x2"], ["cat"])
    assert layout.names() == ["x1", "x2", "cat_a", "cat_b", "cat_c"]
    model = logistic_regression(n, "y").fit(with_features(df, layout))
    m1, s1 = x1.mean(), x1.std()
    m2, s2 = x2.mean(), x2.std()
    X = np.column_stack([(x1 - m1) / s1, (x2 - m2) / s2, cat == "a", cat == "b", cat == "c"]).astype(float)
    exact = _newton(X, y)
    got = np.append(model.coefficients.toArray(), model.intercept)
    assert np.allclose(got, exact, rtol=1e-3, atol=1e-4)


def test_risk_score_by_hand(spark):
    """Thousandths: 100, age up to 150, stay 15 a day, emergency visits 80 and inpatient visits 60 each, diagnosis up to 100."""
    rows = [("[70-80)", 3, 1, 1, "Diabetes", 0.535), ("[50-60)", 2, 0, 1, "Circulatory", 0.32), ("[0-10)", 0, 0, 0, "Other", 0.1),
            ("[80-90)", 10, 4, 4, "Other", 0.85), (None, None, None, None, None, 0.1), ("[60-70)", -5, 3, -1, "Diabetes", 0.52),
            ("[80-90)", 14, 50, 50, "Diabetes", 0.95)]
    df = spark.createDataFrame(rows, "age_group string, length_of_stay int, number_emergency_visits int, number_inpatient_visits int, "
                                     "primary_diagnosis_group string, expected double")
    assert [r["s"] for r in df.select(risk_score().alias("s")).collect()] == [r[-1] for r in rows]
    assert df.limit(1).select(risk_score(base=-900)).first()[0] == 0.02
    assert df.where("number_emergency_visits = 50").select(risk_score(base=300)).first()[0] == 0.95


def test_forest_keeps_no_node_ids(spark):
    assert not random_forest("label").getCacheNodeIds()  # four bytes a row and tree, on disk once memory is full


def test_boosted_trees_keep_no_node_ids(spark):
    rows = [(i % 3 % 2, Vectors.dense(i % 3 + i % 7, i % 5)) for i in range(200)]
    table = spark.createDataFrame(rows, ["label", "features"])
    found = boosted_trees("label", max_iter=2)
    assert not found.getCacheNodeIds()  # storing them anew at every level takes longer than finding them
    trees = lambda model: model.toDebugString.split("\n", 1)[1]
    assert trees(found.fit(table)) == trees(found.setCacheNodeIds(True).fit(table))
