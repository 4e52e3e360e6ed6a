"""Calibration, drivers, alert thresholds and the backtest against plain recomputation."""

import math
import os

import numpy as np
import pytest
from wardstat.modeling.calibration import calibrate, fit_calibration
from wardstat.modeling.effects import average_effects
from wardstat.modeling.features import fit_layout
from wardstat.plans import common


def test_calibration_pools_adjacent_violators(spark):
    train = [(0.1, 0)] * 3 + [(0.1, 1)] + [(0.2, 1), (0.2, 0)] + [(0.3, 0)] * 2 + [(0.5, 1)] * 2
    rows = spark.createDataFrame(train, "s double, y int")
    model = fit_calibration(rows, "s", "y")
    asked = spark.createDataFrame([(x,) for x in (0.0, 0.1, 0.2, 0.25, 0.3, 0.4, 0.5, 0.9)], "s double")
    got = [r["p"] for r in calibrate(model, asked, "s", "p").orderBy("s").collect()]
    assert got == pytest.approx([0.25, 0.25, 0.25, 0.25, 0.25, 0.625, 1, 1])


def test_average_effects_alter_one_thing(spark):
    rows = [(1.0, 5.0, "a", "u"), (2.0, 5.0, "b", "u"), (4.0, 5.0, "a", "v"), (9.0, 5.0, "it's", "v")]
    df = spark.createDataFrame(rows, "x double, fixed double, c string, d string")
    layout = fit_layout(df, ["x", "fixed"], ["c", "d"])
    w, b = [0.7, 0.0, 0.2, -0.4, 1.1, 0.3, -0.3], -0.5
    x = np.array([r[0] for r in rows])
    c, d = {"a": 0.2, "b": -0.4, "it's": 1.1}, {"u": 0.3, "v": -0.3}

    def mean_probability(values=x, first=None, second=None):
        return np.mean([1 / (1 + math.exp(-(b + 0.7 * (v - x.mean()) / x.std() + c[first or r[2]] + d[second or r[3]])))
                        for v, r in zip(values, rows)])

    got = {r["feature"]: r for r in average_effects(df, layout, w, b).collect()}
    want = {"x": mean_probability(x + 1), "fixed": mean_probability(),
            **{f"c_{k}": mean_probability(first=k) for k in c}, **{f"d_{k}": mean_probability(second=k) for k in d}}
    assert set(got) == set(want)
    for name, value in want.items():
        assert got[name]["effect"] == pytest.approx(100 * (value - mean_probability()), abs=1e-9)
    assert got["c_a"]["encounters"] == 2 and got["c_a"]["importance"] == pytest.approx(0.1) and got["x"]["encounters"] is None
