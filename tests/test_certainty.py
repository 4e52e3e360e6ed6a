"""Intervals against plain resampling, expected rates against a direct search of the likelihood."""

from math import lgamma

import numpy as np
import pandas as pd
import pytest

from wardstat.modeling.shrinkage import fit_prior, log_rising, with_expected_rate
from wardstat.operators.bootstrap import _draw_block, rate_intervals
from wardstat.plans import analysis, certainty, common


def test_intervals_match_plain_resampling(spark):
    rng = np.random.default_rng(3)
    rows = [(int(p), "r", None if p % 3 else "x", int(rng.random() < (0.1 + 0.6 * (p % 2)))) for p in range(60) for _ in range(1 + p % 7)]
    rows += [(7, "r", "x", 1)] * 40 + [(8, "r", "rare", 1), (9, "r", "rare", 0)]  # one patient with very many rows; a tiny group
    df = spark.createDataFrame(rows, "patient long, report string, group_value string, y int")
    got = {r["group_value"]: (r["low"], r["high"]) for r in rate_intervals(df, "patient", "y", block_clusters=7).collect()}
    again = {r["group_value"]: (r["low"], r["high"]) for r in rate_intervals(df.repartition(5), "patient", "y", block_clusters=7).collect()}
    assert got == again and set(got) == {None, "x", "rare"}
    for group, (low, high) in got.items():
        total, positive = np.zeros(60), np.zeros(60)
        for p, _, g, y in rows:
            if g == group:
                total[p] += 1
                positive[p] += y
        drawn = rng.multinomial(60, np.full(60, 1 / 60), size=40_000)
        n, k = drawn @ total, drawn @ positive
        rates = np.sort(100 * k[n > 0] / n[n > 0])
        one, four, ninety_six, ninety_nine = np.quantile(rates, [0.01, 0.04, 0.96, 0.99], method="inverted_cdf")
        assert one - 1e-9 <= low <= four + 1e-9 and ninety_six - 1e-9 <= high <= ninety_nine + 1e-9


def test_a_block_counts_each_cluster_as_often_as_it_was_drawn():
    cells = pd.DataFrame({"cluster": [7, 5, 7, 9, 5], "report": list("aabab"), "group_value": ["x", "x", None, "y", "z"],
                          "total": [3, 1, 2, 4, 1], "positive": [1, 0, 2, 3, 1]})
    drawn = pd.DataFrame({"draws": [np.array([4, 0, 6], dtype=np.int64).tobytes()]})
    got = _draw_block(1)((2,), cells, drawn)
    rng, want = np.random.default_rng([1, 2]), []
    for sample, number in enumerate((4, 0, 6)):
        times = dict(zip([5, 7, 9], np.bincount(rng.integers(0, 3, number), minlength=3), strict=True))
        want += [(r.report, str(r.group_value), sample, times[r.cluster] * r.total, times[r.cluster] * r.positive) for r in cells.itertuples()]
    want = pd.DataFrame(want).groupby([0, 1, 2]).sum()
    assert sorted((r.report, str(r.group_value), r.sample, r.total, r.positive) for r in got.itertuples()) == [(*k, *v) for k, v in zip(want.index, want.to_numpy().tolist())]


def test_report_keeps_its_rows(spark, small, tmp_path):
    got = certainty.rate_confidence_intervals(spark, small).toPandas()
    plain = analysis.readmission_analysis_report(spark, small).toPandas()
    order = ["report", "group_value"]
    assert got[plain.columns].sort_values(order, ignore_index=True).equals(plain.sort_values(order, ignore_index=True))
    assert (got["low"] <= got["readmission_rate"] + 0.01).all() and (got["readmission_rate"] <= got["high"] + 0.01).all()
    common.extract(spark, small).limit(0).write.parquet(f"{tmp_path}/encounter_extract.parquet")
    assert list(map(tuple, certainty.rate_confidence_intervals(spark, str(tmp_path)).collect())) == [("overall", None, 0, 0, None, None, None)]
    assert certainty.rate_by_diagnosis_code(spark, str(tmp_path)).isEmpty()


def test_log_rising():
    k = np.array([0.0, 1, 2, 50, 1e5])
    for x in (1e-6, 0.3, 4, 900, 1e5):
        assert log_rising(x, k) == pytest.approx([lgamma(x + i) - lgamma(x) for i in k], rel=1e-9, abs=1e-7)


def groups_of(spark, pairs):
    return spark.createDataFrame([(i, n, r) for i, (n, r) in enumerate(pairs)], "id int, n long, r long")


def test_expected_rates_match_a_direct_search(spark):
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 80, 300)
    pairs = [(int(n), int(rng.binomial(n, rng.beta(2, 9)))) for n in sizes]
    n, r = np.array(pairs, dtype=float).T
    beta = lambda a, b: np.vectorize(lgamma)(a) + np.vectorize(lgamma)(b) - np.vectorize(lgamma)(a + b)
    value, a, b = max(((beta(a + r, b + n - r) - beta(a, b)).sum(), a, b)
                      for a in np.geomspace(1, 4, 40) for b in np.geomspace(4, 20, 40))
    got = {row["id"]: row["expected_rate"] for row in with_expected_rate(groups_of(spark, pairs), "n", "r").collect()}
    own = fit_prior(*[np.array(np.unique(x, return_counts=True), dtype=float).T for x in (r, n - r, n)])
    a1, b1 = own.mean * own.weight, (1 - own.mean) * own.weight
    assert (beta(a1 + r, b1 + n - r) - beta(a1, b1)).sum() >= value - 1e-6
    assert [got[i] for i in range(300)] == pytest.approx(list(100 * (r + a) / (n + a + b)), rel=0.03)


@pytest.mark.parametrize("pairs, expected", [
    ([(10, 5), (20, 10), (4, 2)], [50, 50, 50]),  # more alike than chance: one common rate
    ([(10, 10), (20, 0), (4, 4)], [100, 0, 100]),  # all or nothing: each group's own rate
    ([(10, 0), (3, 0)], [0, 0]), ([(10, 10), (1, 1)], [100, 100])])
def test_expected_rates_at_the_ends_of_the_range(spark, pairs, expected):
    got = with_expected_rate(groups_of(spark, pairs), "n", "r").orderBy("id").collect()
    assert [r["expected_rate"] for r in got] == pytest.approx(expected, abs=1e-3)


def test_codes_are_ranked(spark, small):
    rows = certainty.rate_by_diagnosis_code(spark, small).collect()
    assert sum(r["total_encounters"] for r in rows) == common.narrow(spark, small).count()
    keys = [(-r["expected_rate"], r["primary_diag_code"]) for r in rows]
    assert keys == sorted(keys) and len({k[1] for k in keys}) == len(keys)
