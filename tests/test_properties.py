"""Properties on random small tables: profiles and rates equal a brute-force pandas
computation, group counts sum to the total, and results do not depend on partitioning."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardstat.operators import profiling, rates

VALUES = st.one_of(st.none(), st.sampled_from(["?", "None", "", "a", "b", "A", " a", "c"]))
ROWS = st.lists(st.tuples(VALUES, VALUES, st.sampled_from(["g1", "g2", "g3"]), st.integers(0, 1)),
                min_size=0, max_size=40)


def _half_up(num, den):
    return None if den == 0 else math.floor((20000 * num + den) / (2 * den)) / 100


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_profile_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "x string, y string, g string, t int").repartition(parts)
    got = {r["column_name"]: r for r in profiling.profile(df, ("?", "None", "")).collect()}
    pdf = pd.DataFrame(rows, columns=["x", "y", "g", "t"], dtype=object)
    for c in ("x", "y"):
        vals = list(pdf[c]) if len(pdf) else []
        missing = [v is None or v in ("?", "None", "") for v in vals]
        assert got[c]["nulls"] == sum(missing)
        assert got[c]["uniq_values"] == len({v for v, m in zip(vals, missing) if not m})
        assert got[c]["total_data"] == len(vals)
        assert got[c]["null_percentage"] == _half_up(sum(missing), len(vals))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 5))
def test_rates_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "x string, y string, g string, t int").repartition(parts)
    got = {r["g"]: r for r in rates.outcome_rate(df, "t", ["g"]).collect()}
    assert sum(r["total_encounters"] for r in got.values()) == len(rows)
    for g in {r[2] for r in rows}:
        n = sum(1 for r in rows if r[2] == g)
        k = sum(r[3] for r in rows if r[2] == g)
        assert (got[g]["total_encounters"], got[g]["readmitted_count"]) == (n, k)
        assert got[g]["readmission_rate"] == _half_up(k, n)
