"""Matched pairs: their laws, checked over all rows."""

import glob
import os
import random

import pytest

from wardstat import presets
from wardstat.operators.matching import matched_pairs
from wardstat.plans import common, treatments


def check_laws(rows, pairs, caliper):
    """``rows`` and both sides of ``pairs`` are (key, person, treated, score)."""
    people = [p for t, c in pairs for p in (t[1], c[1])]
    assert len(people) == len(set(people))
    assert all(t[2] and not c[2] and abs(t[3] - c[3]) <= caliper * (1 + 1e-9) for t, c in pairs)
    free = [r for r in rows if None not in r and r[1] not in set(people)]
    controls = [r for r in free if not r[2]]
    assert not any(t[1] != c[1] and abs(t[3] - c[3]) < caliper * (1 - 1e-9) for t in free if t[2] for c in controls)


@pytest.mark.parametrize("n_people, spread, caliper", [(200, 1.0, 0.2), (30, 3.0, 0.5), (400, 0.0, 0.0)])
def test_pairs_keep_their_laws(spark, n_people, spread, caliper):
    draw = random.Random(n_people)
    rows = []
    for key in range(300):
        treated = draw.random() < 0.4
        rows.append((key, draw.randrange(n_people), treated, draw.gauss(0.5 * spread * treated, spread)))
    rows += [(300, None, True, 0.0), (301, 1000, False, None), (302, 1001, None, 0.0)]
    table = spark.createDataFrame(rows, "key long, person long, treated boolean, score double")
    pairs = [(tuple(r["treated"])[:4], tuple(r["control"])[:4]) for r in matched_pairs(table, caliper).collect()]
    assert pairs
    check_laws(rows, pairs, caliper)
    assert abs(sum(t[3] - c[3] for t, c in pairs)) <= len(pairs) * caliper / 2  # the sides were half a deviation apart


def test_nobody_meets_themselves(spark):
    rows = [(1, 7, True, 0.0), (2, 7, False, 0.0)]
    table = spark.createDataFrame(rows, "key long, person long, treated boolean, score double")
    assert matched_pairs(table, 1.0).isEmpty() and matched_pairs(table.limit(0), 1.0).isEmpty()


def test_medication_comparison(spark, small):
    pairs = treatments.matched_medication_comparison(spark, small).toPandas()
    clean = common.narrow(spark, small).toPandas().set_index("encounter_id")
    assert len(pairs) > 100
    for side in ("treated", "control"):
        assert (clean.loc[pairs[f"{side}_encounter_id"], presets.LABEL_COLUMN].to_numpy() == pairs[f"{side}_readmitted"]).all()
    people = [*clean.loc[pairs["treated_encounter_id"], "patient_id"], *clean.loc[pairs["control_encounter_id"], "patient_id"]]
    assert len(people) == len(set(people))
    out = max(glob.glob(os.path.join(spark.conf.get("spark.checkpoint.dir"), "runs", "matched-medication-*")), key=os.path.getmtime)
    outcome = spark.read.parquet(os.path.join(out, "outcome")).first()
    assert outcome["pairs"] == len(pairs) and outcome["treated_rate"] == pytest.approx(100 * pairs["treated_readmitted"].mean())
    balance = spark.read.parquet(os.path.join(out, "balance")).toPandas()
    assert balance["before"].notna().all() and balance["after"].abs().max() < 0.25
