"""Episodes of care against a plain loop and against SQL. The small log is invented."""

import os
from datetime import datetime, timedelta

import duckdb
import pytest
from helpers import assert_same_rows

from wardstat.operators.episodes import assess_stays, care_episodes
from wardstat.plans import stays

START = datetime(2026, 1, 1)


def at(days, minutes=0):
    return START + timedelta(days=days, minutes=minutes)


def test_moves_are_no_readmissions(spark):
    log = [(1, 7, at(0), at(2)), (2, 7, at(2), at(5)), (3, 7, at(1), at(1, 30)),  # moved twice
           (4, 7, at(35), at(36)), (5, 7, at(66, 1), None), (6, 7, at(90), at(91)),  # 30 days, then a minute more, then still in
           (1, 7, at(0), at(2)), (8, None, at(0), at(1)), (9, 7, at(20), at(19)), (10, 8, at(3), at(3))]
    assessed = assess_stays(spark.createDataFrame(log, "stay_id long, patient_nbr long, admitted_at timestamp, discharged_at timestamp"))
    assert {r["stay_id"]: r["reasons"] for r in assessed.collect() if r["reasons"]} == {8: ["null_patient"], 9: ["discharged_before_admitted"]}
    got = sorted(map(tuple, care_episodes(assessed.where("size(reasons) = 0")).collect()))
    assert got == [(7, at(0), at(5), 3, at(35), "<30"), (7, at(35), at(36), 1, at(66, 1), ">30"), (7, at(66, 1), None, 2, None, None),
                   (8, at(3), at(3), 1, None, "NO")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_episodes_equal_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW hospital_stays AS SELECT * FROM '{data_dir}/hospital_stays.parquet'")
    con.execute("SET TimeZone = 'UTC'")
    assert_same_rows(stays.derive_readmissions(spark, data_dir), con.execute(stays.DERIVE_READMISSIONS_SQL).df())
