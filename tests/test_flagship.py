from helpers import assert_same_rows

from wardstat.plans import analysis
from wardstat.plans.reference_sql import READMISSION_RATE_BY_DIAGNOSIS_SQL


def test_rate_by_diagnosis_matches_sql(spark, sf, duck_factory):
    expected = duck_factory(sf).execute(READMISSION_RATE_BY_DIAGNOSIS_SQL).df()
    assert_same_rows(analysis.readmission_rate_by_diagnosis(spark, sf), expected, ordered=True)


def test_rate_by_diagnosis_odd_rows(spark, odd, duck_factory):
    expected = duck_factory(odd).execute(READMISSION_RATE_BY_DIAGNOSIS_SQL).df()
    assert_same_rows(analysis.readmission_rate_by_diagnosis(spark, odd), expected, ordered=True)
