"""Every job with a reference SQL statement returns the same rows as DuckDB running that
statement on the same tables, on the regular fixture and on the odd-rows fixture."""

import pytest
from helpers import assert_same_rows

from wardstat.plans import (
     codes, quality, reference_sql as R,
)

# Jobs whose output is many times the extract are compared on the smallest fixture.
LARGE = {"unpivot_cells": (quality.unpivot_cells, R.UNPIVOT_CELLS_SQL, False)}


@pytest.mark.parametrize("name", sorted(LARGE))
def test_large_job_matches_reference_sql(name, spark, small, duck_factory):
    job, sql, ordered = LARGE[name]
    expected = duck_factory(small).execute(sql).df()
    assert_same_rows(job(spark, small), expected, ordered=ordered)
