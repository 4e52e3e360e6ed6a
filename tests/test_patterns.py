"""Combinations and version history against brute force."""

import pytest
from pyspark.sql import functions as F
from wardstat.operators.upsert import keyed_versions, latest_versions, staged_current
from wardstat.plans import common, history


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_history_shows_the_table_as_of_any_moment(spark, folder, request, tmp_path):
    raw = common.extract(spark, request.getfixturevalue(folder)).persist()
    root, batch = str(tmp_path / "state"), F.col("load_batch")
    some = [r[0] for r in raw.select("load_batch").distinct().orderBy("load_batch").collect()][1::2]
    history.add_deliveries(spark, raw.where(batch.isin(some)), root)  # older batches arrive after newer ones
    spans = history.encounter_history(spark, request.getfixturevalue(folder), root).persist()
    assert spans.groupBy("encounter_id", "valid_from").count().where("count > 1").isEmpty()
    commits = len(history.committed(spark, root))
    history.add_deliveries(spark, raw, root)
    assert len(history.committed(spark, root)) == commits == 2
    times = [r[0] for r in raw.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for t in (times[len(times) // 3], times[-1]):
        then = spans.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
        want = staged_current(latest_versions(keyed_versions(raw.where(F.col("loaded_at") <= t)))).withColumnRenamed("loaded_at", "valid_from")
        got = then.drop("valid_to")
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
