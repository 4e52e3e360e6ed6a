"""Lookup parsing, CSV round trips and the JDBC round trip on rows built here."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from wardstat.plans import cleaning
from wardstat.sources.catalog import publish_csv_table, publish_table
from wardstat.sources.files import read_csv, write_csv
from wardstat.sources.lookups import decode_codes, parse_code_lookups

# A made-up lookup file with the traps of the real one: literal NULL, quoted commas, an
# unquoted comma, codes out of order, leading spaces and a missing code.
LINES = [
    "admission_type_id,description\r", "1,Emergency\r", "6,NULL\r", ",\r",
    "discharge_disposition_id,description\r", '13,"Hospice, at home"\r', "30,Other place\r", "29,Critical\r", '"7",Left early\r',
    ",\r", "admission_source_id,description\r", "2, Clinic referral\r",
    "22,Transfer from hospital inpatient, same facility\r", '9,"Say ""hi"""\r',
]


def test_parse_code_lookups(spark):
    df = spark.createDataFrame([(i + 1, l) for i, l in enumerate(LINES)], "line_no long, line string")
    got = {(r["domain"], r["code"]): r["description"] for r in parse_code_lookups(df).collect()}
    assert got == {
        ("admission_type_id", 1): "Emergency", ("admission_type_id", 6): "NULL",
        ("discharge_disposition_id", 13): "Hospice, at home", ("discharge_disposition_id", 30): "Other place",
        ("discharge_disposition_id", 29): "Critical", ("discharge_disposition_id", 7): "Left early", ("admission_source_id", 2): "Clinic referral",
        ("admission_source_id", 22): "Transfer from hospital inpatient, same facility",
        ("admission_source_id", 9): 'Say "hi"',
    }
    codes = spark.createDataFrame([(" 1 ",), ("6",), ("9",), (None,), ("x",)], "admission_type_id string")
    dec = {r[0]: r[1] for r in decode_codes(codes, parse_code_lookups(df), {"admission_type_id": "d"}).collect()}
    assert dec == {" 1 ": "Emergency", "6": "NULL", "9": None, None: None, "x": None}


def test_csv_round_trip_keeps_text_exact(spark):
    rows = [("a,b", 'q"uote', "line\nbreak", "", None, " edge ", "Ｍale", "?")]
    schema = "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string, c7 string, c8 string"
    df = spark.createDataFrame(rows, schema)
    path = write_csv(df, os.path.join(tempfile.mkdtemp(prefix="csv-"), "out"))
    back = read_csv(spark, path, schema=df.schema, null_tokens=("?",)).collect()
    assert back == [("a,b", 'q"uote', "line\nbreak", "", None, " edge ", "Ｍale", None)]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_wide_clean_table_is_replaced(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    name = f"{cleaning.CLEAN_SCHEMA}.{cleaning.WIDE_TABLE}"
    cleaning.build_clean_wide(spark, data_dir)
    first = set(spark.table(name).inputFiles())
    wide = cleaning.build_clean_wide(spark, data_dir)
    table = spark.table(name)
    assert first.isdisjoint(table.inputFiles()) and table.columns == wide.columns
    assert table.exceptAll(wide).count() == 0 and table.count() == wide.count()


def test_failed_refresh_leaves_the_published_table(spark, tmp_path):
    """A table is repointed only to complete files; later versions may have other columns."""
    read = lambda: sorted(map(tuple, spark.table("publishing.numbers").collect()))
    old = publish_table(spark, spark.range(3), str(tmp_path), "publishing", "numbers")
    failing = spark.range(5).select(F.raise_error(F.lit("no such source")).cast("long").alias("id"))
    with pytest.raises(Exception):
        publish_table(spark, failing, str(tmp_path), "publishing", "numbers")
    assert read() == [(0,), (1,), (2,)] and old.count() == 3
    publish_table(spark, spark.range(7, 9), str(tmp_path), "publishing", "numbers")
    assert read() == [(7,), (8,)]
    publish_table(spark, spark.range(1).selectExpr("id", "'a' AS name"), str(tmp_path), "publishing", "numbers")
    assert read() == [(0, "a")]
    for text in ("x", "y, \"z\""):
        publish_csv_table(spark.createDataFrame([(text,)], "name string"), str(tmp_path), "publishing", "names")
        assert [r[0] for r in spark.table("publishing.names").collect()] == [text]
