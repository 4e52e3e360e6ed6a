"""Hand-worked rows for the column functions: each rule's edge cases."""

import pytest
from pyspark.sql import functions as F

from wardstat.functions.codes import (
    admission_class, binary_target, decode_admission_type, diagnosis_group, gender_synonyms,
    truthy_flag, visit_tier,
)
from wardstat.functions.numbers import half_up_mean, half_up_percent, parse_integer


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_diagnosis_groups(spark):
    codes = [None, "?", "Unknown", "250", "250.83", "2501", "428.0", "785", "786.5", "519", "520", "629",
             "140", "239.9", "710", "739", "800", "999", "V57", "E909", "", "4A1", "25O.02", "318-44-8016",
             "038.7", " 428", "1000", "459.99"]
    want = ["Unknown", "Unknown", "Other", "Diabetes", "Diabetes", "Diabetes", "Circulatory", "Circulatory",
            "Respiratory", "Respiratory", "Digestive", "Genitourinary", "Neoplasms", "Neoplasms",
            "Musculoskeletal", "Musculoskeletal", "Injury", "Injury", "Other", "Other", "Other", "Other",
            "Other", "Other", "Other", "Other", "Other", "Circulatory"]
    assert _one(spark, codes, diagnosis_group) == want


def test_gender_admission_target_tier(spark):
    # Made-up gender spellings, including a full-width letter and a name.
    genders = ["m", "MALE", "Female", "f", "female ", "Ｍale", "Doe, Jane", None, ""]
    assert _one(spark, genders, gender_synonyms) == [
        "Male", "Male", "Female", "Female", "Unknown/Other", "Unknown/Other", "Unknown/Other",
        "Unknown/Other", "Unknown/Other"]
    assert _one(spark, ["female ", "doe, JANE", "a-b c", "", None], F.initcap) == [
        "Female ", "Doe, Jane", "A-b C", "", None]
    texts = ["1", "2", "3", "4", "6", " 7", "9", "", None, "emergency room", "Elective urgent"]
    assert _one(spark, texts, lambda c: admission_class(decode_admission_type(c))) == [
        "Emergency", "Urgent", "Elective", "Other/Unknown", "Other/Unknown", "Other/Unknown",
        "Other/Unknown", "Other/Unknown", "Other/Unknown", "Emergency", "Urgent"]
    assert _one(spark, ["<30", ">30", "NO", "yes", None, "<30 "], binary_target) == [1, 0, 0, 0, 0, 0]
    assert _one(spark, ["y", "Yes", "TRUE", "1", "no", None, "<30"], truthy_flag) == [1, 1, 1, 1, 0, 0, 0]
    assert _one(spark, [0, 1, 2, 3, -1, None], visit_tier, "int") == [
        "0 Emergency Visits", "1-2 Emergency Visits", "1-2 Emergency Visits", "3+ Emergency Visits",
        "3+ Emergency Visits", "3+ Emergency Visits"]


def test_integer_parsing(spark):
    texts = [" 3", "+3", "-1", "3.5", "1e3", "", "?", "99999999999", "00012", "٣"]
    assert _one(spark, texts, lambda c: parse_integer(c, "int")) == [3, 3, -1, None, None, None, None, None, 12, None]
    assert _one(spark, ["99999999999"], lambda c: parse_integer(c, "long")) == [99999999999]


@pytest.mark.parametrize("num,den,want", [(23, 4000, 0.58), (1, 3, 33.33), (2, 3, 66.67), (0, 5, 0.0),
                                          (1, 8, 12.5), (1, 0, None), (10**12, 3 * 10**12, 33.33)])
def test_half_up_percent(spark, num, den, want):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    assert df.select(half_up_percent("n", "d")).first()[0] == want


@pytest.mark.parametrize("total,n,want", [(9, 2, 4.5), (1, 8, 0.13), (-1, 8, -0.13), (5, 0, None), (2, 3, 0.67)])
def test_half_up_mean(spark, total, n, want):
    df = spark.createDataFrame([(total, n)], "t long, n long")
    assert df.select(half_up_mean("t", "n")).first()[0] == want
