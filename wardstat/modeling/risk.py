"""Capped additive readmission-risk score, computed in integer thousandths so that equal
inputs give exactly equal scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat import presets


def risk_score(age: str = "age_group", group: str = "primary_diagnosis_group",
               base: int = presets.RISK_BASE, age_terms=presets.RISK_AGE_TERMS,
               measure_terms=presets.RISK_MEASURE_TERMS, group_terms=presets.RISK_GROUP_TERMS,
               bounds=presets.RISK_BOUNDS) -> Column:
    """Base + first matching age term + capped per-unit measure terms (each floored at 0)
    + first matching diagnosis-group term, clipped to ``bounds``; all in thousandths, and
    returned as a double (thousandths ÷ 1000)."""
    total: Column = F.lit(base)
    age_expr = None
    for values, pts in age_terms:
        cond = F.col(age).isin(list(values))
        age_expr = F.when(cond, pts) if age_expr is None else age_expr.when(cond, pts)
    total = total + age_expr.otherwise(0)
    for col, per_unit, cap in measure_terms:
        term = F.least(F.greatest(F.coalesce(F.col(col), F.lit(0)).cast("long") * per_unit, F.lit(0)), F.lit(cap))
        total = total + term
    grp = None
    for value, pts in group_terms:
        cond = F.col(group) == value
        grp = F.when(cond, pts) if grp is None else grp.when(cond, pts)
    total = total + grp.otherwise(0)
    lo, hi = bounds
    return (F.least(F.greatest(total, F.lit(lo)), F.lit(hi)).cast("double") / F.lit(1000.0))


def score_encounters(df: DataFrame, key: str = "encounter_id", label: str = presets.LABEL_COLUMN) -> DataFrame:
    return df.select(key, label, risk_score().alias("risk_score"))
