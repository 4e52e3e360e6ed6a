"""Code classifiers: diagnosis groups, admission classes, gender synonyms, targets, tiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.numbers import parse_integer


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def diagnosis_stem(code: Column | str) -> Column:
    """Integer stem of an ICD-9 code: the digits before the first '.', only when the code
    starts with a digit and the stem is all digits; null otherwise."""
    code = _col(code)
    stem = F.substring_index(code, ".", 1)
    return F.when(code.rlike("^[0-9]") & stem.rlike("^[0-9]+$"), stem.try_cast("long"))


def diagnosis_group(
    code: Column | str,
    missing_tokens: Sequence[str] = ("?",),
    ranges=presets.DIAGNOSIS_GROUP_RANGES,
    diabetes_prefix: str = presets.DIABETES_PREFIX,
) -> Column:
    """Map an ICD-9 code to its group: Unknown for null or a missing token, Diabetes for a
    '250' prefix, then the first range group containing the stem, else Other."""
    code = _col(code)
    stem = diagnosis_stem(code)
    expr = F.when(code.isNull() | code.isin(list(missing_tokens)), F.lit(presets.UNKNOWN_LABEL))
    expr = expr.when(code.startswith(diabetes_prefix), F.lit("Diabetes"))
    for group, spans in ranges:
        cond = None
        for lo, hi in spans:
            part = stem.between(lo, hi) if lo != hi else stem == lo
            cond = part if cond is None else (cond | part)
        expr = expr.when(cond, F.lit(group))
    return expr.otherwise(F.lit("Other"))


def gender_synonyms(
    c: Column | str,
    groups: Mapping[str, Sequence[str]] = presets.GENDER_SYNONYMS,
    default: str = presets.GENDER_OTHER,
) -> Column:
    """Upper-case the value and map synonym lists to one label each; anything else is
    ``default``."""
    up = F.upper(_col(c))
    expr = None
    for label, values in groups.items():
        cond = up.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def admission_class(
    text: Column | str,
    keywords=presets.ADMISSION_KEYWORDS,
    default: str = presets.ADMISSION_OTHER,
) -> Column:
    """First case-insensitive substring match of the keyword list, else ``default``."""
    up = F.upper(_col(text))
    expr = None
    for word, label in keywords:
        cond = up.contains(word)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def decode_admission_type(
    text: Column | str, names: Mapping[int, str] = presets.ADMISSION_TYPE_NAMES
) -> Column:
    """Replace an admission type code with its name; other text passes through unchanged."""
    text = _col(text)
    code = parse_integer(text, "long")
    expr = None
    for k, name in names.items():
        cond = code == k
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(text)


def binary_target(c: Column | str, positives: Sequence[str] = presets.READMITTED_30_DAY_LABELS) -> Column:
    """1 when the label is exactly one of ``positives``; 0 otherwise, null included."""
    return F.when(_col(c).isin(list(positives)), F.lit(1)).otherwise(F.lit(0))


def truthy_flag(c: Column | str, positives: Sequence[str] = presets.TRUTHY_FLAGS) -> Column:
    """1 when the upper-cased flag is one of ``positives`` (Y, YES, TRUE, 1); else 0."""
    return F.when(F.upper(_col(c)).isin(list(positives)), F.lit(1)).otherwise(F.lit(0))


def visit_tier(
    c: Column | str,
    tiers=presets.EMERGENCY_VISIT_TIERS,
    default: str = presets.EMERGENCY_VISIT_TIER_OTHER,
) -> Column:
    """Label a count with the first inclusive tier that holds it; else ``default``."""
    c = _col(c)
    expr = None
    for label, lo, hi in tiers:
        cond = c.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))
