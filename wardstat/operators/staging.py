"""Staging: type the raw extract into the 13-column staged table and quarantine the rows
that break its constraints (key present, integer and unique; patient present and integer;
measures integer; kept texts within their lengths)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.numbers import parse_integer
from wardstat.operators.repeats import mark_repeats

REASONS = "reasons"
_REPEATED = "_repeated_key"


@dataclass(frozen=True)
class StagingRules:
    """Column mapping and constraints of a staged table."""

    layout: tuple = tuple(presets.STAGED_LAYOUT)
    key: str = "encounter_id"          # staged key column
    patient: str = "patient_id"        # staged entity column, required
    missing_token: str = "?"           # text that stages as null in measures

    def raw_of(self, staged: str) -> str:
        return next(raw for name, raw, _, _ in self.layout if name == staged)


DEFAULT_RULES = StagingRules()


def _typed(raw: Column, kind: str, token: str) -> Column:
    """A staged value: text as it is, or the integer of the text (null for ``token``)."""
    if kind == "string":
        return raw
    return parse_integer(F.when(raw != F.lit(token), raw), kind)


def assess(raw: DataFrame, rules: StagingRules = DEFAULT_RULES, unique_key: bool = True) -> DataFrame:
    """Every raw row with its typed staged columns and ``reasons``, the sorted distinct list
    of broken constraints (empty when the row is accepted).

    Reason codes: null_key, bad_key, duplicate_key, null_patient, bad_patient,
    bad_integer:<column>, too_long:<column>.

    Key uniqueness is checked by counting the keys. That aggregate is partial before its shuffle,
    so a key repeated on a large share of rows is collapsed map-side; rows with a key of their
    own are never shuffled.
    """
    key_raw = F.col(rules.raw_of(rules.key))
    patient_raw = F.col(rules.raw_of(rules.patient))
    typed = {name: _typed(F.col(raw_name), kind, rules.missing_token)
             for name, raw_name, kind, _ in rules.layout
             if name not in (rules.key, rules.patient) and kind != "string"}
    typed[rules.key] = parse_integer(key_raw, "long")
    typed[rules.patient] = parse_integer(patient_raw, "long")

    key_typed = F.col(f"_typed_{rules.key}")
    patient_typed = F.col(f"_typed_{rules.patient}")
    checks: list[Column] = [
        F.when(key_raw.isNull(), F.lit("null_key")),
        F.when(key_raw.isNotNull() & key_typed.isNull(), F.lit("bad_key")),
        F.when(patient_raw.isNull(), F.lit("null_patient")),
        F.when(patient_raw.isNotNull() & patient_typed.isNull(), F.lit("bad_patient")),
    ]
    for name, raw_name, kind, max_len in rules.layout:
        if name in (rules.key, rules.patient):
            continue
        raw_col = F.col(raw_name)
        if kind != "string":
            bad = (raw_col.isNotNull() & (raw_col != F.lit(rules.missing_token))
                   & F.col(f"_typed_{name}").isNull())
            checks.append(F.when(bad, F.lit(f"bad_integer:{name}")))
        if max_len is not None:
            checks.append(F.when(F.length(raw_col) > max_len, F.lit(f"too_long:{name}")))

    df = raw
    if unique_key:
        # Same integer key means same staged key; unparseable keys compare as text.
        same = F.coalesce(typed[rules.key].cast("string"), F.concat(F.lit("\u0000"), key_raw))
        df = mark_repeats(raw, same, _REPEATED)
        checks.append(F.when(F.col(_REPEATED), F.lit("duplicate_key")))
    df = df.withColumns({f"_typed_{n}": c for n, c in typed.items()})

    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return df.withColumn(REASONS, reasons)


def staged_columns(rules: StagingRules = DEFAULT_RULES) -> list[Column]:
    """Typed staged columns of an assessed frame, under their staged names."""
    out = []
    for name, raw_name, kind, _ in rules.layout:
        if name in (rules.key, rules.patient) or kind != "string":
            out.append(F.col(f"_typed_{name}").alias(name))
        else:
            out.append(F.col(raw_name).alias(name))
    return out


def accepted_rows(assessed: DataFrame, rules: StagingRules = DEFAULT_RULES, extra: list[str] = ()) -> DataFrame:
    """The staged table: assessed rows without reasons, in staged column order."""
    return assessed.where(F.size(REASONS) == 0).select(*staged_columns(rules), *extra)


def rejected_rows(assessed: DataFrame, rules: StagingRules = DEFAULT_RULES) -> DataFrame:
    """The quarantine: raw key, patient, batch and landing time with every reason."""
    return assessed.where(F.size(REASONS) > 0).select(
        rules.raw_of(rules.key), rules.raw_of(rules.patient),
        presets.BATCH_COLUMN, presets.LOADED_AT_COLUMN, REASONS,
    )


def stage(raw: DataFrame, rules: StagingRules = DEFAULT_RULES) -> DataFrame:
    """Staged rows of a raw extract (lazy)."""
    return accepted_rows(assess(raw, rules), rules)


def rejections(raw: DataFrame, rules: StagingRules = DEFAULT_RULES) -> DataFrame:
    """Rejected rows of a raw extract with their reasons (lazy)."""
    return rejected_rows(assess(raw, rules), rules)
