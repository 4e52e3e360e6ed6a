"""Cleaning: the narrow analysis table from staged rows, the wide table from raw rows,
sparse-column dropping and specialty/payer folding. Row-wise steps only: one filter and
one projection each, so cleaning never shuffles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.codes import (
    admission_class, binary_target, decode_admission_type, diagnosis_group, gender_synonyms,
)
from wardstat.functions.nulls import normalize_null_tokens
from wardstat.functions.numbers import parse_integer
from wardstat.operators.joins import join_lookup

CLEAN_NARROW_COLUMNS = [
    "encounter_id", "patient_id", "gender_clean", "age_group", "length_of_stay",
    "num_lab_procedures", "num_medications", "number_emergency_visits",
    "number_inpatient_visits", "admission_type_clean", "primary_diag_code",
    "readmitted_flag_binary", "primary_diagnosis_group",
]


def valid_rows(df: DataFrame, required: str, gender: str,
               excluded: Sequence[str] = presets.EXCLUDED_GENDERS) -> DataFrame:
    """Keep rows with ``required`` present and a gender that is neither null nor excluded."""
    g = F.col(gender)
    return df.where(F.col(required).isNotNull() & g.isNotNull() & ~g.isin(list(excluded)))


def clean_narrow(staged: DataFrame,
                 positives: Sequence[str] = presets.READMITTED_30_DAY_LABELS,
                 admission_names: Mapping[int, str] = presets.ADMISSION_TYPE_NAMES,
                 keep: Sequence[str] = ()) -> DataFrame:
    """The 13-column clean table from staged rows, followed by the columns of ``keep`` as they are.

    Keeps rows with a patient and a valid gender; maps gender synonyms; labels missing age
    and diagnosis 'Unknown'; zero-fills the measures; decodes admission type codes and
    classifies them by keyword; sets the 30-day target; groups the primary diagnosis.
    """
    df = valid_rows(staged, "patient_id", "gender")
    code = F.col("primary_diagnosis_code")
    unknown = F.lit(presets.UNKNOWN_LABEL)
    return df.select(
        "encounter_id",
        "patient_id",
        gender_synonyms("gender").alias("gender_clean"),
        F.when(F.col("age").isNull() | (F.col("age") == "?"), unknown)
         .otherwise(F.col("age")).alias("age_group"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in presets.CLEAN_MEASURES],
        admission_class(decode_admission_type("admission_type", admission_names)).alias("admission_type_clean"),
        F.when(code.isNull() | (code == "?"), unknown).otherwise(code).alias("primary_diag_code"),
        binary_target("readmitted_flag", positives).alias("readmitted_flag_binary"),
        diagnosis_group(code).alias("primary_diagnosis_group"),
        *keep,
    )


def wide_keep_condition(patient: str = presets.PATIENT_COLUMN, gender: str = "gender"):
    """Row filter of the wide clean table on raw text: patient present (not null, not '?')
    and gender present and not excluded."""
    p, g = F.col(patient), F.col(gender)
    return (p.isNotNull() & (p != "?") & g.isNotNull() & (g != "?")
            & ~g.isin(list(presets.EXCLUDED_GENDERS)))


def clean_wide(raw: DataFrame,
               positives: Sequence[str] = presets.READMITTED_30_DAY_LABELS,
               measures: Sequence[str] = presets.WIDE_MEASURES,
               fill_value: int = 0) -> DataFrame:
    """Every raw column with '?' read as null, invalid rows dropped (repeats stay), the
    measures as zero-filled integers, plus gender_clean (title case), readmitted_binary and
    primary_diagnosis_group."""
    df = normalize_null_tokens(raw, presets.CLEANING_NULL_TOKENS, presets.EXTRACT_TEXT_COLUMNS)
    df = valid_rows(df, presets.PATIENT_COLUMN, "gender")
    df = df.withColumns({m: F.coalesce(parse_integer(m, "int"), F.lit(fill_value)) for m in measures})
    return df.withColumns({
        "gender_clean": F.initcap("gender"),
        "readmitted_binary": binary_target("readmitted", positives),
        "primary_diagnosis_group": diagnosis_group("diag_1"),
    })


def sparse_columns(df: DataFrame, max_missing_pct: float = 90.0,
                   tokens: Sequence[str] = ("?",)) -> list[str]:
    """Columns whose missing share (null or a token) exceeds ``max_missing_pct`` percent.

    One aggregate over the table: a missing count per column and the row count. The
    comparison is exact: 100·missing > pct·rows.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        miss = c.isNull()
        if tokens and f.dataType.simpleString() == "string":
            miss = miss | c.isin(list(tokens))
        aggs.append(F.count_if(miss).alias(f"m{i}"))
    row = df.agg(*aggs).first()
    rows = row["__rows"]
    out = []
    for i, f in enumerate(df.schema.fields):
        if rows and 100 * row[f"m{i}"] > max_missing_pct * rows:
            out.append(f.name)
    return out


def drop_sparse_columns(df: DataFrame, max_missing_pct: float = 90.0,
                        tokens: Sequence[str] = ("?",)) -> DataFrame:
    """``df`` without the columns too sparse to model; others keep their order."""
    return df.drop(*sparse_columns(df, max_missing_pct, tokens))


def specialty_group(df: DataFrame, groups: DataFrame, specialty: str = "medical_specialty",
                    group: str = "specialty_group", default: str = "Unknown/Other") -> DataFrame:
    """Attach the broad group of ``specialty`` by exact, case-sensitive match.

    ``groups`` is a curated lookup, joined after its size was checked; unmatched, null and
    '?' values get ``default``.
    """
    lookup = groups.select(F.col(specialty).alias("__spec"), F.col(group).alias("__group"))
    joined = join_lookup(df, lookup, df[specialty] == lookup["__spec"], "left")
    return joined.withColumn(group, F.coalesce(F.col("__group"), F.lit(default))).drop("__spec", "__group")


def collapse_specialties(raw: DataFrame, groups: DataFrame) -> DataFrame:
    """Per extract row: specialty folded into its broad group, missing payer as Unknown."""
    df = specialty_group(raw.select("encounter_id", "loaded_at", "medical_specialty", "payer_code"), groups)
    payer = F.col("payer_code")
    return df.select(
        "encounter_id", "loaded_at", "medical_specialty", "specialty_group",
        F.when(payer.isNull() | (payer == "?"), F.lit(presets.UNKNOWN_LABEL)).otherwise(payer).alias("payer_group"),
    )
