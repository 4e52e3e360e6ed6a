"""Column expressions shared by the jobs. Every function returns a ``Column`` built from
built-in Spark functions, so it stays inside whole-stage code generation."""

from wardstat.functions.codes import (
    admission_class,
    diagnosis_group,
    gender_synonyms,
    truthy_flag,
    binary_target,
    visit_tier,
)
from wardstat.functions.nulls import is_missing, null_if_token, normalize_null_tokens
from wardstat.functions.numbers import half_up_mean, half_up_percent, int_div, parse_integer

__all__ = [
    "admission_class", "diagnosis_group", "gender_synonyms", "truthy_flag", "binary_target",
    "visit_tier", "is_missing", "null_if_token", "normalize_null_tokens", "half_up_mean",
    "half_up_percent", "int_div", "parse_integer",
]
