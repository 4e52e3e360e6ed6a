"""In-band missing-value tokens ('?', 'None', '') and their conversion to true nulls."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: Sequence[str]) -> Column:
    """True when the value is null or exactly one of ``tokens`` (case-sensitive, untrimmed)."""
    c = _col(c)
    if not tokens:
        return c.isNull()
    return c.isNull() | c.isin(list(tokens))


def null_if_token(c: Column | str, tokens: Sequence[str]) -> Column:
    """The value, or null when it equals one of ``tokens``."""
    c = _col(c)
    if not tokens:
        return c
    return F.when(~c.isin(list(tokens)), c)


def normalize_null_tokens(
    df: DataFrame, tokens: Sequence[str] = ("?", "None", ""), columns: Iterable[str] | None = None
) -> DataFrame:
    """Turn in-band tokens into nulls in every string column (or in ``columns``).

    One projection, no shuffle; column order and non-text columns are unchanged. Applying it
    twice equals applying it once.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: null_if_token(F.col(f"`{c}`"), tokens) for c in columns})
