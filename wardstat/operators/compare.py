"""Reconciling two tables that should hold the same entities and values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def differences(left: DataFrame, right: DataFrame, key: str, right_key: Column, columns: Mapping[str, str],
                names: tuple[str, str] = ("left_value", "right_value")) -> DataFrame:
    """(key, field, two values as text) for every value on which the tables disagree.

    ``columns`` maps the compared columns of ``left`` to those of ``right``. A key that one table
    lacks gives one row with field 'presence'. Rows without a key are left out. A key is reduced to
    one row per table before the join, however often it is repeated; where its rows differ, the
    smallest values in column order stand for it.
    """
    def one_row(df: DataFrame, key_of: Column, sources: list[str], side: str) -> DataFrame:
        values = F.struct(*[F.col(f"`{s}`").cast("string").alias(c) for c, s in zip(columns, sources, strict=True)])
        return df.select(key_of.alias(key), values.alias(side)).where(F.col(key).isNotNull()).groupBy(key).agg(
            F.min(side).alias(side))

    both = one_row(left, F.col(key), list(columns), "a").join(one_row(right, right_key, list(columns.values()), "b"), key, "full")
    entry = lambda field, a, b: F.struct(F.lit(field).alias("field"), a.alias(names[0]), b.alias(names[1]))
    presence = lambda side: F.when(F.col(side).isNull(), "absent").otherwise("present")
    unequal = [F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), entry(c, F.col(f"a.{c}"), F.col(f"b.{c}"))) for c in columns]
    found = F.when(F.col("a").isNull() | F.col("b").isNull(), F.array(entry("presence", presence("a"), presence("b")))).otherwise(
        F.array_compact(F.array(*unequal)))
    return both.select(key, F.inline(found))
