"""Integer parsing of text measures and exact half-up rounding of rates and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str, kind: str = "int") -> Column:
    """Integer text as ``int`` or ``long``; null for anything else or on overflow.

    Accepted: ASCII digits with an optional sign, surrounded by any white space or control
    characters (code points up to U+0020). Decimals ('3.5'), exponents, other digit
    scripts and empty text are not integers. This is Spark's own ``try_cast``, which
    follows these rules whatever the session's ANSI setting, and runs in generated code.
    """
    return _col(c).try_cast(kind)


def int_div(a: Column, b: Column) -> Column:
    """Integer division rounded toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def half_up_percent(num: Column | str, den: Column | str) -> Column:
    """100 × num ÷ den rounded half up to 2 places, computed exactly in integers.

    Hundredths are (20000·num + den) div (2·den). The numerator of a count ratio is never
    negative; a sign is applied separately so that the rule also holds for negative values.
    Null when ``den`` is 0 or null.
    """
    num = _col(num).cast("long")
    den = _col(den).cast("long")
    mag = int_div(F.abs(num) * F.lit(20000) + den, den * F.lit(2))
    signed = F.when(num < 0, -mag).otherwise(mag)
    return F.when(den > 0, signed.cast("double") / F.lit(100.0))


def half_up_mean(total: Column | str, n: Column | str) -> Column:
    """total ÷ n rounded half up (away from zero) to 2 places, exactly; null when n is 0."""
    total = _col(total).cast("long")
    n = _col(n).cast("long")
    mag = int_div(F.abs(total) * F.lit(200) + n, n * F.lit(2))
    signed = F.when(total < 0, -mag).otherwise(mag)
    return F.when(n > 0, signed.cast("double") / F.lit(100.0))
