"""The stacked code lookup file: three headed (code, description) CSV sections in one file,
separated by lines holding a lone comma, delivered one physical line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.numbers import parse_integer
from wardstat.operators.joins import join_lookup

HEADER_SUFFIX = ",description"


def parse_code_lookups(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """(domain, code, description) rows from the lookup file's lines.

    Each line loses its trailing carriage return. A line 'X,description' opens domain X; a
    lone comma separates sections. A record's code is the text before the first comma and
    its description the rest, both with CSV quotes removed and edge spaces trimmed; text such as
    NULL stays text.

    A record belongs to the nearest header above it, found in one pass over the file in line
    order. A code lookup file is one small file, whatever the size of the extract.
    """
    text = F.regexp_replace(F.col(line), r"\r$", "")
    df = lines.select(F.col(line_no).alias("n"), text.alias("t"))
    is_header = F.col("t").endswith(HEADER_SUFFIX) & ~F.col("t").startswith(",")
    domain = F.when(is_header, F.expr(f"substring(t, 1, length(t) - {len(HEADER_SUFFIX)})"))
    above = F.last(domain, ignorenulls=True).over(Window.orderBy("n"))
    owned = df.withColumn("domain", above).where(
        ~is_header & (F.trim(F.col("t")) != ",") & (F.trim(F.col("t")) != "") & F.col("domain").isNotNull())
    code = F.trim(F.regexp_replace(F.substring_index(F.col("t"), ",", 1), '^ *"([^"]*)" *$', "$1"))
    rest = F.trim(F.regexp_extract(F.col("t"), "^[^,]*,(.*)$", 1))
    inner = F.regexp_replace(F.regexp_extract(rest, '^"(.*)"$', 1), '""', '"')
    description = F.trim(F.when(rest.rlike('^".*"$'), inner).otherwise(rest))
    return owned.select("domain", code.try_cast("int").alias("code"), description.alias("description"))


def decode_codes(df: DataFrame, lookups: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Attach a description to each code column: ``columns`` maps a code column to the name
    of its description column. The column's trimmed text must equal a listed integer code
    of the domain named like the column; anything else gets null.

    The lookup is small and size-checked, so each decode is a broadcast hash join.
    """
    out = df
    for col, desc in columns.items():
        lk = lookups.where(F.col("domain") == col).select(
            F.col("code").alias(f"__code_{col}"), F.col("description").alias(desc))
        out = out.withColumn(f"__key_{col}", parse_integer(F.col(col), "long"))
        out = join_lookup(out, lk, F.col(f"__key_{col}") == F.col(f"__code_{col}"), "left")
        out = out.drop(f"__key_{col}", f"__code_{col}")
    return out
