"""CSV landing files: writing headed CSV and reading it back with a declared or inferred
schema. Text survives the round trip exactly: empty strings stay empty (quoted), nulls
stay null, and commas, quotes, line breaks, non-ASCII text and edge spaces are kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardstat.functions.nulls import null_if_token

# Writer and reader options that make the text round trip exact.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": None,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> str:
    """Write ``df`` as headed CSV files into the new folder ``path``.

    Quoting is on for fields with separators, quotes or line breaks; an empty string is
    written as "" and null as an empty field, so the two stay distinct. The folder must not
    exist yet: the writer never replaces data it did not make. A file has at most
    ``rows_per_file`` rows, so that files that cannot be split are still read in parallel.
    """
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    for k, v in _CSV_OPTIONS.items():
        if v is not None:
            writer = writer.option(k, v)
    writer.csv(path)
    return path


def csv_read_options(multi_line: bool = True) -> dict[str, str]:
    """Reader options that give back what :func:`write_csv` wrote."""
    options = {k: v for k, v in _CSV_OPTIONS.items() if v is not None}
    # An unquoted empty field is null; a quoted "" is an empty string. The parser reports
    # unquoted empty fields as ``nullValue``, so it gets a marker no text contains.
    return {**options, "multiLine": str(multi_line).lower(), "nullValue": "\u0000", "emptyValue": ""}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             null_tokens: Sequence[str] = (), infer: bool = False, multi_line: bool = True) -> DataFrame:
    """Read headed CSV files.

    With ``schema`` the columns are typed as declared and nothing is inferred; with
    ``infer`` the types are sampled from the data and tokens stay as text. Quoted
    fields may hold line breaks; pass ``multi_line=False`` where none does, so that Spark can
    split large files. ``null_tokens`` become nulls in every text column.
    """
    reader = spark.read.options(**csv_read_options(multi_line))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    elif infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if null_tokens:
        text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        df = df.withColumns({c: null_if_token(df[f"`{c}`"], null_tokens) for c in text})
    return df
