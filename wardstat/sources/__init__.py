"""Readers and writers: Parquet tables, CSV landing files, JDBC, the code lookup file."""

from wardstat.sources.tables import read_extract, read_table, EXTRACT_SCHEMA

__all__ = ["read_extract", "read_table", "EXTRACT_SCHEMA"]
