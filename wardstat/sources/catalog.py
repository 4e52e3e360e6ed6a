"""Publishing tables: each refresh writes a new folder and then repoints the catalog table in one
step. Readers always find the old table or the new one, and no earlier files are deleted."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardstat.sources.files import csv_read_options, write_csv


def _point_table(spark: SparkSession, schema: str, table: str, path: str, source: str, columns: StructType,
                 **options: str) -> DataFrame:
    """Make ``schema.table`` read the files of ``path``, which are complete.

    A table that exists with the same columns gets the new location. Only a change of columns
    needs a new definition, between whose removal and creation the table is missing.
    """
    name = f"`{schema}`.`{table}`"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    kinds = [(f.name, f.dataType) for f in columns]
    if spark.catalog.tableExists(name) and [(f.name, f.dataType) for f in spark.table(name).schema] == kinds:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path, source, columns, **options)
    return spark.table(name)


def publish_table(spark: SparkSession, df: DataFrame, root: str, schema: str, table: str) -> DataFrame:
    """Write ``df`` as Parquet under ``root`` and make ``schema.table`` read it.

    Creates the schema when it is missing and replaces the table in full: the new data
    goes to a folder of its own, then the (external) table is pointed to it. If writing fails,
    the table stays as it was.
    """
    path = os.path.join(root, f"{table}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return _point_table(spark, schema, table, path, "parquet", df.schema)


def publish_csv_table(df: DataFrame, root: str, schema: str, table: str) -> DataFrame:
    """Write ``df`` as headed CSV files under ``root`` and make ``schema.table`` read them."""
    spark = df.sparkSession
    path = write_csv(df, os.path.join(root, f"{table}-{uuid.uuid4().hex[:12]}"))
    return _point_table(spark, schema, table, path, "csv", df.schema, **csv_read_options())


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as a temporary view that SQL queries can read, and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
