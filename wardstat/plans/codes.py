"""Code lookup jobs: parse the stacked lookup file, decode extract codes, find codes the
lookup does not describe, and fold specialties into broad groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat import presets
from wardstat.functions.numbers import parse_integer
from wardstat.operators.cleaning import collapse_specialties as collapse
from wardstat.operators.joins import join_lookup
from wardstat.plans import common
from wardstat.session import work_dir
from wardstat.sources.lookups import decode_codes, parse_code_lookups

DESCRIPTION_COLUMNS = {
    "admission_type_id": "admission_type_desc",
    "discharge_disposition_id": "discharge_disposition_desc",
    "admission_source_id": "admission_source_desc",
}


def lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed lookup file, computed once per job: each decoded column joins against it,
    so it is checkpointed instead of being parsed again for every join."""
    work_dir(spark)
    return parse_code_lookups(common.table(spark, data_dir, "id_mapping_lines")).checkpoint(eager=True)


def load_code_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup file as one (domain, code, description) table."""
    return lookups(spark, data_dir)


def decode_encounter_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row with descriptions of its three coded columns."""
    df = common.extract(spark, data_dir).select(
        "encounter_id", "loaded_at", *DESCRIPTION_COLUMNS)
    out = decode_codes(df, lookups(spark, data_dir), DESCRIPTION_COLUMNS)
    return out.select("encounter_id", "loaded_at",
                      *[c for pair in DESCRIPTION_COLUMNS.items() for c in pair])


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded values the lookup does not describe, per domain, with their row counts.

    The extract is first reduced to (domain, code text, rows) by one partial aggregate, so
    only the distinct codes meet the lookup.
    """
    df = common.extract(spark, data_dir)
    pairs = F.array(*[F.struct(F.lit(c).alias("domain"), F.col(c).alias("code_text"))
                      for c in presets.CODE_DOMAINS])
    counts = df.select(F.inline(pairs)).groupBy("domain", "code_text").agg(F.count(F.lit(1)).alias("rows"))
    lk = lookups(spark, data_dir).select(F.col("domain").alias("l_domain"), F.col("code").alias("l_code"))
    cond = (F.col("domain") == F.col("l_domain")) & (parse_integer(F.col("code_text"), "long") == F.col("l_code"))
    return join_lookup(counts, lk, cond, "left_anti")


def collapse_specialties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract row: broad specialty group and payer group."""
    return collapse(common.extract(spark, data_dir), common.table(spark, data_dir, "specialty_groups"))
