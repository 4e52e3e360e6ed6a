"""Column profiles and table summaries.

A profile is computed from one scan: the table is unpivoted to (column, value) cells inside
the scan stage, aggregated first by (column, value) — partial aggregation collapses
repeated values map-side, and distinct values spread over tasks by hash — and then by
column, which only sees one row per distinct value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wardstat.functions.nulls import is_missing
from wardstat.functions.numbers import half_up_percent, parse_integer

PROFILE_COLUMNS = ["column_name", "data_type", "nulls", "uniq_values", "total_data", "null_percentage"]


def type_name(data_type) -> str:
    """Spark's short type name, with 'long' for 64-bit integers (int, string, timestamp…)."""
    return "long" if isinstance(data_type, LongType) else data_type.simpleString()


def schema_frame(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(position, column_name, data_type) of ``df``'s schema: one row per column."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    rows = [(i + 1, f.name, type_name(f.dataType)) for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


def cells(df: DataFrame, columns: Sequence[str] | None = None, ids: Sequence[str] = (),
          name: str = "column_name", value: str = "col_value") -> DataFrame:
    """One (ids…, column, text value) row per row and column, nulls included (a lateral
    unpivot). Values are cast to text; ids are carried as they are."""
    columns = list(columns or df.columns)
    id_alias = {i: f"__id_{k}" for k, i in enumerate(ids)}
    projected = df.select(*[F.col(f"`{i}`").alias(a) for i, a in id_alias.items()],
                          *[F.col(f"`{c}`").cast("string").alias(c) for c in columns])
    long = projected.unpivot(list(id_alias.values()), columns, name, value)
    return long.select(*[F.col(a).alias(i) for i, a in id_alias.items()], name, value)


def profile(df: DataFrame, tokens: Sequence[str] = ("?", "None", ""), count_null_as_value: bool = False,
            approx_rsd: float | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: data_type, nulls (missing values), uniq_values (distinct non-missing
    values; plus one when ``count_null_as_value`` and any value is missing), total_data
    and null_percentage (half up, 2 places), plus its 1-based ``position``.

    With ``approx_rsd`` the distinct count is a HyperLogLog++ estimate with that relative
    standard deviation; its sketches merge map-side, so the shuffle is one sketch per
    column per task.
    """
    long = cells(df, columns)
    value = F.col("col_value")
    missing = is_missing(value, tokens)
    if approx_rsd is not None:
        per_col = long.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("total_data"),
            F.count_if(missing).alias("nulls"),
            F.approx_count_distinct(F.when(~missing, value), approx_rsd).alias("uniq_values"))
    else:
        per_value = long.groupBy("column_name", F.when(~missing, value).alias("v")).agg(
            F.count(F.lit(1)).alias("n"))
        per_col = per_value.groupBy("column_name").agg(
            F.sum("n").alias("total_data"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("v").alias("uniq_values"))
    uniq = F.col("uniq_values")
    if count_null_as_value:
        uniq = uniq + F.when(F.col("nulls") > 0, 1).otherwise(0)
    types = schema_frame(df, columns)
    # per_col has one row per column, so it is the side to broadcast.
    joined = types.join(F.broadcast(per_col), "column_name", "left")
    return joined.select(
        "position", "column_name", "data_type",
        F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(uniq, F.lit(0)).cast("long").alias("uniq_values"),
        F.coalesce(F.col("total_data"), F.lit(0)).cast("long").alias("total_data"),
        half_up_percent(F.col("nulls"), F.col("total_data")).alias("null_percentage"),
    )


def sparsest_first(profile_df: DataFrame) -> DataFrame:
    return profile_df.orderBy(F.col("null_percentage").desc_nulls_last(), F.col("column_name"))


def missing_ranked(profile_df: DataFrame) -> DataFrame:
    """Profile rows with missing values, ranked 1, 2, … sparsest first.

    The ranking window runs over the profile (one row per column), never over data rows.
    """
    w = Window.orderBy(F.col("null_percentage").desc_nulls_last(), F.col("column_name"))
    return (profile_df.where(F.col("nulls") > 0)
            .withColumn("rank", F.row_number().over(w))
            .select("rank", *PROFILE_COLUMNS))


def profile_drift(current: DataFrame, baseline: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Compare two profiles column by column (full outer join on column_name): both sides'
    null_percentage and uniq_values, the change in points, and a status of added,
    removed, drifted (|change| at least ``threshold``) or stable."""
    cur = current.select("column_name", F.col("null_percentage").alias("cur_pct"),
                         F.col("uniq_values").alias("cur_uniq"))
    base = baseline.select("column_name", F.col("null_percentage").alias("base_pct"),
                           F.col("uniq_values").alias("base_uniq"))
    j = cur.join(base, "column_name", "full_outer")
    change = (F.col("cur_pct").cast("decimal(12,2)") - F.col("base_pct").cast("decimal(12,2)")).cast("double")
    status = (F.when(F.col("base_pct").isNull() & F.col("base_uniq").isNull(), "added")
              .when(F.col("cur_pct").isNull() & F.col("cur_uniq").isNull(), "removed")
              .when(F.abs(change) >= threshold, "drifted")
              .otherwise("stable"))
    return j.select(
        "column_name",
        F.col("base_pct").alias("baseline_null_percentage"),
        F.col("cur_pct").alias("current_null_percentage"),
        change.alias("null_pct_change"),
        F.col("base_uniq").cast("long").alias("baseline_uniq_values"),
        F.col("cur_uniq").cast("long").alias("current_uniq_values"),
        status.alias("status"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, row_count) for every distinct exact value, null its own group."""
    long = cells(df, columns, name="column_name", value="value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int"))


def key_summary(df: DataFrame, key: str, entity: str, entity_missing: Sequence[str] = ("?",)) -> DataFrame:
    """total rows, distinct entities (missing excluded), and rows minus distinct non-null keys."""
    ent = F.col(entity)
    return df.agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.countDistinct(F.when(~is_missing(ent, entity_missing), ent)).alias("distinct_patients"),
        F.countDistinct(F.col(key)).alias("_keys"),
    ).select("total_encounters", "distinct_patients",
             (F.col("total_encounters") - F.col("_keys")).alias("duplicate_encounters"))


def per_entity(df: DataFrame, entity: str, key: str, entity_missing: Sequence[str] = ("?",)) -> DataFrame:
    """Per entity value: distinct non-null keys and rows.

    Planned as a single-distinct aggregate: partial aggregation by (entity, key) first,
    so an entity holding a large share of rows is spread over tasks by key before its
    per-entity totals are merged.
    """
    ent = F.col(entity)
    return (df.where(~is_missing(ent, entity_missing))
            .groupBy(entity)
            .agg(F.countDistinct(F.col(key)).alias("encounters"), F.count(F.lit(1)).alias("rows")))


def numeric_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """min, max, mean and count of the integer-valued text of each column, from one
    aggregate; non-integer text and nulls are ignored."""
    aggs: list[Column] = []
    for i, c in enumerate(columns):
        v = parse_integer(c, "long")
        aggs += [F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"),
                 F.avg(v).alias(f"av{i}"), F.count(v).alias(f"n{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"mn{i}").alias("min_value"),
                              F.col(f"mx{i}").alias("max_value"), F.col(f"av{i}").alias("mean_value"),
                              F.col(f"n{i}").alias("non_null"))
                     for i, c in enumerate(columns)])
    return one.select(F.inline(rows))


def distribution(df: DataFrame, column: str, count_name: str = "encounter_count",
                 order: bool = True) -> DataFrame:
    """Rows per exact value and their half-up percentage of all rows.

    The total comes from the grouped frame itself; both branches share one exchange, so the
    table is scanned once.
    """
    grouped = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = grouped.agg(F.sum(count_name).alias("__total"))
    out = grouped.crossJoin(F.broadcast(total)).select(
        column, count_name, half_up_percent(F.col(count_name), F.col("__total")).alias("percentage"))
    return out.orderBy(F.col(column).asc_nulls_last()) if order else out
