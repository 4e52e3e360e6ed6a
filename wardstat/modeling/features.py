"""Feature layout fitted on training rows: standardised numeric columns (population
deviation, 0 for a constant column) followed by one indicator per training category of
each categorical column, categories sorted by code point. The fitted layout is written as
SQL so it can be stored with the model as a pipeline stage."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"


def _sql_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(x: float) -> str:
    return f"CAST('{x!r}' AS DOUBLE)"


@dataclass
class FeatureLayout:
    """Fitted preprocessing: (column, mean, population deviation) per numeric feature and
    the sorted training categories per categorical column."""

    numeric: list[tuple[str, float, float]] = field(default_factory=list)
    categorical: list[tuple[str, list[str]]] = field(default_factory=list)

    def rows(self) -> list[tuple[int, str, str, str]]:
        """(position, feature, block, source_column) in vector order."""
        out = [(c, "numeric", c) for c, _, _ in self.numeric]
        out += [(f"{c}_{v}", "categorical", c) for c, cats in self.categorical for v in cats]
        return [(i, f, b, s) for i, (f, b, s) in enumerate(out)]

    def names(self) -> list[str]:
        return [f for _, f, _, _ in self.rows()]

    def numeric_columns(self) -> list[Column]:
        return [(F.lit(0.0) if not sd else (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(c)
                for c, mean, sd in self.numeric]

    def indicator_columns(self) -> list[tuple[str, str, Column]]:
        return [(c, f"{c}_{v}", F.when(F.col(c) == F.lit(v), 1).otherwise(0))
                for c, cats in self.categorical for v in cats]

    def sql(self) -> str:
        """A SELECT over ``__THIS__`` adding one column ``__f<i>`` per feature."""
        parts = []
        for c, mean, sd in self.numeric:
            parts.append("0.0D" if not sd else f"(CAST(`{c}` AS DOUBLE) - {_sql_double(mean)}) / {_sql_double(sd)}")
        for c, cats in self.categorical:
            parts += [f"CASE WHEN `{c}` = {_sql_string(v)} THEN 1.0D ELSE 0.0D END" for v in cats]
        cols = ", ".join(f"{p} AS __f{i}" for i, p in enumerate(parts))
        return f"SELECT *, {cols} FROM __THIS__"

    def stages(self) -> list[Transformer]:
        """Pipeline stages that add the ``features`` vector column."""
        n = len(self.names())
        return [SQLTransformer(statement=self.sql()),
                VectorAssembler(inputCols=[f"__f{i}" for i in range(n)], outputCol=FEATURES)]


def fit_layout(train: DataFrame, numeric: list[str], categorical: list[str]) -> FeatureLayout:
    """Fit means, population deviations and category lists on training rows (two small
    aggregates). The category lists are model parameters, one feature per category."""
    aggs = []
    for i, c in enumerate(numeric):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")]
    stats = train.agg(*aggs).first() if numeric else None
    num = [(c, float(stats[f"m{i}"] or 0.0), float(stats[f"s{i}"] or 0.0)) for i, c in enumerate(numeric)]
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in categorical])
    distinct = train.select(F.inline(pairs)).where(F.col("v").isNotNull()).distinct().collect()
    cats = []
    for c in categorical:
        values = sorted({r["v"] for r in distinct if r["c"] == c})
        cats.append((c, values))
    return FeatureLayout(num, cats)


def with_features(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """``df`` with the ``features`` vector column (helper columns dropped)."""
    out = df
    for stage in layout.stages():
        out = stage.transform(out)
    return out.drop(*[f"__f{i}" for i in range(len(layout.names()))])
