"""What a fitted logistic regression says about each feature: the average change of the predicted
probability when that one thing is altered on every row and all else stays the same."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.modeling.features import FeatureLayout

SCHEMA = "feature string, effect double, importance double, encounters long"


def _probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def average_effects(rows: DataFrame, layout: FeatureLayout, coefficients: Sequence[float], intercept: float) -> DataFrame:
    """One row per feature: ``effect`` in percentage points, ``importance`` (absolute coefficient times the
    feature's deviation) and, for a category, its ``encounters``. Most important first.

    A numeric measure is raised by 1 (no effect if it is constant); a categorical column is set to
    the category. All features are averaged in one pass that returns one number each.
    """
    n_numeric = len(layout.numeric)
    margin = F.lit(float(intercept))
    for weight, column in zip(coefficients, layout.numeric_columns()):
        margin = margin + F.lit(float(weight)) * column
    weights, parts, at = {}, {}, n_numeric
    for column, categories in layout.categorical:
        weights[column] = dict(zip(categories, map(float, coefficients[at:at + len(categories)])))
        at += len(categories)
        known = F.create_map(*[F.lit(x) for pair in weights[column].items() for x in pair])
        parts[column] = F.coalesce(F.try_element_at(known, F.col(column)), F.lit(0.0))
        margin = margin + parts[column]
    prepared = rows.select(margin.alias("margin"), *[F.struct(F.col(c).alias("value"), p.alias("weight")).alias(c) for c, p in parts.items()])

    averages = [F.count("*").alias("n"), F.avg(_probability(F.col("margin"))).alias("p")]
    averages += [F.avg(_probability(F.col("margin") + F.lit(float(w) / sd if sd else 0.0))).alias(f"numeric{i}")
                 for i, (w, (_, _, sd)) in enumerate(zip(coefficients, layout.numeric))]
    for column, known in weights.items():
        for i, (category, weight) in enumerate(known.items()):
            averages += [F.avg(_probability(F.col("margin") - F.col(f"{column}.weight") + F.lit(weight))).alias(f"{column}_p{i}"),
                         F.count_if(F.col(f"{column}.value") == F.lit(category)).alias(f"{column}_n{i}")]
    found = prepared.agg(*averages).first()

    out = [(name, 100 * (found[f"numeric{i}"] - found["p"]), abs(float(coefficients[i])) if sd else 0.0, None)
           for i, (name, _, sd) in enumerate(layout.numeric)] if found["n"] else []
    for column, known in weights.items():
        for i, (category, weight) in enumerate(known.items()):
            share = found[f"{column}_n{i}"] / found["n"]
            out.append((f"{column}_{category}", 100 * (found[f"{column}_p{i}"] - found["p"]),
                        abs(weight) * (share * (1 - share)) ** 0.5, found[f"{column}_n{i}"]))
    return rows.sparkSession.createDataFrame(out, SCHEMA).orderBy(F.desc("importance"), "feature")
