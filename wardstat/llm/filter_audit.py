"""Audit of how text filters interact: what each would remove in every order in which they can run.

A filter that runs late finds only what earlier ones left, so its own count says little. All that
matters about a document is which filters it fails. Documents are therefore counted by that mask,
and each of the few masks is folded over the array of all orders: a mask and an order tell at which
step the document goes, which later filters would have removed it as well, and so on. The results,
weighted by the mask's count, are summed up by order and step.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardstat.llm.common import WORD, dealt_anew, read_documents, text_of

#: Letters of the filters; the position is the filter's bit in a mask.
FILTERS = "ABCDE"
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def text_failures(text: Column) -> dict[str, Column]:
    """Whether a text fails: A too short, B few different words, C capitals, D markup characters."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {"A": F.size(words) < 200,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
            "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 3,
            "D": F.regexp_like(text, F.lit("[#$%&*|]"))}


def failure_masks(docs: DataFrame) -> DataFrame:
    """(doc_id, part, mask): part is the language, bit i of mask says that the document fails FILTERS[i].

    E, a copy, is a text that a smaller doc_id has too.
    """
    text = text_of(docs)
    bits = [F.when(fails, 1 << FILTERS.index(name)).otherwise(0) for name, fails in text_failures(text).items()]
    rows = docs.select(docs["doc_id"].alias("doc_id"), F.coalesce(docs["lang"], F.lit("")).alias("part"),
                       sum(bits[1:], bits[0]).alias("mask"), F.sha2(text.cast("binary"), 256).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    copy = F.when(F.col("doc_id") > F.col("first_id"), 1 << FILTERS.index("E")).otherwise(0)
    return rows.join(dealt_anew(first), "digest", "left").select("doc_id", "part", (F.col("mask") + copy).alias("mask"))


def fold_orders(mask: Column, count: Column, good: Column, toxic: Column) -> Column:
    """For one mask a struct (filter_order, step, filter, MEASURES) per order and step."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    bits = F.array(*[F.lit(1 << i) for i in range(len(FILTERS))])
    bit = lambda name: F.element_at(bits, F.instr(F.lit(FILTERS), name))

    def steps(order: Column) -> Column:
        letters = F.split(order, "")

        def at(name: Column, i: Column) -> Column:
            earlier = F.aggregate(F.slice(letters, F.lit(1), i), F.lit(0), lambda so_far, x: so_far.bitwiseOR(bit(x)))
            fails, gone = mask.bitwiseAND(bit(name)) != 0, mask.bitwiseAND(earlier) != 0
            weighted = lambda weight, when: F.when(when, weight).otherwise(F.lit(0).cast("long"))
            return F.struct(
                order.alias("filter_order"), (i + 1).alias("step"), name.alias("filter"),
                weighted(count, ~gone & ~fails).alias("kept"), weighted(count, ~gone & fails).alias("removed"),
                weighted(count, gone & fails).alias("redundant"), weighted(count, mask == bit(name)).alias("unique_fails"),
                weighted(good, ~gone & fails).alias("good_lost"), weighted(toxic, ~gone & fails).alias("toxic_lost"))

        return F.transform(letters, at)

    return F.flatten(F.transform(orders, steps))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of each order, by language.

    One row per part (language, empty for null), filter_order and step, with the long columns
    MEASURES and ``shapley``: what the step's filter removes, summed over all orders. ``labels`` has
    doc_id, quality and toxic; a document counts as good or toxic if any of its labels says so.
    Null texts are empty ones, rows that repeat an id count each, an empty table has no parts.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    cells = failure_masks(docs).join(dealt_anew(marks), "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    folded = cells.select("part", F.inline(fold_orders(*map(F.col, ["mask", "docs", "good", "toxic"]))))
    summed = folded.groupBy("part", "filter_order", "step", "filter").agg(*[F.sum(m).alias(m) for m in MEASURES])
    shares = summed.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return summed.join(shares, ["part", "filter"]).select("part", "filter_order", "step", *MEASURES, "shapley")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of the five filters over all documents."""
    return audit_filters(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
