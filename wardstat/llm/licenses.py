"""License notices in texts, found by an exact set-similarity join in DataFrame functions only.

Texts are cut into overlapping blocks of words, license templates are sets of words. A block has a
template's license if it contains at least ``CONTAINMENT`` of the template's words. All tokens are
put in one global order, rarest first. A block and a template that share enough tokens must then
share one among their first few, so only blocks with such a token are paired with the template
(prefix filter), and only if they are large enough (length filter) and enough tokens follow the
shared one on both sides (positional filter). What is left is counted in full. No pair is missed.
Scattered words are no notice: the template's neighbouring words must be neighbours in the block
too, and the phrases that tell similar licenses apart must stand there as they are.
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardstat.llm.common import ascii_lower, read_documents, stored, text_of

#: Runs of digits, lower-case letters and non-ASCII characters.
TOKEN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license wherever their words stand one after the other.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


class Template(NamedTuple):
    """A license notice. ``fixed`` phrases tell it from notices of similar licenses."""

    label: str
    words: str
    fixed: tuple[str, ...] = ()


GNU = ("redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation "
       "either version {} of the license or at your option any later version")
GNU_LICENSES = [("gpl-3", "general public license", "3"), ("gpl-2", "general public license", "2"), ("lgpl", "lesser general public license", "3"),
                ("lgpl", "lesser general public license", "2 1"), ("agpl", "affero general public license", "3")]
CREATIVE_COMMONS = {"by": "attribution", "by nc": "attribution noncommercial", "by sa": "attribution sharealike", "by nd": "attribution noderivatives",
                    "by nc sa": "attribution noncommercial sharealike", "by nc nd": "attribution noncommercial noderivatives"}
TEMPLATES = [
    Template("mit", "released under the mit license"),
    Template("mit", "licensed under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
                    "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
                    "merge publish distribute sublicense and or sell copies of the software"),
    Template("apache-2", "licensed under the apache license version 2 0"),
    Template("apache-2", "you may not use this file except in compliance with the license", ("compliance with the license",)),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
                    "conditions are met"),
    *[Template(label, GNU.format(name, version), (f"gnu {name} as published", f"either version {version}")) for label, name, version in GNU_LICENSES],
    *[Template(label, f"licensed under the gnu {name} version {version}", (f"the gnu {name} version {version}",)) for label, name, version in GNU_LICENSES],
    *[Template(f"cc-{short.replace(' ', '-')}", f"licensed under cc {short} 4 0") for short in CREATIVE_COMMONS],
    *[Template(f"cc-{short.replace(' ', '-')}", f"licensed under a creative commons {name} 4 0 international license", (f"commons {name} 4 0",))
      for short, name in CREATIVE_COMMONS.items()],
]
#: Share of a template's words, and of its pairs of neighbouring words, that a block must contain.
CONTAINMENT = 0.9
#: Words in a block, twice the longest template; every second half overlaps the next block.
BLOCK = 2 * max(len(x.words.split()) for x in TEMPLATES)


def _words_in(part: Column) -> Column:
    return F.regexp_count(part, F.lit("[^ ]+"))


def _phrases(words: Column, joined: Column) -> list[Column]:
    """For each phrase a struct of its label, places, first and last start; null where it doesn't occur."""
    found = []
    for phrase, label in PHRASES.items():
        parts = F.split(joined, f" {phrase}(?= )")
        last = F.size(words) - len(phrase.split()) - _words_in(F.element_at(parts, -1))
        found.append(F.when(F.contains(joined, F.lit(f" {phrase} ")), F.struct(
            F.lit(label).alias("label"), (F.size(parts) - 1).cast("long").alias("places"),
            _words_in(parts[0]).cast("long").alias("first"), last.cast("long").alias("last"))))
    return found


def _read_texts(docs: DataFrame) -> DataFrame:
    """One stored row per document with its phrases, its template tokens, and its words if they can match.

    A text that has too few words of every template has no matching block and leaves its words behind.
    """
    names = sorted({word for template in TEMPLATES for word in template.words.split()})
    tokens = F.array(*map(F.lit, names))
    rows = docs.select(docs["doc_id"].alias("doc_id"), F.regexp_extract_all(
        ascii_lower(text_of(docs)), F.lit(TOKEN), F.lit(0)).alias("words"))
    rows = rows.select("*", F.array_intersect("words", tokens).alias("tokens"))
    marks = F.array(*[F.lit(x) for x in ("mit", "apache", "nc")])
    rows = rows.select("*", F.when(F.arrays_overlap("tokens", marks), F.concat(
        F.lit(" "), F.array_join("words", " "), F.lit(" "))).alias("joined"))
    possible = F.lit(False)
    for template in TEMPLATES:
        own = set(template.words.split())
        possible |= F.size(F.array_intersect("tokens", F.array(*map(F.lit, own)))) >= ceil(CONTAINMENT * len(own))
    return stored(rows.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"), "tokens",
        F.array_compact(F.array(*_phrases(F.col("words"), F.col("joined")))).alias("phrases"),
        F.when(possible, F.col("words")).alias("words")), "license-words")


def _templates(spark: SparkSession, rank: dict[str, int]) -> DataFrame:
    """(token, place, needed, size, template): the prefix tokens of each template, which is given by its number."""
    entries = []
    for number, template in enumerate(TEMPLATES):
        own = sorted(set(template.words.split()), key=rank.get)
        needed = ceil(CONTAINMENT * len(own))
        entries += [(token, place, needed, len(own), number, own) for place, token in enumerate(own[:len(own) - needed + 1])]
    return spark.createDataFrame(entries, "token string, place int, needed int, size int, template int, own array<string>")


def _wordings(spark: SparkSession) -> DataFrame:
    """(template, label, pairs, fixed): neighbouring words and fixed phrases of each template, set in blanks."""
    rows = []
    for number, (label, text, fixed) in enumerate(TEMPLATES):
        words = text.split()
        rows.append((number, label, [f" {a} {b} " for a, b in zip(words, words[1:], strict=False)], [f" {x} " for x in fixed]))
    return spark.createDataFrame(rows, "template int, label string, pairs array<string>, fixed array<string>")


def matching_blocks(read: DataFrame) -> DataFrame:
    """(row, start, label, score): every block that contains enough of a template, score being the share of its words."""
    counts = {r["token"]: r["count"] for r in read.select(F.explode("tokens").alias("token")).groupBy("token").count().collect()}
    names = {word for template in TEMPLATES for word in template.words.split()}
    order = sorted(names, key=lambda x: (counts.get(x, 0), x))  # one entry per template word
    rank = {x: i for i, x in enumerate(order)}

    texts = read.where("words is not null").select("row", "words")
    blocks = texts.select("row", "words", F.explode(
        F.expr(f"sequence(0, greatest(size(words) - 1, 0), {BLOCK // 2})")).alias("start"))
    blocks = blocks.select("row", "start", F.array_intersect(F.array(*map(F.lit, order)), F.slice(
        "words", F.col("start") + 1, BLOCK)).alias("block"))  # in the global order
    shared = blocks.select("*", F.posexplode("block").alias("at", "token")).join(
        F.broadcast(_templates(read.sparkSession, rank)), "token")
    enough = shared.where("size(block) >= needed").where("least(size(block) - at, size - place) >= needed")
    counted = enough.withColumn("common", F.size(F.array_intersect("block", "own"))).where("common >= needed").select(
        "row", "start", "template", (F.col("common") / F.col("size")).alias("score")).distinct()

    text = F.concat(F.lit(" "), F.array_join(F.slice("words", F.col("start") + 1, BLOCK), " "), F.lit(" "))
    inside = lambda phrase: F.contains(F.col("text"), phrase)
    worded = counted.join(texts, "row").select("row", "start", "template", "score", text.alias("text")).join(
        F.broadcast(_wordings(read.sparkSession)), "template")
    return worded.where(F.forall("fixed", inside)).where(
        F.size(F.filter("pairs", inside)) >= F.ceil(F.size("pairs") * F.lit(CONTAINMENT))).select("row", "start", "label", "score")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document with its license phrases and labels.

    Returns doc_id, n_words, n_base (places of PHRASES), first_word and last_word (their smallest and
    largest start, null without any), base_labels (from phrases), labels (from templates too) and
    score: 1 with a phrase, else the largest share of a matching template, else 0. A null text is
    an empty one. Rows that repeat an id are reported one by one.
    """
    read = _read_texts(docs)
    found = matching_blocks(read).groupBy("row").agg(F.collect_set("label").alias("more"), F.max("score").alias("score"))
    labels = F.transform("phrases", lambda x: x["label"])
    joined = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    return read.drop("words").join(found, "row", "left").select(
        "doc_id", "n_words", F.aggregate("phrases", F.lit(0).cast("long"), lambda a, x: a + x["places"]).alias("n_base"),
        F.array_min(F.transform("phrases", lambda x: x["first"])).alias("first_word"),
        F.array_max(F.transform("phrases", lambda x: x["last"])).alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.concat(labels, F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read_documents(spark, data_dir))
