"""Benchmark passages in documents, found by a prefix-filtered set join.

Every window of consecutive benchmark words is a set of shingles, and a text that contains the
window contains them all. So it is enough to join on one shingle of each window. Shingles are
counted in all documents and the rarest of each window is taken; a window with a shingle that no
document has is dropped. Wherever a document has such a rare shingle, the window must fit in around
it, between the first and the last word, and its words are compared one by one.

Documents are shuffled only where they may match: a bitmap of the wanted shingles, of fixed size
whatever the size of the benchmark, goes to every task, which reports the places that hit it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wardstat.llm.common import dealt_anew, read_documents, stored, text_of

#: Words in a window, and in a shingle; a shorter benchmark text is one window, or one shingle.
WINDOW, SHINGLE = 10, 5
#: Runs of digits, letters and bytes above 127, after A-Z became a-z.
WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")
#: log2 of the bits that mark wanted shingles: 2**27 bits are 16 MB at most.
FILTER_BITS = 27
#: Bits in one bitmap of Spark's bitmap functions.
BITMAP = 32768


def words_of(text: str) -> list[bytes]:
    return WORD.findall(text.encode().lower())


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    count = max(len(words) - size + 1, 0)
    hashes = np.full(count, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ codes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window, tokens): each window of an item, its words space-joined, and its shingles in order."""
    def windows(text: Column) -> Column:
        @F.pandas_udf("array<struct<window: string, tokens: array<long>>>")
        def of_texts(texts: pd.Series) -> pd.Series:
            found = []
            for words in map(words_of, texts):
                size = min(WINDOW, len(words))
                tokens = shingle_hashes(words, min(SHINGLE, size)) if size else []
                found.append([{"window": b" ".join(words[i:i + size]).decode(), "tokens": tokens[i:i + max(size - SHINGLE, 0) + 1]}
                              for i in range(len(words) - size + 1) if size])
            return pd.Series(found)

        return of_texts(text)

    return benchmark.select(benchmark["item_id"].alias("item_id"), F.explode(windows(text_of(benchmark))).alias("w")).select(
        "item_id", "w.window", "w.tokens")


def token_filter(tokens: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test whether hashes may be among ``token``; it never misses one."""
    slot = F.col("token").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = tokens.select(slot.alias("slot")).groupBy(F.expr(f"slot div {BITMAP}").alias("part")).agg(
        F.expr(f"bitmap_construct_agg(slot % {BITMAP})").alias("bits"))
    bits = {row["part"]: np.frombuffer(row["bits"], np.uint8) for row in parts.toLocalIterator()}
    index = np.zeros((1 << FILTER_BITS) // BITMAP, np.int32)
    index[list(bits)] = np.arange(1, len(bits) + 1)
    table = np.stack([np.zeros(BITMAP // 8, np.uint8), *bits.values()])

    def wanted(hashes: np.ndarray) -> np.ndarray:
        slots = hashes & ((1 << FILTER_BITS) - 1)
        inside = slots % BITMAP
        return (table[index[slots // BITMAP], inside // 8] >> (inside % 8) & 1).astype(bool)

    return wanted


def token_counts(text: Column, docs: DataFrame, sizes: list[int], wanted: Callable) -> DataFrame:
    """(token, count): how often the shingles that pass the filter stand in all documents."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for words in map(words_of, batch["text"]):
                found += [hashes[wanted(hashes)] for hashes in (shingle_hashes(words, size) for size in sizes)]
            tokens, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"token": tokens, "count": counts})

    return docs.select(text.alias("text")).mapInPandas(counted, "token long, count long").groupBy("token").agg(
        F.sum("count").alias("count"))


def token_places(text: Column, sizes: list[int], wanted: Callable) -> Column:
    """The number of words, and each place of a wanted shingle with the words a window could cover there.

    ``at`` is the shingle's first word, ``before`` how many of the words ``around`` precede it.
    """
    @F.pandas_udf("n_words long, places array<struct<token: long, at: long, before: int, around: string>>")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for words in map(words_of, texts):
                places = []
                for size in sizes:
                    hashes = shingle_hashes(words, size)
                    for at in np.flatnonzero(wanted(hashes)).tolist():
                        first = max(at - WINDOW + size, 0)
                        places.append({"token": int(hashes[at]), "at": at, "before": at - first,
                                       "around": b" ".join(words[first:at + WINDOW]).decode()})
                rows.append((len(words), places))
            yield pd.DataFrame(rows, columns=["n_words", "places"])

    return of_batches(text)


def rarest_tokens(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """(window, token, offset): the rarest shingle of each window, unless one is in no document."""
    tokens = windows.select("window", F.posexplode("tokens").alias("offset", "token")).distinct()
    ranked = tokens.join(counts, "token", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token", "offset")).alias("rarest"))
    return ranked.where("rarest.count > 0").select("window", "rarest.token", "rarest.offset")


def matches(places: DataFrame, rarest: DataFrame) -> DataFrame:
    """(row, start, end, window): every place of a window, from (row, token, at, before, around)."""
    first, size = F.col("before") - F.col("offset"), F.size(F.split("window", " "))
    around = F.split("around", " ")
    return places.join(dealt_anew(rarest), "token").where((first >= 0) & (first + size <= F.size(around))).where(
        F.array_join(F.slice(around, first + 1, size), " ") == F.col("window")).select(
        "row", (F.col("at") - F.col("offset")).alias("start"), (F.col("at") - F.col("offset") + size).alias("end"), "window")


def _covered(spans: Column) -> Column:
    """The number of words in an array of (start, end) spans, overlaps counted once."""
    zero = F.lit(0).cast("long")
    return F.aggregate(F.array_sort(spans), F.struct(zero.alias("words"), zero.alias("until")), lambda s, x: F.struct(
        (s["words"] + F.greatest(x["end"] - F.greatest(x["start"], s["until"]), zero)).alias("words"),
        F.greatest(s["until"], x["end"]).alias("until")), lambda s: s["words"])


def find_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document with its benchmark passages.

    Returns doc_id, n_words, n_hit (words inside any window of ``benchmark``: item_id, text), items
    (ids of the items with such windows, as sorted strings) and contaminated. Null texts have no
    words. Rows that repeat an id are reported one by one. An item without an id has its words
    counted but isn't listed.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    sizes = [r["size"] for r in windows.select(F.least(F.size(F.split("window", " ")), F.lit(SHINGLE)).alias("size")).distinct().collect()]
    wanted = token_filter(windows.select(F.explode("tokens").alias("token")))
    rarest = stored(rarest_tokens(windows, token_counts(text_of(docs), docs, sizes, wanted)), "rarest-shingles")
    read = stored(docs.select(F.monotonically_increasing_id().alias("row"), docs["doc_id"].alias("doc_id"),
                              token_places(text_of(docs), sizes, token_filter(rarest)).alias("found")), "shingle-places")

    found = stored(matches(read.select("row", F.inline("found.places")), rarest), "benchmark-matches")
    spans = found.groupBy("row").agg(_covered(F.collect_set(F.struct("start", "end"))).alias("n_hit"))
    owners = windows.select("window", F.col("item_id").cast("string").alias("item_id")).distinct()
    items = found.select("row", "window").distinct().join(dealt_anew(owners), "window").groupBy("row").agg(
        F.array_sort(F.collect_set("item_id")).alias("items"))
    return read.join(spans, "row", "left").join(items, "row", "left").select(
        "doc_id", "found.n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents, the items as a count and a digest of their ids."""
    found = find_overlap(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
