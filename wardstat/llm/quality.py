"""Rule-based quality filter: cheap counts for every text, then a cascade of rejection rules.

A rejected text needs no further rule. So the cascade measures on a sample how long each rule takes
and how many texts it rejects, and runs first what rejects most per second. The order changes the
running time only: a text is kept if no rule rejects it, in any order.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from wardstat.llm.common import read_documents, text_of

SYMBOLS = "#*$%&|<>"
BLANK = " \t\n\v\f\r"
#: Texts on which the rules are timed, and their largest size in bytes.
SAMPLE, LONGEST = 500, 65_536
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: str) -> dict[str, int]:
    """Counts of a text; words are split at ASCII white space.

    word_chars: characters in words. n_symbols: characters of SYMBOLS. n_dup_lines: lines with a
    word that equal an earlier line. n_repeat_words: words in a window of three words that occurs
    at least twice, its first occurrence included.
    """
    raw = text.encode()
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x.strip()]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, covered = Counter(windows), 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return {"n_words": len(words), "word_chars": len(text) - sum(map(text.count, BLANK)),
            "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": repeated}


def fails_base(n: dict[str, int]) -> bool:
    """Too short, or over half of the words repeat."""
    return n["n_words"] < 50 or 100 * n["n_repeat_words"] > 50 * n["n_words"]


#: Rules of the cascade: true if the text, with its counts, is to be rejected.
RULES: dict[str, Callable[[str, dict[str, int]], bool]] = {
    "symbols": lambda text, n: n["n_symbols"] > 0.1 * n["n_words"],
    "repeated_lines": lambda text, n: n["n_dup_lines"] > 0.4 * (text.count("\n") + 1),
    "word_length": lambda text, n: not 2.5 <= n["word_chars"] / n["n_words"] <= 12,
    "exclamations": lambda text, n: text.count("!") > 0.3 * n["n_words"],
    "shouting": lambda text, n: sum(map(str.isupper, text)) > 0.5 * n["word_chars"],
    "few_letters": lambda text, n: sum(map(str.isalpha, text)) < 0.5 * n["word_chars"],
    "unfinished_lines": lambda text, n: len(re.findall(r"(?:\.\.\.|…)[ \t]*(?:\n|\Z)", text)) > 0.3 * (text.count("\n") + 1),
}


def cascade(texts: Iterable[str]) -> list[str]:
    """The names of the rules, by rejections per second on ``texts``, most first; of those without any, the quickest."""
    seconds, rejected = dict.fromkeys(RULES, 1e-9), dict.fromkeys(RULES, 0)
    for text in texts:
        n = text_counts(text)
        for name, rejects in RULES.items() if not fails_base(n) else ():
            began = time.perf_counter()
            rejected[name] += rejects(text, n)
            seconds[name] += time.perf_counter() - began
    return sorted(RULES, key=lambda name: (-rejected[name] / seconds[name], seconds[name]))


def measured_order(texts: DataFrame, sample: int = SAMPLE) -> list[str]:
    """The cascade for ``text``, measured in one task on the SAMPLE texts with the smallest hashes.

    Texts over LONGEST bytes are left out of the measurement, so a sample is 32 MB at most.
    """
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"rule": cascade(text for batch in batches for text in batch["text"])})

    picked = texts.where(F.octet_length("text") <= LONGEST).select("text").orderBy(F.xxhash64("text")).limit(sample)
    return [row["rule"] for row in picked.repartition(1).mapInPandas(measured, "rule string").collect()] or list(RULES)


def judge(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, kept and the rule that rejected it.

    A null text has no words and fails. ``rejected_by`` is null for kept texts and for those that
    fail the base; where several rules reject a text it is the one that ran first. The rules run in
    the given ``order``, or in one measured on a sample.
    """
    texts = docs.select(docs["doc_id"].alias("doc_id"), text_of(docs).alias("text"))
    order = order or measured_order(texts)

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean, rejected_by string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                n = text_counts(text)
                failed = fails_base(n)
                by = None if failed else next((name for name in order if RULES[name](text, n)), None)
                rows.append((*n.values(), failed, not failed and by is None, by))
            yield pd.DataFrame(rows, columns=[*COUNTS, "base_failed", "kept", "rejected_by"]).astype({"rejected_by": object})

    return texts.select("doc_id", judged("text").alias("found")).select("doc_id", "found.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for all documents, without the rejecting rule: that depends on measured times."""
    return judge(read_documents(spark, data_dir)).drop("rejected_by")
