"""Embedding whitening, filter interactions and benchmark overlap against plain Python. All rows are invented."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from corpora import frame, odd_rows, passage

from wardstat.llm import benchmark_overlap, filter_audit, whitening

VECTORS = "vec_id long, embedding array<double>, n string, x int, component string, c int"


def vector_rows(size=6, count=300, far=0.0):
    rng = random.Random(5)
    rows = [[rng.gauss(far, 1 + d) for d in range(size)] for _ in range(count)]
    rows += [rows[0]] * 200 + [[far - 0.0] * size, None, [], [1.0], [None] * size, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [1e30] * size]
    ids = [2 ** 60 + i for i in range(len(rows) - 2)] + [None, 2 ** 60]
    return [(i, v, "own", 1, "own", 2) for i, v in zip(ids, rows, strict=True)]


def usable(rows, size):
    return [(i, tuple(int(np.floor(256 * c)) for c in v)) for i, v, *_ in rows
            if v is not None and len(v) == size and all(c is not None and abs(c) < 2 ** 32 for c in v)]


@pytest.mark.parametrize("far", [0.0, 3e6])
def test_whitening_equals_a_direct_fit(spark, far):
    rows = vector_rows(far=far)
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(5)).collect()
    kept = usable(rows, 6)
    x = np.array(sorted({v for _, v in kept}), object)
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    deviations = Counter((i, int(sum((n * a - s) ** 2 for a, s in zip(v, sums)))) for i, v in kept)
    for c in range(1, 5):
        part = [r for r in got if r["component"] == c]
        assert Counter((r["vec_id"], int(r["deviation"])) for r in part) == deviations
        assert {r["n"] for r in part} == {n} and part[0]["identity_error"] < 1e-9
        assert part[0]["explained"] == pytest.approx(values[-c] / values.sum(), rel=1e-9)
        expected = [abs(((n * np.array(v, object) - sums).astype(float) / n) @ axes[:, -c]) / values[-c] ** 0.5 for _, v in kept]
        assert np.allclose(sorted(abs(r["whitened"]) for r in part), sorted(expected), atol=1e-6)


def test_whitening_without_variance_or_rows(spark):
    one = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<float>")
    assert {(r["vec_id"], r["component"], r["n"], r["deviation"], r["whitened"], r["explained"]) for r in whitening.whiten(one).collect()} == {
        (i, c, 1, 0, None, None) for i in (1, 2) for c in (1, 2)}
    none = whitening.whiten(one.where("false"))
    assert none.count() == 0 and none.columns == whitening.whiten(one).columns


def test_products_are_exact():
    rng = np.random.default_rng(3)
    for top in (1, 300, 2 ** 39):
        block = rng.integers(-top, top, (130, 3))
        wide = block.astype(object)
        assert (whitening.products(block) == wide.T @ wide).all()


def test_filter_interactions(spark):
    rng = random.Random(2)
    rows = odd_rows() + [(500 + i, x, lang, "a", None) for i, (x, lang) in enumerate([
        ("word " * 300, "de"), ("word " * 300, None), (passage(rng, 300), ""), ("ABC " + passage(rng, 9), "de"), ("$ & |", "it"),
        (passage(rng, 250) + " #", "de"), ("ÄÖ Ü" * 90, "de")])]
    labels = [(i, i % 2, (i % 3 == 0) + 0) for i in range(0, 510, 2)] + [(4, 1, None), (None, 1, 1)]
    got = filter_audit.audit_filters(frame(spark, rows, clashing=True), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got.collect()}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    seen, documents = set(), []
    for i, text, lang, *_ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "E": text in seen,
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(set(text) & set("#$%&*|"))}
        seen.add(text)
        documents.append((i, lang or "", {k for k, v in fails.items() if v}))
    expected = {}
    for part in {lang for _, lang, _ in documents}:
        removed_in_all = Counter()
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                here = [(i, fails) for i, lang, fails in documents if lang == part]
                before = set(order[:step - 1])
                removed = [i for i, fails in here if name in fails and not fails & before]
                removed_in_all[name] += len(removed)
                expected[part, "".join(order), step] = [
                    sum(not fails & (before | {name}) for _, fails in here), len(removed),
                    sum(name in fails and bool(fails & before) for _, fails in here), sum(fails == {name} for _, fails in here),
                    len(good & set(removed)), len(toxic & set(removed))]
        for key, value in expected.items():
            if key[0] == part:
                value.append(removed_in_all[key[1][key[2] - 1]])
    assert found == {k: tuple(v) for k, v in expected.items()}


def overlap_by_hand(text, items):
    """Hit words and items of one text, by comparing every window at every place."""
    tokens = lambda x: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    words, hit, found = tokens(text), set(), set()
    for item_id, item in items:
        own = tokens(item)
        size = min(10, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1) if size}
        for at in range(len(words)):
            if tuple(words[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit)


def test_benchmark_overlap(spark):
    rng = random.Random(8)
    long_item, prompt = passage(rng, 40), "which of the following words comes first in the list"
    items = [(1, long_item), (20, prompt + " " + passage(rng, 12)), (3, prompt + " " + passage(rng, 9)), (4, "Zebra ÜBER"), (5, None), (6, " .,"),
             (7, "a a a a a a a a a a a a"), (8, "one"), (9, "never seen anywhere"), (1, long_item), (10, passage(rng, 10))]
    cut = long_item.split()
    texts = [long_item, " ".join(cut[3:13]), " ".join(cut[3:12]), " ".join(cut[:9] + ["x"] + cut[9:]), f"{passage(rng, 30)} {long_item.upper()} {prompt}",
             "zebra, Über zebra über", "a " * 25, "a " * 9, (prompt + "! ") * 3, " ".join(cut[20:] + cut[:15]), items[-1][1] + " " + items[-1][1],
             passage(rng, 20000) + " " + long_item]
    rows = odd_rows() + [(100 + i, x, "en", "a", None) for i, x in enumerate(texts)] + [(100, texts[0], "en", "a", None), (None, texts[1], "en", "a", None)]
    found = benchmark_overlap.find_overlap(frame(spark, rows, clashing=True), spark.createDataFrame(items, "item_id long, text string"))
    got = Counter((r["doc_id"], r["n_words"], r["n_hit"], *r["items"], r["contaminated"]) for r in found.collect())
    by_hand = [(i, *overlap_by_hand(text, items)) for i, text, *_ in rows]
    assert got == Counter((i, n, hit, *listed, bad) for i, n, hit, listed, bad in by_hand)
    empty = benchmark_overlap.find_overlap(frame(spark, rows[:5]), spark.createDataFrame([], "item_id long, text string"))
    assert [r["n_hit"] for r in empty.collect()] == [0] * 5
