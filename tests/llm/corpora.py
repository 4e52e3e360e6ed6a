"""Small made-up corpora with odd rows. All texts, secrets and ids are invented for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns whose names the operators use inside.
CLASHING = ["size", "row", "digest", "rank", "fingerprint", "component_id", "score", "target", "taken", "shard", "part",
            "before", "key", "kept", "spans", "words", "doc", "slot", "length", "copies", "root", "maybe_repeated"]


def passage(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(words))


def odd_rows(seed=0):
    """Nulls, empty and blank texts, copies, near copies, shared passages, a very long text, repeated rows."""
    rng = random.Random(seed)
    shared, common = passage(rng, 30), passage(rng, 60)
    texts = [None, "", " \t\n", "one", "One  two", "one two", "One two", "ünï çödé 漢字 🙂 " * 9, "a" * 400, "a" * 300, passage(rng, 9000)]
    texts += [common] * 12 + [common + " end" + "x" * i for i in range(4)] + [f"{passage(rng, 20)} {shared} {passage(rng, 20)}" for _ in range(9)]
    texts += [passage(rng, rng.randint(1, 200)) for _ in range(25)]
    rng.shuffle(texts)
    rows = [(i, x, "en", rng.choice(["b", "a", "a", "a", None, "É"]), None) for i, x in enumerate(texts)]
    return rows


def frame(spark, rows, clashing=False):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    if clashing:
        from pyspark.sql import functions as F

        docs = docs.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING])
    return docs


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}
