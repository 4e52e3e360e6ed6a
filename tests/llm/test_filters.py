"""License, secret, quality and toxicity scans against plain Python. All credentials are made up."""

import hashlib
import random
import re
import time

import pytest
from corpora import by_id, frame, odd_rows, passage

from wardstat.llm import licenses, quality, secrets


def with_texts(texts):
    return odd_rows() + [(1000 + i, x, "en", "a", None) for i, x in enumerate(texts)]


GNU_NOTICE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published "
              "by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")


def test_license_phrases_and_templates(spark):
    rng = random.Random(1)
    rows = with_texts(["CC-BY-NC cc by nc", "under the MIT license", "Under the\nMIT License. " * 3 + passage(rng, 300) + " Apache License, Version 2",
                       "Apache License, Version 20", "xunder the mit license", "Apachë license version 2",
                       passage(rng, 500) + " This work is licensed under the GNU General Public License, version 3. " + passage(rng, 70),
                       "license the under general gnu public licensed version",
                       "Licensed under CC BY-NC 4.0", "licensed under CC BY-SA 4.0.", "This is licensed under CC BY 4.0", GNU_NOTICE.format("", "3"), GNU_NOTICE.format("", "2"),
                       GNU_NOTICE.format("Lesser ", "2.1"), GNU_NOTICE.format("Affero ", "3").replace("any later", "a later"),
                       "Licensed under the GNU Lesser General Public License, version 3", "4 0 by the way cc under the table licensed nothing"])
    got = by_id(licenses.scan_licenses(frame(spark, rows, clashing=True)))
    for i, text, *_ in rows:
        words = re.findall(licenses.TOKEN, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        r = got[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
        expected = {x for _, x in places}
        for start in range(0, len(words), licenses.BLOCK // 2):
            block = set(words[start:start + licenses.BLOCK])
            joined = f" {' '.join(words[start:start + licenses.BLOCK])} "
            for label, template, fixed in licenses.TEMPLATES:
                own = template.split()
                pairs = [f" {a} {b} " in joined for a, b in zip(own, own[1:])]
                if len(block & set(own)) >= 0.9 * len(set(own)) and sum(pairs) >= 0.9 * len(pairs) and all(f" {x} " in joined for x in fixed):
                    expected.add(label)
        assert r["labels"] == ",".join(sorted(expected)) and 0 <= r["score"] <= 1
    assert [got[i]["labels"] for i in range(1006, 1017)] == ["gpl-3", "", "cc-by-nc", "cc-by-sa", "cc-by", "gpl-3", "gpl-2", "lgpl", "agpl", "lgpl", ""]


def test_secret_spans(spark):
    access, random_word = "AKIA" + "Q7" * 8, "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dF3hJ5"  # made up
    rows = with_texts([f"🙂 token = \"abcdef\" Password:x PASSWD==12345 secret:'1234567", f"{access}, {access[:-1]} AKIAAKIA{access}",
                       "f" * 23 + " " + "0a" * 12 + "g" + "b" * 30, "token=token:abcdefgh api_key: key-1234 apikey='zzzzzz'",
                       f"user=alice {random_word} at https://db.example.com/x", f"{random_word} alone", "login: bob " + "x " * 200 + random_word])
    got = by_id(secrets.scan_secrets(frame(spark, rows, clashing=True)))
    base = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    enough = {"assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24}
    for i, text, *_ in rows:
        spans = [(m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(base.items()) for m in re.finditer(p, text or "") if enough[kind](m)]
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
        count = [sum(s[2] == kind for s in spans) for kind in base]
        assert [got[i][c] for c in ("n_assign", "n_access", "n_hex")] == count
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert set(filter(None, listed.split(","))) <= set(got[i]["spans"].split(","))
    assert [x.split(":")[0] for x in got[1004]["spans"].split(",")] == ["identifier", "random", "endpoint"]
    assert got[1005]["spans"] == got[1006]["spans"] == ""


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(2)
    clean = [passage(rng, 120) for _ in range(5)]
    bad = ["# $ " * 90, "word " * 99, " ".join(f"{w}###" for w in passage(rng, 90).split()), passage(rng, 99).upper(), "short text", None]
    rows = with_texts(clean + bad + ["a b c a b c\nd\nd\n \n\na b"])
    got = by_id(quality.judge(frame(spark, rows, clashing=True)))
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        if len(windows) < 2000:
            marked = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
            assert got[i]["n_repeat_words"] == len(marked)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_dup_lines"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert got[i]["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    assert [got[1000 + i]["kept"] for i in range(11)] == [True] * 5 + [False] * 6
    backwards = by_id(quality.judge(frame(spark, rows), list(quality.RULES)[::-1]))
    assert {i: r["kept"] for i, r in got.items()} == {i: r["kept"] for i, r in backwards.items()}


def test_quality_rules_run_by_rejections_per_second(spark, monkeypatch):
    slow = lambda text, n: time.sleep(0.002) or "#" in text
    monkeypatch.setattr(quality, "RULES", {"never": lambda text, n: False, "slow": slow, "fast": lambda text, n: "#" in text})
    rng = random.Random(6)
    assert quality.cascade([passage(rng, 60) + " #" for _ in range(20)])[:2] == ["fast", "slow"]
    texts = frame(spark, [(i, passage(rng, 60) * (1 + 500 * (i == 0)), "en", "a", None) for i in range(30)])
    monkeypatch.undo()
    assert sorted(quality.measured_order(texts, 10)) == sorted(quality.RULES)


def test_ids_stay_exact_beside_missing_ones(spark):
    ids = [2 ** 60 + 1, None, 2 ** 60 + 3]
    docs = frame(spark, [(i, "some text", "en", "a", None) for i in ids])
    assert {r["doc_id"] for r in quality.judge(docs).collect()} == set(ids)


@pytest.mark.parametrize("scan", [licenses.scan_licenses, secrets.scan_secrets, quality.judge])
def test_empty_tables(spark, scan):
    assert scan(frame(spark, [])).collect() == []
