"""Source mixing, packing and archives: exact totals and round trips on made-up rows."""

import os
import random
import zlib
from base64 import b32encode
from hashlib import sha1
import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm import  warc
from wardstat.session import run_dir


def best_fit_one_by_one(lengths, capacity):
    """What is left of each sequence after best fit decreasing."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        fitting = [(gap, i) for i, gap in enumerate(gaps) if gap >= length]
        if fitting:
            gaps[min(fitting)[1]] -= length
        else:
            gaps.append(capacity - length)
    return gaps


def test_archives_round_trip(spark):
    rng = random.Random(4)
    texts = [None, "", "<p>same</p>", "<p>same</p>", "<p>ünï\r\n\r\nHTTP 漢</p>", "x" * 3_000_000] + [f"<p>{rng.random()}</p>" * 9 for _ in range(60)]
    rows = [(i, f"http://a.example/ü b\n{i}" if i % 3 else None, x) for i, x in enumerate(texts)] + [(None, None, "<p>same</p>")]
    folder = run_dir(spark, "archives")
    os.makedirs(folder)
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").select("*", F.lit(1).alias("digest")).repartition(3)
    archives = warc.write_archives(pages, folder)
    got = warc.read_archives(archives, folder).collect()
    assert len(got) == len(rows) and archives.agg(F.sum("records")).first()[0] == len(rows)
    payloads = {i: (x or "").encode() for i, _, x in rows}
    largest = {}
    for i, _, x in rows:
        if i is not None:
            largest[x or ""] = i
    for r in got:
        payload = payloads[r["page_id"]]
        response = largest[payload.decode()]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), b32encode(sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if response == r["page_id"] else ("revisit", response))
        assert r["payload"] is None if r["refers_to"] is not None else bytes(r["payload"]) == payload


def test_archives_keep_large_ids_and_notice_damage(spark):
    ids = [2 ** 60 + 1, 2 ** 60 + 3, None]
    folder = run_dir(spark, "archives")
    os.makedirs(folder)
    pages = spark.createDataFrame([(i, None, "<p>same</p>") for i in ids], "page_id long, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, folder), folder).collect()
    assert {(r["page_id"], r["refers_to"]) for r in got} == {(ids[0], ids[1]), (ids[1], None), (None, ids[1])}
    with pytest.raises(ValueError, match="damaged payload of page 5"):
        warc.parse(warc.record("5", None, b"<p>text</p>", None).replace(b"text", b"next"))
