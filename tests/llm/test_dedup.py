"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from corpora import by_id, frame, odd_rows

from wardstat.llm import repeated_windows


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def brute_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(len(words) - shingle + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, linked):
    """The smallest value each value reaches, by repeated merging."""
    least = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(values, 2):
            if least[a] != least[b] and linked(a, b):
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def brute_passages(rows, window=50):
    first, out = {}, {}
    for i, text, *_ in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - window + 1):
            if first.setdefault(raw[at:at + window], i) < i:
                gone[at:at + window] = b"\1" * window
        out[i] = (len(raw), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(c for c, g in zip(raw, gone) if not g))
    return out


@pytest.mark.parametrize("bucket_bytes, chunk", [(32_000_000, 1 << 20), (3000, 100)])
def test_repeated_passages_match_all_windows(spark, monkeypatch, bucket_bytes, chunk):
    """Small buckets and chunks give the same result; chunks apply in this process only."""
    monkeypatch.setattr(repeated_windows, "BUCKET_BYTES", bucket_bytes)
    rows = odd_rows()
    got = by_id(repeated_windows.remove_repeats(frame(spark, rows + rows[:9], clashing=True)))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for i, r in got.items()} == brute_passages(rows)
    monkeypatch.setattr(repeated_windows, "CHUNK", chunk)
    gram, _, start, count = repeated_windows.blocks(rows[5][1].encode() if rows[5][1] else b"x" * 500)
    assert (start[1:] == (start + count)[:-1]).all()
