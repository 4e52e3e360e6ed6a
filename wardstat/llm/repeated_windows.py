"""Removal of passages that repeat across documents, exact to the byte.

Any ``WINDOW`` bytes that also start in a document with a smaller id are removed. That would take
the order of all suffixes, cut off at WINDOW bytes, in which equal neighbours are the repeated
windows. A depth-limited radix sort gets there by most-significant-digit passes that drop what is
alone in its group, so that few suffixes are ever compared in full:

1. The first digit of a window is its anchor, the smallest hash among its short n-grams. Equal
   windows have equal anchors. Neighbouring windows mostly share one, and go on as one block.
2. Blocks with equal anchors are told apart by a hash of their bytes. A block that equals one of a
   smaller document is repeated as a whole. Only where an anchor stands in blocks that differ can
   parts of them still be equal.
3. The windows of those blocks are sorted by their bytes, eight at a time.

Within each batch of documents, equal blocks are settled before the shuffle. So a passage that very
many documents share sends one block per batch, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from wardstat.llm.common import read_documents, text_of

WINDOW = 50
#: Bytes of an anchor n-gram, of text per bucket of anchors, and of a text that are hashed at once.
ANCHOR, BUCKET_BYTES, CHUNK = 16, 32_000_000, 1 << 20
#: A document without an id comes after all others.
LAST_ID = (1 << 63) - 1
BLOCK = np.dtype([("gram", "<u4"), ("hash", "<u8"), ("doc", "<i8"), ("start", "<u4"), ("count", "<u4"), ("known", "u1")])
#: Windows in a span at most; a span is one number: start, count and whether it is still open.
MOST = (1 << 20) - 1

_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(CHUNK + WINDOW, _BASE), dtype=np.uint64)
_INVERSE = np.cumprod(np.full(CHUNK + WINDOW, pow(int(_BASE), -1, 1 << 64), np.uint64), dtype=np.uint64)
_BYTES = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def blocks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: anchor, hash of the bytes, first window, number of windows."""
    found = []
    for at in range(0, max(len(text) - WINDOW + 1, 0), CHUNK):
        raw = np.frombuffer(text, np.uint8)[at:at + CHUNK + WINDOW - 1]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTES[raw] * _POWERS[:len(raw)], out=sums[1:])
        least = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * _INVERSE[:len(raw) - ANCHOR + 1])
        width, wanted = 1, WINDOW - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        first = np.unique(np.concatenate([first, np.arange(0, len(least), MOST)]))
        count = np.diff(first, append=len(least))
        hashed = _mixed((sums[first + count + WINDOW - 1] - sums[first]) * _INVERSE[first] + count.astype(np.uint64))
        found.append((least[first], hashed, first + at, count))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.uint64),) * 4


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new group begins in rows that are sorted by ``keys``."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _span(start: np.ndarray, count: np.ndarray, still_open: np.ndarray | int) -> np.ndarray:
    return start.astype(np.int64) << 21 | count.astype(np.int64) << 1 | still_open


def _anchored(rows: DataFrame, buckets: int) -> DataFrame:
    """(bucket, blocks): the packed blocks of each batch of documents, by anchor."""
    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [blocks(x) for x in batch["text"]]
            gram, hashed, start, count = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else blocks(b"")
            doc = np.repeat(batch["doc"].to_numpy(np.int64), [len(x[0]) for x in parts])
            order = np.lexsort((doc, hashed))
            first = np.maximum.accumulate(np.where(_starts(hashed[order]), np.arange(len(doc)), 0))
            known = np.empty(len(doc), bool)  # equals a block of a smaller document in this batch
            known[order] = doc[order] > doc[order][first]
            bucket = (np.where(known, _mixed(doc.astype(np.uint64)), gram) >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            out = np.empty(len(doc), BLOCK)
            for name, x in (("gram", np.where(known, 0, gram & np.uint64(0xFFFFFFFF))), ("hash", np.where(known, 0, hashed)),
                            ("doc", doc), ("start", start), ("count", count), ("known", known)):
                out[name] = x[order]
            numbers, begins = np.unique(bucket[order], return_index=True)
            squeeze = zstandard.ZstdCompressor(level=1).compress
            packed = [squeeze(b"".join(part[name].tobytes() for name in BLOCK.names)) for part in np.split(out, begins[1:])]
            yield pd.DataFrame({"bucket": numbers.astype(np.int64), "blocks": packed[:len(numbers)]})

    return rows.mapInPandas(anchored, "bucket long, blocks binary")


def _unpacked(data: bytes) -> np.ndarray:
    data = zstandard.ZstdDecompressor().decompress(data)
    out, at = np.empty(len(data) // BLOCK.itemsize, BLOCK), 0
    for name in BLOCK.names:
        out[name] = np.frombuffer(data, BLOCK[name], len(out), at)
        at += BLOCK[name].itemsize * len(out)
    return out


def _told_apart(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of a bucket's blocks that are repeated, or still open because others share only their anchor."""
    all_blocks = np.concatenate([_unpacked(x) for x in rows["blocks"]])
    known, x = all_blocks[all_blocks["known"] == 1], all_blocks[all_blocks["known"] == 0]
    x = x[np.lexsort((x["doc"], x["hash"], x["gram"]))]
    new_gram = _starts(x["gram"])
    new_hash = new_gram | _starts(x["hash"])
    first = np.maximum.accumulate(np.where(new_hash, np.arange(len(x)), 0))
    repeated = x["doc"] > x["doc"][first]
    group = np.cumsum(new_gram) - 1
    still_open = ~repeated & (np.bincount(group, new_hash) > 1)[group] if len(x) else repeated
    out = np.concatenate([known, x[repeated], x[still_open]])
    flag = np.repeat([0, 1], [len(out) - still_open.sum(), still_open.sum()])
    return pd.DataFrame({"doc": out["doc"], "span": _span(out["start"], out["count"], flag),
                         "gram": np.where(flag, out["gram"], 0).astype(np.int64)})


def _open_blocks(rows: DataFrame, buckets: int) -> DataFrame:
    """(bucket, doc, start, bytes) of the open spans."""
    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, text, spans, grams in zip(batch["doc"], batch["text"], batch["spans"], batch["grams"], strict=True):
                if spans is not None:
                    pick = (spans & 1).astype(bool)
                    for span, gram in zip(spans[pick].tolist(), grams[pick].tolist(), strict=True):
                        start = span >> 21
                        found.append((gram % buckets, doc, start, text[start:start + (span >> 1 & MOST) + WINDOW - 1]))
            yield pd.DataFrame(found, columns=["bucket", "doc", "start", "bytes"])

    return rows.mapInPandas(opened, "bucket long, doc long, start long, bytes binary")


def repeated_windows(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text number, position) of each window that also stands in a text with a smaller doc.

    Sorts by eight bytes at a time. Windows that are alone, or in one document only, drop out.
    """
    raw = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    digits = np.ndarray(len(raw) - 7, ">u8", raw, strides=(1,))
    sizes = np.array([len(x) for x in texts], np.int64)
    counts = np.maximum(sizes - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    position = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at, doc, group = (np.cumsum(sizes) - sizes)[text] + position, docs[text], np.zeros(len(text), np.int64)
    first = np.zeros(0, np.int64)
    for depth in [*range(0, WINDOW - 8, 8), WINDOW - 8]:
        digit = digits[at + depth].astype(np.uint64)
        order = np.lexsort((doc, digit, group))
        new = _starts(group[order], digit[order])
        group, doc = np.cumsum(new) - 1, doc[order]
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(new)) - 1
        stay = (doc[begins] < doc[ends])[group] if len(new) else new
        text, position, at, doc, group = text[order][stay], position[order][stay], at[order][stay], doc[stay], group[stay]
    first = np.maximum.accumulate(np.where(_starts(group), np.arange(len(group)), 0))
    repeated = doc > doc[first]
    return text[repeated], position[repeated]


def _compared(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of the repeated windows in a bucket's open blocks."""
    docs, starts = rows["doc"].to_numpy(np.int64), rows["start"].to_numpy(np.int64)
    text, position = repeated_windows(rows["bytes"].tolist(), docs)
    order = np.lexsort((position, text))
    text, position = text[order], position[order]
    begins = np.flatnonzero(_starts(text, position - np.arange(len(position))))
    count = np.diff(begins, append=len(text))
    return pd.DataFrame({"doc": docs[text[begins]], "span": _span(starts[text[begins]] + position[begins], count, 0)})


def _without(text: bytes, spans: np.ndarray) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and what is left of a text."""
    start, count = spans >> 21, spans >> 1 & MOST
    depth = np.bincount(start, minlength=len(text) + 1) - np.bincount(start + count + WINDOW - 1, minlength=len(text) + 1)
    gone = np.cumsum(depth[:len(text)]) > 0
    return int(gone.sum()), int(_starts(gone)[gone].sum()) if gone.any() else 0, np.frombuffer(text, np.uint8)[~gone].tobytes()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_bytes, n_removed, n_spans and kept (the bytes that are left).

    Each byte is removed that a WINDOW-byte string covers which also starts in a document with a
    smaller doc_id. A null text is an empty one; a text shorter than WINDOW stays as it is. Rows
    that share a doc_id are taken for copies of one row; a null id comes after all others. kept may
    end within a character, as windows are bytes.
    """
    text = text_of(docs).cast("binary")
    size = docs.agg(F.sum(F.octet_length(text_of(docs)))).first()[0] or 0
    buckets = int(size // BUCKET_BYTES) + 1
    rows = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID)).alias("doc"), text.alias("text")).repartition("doc")

    told = _anchored(rows, buckets).groupBy("bucket").applyInPandas(_told_apart, "doc long, span long, gram long")
    told = told.groupBy("doc").agg(F.collect_list("span").alias("spans"), F.collect_list("gram").alias("grams"))
    joined = rows.join(told, "doc", "left")
    more = _open_blocks(joined, 4 * buckets).groupBy("bucket").applyInPandas(_compared, "doc long, span long")
    more = more.groupBy("doc").agg(F.collect_list("span").alias("more"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, *spans in zip(batch["doc"], batch["text"], batch["spans"], batch["more"], strict=True):
                spans = np.concatenate([np.empty(0, np.int64), *(x[x & 1 == 0] for x in spans if x is not None)])
                out.append((doc, len(text), *(_without(text, spans) if len(spans) else (0, 0, text))))
            yield pd.DataFrame(out, columns=["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.join(more, "doc", "left").mapInPandas(
        cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary").select(
        F.expr(f"nullif(doc, {LAST_ID})").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
