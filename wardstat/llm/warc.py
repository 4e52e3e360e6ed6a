"""WARC archives of web pages, compressed record by record with a Zstandard dictionary.

An archive starts with a skippable frame that holds a dictionary built from its own first records.
Every record follows as a frame of its own, so that single records can be read while short pages
still compress well. Of pages with equal payloads one is stored in full, the others as revisits.
"""

from __future__ import annotations

import io
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import chain
from urllib.parse import quote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from wardstat.llm.common import dealt_anew, stored
from wardstat.session import run_dir

#: Magic number of the skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records a dictionary is built from, of a dictionary, and of records in an archive.
SAMPLE_BYTES, DICTIONARY_BYTES, ARCHIVE_BYTES = 2_000_000, 65_536, 256_000_000
CRLF = b"\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: What is read back from a record; ids are text here, as pandas rounds large ones in a column with nulls.
READ = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, url string, payload binary"


def record(page_id: str | None, url: str | None, payload: bytes, response_id: str | None) -> bytes:
    """One WARC record: a response, or a revisit of ``response_id`` if that is given."""
    block = HTTP_HEAD + (b"" if response_id is not None else payload)
    head = {"WARC-Type": "response" if response_id is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Payload-Digest": "sha1:" + b32encode(sha1(payload).digest()).decode(),
            "X-Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if response_id is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{response_id}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head["Content-Length"] = len(block)
    lines = CRLF.join(f"{k}: {v}".encode() for k, v in head.items())
    return b"WARC/1.1" + CRLF + lines + CRLF + CRLF + block + CRLF + CRLF


def parse(data: bytes) -> tuple:
    """The fields of READ from one record; a response whose payload isn't the one announced is an error."""
    head, _, rest = data.partition(CRLF + CRLF)
    fields = dict(line.split(b": ", 1) for line in head.split(CRLF)[1:])
    page = lambda name: fields.get(name, b"").removeprefix(b"<urn:page:").removesuffix(b">").decode() or None
    block = rest[:int(fields[b"Content-Length"])]
    kind = fields[b"WARC-Type"].decode()
    payload = block.partition(CRLF + CRLF)[2] if kind == "response" else None
    size, digest = int(fields[b"X-Payload-Length"]), fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
    if payload is not None and (len(payload), b32encode(sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"damaged payload of page {page(b'WARC-Record-ID')}")
    url = fields.get(b"WARC-Target-URI")
    return (page(b"WARC-Record-ID"), size, digest, kind, page(b"WARC-Refers-To"), url.decode() if url is not None else None, payload)


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the records themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:].ljust(8, b"\0"),
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: Iterator[bytes], out: io.IOBase) -> int:
    """Write ``records`` until the archive is full; return how many."""
    first, size = [], 0
    for data in records:
        first.append(data)
        size += len(data)
        if size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(first)
    stored_dictionary = dictionary.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(stored_dictionary)) + stored_dictionary)
    compressor, count = zstandard.ZstdCompressor(level=3, dict_data=dictionary), 0
    for data in chain(first, records):
        out.write(compressor.compress(data))
        count += 1
        if count > len(first):
            size += len(data)
        if count >= len(first) and size >= ARCHIVE_BYTES:
            break
    return count


def read_archive(source: io.IOBase) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    data = source.read(size)
    trained = data[:4] == struct.pack("<I", 0xEC30A437)
    dictionary = zstandard.ZstdCompressionDict(
        data, dict_type=zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT)
    decompressor, left = zstandard.ZstdDecompressor(dict_data=dictionary), b""
    while True:
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            left = left or source.read(1 << 20)
            if not left:
                if parts:
                    raise EOFError("the archive ends within a record")
                return
            parts.append(frame.decompress(left))
            left = frame.unused_data if frame.eof else b""
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); return (path, records) of the archives.

    Of rows with equal html the one with the largest page_id is the response that the others refer
    to. A null html is an empty one. Rows that repeat the largest id are all responses, and so are
    equal pages none of which has an id. Archives that a lost task left behind aren't listed.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    responses = rows.groupBy("digest").agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies")).where(
        "copies > 1 and response_id is not null")
    rows = rows.join(dealt_anew(responses), "digest", "left").select(
        F.col("page_id").cast("string"), "url", "payload",
        F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id")).cast("string").alias("response_id"))

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (record(r.page_id, r.url, r.payload, r.response_id) for batch in batches for r in batch.itertuples())
        store, root = fs.FileSystem.from_uri(folder)
        for first in records:
            path = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(path) as out:
                count = write_archive(chain([first], records), out)
            yield pd.DataFrame({"path": [path], "records": [count]})

    return stored(rows.mapInPandas(written, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the listed archives with the columns of READ, ids as long; revisits have no payload."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = [x.split()[0] for x in READ.split(", ")]
        for path in chain.from_iterable(batch["path"] for batch in batches):
            with store.open_input_stream(path) as source:
                rows, size = [], 0
                for data in read_archive(source):
                    rows.append(parse(data))
                    size += len(data)
                    if size > 16_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    # The list is short, its archives are not: one task each. Ranges of paths, unlike hashes, don't collide.
    return archives.repartitionByRange(max(archives.count(), 1), "path").mapInPandas(read, READ).withColumns(
        {name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records as read back from the archives."""
    folder = run_dir(spark, "archives")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_archives(archives, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
