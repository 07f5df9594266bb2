"""WARC archives: from one gzip stream per file to one gzip member per record with an index.

Crawlers and converters often leave a whole archive as a single gzip stream, which can only be
read from its beginning. The normaliser inflates such a stream once and writes every record as
a gzip member of its own, next to an index of their positions, so that any record can be read
alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.llm.common import one_task_each, table, written
from tallyweb.llm.files import new_file, open_file
from tallyweb.session import fresh_run_dir

CHUNK = 1 << 20
DATE = "2024-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[^\x21-\x7e]")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    """One record: a response, or a revisit of page ``first`` that leaves the payload out.

    The HTTP header of a revisit still tells the payload's length, and the WARC header its
    digest. Characters that a header can't hold are percent-encoded.
    """
    target = _UNSAFE.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or f"urn:page:{page_id}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {DATE}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
            "Content-Type: application/http; msgtype=response"]
    if first is not None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{first}>"]
    body = http if first is not None else http + payload
    return "\r\n".join([*head, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of a record."""
    def fields(head: bytes) -> dict[str, str]:
        return {k.lower(): v for k, v in (line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)}

    head, _, rest = data.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def records_of(stream: BinaryIO) -> Iterator[bytes]:
    """Inflate a gzip file of any number of members once and return record by record."""
    inflate, held, need = zlib.decompressobj(31), bytearray(), 0
    while data := stream.read(CHUNK):
        more = True
        while more:  # also while output waits that didn't fit
            part = inflate.decompress(data, 4 * CHUNK)
            held += part
            data = inflate.unconsumed_tail
            if inflate.eof:
                data = inflate.unused_data
                inflate = zlib.decompressobj(31)
            more = bool(data) or len(part) == 4 * CHUNK
            while True:
                if not need:
                    end = held.find(b"\r\n\r\n")
                    if end < 0:
                        break
                    length = re.search(rb"\r\ncontent-length: *(\d+)", held[:end], re.IGNORECASE)
                    if length is None:
                        raise ValueError("a record has no Content-Length")
                    need = end + 4 + int(length[1]) + 4
                if len(held) < need:
                    break
                yield bytes(held[:need])
                del held[:need]
                need = 0
    if held:
        raise ValueError("the archive ends within a record")


def normalise_file(source: BinaryIO, archive: BinaryIO, index: BinaryIO) -> int:
    """Rewrite an archive with one member per record; index lines are ``offset size id``."""
    at = count = 0
    for data in records_of(source):
        squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
        member = squeeze.compress(data) + squeeze.flush()
        archive.write(member)
        name = re.search(rb"\r\nWARC-Record-ID: *(\S+)", data, re.IGNORECASE)
        index.write(b"%d %d %s\n" % (at, len(member), name[1] if name else b"-"))
        at, count = at + len(member), count + 1
    return count


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives of one gzip stream each.

    Of pages with the same payload the one with the smallest id is a response and the others
    revisit it; a null page is an empty payload. Pages that repeat the smallest id are
    responses too, and a page without an id revisits one that has one. Returns the column
    ``file``, one row per archive.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        address = out = squeeze = None
        for f in frames:
            if out is None:
                address, out = new_file(folder, f"{TaskContext.get().partitionId():06d}.warc.gz")
                squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
            for page, url, data, refers in zip(f.page_id, f.url, f.payload, f.refers_to):
                out.write(squeeze.compress(record(*(None if pd.isna(x) else x for x in (page, url)), data,
                                                  None if pd.isna(refers) else int(refers))))
        if out is not None:
            out.write(squeeze.flush())
            out.close()
            yield pd.DataFrame({"file": [address]})

    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = pages.join(first, "digest").select(F.col("page_id"), "url", "payload", refers.alias("refers_to"))
    return written(rows.mapInPandas(write, "file string"), "warc-archives")


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive in the column ``file``; returns ``file``, ``index`` and ``records``."""

    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for source in f.file:
                address, archive = new_file(folder, "records.warc.gz")
                index_address, index = new_file(folder, "records.idx")
                with open_file(source) as stream, archive, index:
                    count = normalise_file(stream, archive, index)
                yield pd.DataFrame({"file": [address], "index": [index_address], "records": [count]})

    return written(one_task_each(archives).mapInPandas(
        rewrite, "file string, index string, records long"), "warc-normalised")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read records one by one at the positions in the index of each archive.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``. The payload of a response is checked against its digest.
    """

    def page(name: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
        return int(found[1]) if found else None

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for address, index in zip(f.file, f["index"]):
                rows = []
                with open_file(index) as i, open_file(address) as archive:
                    for line in i.read().splitlines():
                        at, size, _ = line.split(b" ", 2)
                        archive.seek(int(at))
                        warc, http, payload = parse(zlib.decompress(archive.read(int(size)), 31))
                        digest = warc["warc-payload-digest"].removeprefix("sha1:")
                        if warc["warc-type"] == "response" and sha1_base32(payload) != digest:
                            raise ValueError(f"{warc['warc-record-id']} in {address} doesn't match its digest")
                        rows.append((page(warc["warc-record-id"]), int(http["content-length"]), digest,
                                     warc["warc-type"], page(warc.get("warc-refers-to"))))
                yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                                   ).astype({"page_id": "Int64", "refers_to": "Int64"})

    return one_task_each(archives).mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, normalise the archives and describe every record read back."""
    folder = fresh_run_dir(spark, "warc")
    return read_archives(normalise(write_archives(table(spark, base_dir, "pages"), folder), folder))
