"""Binary files of token ids for a whole corpus, in the order of the documents' ids.

A file is a sequence of segments. A segment starts with a directory of its documents (id and
number of tokens) and holds their tokens as chunks of the adaptive range coder. Segments are
written and read independently, so reading back spreads over the cluster as well.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweb.llm.common import one_task_each, table, written
from tallyweb.llm.files import new_file, open_file
from tallyweb.llm.range_coder import BLOCK, LANES, decode_chunk, encode_chunk
from tallyweb.llm.token_ids import encoder, in_slices, tokenizer_json
from tallyweb.session import fresh_run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
SEGMENT_TOKENS = BLOCK * LANES
_NO_ID = -(1 << 63)


def write_segment(out, docs: list[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Append a segment of (doc_id, ids) to a file; returns its size and number of tokens."""
    lengths = np.array([len(ids) // 4 for _, ids in docs], "<u4")
    names = np.array([_NO_ID if doc is None else doc for doc, _ in docs], "<i8")
    directory = zlib.compress(names.tobytes() + lengths.tobytes(), 1)
    ids = np.frombuffer(b"".join(ids for _, ids in docs), "<u4")
    chunks = [encode_chunk(ids[i:i + SEGMENT_TOKENS]) for i in range(0, len(ids), SEGMENT_TOKENS)]
    head = struct.pack("<4s4I", b"TOKS", len(docs), len(directory), zlib.crc32(directory), len(chunks))
    parts = [head, directory, *(x for c in chunks for x in (struct.pack("<I", len(c)), c))]
    for p in parts:
        out.write(p)
    return sum(map(len, parts)), len(ids)


def read_segment(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """The documents of a segment in order: (doc_id, ids)."""
    mark, docs, size, check, chunks = struct.unpack_from("<4s4I", data)
    directory = data[20:20 + size]
    if mark != b"TOKS" or zlib.crc32(directory) != check:
        raise ValueError("the directory of a segment is damaged")
    directory, at, ids = zlib.decompress(directory), 20 + size, []
    for _ in range(chunks):
        n, = struct.unpack_from("<I", data, at)
        ids.append(decode_chunk(data[at + 4:at + 4 + n]))
        at += 4 + n
    names, ends = np.frombuffer(directory, "<i8", docs), np.cumsum(np.frombuffer(directory, "<u4", docs, 8 * docs))
    for name, part in zip(names.tolist(), np.split(np.concatenate(ids), ends[:-1])):
        yield None if name == _NO_ID else name, part


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into files in ``folder``, a shared folder.

    Returns the table of segments: ``part`` and ``segment`` give their order, then ``file``,
    ``at``, ``size`` and ``tokens``. Documents are in ascending order of their ids, those
    without one first; documents with the same id are in the order of a hash of their text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        e, part = encoder(sent.value, keep_space=True), TaskContext.get().partitionId()
        address = out = None
        waiting, tokens, at, rows = [], 0, 0, []

        def flush() -> None:
            nonlocal waiting, tokens, at
            size, n = write_segment(out, waiting)
            rows.append((part, len(rows), address, at, size, n))
            waiting, tokens, at = [], 0, at + size

        for frame in in_slices(frames):
            if out is None:
                address, out = new_file(folder, f"{part:06d}.tokens")
            for doc, ids in zip(frame.doc_id, e.encode(list(frame.text), end_id)):
                if tokens and tokens + len(ids) // 4 > SEGMENT_TOKENS:
                    flush()
                waiting.append((None if pd.isna(doc) else int(doc), ids))
                tokens += len(ids) // 4
        if out is not None:
            flush()
            out.close()
        yield pd.DataFrame(rows, columns=["part", "segment", "file", "at", "size", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", F.xxhash64("text"))
    return written(ordered.mapInPandas(
        write, "part int, segment int, file string, at long, size long, tokens long"), "token-segments")


def read_tokens(segments: DataFrame) -> DataFrame:
    """Read the files behind a table of segments: ``doc_id``, ``start``, ``ids``.

    ``start`` is the number of tokens of all documents before, ``ids`` are little-endian
    unsigned 32-bit integers.
    """
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("tokens").alias("all")).select(
        "part", F.coalesce(F.sum("all").over(by_part), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    placed = segments.withColumn("before", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(parts, "part")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for s in frame.itertuples():
                with open_file(s.file) as f:
                    f.seek(s.at)
                    data = f.read(s.size)
                start, rows, held = s.start, [], 0
                for doc, ids in read_segment(data):
                    rows.append((doc, start, ids.astype("<u4").tobytes()))
                    start, held = start + len(ids), held + len(ids)
                    if held > 1 << 20:
                        yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=["doc_id", "start", "ids"]).astype({"doc_id": "Int64"})

    wanted = placed.select("file", F.col("at"), "size", (F.col("base") + F.col("before")).alias("start"))
    return one_task_each(wanted).mapInPandas(read, "doc_id long, start long, ids binary")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    segments = write_tokens(table(spark, base_dir, "documents"), tokenizer_json(TOKENIZER),
                            fresh_run_dir(spark, "token-files"))
    return read_tokens(segments).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
