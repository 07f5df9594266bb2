"""Packing of tokenized documents into training sequences by best-two-fit.

A sequence is filled greedily: the longest waiting piece first, then always the longest that
still fits. Its smallest piece is then taken out again if two waiting pieces fill the larger
gap more tightly.

Only lengths matter for this, and there are no more lengths than tokens in a sequence. So the
plan is made on a histogram of lengths: each step finds one pattern of lengths and repeats it
as often as the counts allow. Its size depends on the sequence length, not on the number of
documents. Pieces then find their place by their rank among the pieces of their length, which
is counted within each partition first, so a very common length is never in one task.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweb.llm.common import table, written
from tallyweb.llm.token_ids import encoder, in_slices, tokenizer_json

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER = "word_bpe_49k.json"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = END_ID) -> DataFrame:
    """Token ids of each document, cut where it is longer than a sequence.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is the text of a tokenizer file. The
    result has ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids`` (little-endian
    unsigned 32-bit). Every document ends with ``end_id``; a null text is only that.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        e = encoder(sent.value, keep_space=False)
        for part in in_slices(frames):
            rows = [(doc, at // capacity, at, min(capacity, len(ids) // 4 - at), ids[4 * at:4 * (at + capacity)])
                    for doc, ids in zip(part.doc_id, e.encode(list(part.text), end_id))
                    for at in range(0, len(ids) // 4, capacity)]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        encode, "doc_id long, piece int, start long, length long, ids binary")


def best_pair(lengths: list[int], counts: dict[int, int], room: int) -> tuple[int, int] | None:
    """Two waiting lengths with the largest sum up to ``room``; ``lengths`` is ascending."""
    best, low, high = None, 0, bisect_right(lengths, room) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room or (low == high and counts[lengths[low]] < 2):
            high -= 1
            continue
        if best is None or total > sum(best):
            best = (lengths[high], lengths[low])
            if total == room:
                break
        low += 1
    return best


def plan(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, dict[int, int]]]:
    """Patterns that use up a histogram of lengths: (number of sequences, count by length)."""
    left = {n: c for n, c in histogram.items() if c}
    lengths = sorted(left)
    patterns = []

    def take(n: int, count: int) -> None:
        left[n] -= count
        used[n] = used.get(n, 0) + count
        if not left[n]:
            lengths.remove(n)

    def give_back(n: int) -> None:
        if not left[n]:
            lengths.insert(bisect_right(lengths, n), n)
        left[n] += 1
        used[n] -= 1
        if not used[n]:
            del used[n]

    while lengths:
        used: dict[int, int] = {}
        room = capacity
        while room and (at := bisect_right(lengths, room)):
            n = lengths[at - 1]
            count = min(left[n], room // n)
            take(n, count)
            room -= n * count
        if room and len(used) + max(used.values()) > 2:
            smallest = min(used)
            pair = best_pair(lengths, left, room + smallest)
            if pair and sum(pair) > smallest:
                give_back(smallest)
                for n in pair:
                    take(n, 1)
        times = 1 + min(left[n] // c for n, c in used.items())
        for n, c in used.items():
            left[n] -= c * (times - 1)
            if not left[n] and n in lengths:
                lengths.remove(n)
        patterns.append((times, used))
    return patterns


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset``; the other columns stay.

    ``pieces`` has a ``length`` from 1 to ``capacity``. The pieces of a sequence follow each
    other without gaps from offset 0.
    """
    placed = written(pieces.select("length", F.struct("*").alias("row")).withColumns(
        {"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "packing-pieces")
    counts = placed.groupBy("length", "part").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    runs: dict[int, list[tuple[int, ...]]] = {n: [] for n in histogram}
    given = dict.fromkeys(histogram, 0)
    sequence = 0
    for times, used in plan(histogram, capacity):
        offset = 0
        for n in sorted(used, reverse=True):
            runs[n].append((given[n], used[n], sequence, offset))
            given[n] += used[n] * times
            offset += n * used[n]
        sequence += times
    sent = pieces.sparkSession.sparkContext.broadcast({n: np.array(r, np.int64).reshape(-1, 4).T for n, r in runs.items()})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        for n, rows in pd.Series(np.arange(len(length))).groupby(length.to_numpy()):
            first, each, base, offset = sent.value[n]
            k = rank.to_numpy()[rows]
            run = np.searchsorted(first, k, side="right") - 1
            k = k - first[run]
            out[0, rows] = base[run] + k // each[run]
            out[1, rows] = offset[run] + k % each[run] * n
        return pd.DataFrame(out.T, columns=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    here = F.row_number().over(Window.partitionBy("length", "part").orderBy("at")) - 1
    ranked = placed.withColumn("here", here).join(bases, ["length", "part"])
    return ranked.select("row", place("length", F.col("here") + F.col("base")).alias("place")).select("row.*", "place.*")


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The training sequences of ``docs``: the pieces of ``token_pieces`` with their ids and places."""
    return pack(token_pieces(docs, tokenizer))


def document_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents; where each piece stands in the sequences, and a checksum of its ids."""
    packed = packed_documents(table(spark, base_dir, "documents"), tokenizer_json(TOKENIZER))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
