"""Removal of long byte strings that occur more than once in a corpus.

Every 400-byte window of a text is named by the 200-byte string in it with the smallest hash.
Equal windows have the same name at the same place, so only windows with a common name can be
equal, and a name holds for a run of up to 201 windows in a row. One row per run, about one
per hundred bytes, is all that is shuffled at first:

* a name that occurs once settles its run: nothing in it repeats;
* runs that are equal as a whole settle each other: all of them repeats;
* the rest are runs that share a name but differ somewhere, mostly where a repeated passage
  starts or ends. One run of each kind is cut into stretches of 16 windows, at the same places
  from its name. The bytes that all windows of a stretch share either occur once, and then
  nothing in it repeats, or whole stretches are equal, or single windows are compared.

Copies are merged before each shuffle, so no task receives a large group of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.llm.common import _BASE, _odd_powers, mix, table, written

WINDOW = 400
NAME = 200
# Windows are looked at in pieces of this many, which bounds the memory for long texts.
PIECE_WINDOWS = 1 << 18
# Windows in a stretch of a run.
STEP = 16
_TABLES: list[np.ndarray] = []


class Hashes:
    """Hashes of any substring of ``data``, at most ``PIECE_WINDOWS`` windows long, by start and end."""

    def __init__(self, data: np.ndarray):
        if not _TABLES:
            _TABLES.extend(_odd_powers(b, PIECE_WINDOWS + WINDOW) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * _TABLES[0][:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _TABLES[1][start])


def runs(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """First and last window of each run of a text, place and hash of its name, hash of all its bytes."""
    data = np.frombuffer(text, np.uint8)
    for base in range(0, len(data) - WINDOW + 1, PIECE_WINDOWS):
        part = data[base:base + PIECE_WINDOWS + WINDOW - 1]
        h = Hashes(part)
        at = np.arange(len(part) - NAME + 1)
        names = h.of(at, at + NAME)
        # The high bits order the names and the low bits make the first of equal ones win.
        least = (names & np.uint64(~0xFFFFF & (1 << 64) - 1)) | at.astype(np.uint64)
        width = 1
        while 2 * width <= WINDOW - NAME + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        gap = WINDOW - NAME + 1 - width
        least = np.minimum(least[:len(least) - gap], least[gap:])
        first = np.flatnonzero(np.diff(least, prepend=~least[:1]))
        last = np.append(first[1:], len(least)) - 1
        place = (least[first] & np.uint64(0xFFFFF)).astype(np.int64)
        yield first + base, last + base, place + base, names[place], h.of(first, last + WINDOW)


def stretches(text: bytes, first: int, last: int, place: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Stretches of a run: first window, number from the name, hash of the shared bytes, window hashes."""
    h = Hashes(np.frombuffer(text[first:last + WINDOW], np.uint8))
    at = np.arange(last - first + 1)
    origin = place - (WINDOW - NAME) - first
    number = (at - origin) // STEP
    cuts = np.flatnonzero(np.diff(number, prepend=-1))
    shared = origin + number[cuts] * STEP + STEP - 1
    cores = h.of(shared, shared + WINDOW - STEP + 1).view(np.int64)
    parts = np.split(h.of(at, at + WINDOW).view(np.int64), cuts[1:])
    return zip((cuts + first).tolist(), number[cuts].tolist(), cores.tolist(), parts)


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Runs of windows that occur again: ``text_key``, ``first``, ``last``.

    ``texts`` has ``text_key``, which is the same for equal texts only, and ``data`` (binary).
    """

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for key, data in zip(f.text_key, f.data):
                for first, last, place, name, whole in runs(data):
                    yield pd.DataFrame({"text_key": key, "first": first, "last": last, "place": place,
                                        "name": name.view(np.int64), "whole": whole.view(np.int64)})

    def batched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for f in find(frames):
            held.append(f)
            rows += len(f)
            if rows > 20_000:
                yield pd.concat(held)
                held, rows = [], 0
        if held:
            yield pd.concat(held)

    long_enough = texts.where(F.length("data") >= WINDOW)
    found = written(long_enough.mapInPandas(
        batched, "text_key long, first long, last long, place long, name long, whole long"), "repeat-runs")
    kinds = found.groupBy("name", "whole").agg(
        F.count(F.lit(1)).alias("count"), F.min(F.struct("text_key", "first", "last", "place")).alias("example"))
    kinds = written(kinds, "repeat-kinds")
    shared = kinds.groupBy("name").agg(F.sum("count").alias("all"), F.count(F.lit(1)).alias("kinds")).where("all > 1")
    equal = found.join(kinds.where("count > 1").select("name", "whole"), ["name", "whole"]).select(
        "text_key", "first", "last").distinct()

    # Runs that share their name with others that are not the same.
    open_kinds = kinds.join(shared.where("kinds > 1").select("name"), "name")
    asked = open_kinds.select("example.*", "name", (F.col("count") == 1).alias("open")).groupBy("text_key").agg(
        F.collect_list(F.struct("first", "last", "place", "name", "open")).alias("asked"))

    def look(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["text_key", "at", "name", "number", "core", "windows", "open"]
        for f in frames:
            rows = []
            for key, data, asked in zip(f.text_key, f.data, f.asked):
                for r in asked:
                    rows += [(key, at, r["name"], number, core, hashes, r["open"])
                             for at, number, core, hashes in stretches(data, r["first"], r["last"], r["place"])]
                    if len(rows) > 10_000:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            if rows:
                yield pd.DataFrame(rows, columns=columns)

    seen = written(long_enough.join(asked, "text_key").mapInPandas(
        look, "text_key long, at long, name long, number int, core long, windows array<long>, open boolean"), "repeat-windows")
    # A copy of a text sends its stretches again, from the same place: that is not a repeat.
    place, kind = F.xxhash64("text_key", "at"), F.xxhash64("windows")
    again = seen.groupBy("name", "number", "core").agg(
        F.min(place).alias("a"), F.max(place).alias("b"), (F.min(kind) == F.max(kind)).alias("equal")).where("a != b")
    again = written(seen.join(again.select("name", "number", "core", "equal"), ["name", "number", "core"]), "repeat-again")
    whole = again.where("equal and open").select("text_key", F.col("at").alias("first"), (F.col("at") + F.size("windows") - 1).alias("last"))

    each = again.where("not equal").select("text_key", "name", "open", "at", F.posexplode("windows").alias("i", "window"))
    each = each.select("text_key", "name", "open", "window", (F.col("at") + F.col("i")).alias("at"))
    twice = each.groupBy("name", "window").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    single = each.where("open").join(twice.select("name", "window"), ["name", "window"]).select(
        "text_key", F.col("at").alias("first"), F.col("at").alias("last"))
    return equal.unionByName(whole.distinct()).unionByName(single.distinct())


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that is part of a 400-byte string with another occurrence.

    ``docs`` has ``doc_id`` and ``text``; strings never reach over the end of a text, and a
    null text is empty. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the
    bytes ``kept`` for every row.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), data.alias("data"))
    spans = repeated_windows(texts.select("text_key", "data")).groupBy("text_key").agg(
        F.collect_list(F.struct("first", "last")).alias("spans"))

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            rows = []
            for doc, data, spans in zip(f.doc_id, f.data, f.spans):
                change = np.zeros(len(data) + 1, np.int64)
                for s in spans if spans is not None else ():
                    change[s["first"]] += 1
                    change[s["last"] + WINDOW] -= 1
                gone = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                starts = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((doc, len(data), len(data) - len(kept), starts, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})

    return texts.join(spans, "text_key", "left").select("doc_id", "data", "spans").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document once repeated passages are removed, as a digest."""
    return without_repeats(table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
