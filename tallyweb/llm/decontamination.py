"""Benchmark items inside documents: a containment search with size-partitioned MinHash.

An item counts as contained if a document holds at least 80% of its distinct five-word
shingles. Sketches of whole documents would lose a short item inside a long text, so only the
items are sketched: an item keeps the smallest hashes of its shingles, as many as its size
class needs. If at most a fifth of an item's shingles may be missing, then a sketch of more
than a fifth of them always keeps one that the document has, and no contained item is missed.

Documents are read once. Each shingle is looked up in two bitmaps of fixed size, one of the
sketches and one of all item shingles. A document without a sketched shingle is done; the
others send on the shingles that items may have, and a join on their text counts exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.llm.common import joined, table, words_of, written

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Each bitmap has 2^25 bits (4 MB) whatever the number of items.
BITMAP_BITS = 25


# Punctuation outside ASCII, as UTF-8; it separates words like the rest.
_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81].|\xe3\x80[\x80-\x83\x88-\x9f]", re.S)


class Shingles:
    """Hashes of the five-word shingles of a text, ignoring case and punctuation."""

    def __init__(self, text: str | None, n: int = SHINGLE_WORDS):
        self.raw = _PUNCTUATION.sub(b" ", (text or "").lower().encode())
        self.n = n
        self.start, self.end, words = words_of(self.raw)
        self.hashes = joined(words, n)

    def text(self, i: int) -> str:
        """Words of shingle ``i``, separated by single spaces."""
        return b" ".join(self.raw[self.start[k]:self.end[k]] for k in range(i, i + self.n)).decode()


def item_shingles(items: DataFrame) -> DataFrame:
    """Distinct shingles per item: ``item_id``, ``shingle``, ``hash``, ``size``, ``sketched``.

    Items with the same id are taken together. An item of fewer than five words has no
    shingle and is never found.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for item, text in zip(b.item_id, b.text):
                s = Shingles(text)
                if len(s.hashes):
                    yield pd.DataFrame({"item_id": item, "shingle": [s.text(i) for i in range(len(s.hashes))],
                                        "hash": s.hashes.view(np.int64)})

    rows = items.where("item_id is not null").select("item_id", "text")
    rows = rows.mapInPandas(cut, "item_id long, shingle string, hash long").distinct()
    size = rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("size"))
    # Sizes from 2^k to 2^(k+1)-1 form a class; its largest possible item sets the sketch length.
    largest = F.pow(F.lit(2), F.floor(F.log2("size")) + 1) - 1
    keep = F.floor((1 - CONTAINMENT) * largest + 1e-9) + 1
    at = F.expr("row_number() over (partition by item_id order by hash, shingle)")
    return rows.join(size, "item_id").withColumn("sketched", at <= keep)


def bitmap(hashes: DataFrame) -> np.ndarray:
    """Bits for the top ``BITMAP_BITS`` bits of each hash; the result has a fixed size."""
    bit = F.shiftrightunsigned("hash", 64 - BITMAP_BITS) + 1  # Spark's bitmaps count from one
    parts = hashes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    out = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for p in parts:
        first = (p.bucket - 1) * len(p.bits)
        out[first:first + len(p.bits)] = np.frombuffer(bytes(p.bits), np.uint8)[:len(out) - first]
    return out


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Items that documents contain: ``doc_id``, ``text_key``, ``item_id``, ``containment``.

    ``text_key`` is a hash of the text, which tells apart documents without an id and rows
    that repeat one. Null texts contain nothing. ``containment`` is at least 0.8.
    """
    if containment < CONTAINMENT:
        raise ValueError(f"sketches are made for a containment of {CONTAINMENT} or more")
    known = written(item_shingles(items), "item-shingles")
    sent = docs.sparkSession.sparkContext.broadcast((bitmap(known.where("sketched")), bitmap(known)))

    def has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        bit = (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
        return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketches, everything = sent.value
        for b in batches:
            found = []
            for doc, key, text in zip(b.doc_id, b.text_key, b.text):
                s = Shingles(text)
                if has(sketches, s.hashes).any():
                    found += [(doc, key, x) for x in {s.text(i) for i in np.flatnonzero(has(everything, s.hashes))}]
            if found:
                yield pd.DataFrame(found, columns=["doc_id", "text_key", "shingle"]).astype({"doc_id": "Int64"})

    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    hits = texts.mapInPandas(search, "doc_id long, text_key long, shingle string")
    counts = hits.join(known, "shingle").groupBy("doc_id", "text_key", "item_id", "size").agg(
        F.countDistinct("shingle").alias("held"), F.max("sketched").alias("sketched"))
    return counts.where(F.col("sketched") & (F.col("held") >= containment * F.col("size") - 1e-9)).select(
        "doc_id", "text_key", "item_id", (F.col("held") / F.col("size")).alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Leave out the documents that contain a benchmark item; all columns stay as they are."""
    found = contained_items(docs, items).select("doc_id", "text_key").distinct().toDF("found_id", "found_key")
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return keyed.join(found, same, "left_anti").select("row.*")


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles found."""
    return contained_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark")).select(
        "doc_id", "item_id", "containment")
