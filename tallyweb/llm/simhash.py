"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. Two of them that differ in at most two bits agree on at least two
of their four 16-bit blocks, so a join on pairs of blocks meets every close pair, and the
Hamming distance then decides. Only distinct fingerprints are joined: exact copies, however
many, are one row. Where very many fingerprints share the same blocks (a long series of near
copies), a join would emit all their pairs. Those fingerprints are linked instead through
every value within one bit of them: two fingerprints differ in at most two bits exactly if
they have such a value in common, and at most 65 fingerprints can share one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.llm.common import connected_components, table, written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Up to this many fingerprints with the same blocks are compared pair by pair.
PAIRED = 128


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer.

    A-Z is lower-cased; words are runs without ASCII white space. A text with fewer words
    than a shingle is one shingle; without any word (or null) the fingerprint is zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    rows = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, rows, 1 << 16):
        part = words[at:min(at + (1 << 16), rows) + shingle_words - 1]
        grams = zip(*(part[i:] for i in range(min(shingle_words, len(words)))))
        hashes = np.array([digest(b" ".join(g), SEED) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > rows, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text as a long column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, of(F.col(text)))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, paired: int = PAIRED) -> DataFrame:
    """Links between distinct fingerprints (one long column) that connect all close pairs.

    Every link joins two fingerprints at most ``max_bits`` apart or in one chain of such
    steps; any pair that close is connected. ``max_bits`` is 1 or 2.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    f = F.col("f")
    blocks = [F.shiftrightunsigned(f, 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    keys = F.array(*(F.lit(n * 2**32) + blocks[i] * 65536 + blocks[j]
                     for n, (i, j) in enumerate(combinations(range(4), 2))))
    keyed = prints.toDF("f").select("f", F.explode(keys).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    keyed = written(keyed.join(shared, "key"), "simhash-blocks")

    few = keyed.where(F.col("count") <= paired)
    pairs = few.alias("a").join(few.alias("b"), "key").where(
        (F.col("a.f") < F.col("b.f"))
        & (F.bit_count(F.col("a.f").bitwiseXOR(F.col("b.f"))) <= max_bits)
    ).select(F.col("a.f").alias("a"), F.col("b.f").alias("b"))

    many = keyed.where(F.col("count") > paired).select("f").distinct()
    near = F.expr("concat(array(f), transform(sequence(0, 63), i -> f ^ shiftleft(1L, i)))")
    if max_bits == 1:  # a pair one bit apart: one of the two is the other's neighbour
        own = many.select(F.col("f").alias("b"))
        chains = many.select(F.col("f").alias("a"), F.explode(near).alias("b")).join(own, "b").select("a", "b")
    else:
        chains = many.select("f", F.explode(near).alias("mid")).groupBy("mid").agg(
            F.min("f").alias("a"), F.collect_list("f").alias("fs")).where("size(fs) > 1").select(
            "a", F.explode("fs").alias("b"))
    return pairs.unionByName(chains.where("a != b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over close fingerprints.
    Rows are kept as they come: repeated rows stay repeated, and documents without an id
    take part and get the id of their group, or null if nobody in it has one.
    """
    prints = written(with_fingerprint(docs.select("doc_id", "text"), shingle_words).select(
        "doc_id", "fingerprint"), "simhash-prints")
    first = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = connected_components(close_pairs(first.select("fingerprint"), max_bits))
    grouped = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    least = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    members = grouped.join(least, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Of rows that repeat an id and a text one stays; different texts under one id are different
    documents. A document without an id is kept only if nobody in its group has an id.
    """
    # Keys compare by their fields in order, so any id comes before documents without one.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text"))
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicates(table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
