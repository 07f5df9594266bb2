"""Helpers shared by the corpus operators: tables, run files, word hashes, components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.session import fresh_run_dir

# Words are hashed in pieces of this many bytes, which bounds the working memory.
PIECE = 1 << 19


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and return the table read back.

    Later stages then neither repeat the work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = f"{fresh_run_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def one_task_each(files: DataFrame, most: int = 10_000) -> DataFrame:
    """Spread a table whose few small rows each stand for much work, such as files to read.

    A plain repartition would be merged into a few tasks, since the rows themselves are small.
    """
    return files.repartition(max(1, min(most, files.count())))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _odd_powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: list[np.ndarray] = []
_WORD_BYTE = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word in UTF-8 ``text``.

    A word is a run of ASCII letters and digits and of all non-ASCII bytes. The hash of
    ``text[s:e]`` comes from a running sum of bytes times powers of an odd base, so a whole
    text takes a handful of vector operations.
    """
    if not _POWERS:
        _POWERS.extend((_odd_powers(_BASE, PIECE), _odd_powers(pow(_BASE, -1, 1 << 64), PIECE)))
    power, inverse = _POWERS
    data = np.frombuffer(text, np.uint8)
    found = []
    at = 0
    while at < len(data):
        to = min(at + PIECE, len(data))
        if to < len(data):  # end the piece between words, unless one word fills it
            gaps = np.flatnonzero(~_WORD_BYTE[data[max(at, to - 4096):to]])
            to = max(at, to - 4096) + int(gaps[-1]) + 1 if len(gaps) else to
        part = data[at:to]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = _WORD_BYTE[part]
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * power[:len(part)], out=total[1:])
        found.append((start + at, end + at, mix((total[end] - total[start]) * inverse[start % PIECE])))
        at = to
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64)
    return tuple(np.concatenate(x) for x in zip(*found))


def joined(hashes: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """Hash of every ``n`` words that stand ``step`` apart."""
    m = max(0, len(hashes) - (n - 1) * step)
    out = np.zeros(m, np.uint64)
    for i in range(n):
        out = out * np.uint64(_BASE) + hashes[i * step:i * step + m]
    return mix(out + np.uint64(n * 31 + step))


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Smallest node reachable from each node of an undirected graph.

    ``edges`` has two columns of one orderable type; the result has ``node`` and ``root``
    for every node with an edge to another one. Alternating large-star and small-star
    steps link each node to the smallest one it has seen until every component is a star.
    A step is two aggregated shuffles and no task ever holds a whole component.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    links = written(links, name)
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen or not state[0]:
            return links
        seen = state
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        large = written(large, name)
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root != least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        links = written(small.unionByName(
            least.select("node", F.col("least").alias("root"))).distinct(), name)
