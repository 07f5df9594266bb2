"""Periodic runs of words in texts, such as a phrase that a generator repeats over and over.

A run is a stretch of consecutive words with smallest period ``q`` that spans at least two periods
and can't be extended on either side. Runs are maximal pairs: take two places whose next ``m``
words are equal, whose words before differ and whose words after differ. If they are ``q <= m``
words apart, the ``m + q`` words from the first place on are a run, already at its full length.

Places that share words come from the tree of LCP intervals over the text's suffix array, built
from the longest shared stretches upwards. An interval keeps its places in text order, each with
the class of the word on its left. Only neighbours can be the pair of a smallest period: a place
between two that overlap would give a shorter one. So a place that joins an interval is compared
with two others, however common its words are.
"""

from __future__ import annotations

from bisect import bisect

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 12

Run = tuple[int, int, int]


def shared_lengths(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of ``words`` and how many words each suffix shares with the next one in it.

    ``words`` holds numbers below its length. Suffixes are ranked by their first 1, 2, 4, ...
    words until all ranks differ; the ranks of every round then give the shared lengths.
    """
    n = len(words)
    rank = np.zeros(n + 1, np.int32)
    rank[:n] = words + 1
    rounds, step = [rank], 1
    while True:
        key = rank[:n] * np.int64(n + 1)
        key[:max(0, n - step)] += rank[step:n]
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[True], np.diff(key[order]) != 0]).cumsum()
        rank = np.zeros(n + 1, np.int32)
        rank[order] = new
        if new[-1] == n:
            break
        rounds.append(rank)
        step *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    for i, rank in reversed(list(enumerate(rounds))):
        same = (rank[np.minimum(a, n)] == rank[np.minimum(b, n)]).astype(np.int64) << i
        a += same
        b += same
    return order, a - order[:-1]


def periodic_runs(words: np.ndarray, shortest: int = SHORTEST) -> list[Run]:
    """Start, length and period of every run of at least ``shortest`` words, by start and period."""
    n = len(words)
    if n < shortest:
        return []
    least = (shortest + 1) // 2  # both the shared stretch and the period fit a run only from here on
    order, shared = shared_lengths(words)
    after = np.append(shared, 0)
    inside = (after >= least) | (np.append(0, shared) >= least)
    word = [*words.tolist(), -1]  # the last entry also stands before the first word
    found: list[Run] = []

    def check(a: int, b: int, depth: int) -> None:
        q = b - a
        if q <= depth and q + depth >= shortest and word[a + depth] != word[b + depth] and word[a - 1] != word[b - 1]:
            found.append((a, q + depth, q))

    def close(depth: int, parts: list[list[int]]) -> list[int]:
        """Places of an interval in text order, from those of the intervals and suffixes in it."""
        parts.sort(key=len)
        places = parts.pop()
        joined = [p for part in parts for p in part]
        for p in joined:
            places.insert(bisect(places, p), p)
        for p in joined:
            i = bisect(places, p)
            if i > 1:
                check(places[i - 2], p, depth)
            if i < len(places):
                check(p, places[i], depth)
        return places

    open_intervals: list[tuple[int, list[list[int]]]] = []
    for place, next_shared in zip(order[inside].tolist(), after[inside].tolist()):
        node = [place]
        while open_intervals and open_intervals[-1][0] > next_shared:
            depth, parts = open_intervals.pop()
            parts.append(node)
            node = close(depth, parts)
        if next_shared >= least:
            if open_intervals and open_intervals[-1][0] == next_shared:
                open_intervals[-1][1].append(node)
            else:
                open_intervals.append((next_shared, [node]))
    return sorted(set(found), key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that any run repeats: of each run only the first period stays."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, n in zip(words, change.cumsum().tolist()) if not n]


def with_runs(docs: DataFrame, key: str = "doc_id", shortest: int = SHORTEST) -> DataFrame:
    """``key``, ``runs`` and ``collapsed`` for every text; a null text counts as empty.

    Words stand between ASCII white space. ``runs`` is an array of (start, length, period) in words,
    and ``collapsed`` the text with one period of each run left, its words joined by single spaces.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = (text or "").encode().split()
            numbers: dict[bytes, int] = {}
            runs = periodic_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64), shortest)
            left = collapsed(words, runs) if runs else words
            out.append(([dict(zip(("start", "length", "period"), r)) for r in runs], b" ".join(left).decode()))
        return pd.DataFrame(out, columns=["runs", "collapsed"])

    return docs.select(key, find("text").alias("found")).select(key, "found.runs", "found.collapsed")


def run_report(docs: DataFrame, key: str = "doc_id", shortest: int = SHORTEST) -> DataFrame:
    """How many runs each text has, its longest one, and digests of all runs and of the collapsed text.

    Ties for the longest go to the earliest start, then the shortest period. ``exponent_milli`` is
    how often the period fits the run, in thousandths. A text without runs has nulls there.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as s, -r.period as p)))")
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return with_runs(docs, key, shortest).withColumn("longest", longest).select(
        key, F.size("runs").cast("long").alias("n_runs"), F.expr("-longest.s").alias("start"), F.col("longest.length").alias("length"),
        F.expr("-longest.p").alias("period"), F.expr("(1000 * longest.length) div -longest.p").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
