"""Approximate aggregates: distinct counts with an exact path for small groups, and frequent items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Distinct ``value`` per ``group``: HyperLogLog++ estimate, made exact for small groups.

    Groups whose estimate is below ``exact_below`` are recounted exactly; only those
    groups' (group, value) pairs are shuffled for it.
    """
    approx = df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("approx"))
    small = approx.filter(F.col("approx") < exact_below).select(group)
    exact = df.join(small, group, "left_semi").groupBy(group).agg(F.count_distinct(value).alias("exact"))
    out = approx.join(exact, group, "left")
    return out.select(group, F.coalesce(F.col("exact"), F.col("approx")).cast("long").alias("distinct"))


def frequent_items(df: DataFrame, keys: Sequence[str], k: int, counters: int = 10_000) -> DataFrame:
    """Up to ``k`` most frequent combinations of string columns with an estimated count ``est``.

    Uses Spark's mergeable sketch. Estimates never fall below the true count and exceed it by
    a small share of all rows that shrinks with ``counters``. Combinations whose count does not
    stand out from that error are left out.
    """
    packed = df.select(F.to_json(F.array(*keys)).alias("item"))
    top = packed.agg(F.expr(f"approx_top_k(item, {k}, {counters})").alias("top")).select(F.explode("top").alias("t"))
    item = F.from_json("t.item", "array<string>")
    return top.select(*(item[i].alias(c) for i, c in enumerate(keys)), F.col("t.count").alias("est"))


def top_items(df: DataFrame, keys: Sequence[str], n: int, counters: int = 10_000) -> DataFrame:
    """At least the ``n`` most frequent combinations (all, if fewer exist) with a count ``est``.

    Where too few stand out for ``frequent_items``, as among many of similar counts, all
    combinations are counted exactly.
    """
    found = frequent_items(df, keys, 10 * n, counters).checkpoint(eager=True)
    if found.count() >= n:
        return found
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("est"))
