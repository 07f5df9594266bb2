"""Array and tag helpers used by the co-occurrence graph jobs.

They use Spark's higher-order array functions, so per-row list work stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Genre keywords that define the hip-hop subgraph.
HIPHOP_KEYWORDS: tuple[str, ...] = ("hip hop", "rap", "trap")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonempty(x: Column) -> Column:
    """True for a non-null, non-empty string."""
    return x.isNotNull() & (x != F.lit(""))


def matches_keywords(tags: Column | str, keywords: Iterable[str] = HIPHOP_KEYWORDS) -> Column:
    """True when the tags, joined by single spaces and lower-cased, contain any keyword.

    Matching is by substring over the joined text, so ``["hip", "hop"]`` matches
    ``hip hop``. A null or empty list never matches.
    """
    text = F.lower(F.array_join(_col(tags), " "))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | text.contains(F.lit(k.lower()))
    return F.coalesce(hit & (F.size(_col(tags)) > 0), F.lit(False))


def pluck(structs: Column | str, field: str, drop_empty: bool = True) -> Column:
    """One field of every element, in order; null and empty values dropped when asked."""
    values = F.transform(_col(structs), lambda s: s[field])
    if drop_empty:
        values = F.filter(values, nonempty)
    return values


def unordered_pairs(ids: Column | str) -> Column:
    """Every pair ``(src, dst)`` with ``src < dst`` of the distinct non-empty ids."""
    s = F.array_sort(F.array_distinct(F.filter(_col(ids), nonempty)))
    n = F.size(s)
    idx = F.sequence(F.lit(0), n - 2)
    return F.when(
        n >= 2,
        F.flatten(
            F.transform(
                idx,
                lambda i: F.transform(
                    F.slice(s, i + 2, n - i - 1),
                    lambda b: F.struct(F.element_at(s, i + 1).alias("src"), b.alias("dst")),
                ),
            )
        ),
    ).otherwise(F.array().cast("array<struct<src:string,dst:string>>"))


def join_tags(tags: Column | str, sep: str = ", ") -> Column:
    """List to delimited text; an empty or absent list gives the empty string."""
    return F.coalesce(F.array_join(_col(tags), sep), F.lit(""))


def linear_scale(c: Column | str, base: int = 200, step: int = 30) -> Column:
    """Marker size ``base + step * value`` for plotting a vertex."""
    return F.lit(base) + F.lit(step) * _col(c)
