"""Relational building blocks: optional columns, first/best-row deduplication, top-k.

Deduplication is written as a grouped ``min``/``max_by`` over a struct rather than a
``row_number`` window: the aggregate combines map-side, so a hot key (one playlist or
track holding a large share of the rows) is reduced before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweb.session import stored


def select_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in list order."""
    present = set(df.columns)
    return df.select(*[c for c in cols if c in present])


def derive_or_null(df: DataFrame, src: str, out: str, fn, dtype: str) -> DataFrame:
    """Derive ``out`` from ``src`` when the source column exists, else a typed NULL column."""
    if src in df.columns:
        return df.withColumn(out, fn(F.col(src)).cast(dtype))
    return df.withColumn(out, F.lit(None).cast(dtype))


def first_by(df: DataFrame, key: Sequence[str] | str, order: Sequence[str], keep: Sequence[str] | None = None,
             last: bool = False) -> DataFrame:
    """One row per key: the row smallest (or largest, ``last=True``) in ``order``.

    Implemented as ``min``/``max`` of a struct whose leading fields are the order
    columns, which Spark aggregates partially on the map side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    fields = list(order) + [c for c in keep if c not in order]
    packed = F.struct(*[F.col(c).alias(c) for c in fields])
    agg = (F.max if last else F.min)(packed).alias("__best")
    out = df.groupBy(*keys).agg(agg)
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in keep])


def once_each(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, like ``dropDuplicates``, for wide tables in which few keys repeat.

    Only rows whose key occurs again are shuffled; a first pass over the keys alone finds these.
    """
    again = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    again = stored(again.select(*[F.col(k).alias(f"again_{k}") for k in keys]), "repeated-keys")
    same = [F.col(k).eqNullSafe(F.col(f"again_{k}")) for k in keys]
    return df.join(again, same, "left_anti").unionByName(df.join(again, same, "left_semi").dropDuplicates(list(keys)))


def best_by(df: DataFrame, key: Sequence[str] | str, ordering: Column, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``ordering`` value (a struct or scalar)."""
    keys = [key] if isinstance(key, str) else list(key)
    keep = [c for c in (keep if keep is not None else df.columns) if c not in keys]
    packed = F.struct(*[F.col(c).alias(c) for c in keep])
    out = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("__best"))
    return out.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in keep])


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each partition keeps its
    own top k and only k rows per partition reach the final merge. The rank window then
    runs over at most k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def exclude_existing(candidates: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """Candidates whose key is not among the chosen keys (left anti join)."""
    return candidates.join(chosen.select(key).distinct(), key, "left_anti")
