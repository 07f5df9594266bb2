"""Near-duplicate vectors by tiles of 8-bit products with exact error bounds.

Vectors of a label are spread over blocks of bounded size, and every pair of blocks is one
tile of work. A unit vector x is stored as s*q + e, with q in whole numbers from -127 to 127
and the length of the rest e kept. Products of the q are exact, and the true cosine of two
vectors then differs from s1*s2*(q1.q2) by at most |s1*q1||e2| + |e1||s2*q2| + |e1||e2|. Only
pairs whose bounds leave the answer open are computed again in double precision.

Equal vectors are compared once. A tile returns sums of links and one link per vector that
keeps its connected vectors connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.llm.common import connected_components, table, written

THRESHOLD = 0.98
BLOCK = 1024
# Whole-number products stay exact in single precision up to this many dimensions at a time.
EXACT_DIMS = 2**24 // 127**2


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, scale, length of the approximation and of the error, by row."""
    scale = np.abs(unit).max(1) / 127
    q = np.rint(unit / scale[:, None])
    near = q * scale[:, None]
    return (q.astype(np.float32), scale, np.linalg.norm(near, axis=1),
            np.linalg.norm(unit - near, axis=1) + 1e-12)


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors) have a cosine of ``threshold`` or more."""
    (qa, sa, na, ea), (qb, sb, nb, eb) = quantised(a), quantised(b)
    dot = np.zeros((len(a), len(b)))
    for d in range(0, a.shape[1], EXACT_DIMS):
        dot += qa[:, d:d + EXACT_DIMS] @ qb[:, d:d + EXACT_DIMS].T
    dot *= sa[:, None] * sb
    error = na[:, None] * eb + ea[:, None] * (nb + eb) + 1e-9
    sure = dot - error >= threshold
    i, j = np.nonzero((dot + error >= threshold) & ~sure)
    for k in range(0, len(i), 1 << 16):
        x, y = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
        sure[x, y] = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
    return sure


def tile(ids_a: np.ndarray, ids_b: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the linked rows and columns of a tile: their ids and the id of a common root."""
    rows, columns = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
    sub = links[np.ix_(rows, columns)]
    root, none = np.arange(len(rows)), len(rows)
    while len(rows):
        down = np.where(sub, root[:, None], none).min(0)
        up = np.minimum(root, np.where(sub, down, none).min(1))
        if (up == root).all():
            break
        root = up
    if not len(rows):
        return ids_a[:0], ids_a[:0]
    return np.concatenate([ids_a[rows], ids_b[columns]]), ids_a[rows][np.concatenate([root, down])]


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """Links and groups of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Returns one row per vector: ``vec_id``, ``n_links`` (other rows of the same label with a
    cosine of ``threshold`` or more), ``component_id`` (smallest id reachable over links) and
    ``kept`` (the row has that id). A row without a label, and a vector that is null, empty or
    zero, or has a null or non-finite component, has no links and is a group of its own, as
    are vectors of a length nobody shares.
    """
    usable = F.expr("label is not null and embedding is not null"
                    " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
                    " and exists(embedding, x -> x != 0)")
    rows = vectors.select("vec_id", F.coalesce(usable, F.lit(False)).alias("usable"), "label",
                          F.expr("transform(embedding, x -> x + 0.0D)").alias("embedding"))
    rows = rows.withColumn("class", F.xxhash64("label", "embedding"))
    classes = rows.where("usable").groupBy("class").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least")).withColumn("dims", F.size("embedding"))
    classes = written(classes, "vector-classes")
    blocks = classes.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = classes.join(blocks, ["label", "dims"]).withColumn("block", F.pmod(F.hash("class"), "blocks"))

    def stack(group: pd.DataFrame) -> pd.DataFrame:
        v = np.stack(group.embedding.to_numpy()).astype(np.float64)
        v /= np.abs(v).max(1)[:, None]
        v /= np.linalg.norm(v, axis=1)[:, None]
        return pd.DataFrame({**{k: [group[k].iloc[0]] for k in ("label", "dims", "block", "blocks")},
                             "ids": [group["class"].to_numpy().tobytes()],
                             "copies": [group.copies.to_numpy().tobytes()], "unit": [v.tobytes()]})

    stacked = written(dealt.groupBy("label", "dims", "block").applyInPandas(
        stack, "label long, dims int, block long, blocks long, ids binary, copies binary, unit binary"), "vector-blocks")
    one = stacked.select("label", "dims", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"),
                         *(F.col(c).alias(f"{c}_a") for c in ("ids", "copies", "unit")))
    two = stacked.select("label", "dims", F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("i"), F.col("block").alias("j"),
                         *(F.col(c).alias(f"{c}_b") for c in ("ids", "copies", "unit")))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for r in f.itertuples():
                ids_a, ids_b = np.frombuffer(r.ids_a, np.int64), np.frombuffer(r.ids_b, np.int64)
                a, b = (np.frombuffer(x, np.float64).reshape(-1, r.dims) for x in (r.unit_a, r.unit_b))
                links = linked(a, b, threshold)
                if r.i == r.j:
                    np.fill_diagonal(links, False)
                node, root = tile(ids_a, ids_b, links)
                sums = [links @ np.frombuffer(r.copies_b, np.int64)]
                if r.i != r.j:
                    sums.append(links.T @ np.frombuffer(r.copies_a, np.int64))
                count = dict(zip(np.concatenate([ids_a, ids_b][:len(sums)]).tolist(), np.concatenate(sums).tolist()))
                # In a block compared with itself a vector is a row and a column, and each may have
                # another root. Both connect; its links count once.
                out = pd.DataFrame({"node": node, "root": root})
                yield out.assign(links=np.where(out.duplicated("node"), 0, [count[n] for n in node]).astype(np.int64))

    tiles = one.join(two, ["label", "dims", "i", "j"]).mapInPandas(compare, "node long, root long, links long")
    tiles = written(tiles, "vector-links")
    roots = connected_components(tiles.select("node", "root"), "vector-components")
    links = tiles.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = classes.select("class", "copies", "least").join(links.withColumnRenamed("node", "class"), "class", "left").join(
        roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    members = grouped.join(least, "root").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    found = rows.where("usable").join(members, "class").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), F.col("vec_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, compared within their labels."""
    return near_duplicates(table(spark, base_dir, "embeddings"))
