"""Co-occurrence graph operators on two DataFrames: ``vertices(id, ...)`` and
``edges(src, dst, weight)`` with every undirected edge stored once, ``src < dst``.

Edge weights are counted with a partially aggregated ``groupBy(src, dst)``, so a hot
pair (two artists credited together on many tracks) is combined map-side. Degrees are
one aggregate over both edge directions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweb.functions.arrays import matches_keywords, nonempty


def cooccurrence_edges(groups: DataFrame, members: str) -> DataFrame:
    """One edge per unordered pair of distinct members sharing a group; weight = groups.

    ``groups`` has one row per group with an array column ``members``; repeated members
    count once and a group with fewer than two distinct members adds nothing.
    """
    ids = F.array_sort(F.array_distinct(F.filter(members, nonempty))).alias("ids")
    first = groups.select(ids).select("ids", F.posexplode("ids").alias("i", "src"))
    # One row for each pair: the pairs of a large group never stand in one array.
    pairs = first.select("src", F.explode(F.expr("slice(ids, i + 2, size(ids))")).alias("dst"))
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def filter_min_weight(edges: DataFrame, min_weight: int = 1) -> DataFrame:
    return edges.filter(F.col("weight") >= F.lit(min_weight))


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Distinct ids on any edge."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def keyword_vertices(vertices: DataFrame, keywords: Iterable[str] | None, tags: str = "genres") -> DataFrame:
    """Vertices whose tag list mentions any keyword (see ``matches_keywords``); ``None`` keeps all."""
    if keywords is None:
        return vertices
    return vertices.filter(matches_keywords(F.col(tags), keywords))


def induced_edges(edges: DataFrame, vertices: DataFrame, id_col: str = "id") -> DataFrame:
    """Edges whose two endpoints are both in ``vertices`` (two semi joins)."""
    ids = vertices.select(F.col(id_col).alias("__id"))
    e = edges.join(ids, edges["src"] == ids["__id"], "left_semi")
    return e.join(ids, e["dst"] == ids["__id"], "left_semi")


def both_directions(edges: DataFrame) -> DataFrame:
    """Each undirected edge as two arcs ``(u, v, weight)``."""
    return edges.select(
        F.explode(F.array(
            F.struct(F.col("src").alias("u"), F.col("dst").alias("v")),
            F.struct(F.col("dst").alias("u"), F.col("src").alias("v")),
        )).alias("a"), "weight",
    ).select("a.u", "a.v", "weight")


def degrees(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """Degree (distinct neighbours) and weighted degree per vertex; 0 when isolated."""
    arcs = both_directions(edges)
    agg = arcs.groupBy(F.col("u").alias(id_col)).agg(
        F.count(F.lit(1)).alias("degree"), F.sum("weight").cast("long").alias("weighted_degree")
    )
    out = vertices.select(id_col).join(agg, id_col, "left")
    return out.select(
        id_col,
        F.coalesce(F.col("degree"), F.lit(0).cast("long")).alias("degree"),
        F.coalesce(F.col("weighted_degree"), F.lit(0).cast("long")).alias("weighted_degree"),
    )


def degree_centrality(deg: DataFrame, n_vertices) -> DataFrame:
    """degree / (n - 1); 1.0 when the graph has a single vertex. ``n_vertices`` is a Column."""
    n = n_vertices
    dc = F.when(n == 1, F.lit(1.0)).otherwise(F.try_divide(F.col("degree").cast("double"), (n - 1).cast("double")))
    return deg.withColumn("degree_centrality", dc)


def graph_summary(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: n_vertices, n_edges, mean degree 2m/n (NULL when n = 0), density (0 when n <= 1)."""
    m = edges.agg(F.count(F.lit(1))).scalar()
    s = vertices.agg(F.count(F.lit(1)).alias("n_vertices")).withColumn("n_edges", m)
    n = F.col("n_vertices").cast("double")
    two_m = F.lit(2.0) * F.col("n_edges")
    return s.select(
        "n_vertices", "n_edges",
        F.when(n > 0, two_m / n).alias("mean_degree"),
        F.when(n > 1, two_m / (n * (n - 1))).otherwise(F.lit(0.0)).alias("density"),
    )
