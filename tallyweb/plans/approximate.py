"""Approximate reports over every saved playlist page, for inputs too large for exact
per-pair or per-artist state, plus a sampled betweenness estimate lives in
``collaboration``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.functions.arrays import nonempty, unordered_pairs
from tallyweb.operators.relational import top_k
from tallyweb.operators.sketches import distinct_per_group, top_items
from tallyweb.plans.network import explode_page_tracks, page_track_fields
from tallyweb.sources.tables import read_table


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = page_track_fields(read_table(spark, base_dir, "item_pages"), "fetched_at")
    return pages.dropDuplicates(["playlist_id", "page_no"])


def _items(pages: DataFrame) -> DataFrame:
    return explode_page_tracks(pages, "playlist_id", "page_no", "fetched_at").drop("track_name", "n_credits")


def approx_distinct_artists_per_playlist(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    items = _items(pages)
    # Counted on whole pages, so a playlist whose pages are all empty stays.
    n_items = pages.groupBy("playlist_id").agg(F.sum(F.coalesce(F.size("tid"), F.lit(0))).alias("n_items"))
    ids = items.select("playlist_id", F.explode("credits").alias("c")).filter(
        F.col("c").isNotNull() & nonempty(F.col("c.id"))
    ).select("playlist_id", F.col("c.id").alias("artist_id"))
    dist = distinct_per_group(ids, "playlist_id", "artist_id")
    return n_items.join(dist, "playlist_id", "left").select(
        "playlist_id", F.coalesce(F.col("distinct"), F.lit(0).cast("long")).alias("distinct_artists"), "n_items"
    )


def earliest_track_credits(items: DataFrame) -> DataFrame:
    """Per track id, the credits of its occurrence smallest in (fetched_at, playlist, page, position)."""
    valid = items.filter(nonempty(F.col("track_id")))
    first = valid.groupBy("track_id").agg(
        F.min(F.struct("fetched_at", "playlist_id", "page_no", "item_pos", "credits")).alias("o")
    )
    return first.select("track_id", F.col("o.credits").alias("credits"))


def approx_top_collaboration_pairs(spark: SparkSession, base_dir: str, n: int = 100, counters: int = 10_000) -> DataFrame:
    tracks = earliest_track_credits(_items(_pages(spark, base_dir)))
    multi = tracks.filter(F.size("credits") >= 2).select(F.transform("credits", lambda c: c["id"]).alias("ids"))
    pairs = multi.select(F.explode(unordered_pairs(F.col("ids"))).alias("p")).select("p.src", "p.dst")
    est = top_items(pairs, ["src", "dst"], n, counters)
    top = top_k(est, n, [F.desc("est"), F.asc("src"), F.asc("dst")])
    return top.select("src", "dst", F.col("est").alias("est_weight"))
