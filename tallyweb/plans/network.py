"""Collaboration network: playlist selection, track deduplication and the co-credit graph.

The saved API responses are nested; they are flattened with ``posexplode`` against
declared schemas, so the scan reads only the nested fields a step needs.

Plan notes for large inputs:

* The selection (seeds plus at most ``k`` search results) is bounded by construction,
  so it is broadcast into the item scan; the item pages are never shuffled whole.
* First occurrence per track is a grouped ``min`` over a struct led by the crawl order,
  which Spark combines map-side: a track repeated across many playlists is reduced
  before the shuffle instead of sorting all its copies in one task.
* Pair weights are a partially aggregated ``groupBy(src, dst)``; hot artists are
  combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweb.functions.arrays import HIPHOP_KEYWORDS, join_tags, nonempty, pluck
from tallyweb.operators import graph as G
from tallyweb.operators.relational import best_by, exclude_existing, first_by, once_each, top_k
from tallyweb.session import checkpoint_root
from tallyweb.sources.tables import read_table

MIN_SEEDS = 5
TOP_CANDIDATES = 10
SEARCH_TYPE = "Search Result"
UNKNOWN_OWNER = "Unknown"


def _total(c: str) -> F.Column:
    return F.coalesce(F.col(f"{c}.total"), F.lit(0).cast("long"))


# ------------------------------------------------------------------ selection

def latest_details(details: DataFrame) -> DataFrame:
    """Current playlist detail per id: greatest fetched_at, then greatest followers (NULL lowest)."""
    order = F.struct(F.col("fetched_at"), F.col("followers.total").isNotNull(), F.col("followers.total"))
    return best_by(details, "id", order)


def resolve_seeds(seeds: DataFrame, details: DataFrame) -> DataFrame:
    """Seed rows whose id has a detail response, with follower and track counts; pos order."""
    seed_ids = F.broadcast(seeds.select("id").distinct())
    cur = latest_details(details.join(seed_ids, "id", "left_semi"))
    cur = cur.select("id", _total("followers").alias("followers"), _total("tracks").alias("tracks"))
    return seeds.join(cur, "id").select("pos", "id", "name", "type", "followers", "tracks")


def search_candidates(search: DataFrame) -> DataFrame:
    """One row per non-null search result with an id, defaults for missing nested fields."""
    pages = search.dropDuplicates(["term_pos"])
    exploded = pages.select("term_pos", "search_term", F.posexplode("playlists.items").alias("result_pos", "r"))
    ok = exploded.filter(F.col("r").isNotNull() & nonempty(F.col("r.id")))
    return ok.select(
        "term_pos", "search_term", F.col("result_pos").cast("int").alias("result_pos"),
        F.col("r.id").alias("id"), F.col("r.name").alias("name"),
        F.coalesce(F.col("r.followers.total"), F.lit(0).cast("long")).alias("followers"),
        F.coalesce(F.col("r.owner.display_name"), F.lit(UNKNOWN_OWNER)).alias("owner"),
        F.coalesce(F.col("r.description"), F.lit("")).alias("description"),
        F.coalesce(F.col("r.tracks.total"), F.lit(0).cast("long")).alias("tracks"),
    )


def best_candidates(cands: DataFrame) -> DataFrame:
    """Per id the result with most followers (earliest on ties) and where it first appeared."""
    order = F.struct(F.col("followers"), -F.col("term_pos"), -F.col("result_pos"))
    keep = ["term_pos", "result_pos", "search_term", "name", "followers", "owner", "description", "tracks"]
    packed = F.struct(*[F.col(c) for c in keep])
    first = F.min(F.struct(F.col("term_pos"), F.col("result_pos")))
    out = cands.groupBy("id").agg(F.max_by(packed, order).alias("b"), first.alias("f"))
    return out.select(
        "id", *[F.col(f"b.{c}").alias(c) for c in keep],
        F.col("f.term_pos").alias("first_term_pos"), F.col("f.result_pos").alias("first_result_pos"),
    )


def top_followed(best: DataFrame, k: int = TOP_CANDIDATES) -> DataFrame:
    order = [F.desc("followers"), F.asc("first_term_pos"), F.asc("first_result_pos"), F.asc("id")]
    return top_k(best, k, order).select("rank", "id", "name", "followers", "tracks")


def select_playlists(resolved: DataFrame, top: DataFrame, min_rows: int = MIN_SEEDS) -> DataFrame:
    """Resolved seeds in pos order, topped up from ``top`` when fewer than ``min_rows`` resolve.

    The count gate is a scalar subquery, so the decision is made inside the plan.
    Both inputs are small by construction (the seed list and the top-k list).
    """
    n_chosen = resolved.agg(F.count(F.lit(1))).scalar()
    chosen = resolved.select(F.lit(0).alias("src"), F.col("pos").alias("ord"), "id", "name", "type", "followers", "tracks")
    extra = exclude_existing(top, resolved, "id").filter(n_chosen < F.lit(min_rows))
    extra = extra.select(F.lit(1).alias("src"), F.col("rank").alias("ord"), "id", "name",
                         F.lit(SEARCH_TYPE).alias("type"), "followers", "tracks")
    both = chosen.unionByName(extra)
    rank = F.row_number().over(Window.orderBy("src", "ord")).cast("int")
    return both.select(rank.alias("rank"), "id", "name", "type", "followers", "tracks").orderBy("rank")


# ------------------------------------------------------------------ items and tracks

def page_track_fields(pages: DataFrame, *extra: str) -> DataFrame:
    """Pages reduced to the three track leaves the network needs, as parallel arrays.

    ``items.track.id`` and friends are nested-field extractions Spark can push into the
    parquet scan, so the other item fields are never read or shuffled.
    """
    return pages.select(
        "playlist_id", "page_no", *extra,
        F.col("items.track.id").alias("tid"), F.col("items.track.name").alias("tname"),
        F.col("items.track.artists").alias("tart"),
    )


def explode_page_tracks(pages: DataFrame, *keep: str) -> DataFrame:
    """One row per item position of pruned pages: track id, name, credits and count."""
    ex = pages.select(*keep, F.posexplode(F.arrays_zip("tid", "tname", "tart")).alias("item_pos", "t"))
    credits = F.col("t.tart")
    return ex.select(
        *keep, F.col("item_pos").cast("int").alias("item_pos"),
        F.col("t.tid").alias("track_id"), F.col("t.tname").alias("track_name"),
        F.when(credits.isNotNull(), F.size(credits)).cast("int").alias("n_credits"),
        credits.alias("credits"),
    )


def selected_items(items: DataFrame, selection: DataFrame) -> DataFrame:
    """Every item of the selected playlists' pages (each page read once), with crawl order."""
    ranks = selection.groupBy(F.col("id").alias("playlist_id")).agg(F.min("rank").alias("playlist_rank"))
    pages = page_track_fields(items.join(F.broadcast(ranks), "playlist_id"), "playlist_rank")
    pages = once_each(pages, ["playlist_id", "page_no"])
    return explode_page_tracks(pages, "playlist_rank", "playlist_id", "page_no")


def first_tracks(sel_items: DataFrame) -> DataFrame:
    """Each track once, from its first occurrence in (rank, page, position) order.

    Tracks whose first copy has no credits are dropped; a later copy does not replace it.
    """
    valid = sel_items.filter(nonempty(F.col("track_id")))
    keep = ["playlist_rank", "page_no", "item_pos", "track_name", "playlist_id", "n_credits", "credits"]
    first = first_by(valid, "track_id", ["playlist_rank", "page_no", "item_pos"], keep)
    return first.filter(F.col("n_credits") > 0)


def credited_artists(first: DataFrame) -> DataFrame:
    """Distinct (id, name) credits with both non-empty, and the number of tracks crediting each."""
    c = first.select("track_id", F.explode("credits").alias("c"))
    c = c.filter(F.col("c").isNotNull() & nonempty(F.col("c.id")) & nonempty(F.col("c.name")))
    pairs = c.select(F.col("c.id").alias("artist_id"), F.col("c.name").alias("artist_name"), "track_id").distinct()
    return pairs.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n_tracks"))


def multi_credit(first: DataFrame) -> DataFrame:
    """Tracks with two or more raw credits; ids and names filtered separately."""
    m = first.filter(F.col("n_credits") >= 2)
    return m.select(
        "track_id", "track_name",
        pluck("credits", "id").alias("artist_ids"), pluck("credits", "name").alias("artist_names"),
    )


def artist_dimension(artist_pages: DataFrame) -> DataFrame:
    """Latest details per artist id: the entry greatest in (batch_no, entry_pos)."""
    batches = artist_pages.dropDuplicates(["batch_no"])
    ex = batches.select("batch_no", F.posexplode("artists").alias("entry_pos", "a"))
    ex = ex.filter(F.col("a").isNotNull() & F.col("a.id").isNotNull())
    flat = ex.select(
        F.col("a.id").alias("artist_id"), F.col("a.name").alias("name"),
        F.coalesce(F.col("a.genres"), F.array().cast("array<string>")).alias("genres"),
        F.col("a.popularity").alias("popularity"), F.col("a.followers.total").alias("followers"),
        "batch_no", F.col("entry_pos").cast("int").alias("entry_pos"),
    )
    best = best_by(flat, "artist_id", F.struct("batch_no", "entry_pos"),
                   ["name", "genres", "popularity", "followers", "batch_no"])
    return best


def build_vertices(members: DataFrame, edges: DataFrame, dim: DataFrame) -> DataFrame:
    """All named members plus any edge endpoint, with dimension name (else id) and genres."""
    member_ids = members.select(F.col("artist_id").alias("id")).distinct().withColumn("is_member", F.lit(True))
    ends = G.edge_endpoints(edges)
    ids = ends.join(member_ids, "id", "full").select("id", F.coalesce("is_member", F.lit(False)).alias("is_member"))
    d = dim.select(F.col("artist_id").alias("id"), F.col("name").alias("dim_name"), F.col("genres").alias("dim_genres"))
    v = ids.join(d, "id", "left")
    return v.select(
        F.col("id").alias("artist_id"),
        F.coalesce("dim_name", "id").alias("name"),
        F.coalesce("dim_genres", F.array().cast("array<string>")).alias("genres"),
        "is_member",
    )


# ------------------------------------------------------------------ one network build

@dataclass
class Network:
    """Lazily built stages of the network job over one set of landed tables.

    Every attribute is built on first use. The stages that several reports read are
    checkpointed at that point. ``keywords`` selects the artists to analyse by genre;
    ``None`` analyses the whole graph.
    """

    spark: SparkSession
    base_dir: str
    keywords: Sequence[str] | None = HIPHOP_KEYWORDS
    min_weight: int = 1
    min_seeds: int = MIN_SEEDS
    top_candidates: int = TOP_CANDIDATES

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve_seeds(self._t("seed_playlists"), self._t("playlist_details"))

    @cached_property
    def candidates(self) -> DataFrame:
        return search_candidates(self._t("search_pages"))

    @cached_property
    def best(self) -> DataFrame:
        return best_candidates(self.candidates)

    @cached_property
    def top(self) -> DataFrame:
        return top_followed(self.best, self.top_candidates)

    def _cut(self, df: DataFrame) -> DataFrame:
        """Checkpoint a stage to the shared checkpoint folder: later reports reuse it and
        its lineage (and plan text) stops growing.

        Cut points: the deduplicated tracks, the edge table, and the analysed subgraph
        (vertices and edges), which every centrality report reads several times.
        """
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def selection(self) -> DataFrame:
        return select_playlists(self.resolved, self.top, self.min_seeds)

    @cached_property
    def items(self) -> DataFrame:
        return selected_items(self._t("item_pages"), self.selection)

    @cached_property
    def first(self) -> DataFrame:
        return self._cut(first_tracks(self.items))

    @cached_property
    def members(self) -> DataFrame:
        return credited_artists(self.first)

    @cached_property
    def multi(self) -> DataFrame:
        return multi_credit(self.first)

    @cached_property
    def edges(self) -> DataFrame:
        return self._cut(G.cooccurrence_edges(self.multi, "artist_ids"))

    @cached_property
    def kept_edges(self) -> DataFrame:
        return G.filter_min_weight(self.edges, self.min_weight)

    @cached_property
    def dimension(self) -> DataFrame:
        return artist_dimension(self._t("artist_pages"))

    @cached_property
    def vertices(self) -> DataFrame:
        return build_vertices(self.members, self.kept_edges, self.dimension)

    @cached_property
    def sub_vertices(self) -> DataFrame:
        v = G.keyword_vertices(self.vertices, self.keywords)
        return self._cut(v.select("artist_id", "name", "genres"))

    @cached_property
    def sub_edges(self) -> DataFrame:
        return self._cut(G.induced_edges(self.kept_edges, self.sub_vertices, "artist_id"))

    @cached_property
    def degrees(self) -> DataFrame:
        return G.degrees(self.sub_vertices, self.sub_edges, "artist_id")

    def n_sub_vertices(self) -> F.Column:
        return self.sub_vertices.agg(F.count(F.lit(1))).scalar()


def export_attributes(sub_vertices: DataFrame) -> DataFrame:
    """Flat vertex attributes for graph files: name, genres text, label and artist name."""
    return sub_vertices.select(
        "artist_id", "name", join_tags("genres").alias("genres"),
        F.col("name").alias("label"), F.col("name").alias("artist_name"),
    )
