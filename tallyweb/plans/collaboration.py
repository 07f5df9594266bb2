"""Named queries of the collaboration-network job, one function per report.

Each takes ``(spark, base_dir)``, builds the lazy :class:`Network` stages over the
landed tables in ``base_dir`` and returns one report DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweb.functions.arrays import linear_scale, matches_keywords
from tallyweb.operators import graph as G
from tallyweb.operators.betweenness import betweenness, estimated_betweenness
from tallyweb.operators.relational import top_k
from tallyweb.operators.stats import histogram
from tallyweb.plans.network import Network, export_attributes
from tallyweb.session import fresh_run_dir
from tallyweb.sources.sinks import read_csv_folder, write_csv
from tallyweb.sources.tables import read_table

# Keywords compared by the multi-keyword summary.
SUMMARY_KEYWORDS: tuple[str, ...] = ("hip hop", "rap", "trap", "drill", "pop")
BETWEENNESS_DIGITS = 9


def _net(spark: SparkSession, base_dir: str, **kw) -> Network:
    return Network(spark, base_dir, **kw)


def seed_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).resolved.orderBy("pos")


def search_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).candidates


def search_candidates_best(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).best


def top_follower_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).top


def playlist_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).selection


def selected_playlist_items(spark: SparkSession, base_dir: str) -> DataFrame:
    it = _net(spark, base_dir).items
    return it.select(
        "playlist_rank", "playlist_id", "page_no", "item_pos", "track_id", "track_name", "n_credits",
        F.transform("credits", lambda c: c["id"]).alias("artist_ids"),
        F.transform("credits", lambda c: c["name"]).alias("artist_names"),
    )


def first_track_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    f = _net(spark, base_dir).first
    return f.select(
        "track_id", "track_name", "playlist_id", "page_no", "item_pos", "n_credits",
        F.transform("credits", lambda c: c["id"]).alias("artist_ids"),
        F.transform("credits", lambda c: c["name"]).alias("artist_names"),
    )


def credited_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).members


def multi_credit_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).multi


def collaboration_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).edges


def artist_dimension_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).dimension


def graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).vertices


def weighted_edge_filter(spark: SparkSession, base_dir: str, min_weight: int = 2) -> DataFrame:
    return G.filter_min_weight(_net(spark, base_dir).edges, min_weight)


def genre_subgraph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).sub_vertices


def genre_subgraph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).sub_edges


def vertex_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    return _net(spark, base_dir).degrees


def degree_centrality(spark: SparkSession, base_dir: str) -> DataFrame:
    net = _net(spark, base_dir)
    return G.degree_centrality(net.degrees, net.n_sub_vertices()).select("artist_id", "degree", "degree_centrality")


def filtered_betweenness(net: Network) -> DataFrame:
    return betweenness(net.sub_vertices, net.sub_edges, id_col="artist_id")


def betweenness_centrality(spark: SparkSession, base_dir: str) -> DataFrame:
    return filtered_betweenness(_net(spark, base_dir))


def report(net: Network, bc: DataFrame | None = None) -> DataFrame:
    """One row per filtered-graph vertex: name, betweenness, degrees and genres text."""
    bc = filtered_betweenness(net) if bc is None else bc
    attrs = export_attributes(net.sub_vertices).select("artist_id", F.col("name").alias("artist_name"), "genres")
    return (
        attrs.join(bc, "artist_id", "left").join(net.degrees, "artist_id", "left")
        .select("artist_id", "artist_name", F.coalesce("betweenness", F.lit(0.0)).alias("betweenness"),
                "degree", "weighted_degree", "genres")
    )


def report_order():
    return [F.desc(F.bround("betweenness", BETWEENNESS_DIGITS)), F.asc("artist_id")]


def centrality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return report(_net(spark, base_dir)).orderBy(*report_order())


def top_connectors(net: Network, k: int = 20) -> DataFrame:
    return top_k(report(net), k, report_order()).select("rank", "artist_id", "artist_name", "betweenness", "degree", "weighted_degree")


def top_betweenness_artists(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return top_connectors(_net(spark, base_dir), k)


def top_weighted_degree_artists(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    net = _net(spark, base_dir)
    d = net.degrees.join(net.sub_vertices.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
    t = top_k(d, k, [F.desc("weighted_degree"), F.asc("artist_id")])
    return t.select("rank", "artist_id", "artist_name", "weighted_degree", "degree")


def top_degree_centrality_artists(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    net = _net(spark, base_dir)
    d = G.degree_centrality(net.degrees, net.n_sub_vertices())
    d = d.join(net.sub_vertices.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
    t = top_k(d, k, [F.desc("degree"), F.asc("artist_id")])
    return t.select("rank", "artist_id", "artist_name", "degree", "degree_centrality")


def edge_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The filtered edges as (source, target, weight), written as CSV with a header and
    returned as read back from the files."""
    e = _net(spark, base_dir).sub_edges
    table = e.select(F.col("src").alias("source"), F.col("dst").alias("target"), "weight")
    out = f"{fresh_run_dir(spark, 'edge_list')}/edges"
    write_csv(table, out)
    return read_csv_folder(spark, out, "source string, target string, weight bigint")


def graph_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    net = _net(spark, base_dir)
    return G.graph_summary(net.sub_vertices, net.sub_edges)


def unfiltered_graph_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    net = _net(spark, base_dir)
    return G.graph_summary(net.vertices, net.kept_edges)


def export_vertex_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return export_attributes(_net(spark, base_dir).sub_vertices)


def vertex_plot_attributes(spark: SparkSession, base_dir: str, k: int = 30) -> DataFrame:
    net = _net(spark, base_dir)
    d = net.degrees.join(net.sub_vertices.select("artist_id", "name"), "artist_id")
    top = top_k(d, k, [F.desc("weighted_degree"), F.asc("artist_id")]).select("artist_id", F.lit(True).alias("top"))
    out = d.join(F.broadcast(top), "artist_id", "left")
    return out.select(
        "artist_id", linear_scale("weighted_degree").cast("long").alias("node_size"),
        F.when(F.col("top"), F.col("name")).alias("label"),
    )


def degree_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    return histogram(_net(spark, base_dir).degrees, "degree", bins)


def edge_endpoint_artists(spark: SparkSession, base_dir: str) -> DataFrame:
    net = _net(spark, base_dir)
    ends = G.edge_endpoints(net.edges)
    members = net.members.select(F.col("artist_id").alias("id")).distinct().withColumn("m", F.lit(True))
    return ends.join(members, "id", "left").select(
        F.col("id").alias("artist_id"), F.coalesce("m", F.lit(False)).alias("is_member")
    )


def genre_network_summaries(spark: SparkSession, base_dir: str, keywords=SUMMARY_KEYWORDS) -> DataFrame:
    """Graph size per keyword, all keywords in one pass over vertices and edges."""
    net = _net(spark, base_dir)
    kw = F.array(*[F.lit(k) for k in keywords])
    tagged = net.vertices.select(
        "artist_id",
        F.explode(F.filter(kw, lambda k: F.lower(F.array_join("genres", " ")).contains(k))).alias("keyword"),
    )
    e = net.kept_edges
    a = tagged.select(F.col("artist_id").alias("src"), "keyword")
    b = tagged.select(F.col("artist_id").alias("dst"), "keyword")
    ek = e.join(a, "src").join(b, ["dst", "keyword"])
    esum = ek.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_edges"), F.sum("weight").cast("long").alias("total_weight"))
    vsum = tagged.groupBy("keyword").agg(F.count(F.lit(1)).alias("n_vertices"))
    dom = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    out = dom.join(vsum, "keyword", "left").join(esum, "keyword", "left")
    n = F.coalesce(F.col("n_vertices"), F.lit(0).cast("long"))
    m = F.coalesce(F.col("n_edges"), F.lit(0).cast("long"))
    nd = n.cast("double")
    return out.select(
        "keyword", n.alias("n_vertices"), m.alias("n_edges"),
        F.when(n > 0, 2.0 * m / nd).alias("mean_degree"),
        F.when(n > 1, 2.0 * m / (nd * (nd - 1))).otherwise(F.lit(0.0)).alias("density"),
        F.coalesce(F.col("total_weight"), F.lit(0).cast("long")).alias("total_weight"),
    )


def network_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    net = _net(spark, base_dir)

    def cnt(df: DataFrame):
        return df.agg(F.count(F.lit(1))).scalar()

    base = net.selection.agg(F.count(F.lit(1)).alias("n_playlists"))
    return base.select(
        "n_playlists",
        cnt(net.items).alias("n_items"),
        cnt(net.first).alias("n_tracks"),
        cnt(net.members).alias("n_member_pairs"),
        net.members.agg(F.count_distinct("artist_id")).scalar().alias("n_members"),
        cnt(net.multi).alias("n_multi_credit"),
        cnt(net.edges).alias("n_edges"),
        cnt(net.vertices).alias("n_vertices"),
        cnt(net.sub_vertices).alias("n_filtered_vertices"),
        cnt(net.sub_edges).alias("n_filtered_edges"),
    )


def playlist_collaboration_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    net = _net(spark, base_dir)
    items = net.items.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n_items"))
    f = net.first
    tracks = f.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_first_tracks"),
        F.count(F.when(F.col("n_credits") >= 2, 1)).alias("n_multi_credit"),
    )
    cred = f.select("playlist_id", F.explode("credits").alias("c")).filter(
        F.col("c").isNotNull() & (F.col("c.id") != "") & (F.col("c.name") != "")
    )
    artists = cred.groupBy("playlist_id").agg(F.count_distinct("c.id").alias("n_artists"))
    sel = net.selection.select("rank", F.col("id").alias("playlist_id"))
    out = sel.join(items, "playlist_id", "left").join(tracks, "playlist_id", "left").join(artists, "playlist_id", "left")
    z = F.lit(0).cast("long")
    return out.select(
        "rank", "playlist_id",
        F.coalesce("n_items", z).alias("n_items"), F.coalesce("n_first_tracks", z).alias("n_first_tracks"),
        F.coalesce("n_multi_credit", z).alias("n_multi_credit"), F.coalesce("n_artists", z).alias("n_artists"),
    ).orderBy("rank")


def sampled_betweenness(spark: SparkSession, base_dir: str, sample_size: int | None = None, seed: int = 7) -> DataFrame:
    """Betweenness of the filtered graph from a random sample of artists, within 0.01 of the exact scores."""
    net = _net(spark, base_dir)
    return estimated_betweenness(net.sub_vertices, net.sub_edges, "artist_id", sample_size=sample_size, seed=seed)


def playlist_crawl_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per selected playlist: saved pages and items against the item count the playlist
    reported, to flag crawls that are incomplete before the graph is built.

    ``reported_total`` is the ``total`` of the most recently fetched page (ties: the
    larger total); a page saved more than once counts once.
    """
    net = _net(spark, base_dir)
    sel = net.selection.select("rank", F.col("id").alias("playlist_id"))
    ids = sel.select("playlist_id").distinct()
    pages = read_table(spark, base_dir, "item_pages").select("playlist_id", "page_no", "fetched_at", "total",
                                                             F.size("items").alias("n"))
    pages = pages.join(F.broadcast(ids), "playlist_id", "left_semi").dropDuplicates(["playlist_id", "page_no"])
    per = pages.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("n").cast("long").alias("n_items_saved"),
        F.max_by("total", F.struct("fetched_at", "total")).cast("long").alias("reported_total"),
    )
    out = sel.join(per, "playlist_id", "left")
    z = F.lit(0).cast("long")
    saved = F.coalesce("n_items_saved", z)
    return out.select(
        "rank", "playlist_id", F.coalesce("n_pages", z).alias("n_pages"), saved.alias("n_items_saved"),
        "reported_total", (F.col("reported_total") - saved).alias("missing"),
        (F.col("reported_total").isNotNull() & (saved >= F.col("reported_total"))).alias("complete"),
    ).orderBy("rank")


def artist_genre_tag_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit of genre tag spellings that fold to the same label, and whether the keyword
    filter sees them.

    Over the current artist lookup, every raw tag gives: folded_tag (lower-cased, with
    white space, hyphens and underscores removed), raw_tag, n_artists (artists carrying
    it), n_variants (raw spellings sharing its folded tag) and matches_filter (whether the
    tag alone passes the hip-hop keyword filter). "hip hop", "Hip Hop", "hip-hop" and
    "hiphop" fold together, but only the first two pass the filter.
    """
    dim = _net(spark, base_dir).dimension
    tags = dim.select("artist_id", F.explode("genres").alias("raw_tag")).filter(F.col("raw_tag").isNotNull())
    per = tags.groupBy("raw_tag").agg(F.count_distinct("artist_id").alias("n_artists"))
    folded = F.regexp_replace(F.lower(F.col("raw_tag")), r"[\s_-]+", "")
    per = per.withColumn("folded_tag", folded)
    variants = per.groupBy("folded_tag").agg(F.count(F.lit(1)).alias("n_variants"))
    return per.join(variants, "folded_tag").select(
        "folded_tag", "raw_tag", "n_artists", "n_variants",
        matches_keywords(F.array(F.col("raw_tag"))).alias("matches_filter"),
    )
