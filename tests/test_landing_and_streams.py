"""Landing, upsert, export and streaming jobs: round trips, reruns, resumes, and agreement
with the batch forms of the same reports."""

from __future__ import annotations

import datetime
import glob
import json
import os
import tempfile
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from tallyweb.plans import approximate as AP
from tallyweb.plans import collaboration as C
from tallyweb.plans import exports as X
from tallyweb.plans import ingest as I
from tallyweb.plans import remote as R
from tallyweb.sources import schemas
from tallyweb.sources.landing import read_problems
from tallyweb.sources.tables import read_table
from tallyweb.streaming import streams as S


def _rows(df, order=None):
    return sorted(tuple(r) for r in df.collect()) if order is None else [tuple(r) for r in df.orderBy(*order).collect()]


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="tallyweb-test-")


JOBS = {
    "attrition_survey": (I.ingest_attrition, I.attrition_survey_ingest, ["employee_id"]),
    "remote_survey": (I.ingest_remote, I.remote_survey_ingest, ["response_id"]),
    "item_pages": (I.ingest_items, I.item_pages_ingest, ["playlist_id", "page_no"]),
    "artist_pages": (I.ingest_artists, I.artist_pages_ingest, ["batch_no"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_landing_goes_on_after_a_stop(spark, sf001, name):
    """Files arrive between calls, some rows again in a later file; each row is landed once."""
    ingest, query, keys = JOBS[name]
    raw = read_table(spark, sf001, name).withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(3)))
    landing, folder = os.path.join(_fresh(), "landing"), _fresh()
    whole = {str(r) for r in query(spark, sf001, _fresh()).collect()}
    counts = []
    for part in range(3):
        raw.filter(F.col("part").isin(part, part - 1)).drop("part").write.parquet(f"{landing}/p{part}")
        for _ in range(2):  # the second call finds nothing new
            rows = [str(r) for r in ingest(spark, f"{landing}/p*", folder).collect()]
            assert len(rows) == len(set(rows)) and set(rows) <= whole
            counts.append(len(rows))
    assert counts[0] == counts[1] <= counts[2] == counts[3] <= counts[4] == counts[5] == len(whole) > counts[0] > 0


def test_landed_values_and_problems(spark):
    """Made-up exit records, pages and batches with every kind of flaw."""
    when = datetime.datetime(2024, 5, 1, 12)
    exits = [(1, "NA", " Resignation ", "7", "abc", when), (2, "Sales", "n/a", " 12 ", "None", None), (2, "Sales", "n/a", " 12 ", "None", None),
             (3, " ", "null ", "1d", "5,5", None), (4, None, None, "", "-1e0", when)]
    source, folder = f"{_fresh()}/exits", _fresh()
    spark.createDataFrame(exits, schemas.ATTRITION_SURVEY).write.parquet(source)
    assert _rows(I.ingest_attrition(spark, source, folder), ["employee_id"]) == [
        (1, None, " Resignation ", 7.0, None, when), (2, "Sales", None, 12.0, None, None), (3, " ", "null ", None, None, None), (4, None, None, None, -1.0, when)]
    assert _rows(read_problems(spark, folder, "employee_id bigint")) == [
        (1, "StressLevelScore", "abc"), (3, "JobSatisfactionScore", "1d"), (3, "StressLevelScore", "5,5")]

    track = {"id": "t", "name": " N ", "popularity": 3, "artists": [{"id": "a", "name": None}, None]}
    pages = [("p", 0, 2, [{"added_at": "2024-01-02T03:04:05Z", "is_local": False, "track": track}, {"added_at": "soon", "is_local": None, "track": None}]),
             ("p", 1, 2, []), (None, 3, 2, []), ("q", 0, 1, None), ("q", 0, 1, None)]
    fields = [f for f in schemas.ITEM_PAGES.names if f not in ("playlist_id", "page_no", "total", "items")]
    assert fields == ["fetched_at"]
    rows = [{"playlist_id": p, "page_no": n, "total": t, "items": i, "fetched_at": when} for p, n, t, i in pages]
    source, folder = f"{_fresh()}/pages", _fresh()
    spark.createDataFrame([tuple(r[f] for f in schemas.ITEM_PAGES.names) for r in rows], schemas.ITEM_PAGES).write.parquet(source)
    assert _rows(I.ingest_items(spark, source, folder), ["item_pos"]) == [
        ("p", 0, 0, when, datetime.datetime(2024, 1, 2, 3, 4, 5), False, "t", " N ", 3, ["a", None], [None, None], 2),
        ("p", 0, 1, when, None, None, None, None, None, None, None, None)]
    bad = read_problems(spark, folder, "playlist_id string").collect()
    assert sorted(str(r.playlist_id) for r in bad) == ["None", "q"] and all(json.loads(r.raw_text)["total"] for r in bad)

    one = {"id": "a", "name": "A", "genres": None, "popularity": 1, "followers": None}
    rows = [{"batch_no": n, "artists": a, "fetched_at": when} for n, a in ((1, [None, one, None]), (1, [None, one, None]), (2, []), (3, [one]))]
    source, folder = f"{_fresh()}/batches", _fresh()
    spark.createDataFrame([tuple(r[f] for f in schemas.ARTIST_PAGES.names) for r in rows], schemas.ARTIST_PAGES).write.parquet(source)
    assert _rows(I.ingest_artists(spark, source, folder)) == [(1, 1, when, "a", "A", [], 1, None), (3, 0, when, "a", "A", [], 1, None)]
    assert _rows(read_problems(spark, folder, "batch_no bigint")) == [(1, "artists", "2")]


def test_landed_tables_match_batch(spark, sf01):
    raw = read_table(spark, sf01, "remote_survey").dropDuplicates(["response_id"])
    assert _rows(I.remote_survey_ingest(spark, sf01)) == _rows(R.encode_columns(raw).select(*I.REMOTE_COLUMNS))
    items = I.item_pages_ingest(spark, sf01)
    pages = read_table(spark, sf01, "item_pages").dropDuplicates(["playlist_id", "page_no"])
    assert items.count() == pages.select(F.sum(F.size("items"))).first()[0]


def test_playlist_upsert_is_order_independent(spark, sf01):
    flat = X.flatten_details(read_table(spark, sf01, "playlist_details"))
    whole = _rows(X.upsert_latest(None, flat))
    a = flat.filter(F.month("fetched_at") % 2 == 0)
    b = flat.filter(F.month("fetched_at") % 2 == 1)
    cur = X.upsert_latest(None, b)
    cur = X.upsert_latest(cur, a)
    cur = X.upsert_latest(cur, b)
    assert _rows(cur) == whole
    assert len(whole) == flat.select("id").distinct().count()
    streamed = X.playlist_details_upsert(spark, sf01).select("id", "fetched_at", "followers")
    assert _rows(streamed) == sorted((r[0], r[6], r[3]) for r in whole)


def test_tracks_csv_round_trip(spark, sf01):
    back = {r.track_id: r for r in X.tracks_csv_export(spark, sf01).collect()}
    want = {r.track_id: r for r in C.multi_credit_tracks(spark, sf01).collect()}
    assert set(back) == set(want)
    for k, r in want.items():
        assert back[k].track_name == r.track_name
        assert json.loads(back[k].artist_ids) == list(r.artist_ids)
        assert json.loads(back[k].artist_names) == list(r.artist_names)


def test_graphml_document_is_well_formed(spark, sf01):
    net = C.Network(spark, sf01)
    out = os.path.join(_fresh(), "g.graphml")
    X.export_graph(net, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*")))
    root = ET.fromstring(text)
    ns = {"g": "http://graphml.graphdrawing.org/xmlns"}
    graph = root.find("g:graph", ns)
    assert graph.get("edgedefault") == "undirected"
    assert len(graph.findall("g:node", ns)) == net.sub_vertices.count()
    assert len(graph.findall("g:edge", ns)) == net.sub_edges.count()
    back = X.graphml_export(spark, sf01)
    attrs = {r.artist_id: r for r in C.export_vertex_attributes(spark, sf01).collect()}
    for r in back.filter("element = 'node'").collect():
        assert (r.name, r.genres, r.label) == (attrs[r.id].name, attrs[r.id].genres, attrs[r.id].label)


def test_streams_match_batch(spark, sf01):
    raw = read_table(spark, sf01, "remote_survey").dropDuplicates(["response_id"])
    dedup = S.remote_responses_stream_dedup(spark, sf01)
    assert dedup.count() == raw.count()
    assert _rows(S.access_low_stress_cells_stream(spark, sf01)) == _rows(
        R.access_cells(raw).select("access_flag", "low_stress", "observed"))
    assert _rows(S.artist_dimension_upsert_stream(spark, sf01)) == _rows(C.artist_dimension_latest(spark, sf01))


def test_item_streams_match_batch(spark, sf01):
    pages = read_table(spark, sf01, "item_pages").dropDuplicates(["playlist_id", "page_no"])
    ex = pages.select("playlist_id", "fetched_at", F.explode("items").alias("it")).filter(
        F.col("it.track.id").isNotNull() & (F.col("it.track.id") != ""))
    want = ex.groupBy(F.col("it.track.id").alias("track_id")).agg(
        F.min("fetched_at").alias("first_seen_at"), F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("playlist_id").alias("n_playlists"))
    assert _rows(S.item_first_seen_stream(spark, sf01)) == _rows(want)
    edges = S.collaboration_edges_stream(spark, sf01)
    items = AP._items(AP._pages(spark, sf01))
    tracks = AP.earliest_track_credits(items).filter(F.size("credits") >= 2)
    from tallyweb.operators.graph import cooccurrence_edges

    batch = cooccurrence_edges(tracks.select(F.transform("credits", lambda c: c["id"]).alias("ids")), "ids")
    assert _rows(edges) == _rows(batch)


def test_approx_distinct_within_bounds(spark, sf01):
    got = {r.playlist_id: r.distinct_artists for r in AP.approx_distinct_artists_per_playlist(spark, sf01).collect()}
    items = AP._items(AP._pages(spark, sf01))
    exact = items.select("playlist_id", F.explode("credits").alias("c")).filter(
        F.col("c").isNotNull() & F.col("c.id").isNotNull() & (F.col("c.id") != ""))
    exact = {r.playlist_id: r.n for r in exact.groupBy("playlist_id").agg(F.count_distinct("c.id").alias("n")).collect()}
    for pid, est in got.items():
        true = exact.get(pid, 0)
        if true < 100:
            assert est == true
        else:
            assert abs(est - true) <= 0.05 * true


def test_approx_top_pairs_bounds(spark, sf01):
    from tallyweb.operators.graph import cooccurrence_edges

    got = {(r.src, r.dst): r.est_weight for r in AP.approx_top_collaboration_pairs(spark, sf01).collect()}
    tracks = AP.earliest_track_credits(AP._items(AP._pages(spark, sf01))).filter(F.size("credits") >= 2)
    exact = cooccurrence_edges(tracks.select(F.transform("credits", lambda c: c["id"]).alias("ids")), "ids")
    w = {(r.src, r.dst): r.weight for r in exact.collect()}
    total = sum(w.values())
    assert len(got) == min(100, len(w))
    for k, est in got.items():
        assert w[k] <= est <= w[k] + 0.001 * total
    w100 = sorted(w.values(), reverse=True)[min(99, len(w) - 1)]
    for k, v in w.items():
        if v > w100 + 0.001 * total:
            assert k in got


def test_approx_top_pairs_are_complete_among_many_even_pairs(spark, tmp_path):
    # Made-up pages: 60,000 pairs on one track each, and the first five on more.
    pages = spark.range(650).selectExpr(
        "'p' as playlist_id", "cast(id as int) as page_no", "100 as total", "timestamp'2024-01-01' as fetched_at",
        """transform(sequence(0, 99), i -> named_struct('track', named_struct('id', concat('t', 100 * id + i), 'name', 'x', 'artists',
           transform(array('a', 'b'), c -> named_struct('id', concat(c, if(id < 600, 100 * id + i, i % 5)), 'name', c))))) as items""")
    pages.write.parquet(str(tmp_path / "item_pages.parquet"))
    got = {(r.src, r.dst): r.est_weight for r in AP.approx_top_collaboration_pairs(spark, str(tmp_path)).collect()}
    assert len(got) == 100
    for (src, dst), est in got.items():
        w = 1001 if int(src[1:]) < 5 else 1
        assert dst == "b" + src[1:] and w <= est <= w + 65
    assert {(f"a{i}", f"b{i}") for i in range(5)} <= set(got)


def test_frequent_items_bound_when_counters_overflow(spark):
    from tallyweb.operators.sketches import frequent_items

    # Made-up skewed rows: a few heavy keys and more light ones than counters.
    rows = [(f"k{i % 7}",) for i in range(3000)] + [(f"light{i}",) for i in range(2000)]
    df = spark.createDataFrame(rows, "key string").repartition(4)
    est = {r.key: r.est for r in frequent_items(df, ["key"], 20, counters=512).collect()}
    for j in range(7):
        true = sum(1 for i in range(3000) if i % 7 == j)
        assert true <= est[f"k{j}"] <= true + len(rows) / 50
