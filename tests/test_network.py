"""Collaboration-network reports against DuckDB reference queries, and graph fixtures."""

from __future__ import annotations

import itertools
import random
import tracemalloc
from collections import deque

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tallyweb.plans import collaboration as C
from tallyweb.plans import network_sql as S


def brute_betweenness(nodes, edges):
    """Normalised betweenness by counting shortest paths (BFS) from every node."""
    adj = {v: set() for v in nodes}
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)

    def bfs(s):
        dist, sigma = {s: 0}, {s: 1}
        q = deque([s])
        while q:
            u = q.popleft()
            for w in adj[u]:
                if w not in dist:
                    dist[w] = dist[u] + 1
                    sigma[w] = 0
                    q.append(w)
                if dist[w] == dist[u] + 1:
                    sigma[w] += sigma[u]
        return dist, sigma

    info = {s: bfs(s) for s in nodes}
    n = len(nodes)
    bc = {v: 0.0 for v in nodes}
    for s, t in itertools.permutations(nodes, 2):
        ds, ss = info[s]
        if t not in ds:
            continue
        for v in nodes:
            if v in (s, t) or v not in ds:
                continue
            dv, sv = info[v]
            if t in dv and ds[v] + dv[t] == ds[t]:
                bc[v] += ss[v] * sv[t] / ss[t]
    scale = 1 / ((n - 1) * (n - 2)) if n > 2 else 0.0
    return {v: b * scale for v, b in bc.items()}


def _graph(spark, nodes, edges):
    v = spark.createDataFrame([(x,) for x in nodes], "id string")
    return v, spark.createDataFrame([(min(a, b), max(a, b), 1) for a, b in edges], "src string, dst string, weight long")


GRAPHS = {
    "star": (list("abcde"), [("a", x) for x in "bcde"]),
    "complete": (list("abcd"), list(itertools.combinations("abcd", 2))),
    "two_components": (list("abcdefg"), [("a", "b"), ("b", "c"), ("d", "e"), ("e", "f"), ("f", "d")]),
    "long_path": ([f"v{i:02d}" for i in range(15)], [(f"v{i:02d}", f"v{i + 1:02d}") for i in range(14)]),
    "two_vertices": (["a", "b"], [("a", "b")]),
    "one_vertex": (["a"], []),
    "cycle_with_tail": (list("abcdef"), [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a"), ("d", "e"), ("e", "f")]),
}


def test_network_betweenness_matches_brute_force(spark, sf01):
    net = C.Network(spark, sf01)
    nodes = [r.artist_id for r in net.sub_vertices.collect()]
    edges = [(r.src, r.dst) for r in net.sub_edges.collect()]
    want = brute_betweenness(nodes, edges)
    got = {r.artist_id: r.betweenness for r in C.betweenness_centrality(spark, sf01).collect()}
    assert set(got) == set(want)
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-9)
    sampled = {r.artist_id: r.betweenness for r in C.sampled_betweenness(spark, sf01).collect()}
    assert max(abs(sampled[v] - want[v]) for v in want) <= 0.01


def test_centrality_report_has_the_values_and_order_of_its_parts(spark, sf001):
    net = C.Network(spark, sf001)
    nodes = {r.artist_id: r for r in net.sub_vertices.collect()}
    edges = [(r.src, r.dst, r.weight) for r in net.sub_edges.collect()]
    score = brute_betweenness(list(nodes), [e[:2] for e in edges])
    want = []
    for v, r in nodes.items():
        weights = [w for a, b, w in edges if v in (a, b)]
        want.append((v, r.name, round(score[v], 9), len(weights), sum(weights), ", ".join(r.genres)))
    want.sort(key=lambda r: (-r[2], r[0]))
    got = [(r.artist_id, r.artist_name, round(r.betweenness, 9), r.degree, r.weighted_degree, r.genres)
           for r in C.centrality_report(spark, sf001).collect()]
    assert got == want
    top = C.top_betweenness_artists(spark, sf001).orderBy("rank").collect()
    assert [(r.rank, r.artist_id) for r in top] == [(i + 1, r[0]) for i, r in enumerate(want[:20])]


def test_fixture_playlist_selection(spark):
    """Seeds p1, p2, p1 with only p1 in the catalogue; three saved searches (made up)."""
    from tallyweb.plans import network as N
    from tallyweb.sources import schemas

    seeds = spark.createDataFrame([(1, "p1", "One", "Editorial"), (2, "p2", "Two", "Editorial"),
                                   (3, "p1", "One", "Editorial")], schemas.SEED_PLAYLISTS)
    details = spark.createDataFrame(
        [("p1", "One", None, {"total": 5}, {"total": 9}, {"display_name": "o"}, None)], schemas.PLAYLIST_DETAILS)
    details = details.withColumn("fetched_at", F.current_timestamp())

    def res(pid, followers):
        return {"id": pid, "name": pid.upper(), "description": None,
                "followers": None if followers is None else {"total": followers},
                "owner": None, "tracks": None}

    pages = [
        (1, "t1", None, {"items": [res("p3", 100), res("p1", 900), None]}),
        (2, "t2", None, {"items": [res("p3", 150), res("p4", 150)]}),
        (3, "t3", None, {"items": [res("p4", 150), res("p5", None)]}),
    ]
    search = spark.createDataFrame(pages, schemas.SEARCH_PAGES)
    resolved = N.resolve_seeds(seeds, details)
    assert [(r.pos, r.id, r.followers) for r in resolved.orderBy("pos").collect()] == [(1, "p1", 5), (3, "p1", 5)]
    best = {r.id: (r.term_pos, r.followers) for r in N.best_candidates(N.search_candidates(search)).collect()}
    assert best["p3"] == (2, 150) and best["p4"] == (2, 150) and best["p5"] == (3, 0)
    sel = N.select_playlists(resolved, N.top_followed(N.best_candidates(N.search_candidates(search))))
    got = [(r.rank, r.id, r.type) for r in sel.collect()]
    assert [g[1] for g in got] == ["p1", "p1", "p3", "p4", "p5"]
    assert [g[0] for g in got] == [1, 2, 3, 4, 5] and got[2][2] == "Search Result"


def test_only_repeated_pages_are_moved(spark):
    """Pages of four playlists, one in each partition; each playlist has one page twice, and two without a number."""
    from tallyweb.plans import network as N
    from tallyweb.sources import schemas

    item = "struct(null as added_at, false as is_local, struct(concat('t', id) as id, 'T' as name, 1 as popularity, null as artists) as track)"
    pages = spark.range(0, 40, 1, 4).selectExpr(
        "cast(id div 10 as string) as playlist_id", "cast(case id % 10 when 0 then 1 when 8 then null when 9 then null else id % 10 end as int) as page_no",
        f"array({item}) as items")
    kind = next(f.dataType for f in spark.createDataFrame([], schemas.ITEM_PAGES).schema if f.name == "items")
    pages = pages.withColumn("items", F.col("items").cast(kind))
    selection = spark.createDataFrame([(r + 1, str(r)) for r in range(4)], "rank int, id string")
    found = N.selected_items(pages, selection).select("playlist_id", "page_no", "track_id", F.spark_partition_id().alias("at")).collect()
    assert sorted((r.playlist_id, r.page_no or 0) for r in found) == [(str(p), n) for p in range(4) for n in range(8)]
    assert all(r.at == int(r.playlist_id) for r in found if r.page_no not in (None, 1))
