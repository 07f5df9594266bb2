"""DuckDB reference queries for the collaboration-network reports, over views named after
the tables. Each constant is a complete query built on the shared staging CTEs."""

_KEYWORDS = ("hip hop", "rap", "trap")


def _kw_match(col: str, keywords=_KEYWORDS) -> str:
    text = f"lower(array_to_string({col}, ' '))"
    return "(len(" + col + ") > 0 AND (" + " OR ".join(f"contains({text}, '{k}')" for k in keywords) + "))"


_STAGES = f"""
WITH det AS (
  SELECT id, followers.total AS f, tracks.total AS t, fetched_at FROM playlist_details
  WHERE id IN (SELECT id FROM seed_playlists)
), cur AS (
  SELECT id, coalesce(f, 0) AS followers, coalesce(t, 0) AS tracks FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, f DESC NULLS LAST) AS rn FROM det
  ) WHERE rn = 1
), resolved AS (
  SELECT s.pos, s.id, s.name, s.type, c.followers, c.tracks FROM seed_playlists s JOIN cur c ON s.id = c.id
), sp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY term_pos) AS rn FROM search_pages) WHERE rn = 1
), raw_cand AS (
  SELECT term_pos, search_term, unnest(playlists.items) AS r,
         CAST(generate_subscripts(playlists.items, 1) - 1 AS INTEGER) AS result_pos
  FROM sp WHERE playlists IS NOT NULL AND playlists.items IS NOT NULL
), cand AS (
  SELECT term_pos, search_term, result_pos, r.id AS id, r.name AS name,
         coalesce(r.followers.total, 0) AS followers, coalesce(r.owner.display_name, 'Unknown') AS owner,
         coalesce(r.description, '') AS description, coalesce(r.tracks.total, 0) AS tracks
  FROM raw_cand WHERE r IS NOT NULL AND r.id IS NOT NULL AND r.id <> ''
), best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY followers DESC, term_pos, result_pos) AS rn
    FROM cand
  ) WHERE rn = 1
), firsts AS (
  SELECT id, term_pos AS first_term_pos, min(result_pos) AS first_result_pos FROM cand c
  WHERE term_pos = (SELECT min(term_pos) FROM cand c2 WHERE c2.id = c.id) GROUP BY id, term_pos
), best2 AS (
  SELECT b.id, b.term_pos, b.result_pos, b.search_term, b.name, b.followers, b.owner, b.description, b.tracks,
         f.first_term_pos, f.first_result_pos
  FROM best b JOIN firsts f ON b.id = f.id
), top AS (
  SELECT CAST(row_number() OVER (ORDER BY followers DESC, first_term_pos, first_result_pos, id) AS INTEGER) AS rank,
         id, name, followers, tracks
  FROM best2 ORDER BY followers DESC, first_term_pos, first_result_pos, id LIMIT 10
), both_sel AS (
  SELECT 0 AS src, pos AS ord, id, name, type, followers, tracks FROM resolved
  UNION ALL
  SELECT 1, rank, id, name, 'Search Result', followers, tracks FROM top
  WHERE id NOT IN (SELECT id FROM resolved) AND (SELECT count(*) FROM resolved) < 5
), selection AS (
  SELECT CAST(row_number() OVER (ORDER BY src, ord) AS INTEGER) AS rank, id, name, type, followers, tracks FROM both_sel
), ranks AS (
  SELECT id AS playlist_id, min(rank) AS playlist_rank FROM selection GROUP BY id
), pages AS (
  SELECT * FROM (
    SELECT p.*, r.playlist_rank, row_number() OVER (PARTITION BY p.playlist_id, p.page_no) AS rn
    FROM item_pages p JOIN ranks r ON p.playlist_id = r.playlist_id
  ) WHERE rn = 1
), items AS (
  SELECT playlist_rank, playlist_id, page_no, unnest(items) AS it,
         CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_pos
  FROM pages
), sel_items AS (
  SELECT playlist_rank, playlist_id, page_no, item_pos, it.track.id AS track_id, it.track.name AS track_name,
         CAST(CASE WHEN it.track.artists IS NOT NULL THEN len(it.track.artists) END AS INTEGER) AS n_credits,
         it.track.artists AS credits
  FROM items
), first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY playlist_rank, page_no, item_pos) AS rn
    FROM sel_items WHERE track_id IS NOT NULL AND track_id <> ''
  ) WHERE rn = 1 AND n_credits > 0
), credit_rows AS (
  SELECT track_id, unnest(credits) AS c FROM first
), members AS (
  SELECT c.id AS artist_id, c.name AS artist_name, count(DISTINCT track_id) AS n_tracks FROM credit_rows
  WHERE c IS NOT NULL AND c.id IS NOT NULL AND c.id <> '' AND c.name IS NOT NULL AND c.name <> ''
  GROUP BY 1, 2
), multi AS (
  SELECT track_id, track_name,
         list_filter(list_transform(credits, lambda x: x.id), lambda x: x IS NOT NULL AND x <> '') AS artist_ids,
         list_filter(list_transform(credits, lambda x: x.name), lambda x: x IS NOT NULL AND x <> '') AS artist_names
  FROM first WHERE n_credits >= 2
), mem AS (
  SELECT DISTINCT track_id, unnest(artist_ids) AS a FROM multi
), edges AS (
  SELECT x.a AS src, y.a AS dst, count(*) AS weight FROM mem x JOIN mem y ON x.track_id = y.track_id AND x.a < y.a
  GROUP BY 1, 2
), ab AS (
  SELECT * FROM (SELECT * FROM artist_pages QUALIFY row_number() OVER (PARTITION BY batch_no) = 1)
), entries AS (
  SELECT batch_no, unnest(artists) AS a, generate_subscripts(artists, 1) - 1 AS entry_pos FROM ab
), dim AS (
  SELECT a.id AS artist_id, a.name AS name, coalesce(a.genres, []::VARCHAR[]) AS genres, a.popularity AS popularity,
         a.followers.total AS followers, batch_no
  FROM entries WHERE a IS NOT NULL AND a.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY batch_no DESC, entry_pos DESC) = 1
), vid AS (
  SELECT artist_id AS id FROM members UNION SELECT src FROM edges UNION SELECT dst FROM edges
), vertices AS (
  SELECT v.id AS artist_id, coalesce(d.name, v.id) AS name, coalesce(d.genres, []::VARCHAR[]) AS genres,
         v.id IN (SELECT artist_id FROM members) AS is_member
  FROM vid v LEFT JOIN dim d ON d.artist_id = v.id
), sub_v AS (
  SELECT artist_id, name, genres FROM vertices WHERE {_kw_match('genres')}
), sub_e AS (
  SELECT * FROM edges WHERE src IN (SELECT artist_id FROM sub_v) AND dst IN (SELECT artist_id FROM sub_v)
), arcs AS (
  SELECT src AS u, dst AS v, weight FROM sub_e UNION ALL SELECT dst, src, weight FROM sub_e
), degrees AS (
  SELECT s.artist_id, count(a.v) AS degree, CAST(coalesce(sum(a.weight), 0) AS BIGINT) AS weighted_degree
  FROM sub_v s LEFT JOIN arcs a ON a.u = s.artist_id GROUP BY s.artist_id
), nsub AS (SELECT count(*) AS n FROM sub_v)
"""

SEED_RESOLUTION = _STAGES + "SELECT * FROM resolved"
SEARCH_CANDIDATES = _STAGES + "SELECT * FROM cand"
SEARCH_CANDIDATES_BEST = _STAGES + "SELECT * FROM best2"
TOP_FOLLOWER_CANDIDATES = _STAGES + "SELECT * FROM top"
PLAYLIST_SELECTION = _STAGES + "SELECT * FROM selection"
SELECTED_PLAYLIST_ITEMS = _STAGES + """
SELECT playlist_rank, playlist_id, page_no, item_pos, track_id, track_name, n_credits,
       list_transform(credits, lambda x: x.id) AS artist_ids, list_transform(credits, lambda x: x.name) AS artist_names
FROM sel_items"""
FIRST_TRACK_OCCURRENCES = _STAGES + """
SELECT track_id, track_name, playlist_id, page_no, item_pos, n_credits,
       list_transform(credits, lambda x: x.id) AS artist_ids, list_transform(credits, lambda x: x.name) AS artist_names
FROM first"""
CREDITED_ARTISTS = _STAGES + "SELECT * FROM members"
MULTI_CREDIT_TRACKS = _STAGES + "SELECT * FROM multi"
COLLABORATION_EDGES = _STAGES + "SELECT * FROM edges"
ARTIST_DIMENSION_LATEST = _STAGES + "SELECT * FROM dim"
GRAPH_VERTICES = _STAGES + "SELECT * FROM vertices"
WEIGHTED_EDGE_FILTER = _STAGES + "SELECT * FROM edges WHERE weight >= 2"
GENRE_SUBGRAPH_VERTICES = _STAGES + "SELECT * FROM sub_v"
GENRE_SUBGRAPH_EDGES = _STAGES + "SELECT * FROM sub_e"
VERTEX_DEGREES = _STAGES + "SELECT * FROM degrees"
DEGREE_CENTRALITY = _STAGES + """
SELECT artist_id, degree, CASE WHEN n = 1 THEN 1.0 ELSE degree / (n - 1) END AS degree_centrality
FROM degrees, nsub"""
EDGE_LIST = _STAGES + "SELECT src AS source, dst AS target, weight FROM sub_e"


def _summary(v: str, e: str) -> str:
    return _STAGES + f"""
SELECT n AS n_vertices, m AS n_edges, CASE WHEN n > 0 THEN 2.0 * m / n END AS mean_degree,
       CASE WHEN n > 1 THEN 2.0 * m / (n * (n - 1.0)) ELSE 0.0 END AS density
FROM (SELECT (SELECT count(*) FROM {v}) AS n, (SELECT count(*) FROM {e}) AS m)"""


GRAPH_SUMMARY = _summary("sub_v", "sub_e")
UNFILTERED_GRAPH_SUMMARY = _summary("vertices", "edges")
EXPORT_VERTEX_ATTRIBUTES = _STAGES + """
SELECT artist_id, name, array_to_string(genres, ', ') AS genres, name AS label, name AS artist_name FROM sub_v"""
TOP_WEIGHTED_DEGREE_ARTISTS = _STAGES + """
SELECT CAST(row_number() OVER (ORDER BY d.weighted_degree DESC, d.artist_id) AS INTEGER) AS rank,
       d.artist_id, s.name AS artist_name, d.weighted_degree, d.degree
FROM degrees d JOIN sub_v s USING (artist_id) ORDER BY d.weighted_degree DESC, d.artist_id LIMIT 20"""
TOP_DEGREE_CENTRALITY_ARTISTS = _STAGES + """
SELECT CAST(row_number() OVER (ORDER BY d.degree DESC, d.artist_id) AS INTEGER) AS rank,
       d.artist_id, s.name AS artist_name, d.degree,
       CASE WHEN n = 1 THEN 1.0 ELSE d.degree / (n - 1) END AS degree_centrality
FROM degrees d JOIN sub_v s USING (artist_id), nsub ORDER BY d.degree DESC, d.artist_id LIMIT 10"""
VERTEX_PLOT_ATTRIBUTES = _STAGES + """
SELECT d.artist_id, 200 + 30 * d.weighted_degree AS node_size,
       CASE WHEN row_number() OVER (ORDER BY d.weighted_degree DESC, d.artist_id) <= 30 THEN s.name END AS label
FROM degrees d JOIN sub_v s USING (artist_id)"""
DEGREE_HISTOGRAM = _STAGES + """
, r AS (SELECT min(degree) AS lo, max(degree) AS hi FROM degrees),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(0, 20) t(b)),
binned AS (
  SELECT CASE WHEN hi > lo THEN least(19, CAST(floor(20.0 * (degree - lo) / (hi - lo)) AS INTEGER)) ELSE 10 END AS bin
  FROM degrees, r
)
SELECT bins.bin,
  CASE WHEN hi > lo THEN lo + bins.bin * (hi - lo) / 20.0 ELSE lo - 0.5 + bins.bin * 1.0 / 20.0 END AS bin_low,
  CASE WHEN hi > lo THEN (CASE WHEN bins.bin = 19 THEN hi ELSE lo + (bins.bin + 1) * (hi - lo) / 20.0 END)
       ELSE (CASE WHEN bins.bin = 19 THEN hi + 0.5 ELSE lo - 0.5 + (bins.bin + 1) * 1.0 / 20.0 END) END AS bin_high,
  (SELECT count(*) FROM binned WHERE binned.bin = bins.bin) AS count
FROM bins, r WHERE lo IS NOT NULL"""
EDGE_ENDPOINT_ARTISTS = _STAGES + """
SELECT id AS artist_id, id IN (SELECT artist_id FROM members) AS is_member
FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"""
GENRE_NETWORK_SUMMARIES = _STAGES + """
, kw AS (SELECT * FROM (VALUES ('hip hop'), ('rap'), ('trap'), ('drill'), ('pop')) t(keyword)),
kv AS (SELECT kw.keyword, v.artist_id FROM kw JOIN vertices v
       ON contains(lower(array_to_string(v.genres, ' ')), kw.keyword)),
ke AS (SELECT a.keyword, e.weight FROM edges e JOIN kv a ON a.artist_id = e.src
       JOIN kv b ON b.artist_id = e.dst AND b.keyword = a.keyword),
s AS (SELECT kw.keyword, (SELECT count(*) FROM kv WHERE kv.keyword = kw.keyword) AS n,
             (SELECT count(*) FROM ke WHERE ke.keyword = kw.keyword) AS m,
             (SELECT coalesce(sum(weight), 0) FROM ke WHERE ke.keyword = kw.keyword) AS tw FROM kw)
SELECT keyword, n AS n_vertices, m AS n_edges, CASE WHEN n > 0 THEN 2.0 * m / n END AS mean_degree,
       CASE WHEN n > 1 THEN 2.0 * m / (n * (n - 1.0)) ELSE 0.0 END AS density, CAST(tw AS BIGINT) AS total_weight
FROM s"""
NETWORK_ROW_COUNTS = _STAGES + """
SELECT (SELECT count(*) FROM selection) AS n_playlists, (SELECT count(*) FROM sel_items) AS n_items,
       (SELECT count(*) FROM first) AS n_tracks, (SELECT count(*) FROM members) AS n_member_pairs,
       (SELECT count(DISTINCT artist_id) FROM members) AS n_members, (SELECT count(*) FROM multi) AS n_multi_credit,
       (SELECT count(*) FROM edges) AS n_edges, (SELECT count(*) FROM vertices) AS n_vertices,
       (SELECT count(*) FROM sub_v) AS n_filtered_vertices, (SELECT count(*) FROM sub_e) AS n_filtered_edges"""
PLAYLIST_COLLABORATION_PROFILE = _STAGES + """
SELECT s.rank, s.id AS playlist_id,
  (SELECT count(*) FROM sel_items i WHERE i.playlist_id = s.id) AS n_items,
  (SELECT count(*) FROM first f WHERE f.playlist_id = s.id) AS n_first_tracks,
  (SELECT count(*) FROM first f WHERE f.playlist_id = s.id AND f.n_credits >= 2) AS n_multi_credit,
  (SELECT count(DISTINCT c.id) FROM (SELECT unnest(credits) AS c FROM first f WHERE f.playlist_id = s.id)
   WHERE c IS NOT NULL AND c.id <> '' AND c.name <> '') AS n_artists
FROM selection s"""
PLAYLIST_CRAWL_COVERAGE = _STAGES + """
, pg AS (
  SELECT playlist_id, page_no, fetched_at, total, len(items) AS n FROM item_pages
  WHERE playlist_id IN (SELECT id FROM selection)
  QUALIFY row_number() OVER (PARTITION BY playlist_id, page_no) = 1
), per AS (
  SELECT playlist_id, count(*) AS n_pages, sum(n) AS n_items_saved,
         arg_max(total, (fetched_at, total)) AS reported_total
  FROM pg GROUP BY playlist_id
)
SELECT s.rank, s.id AS playlist_id, coalesce(p.n_pages, 0) AS n_pages, coalesce(p.n_items_saved, 0) AS n_items_saved,
       p.reported_total, p.reported_total - coalesce(p.n_items_saved, 0) AS missing,
       coalesce(coalesce(p.n_items_saved, 0) >= p.reported_total, false) AS complete
FROM selection s LEFT JOIN per p ON p.playlist_id = s.id"""
ARTIST_GENRE_TAG_VARIANTS = _STAGES + """
, t AS (SELECT artist_id, unnest(genres) AS raw_tag FROM dim),
per AS (SELECT raw_tag, count(DISTINCT artist_id) AS n_artists,
               regexp_replace(lower(raw_tag), '[\\s_-]+', '', 'g') AS folded_tag
        FROM t WHERE raw_tag IS NOT NULL GROUP BY raw_tag)
SELECT folded_tag, raw_tag, n_artists, count(*) OVER (PARTITION BY folded_tag) AS n_variants,
       contains(lower(raw_tag), 'hip hop') OR contains(lower(raw_tag), 'rap') OR contains(lower(raw_tag), 'trap')
         AS matches_filter
FROM per"""
UNTAGGED_ARTIST_REVIEW = _STAGES + """
, ends AS (SELECT src AS u, dst AS v, weight FROM edges UNION ALL SELECT dst, src, weight FROM edges)
SELECT x.artist_id, x.name, count(*) AS n_neighbours, count(k.artist_id) AS n_kept_neighbours, CAST(sum(a.weight) AS BIGINT) AS weight,
       CAST(sum(CASE WHEN k.artist_id IS NULL THEN 0 ELSE a.weight END) AS BIGINT) AS kept_weight,
       sum(CASE WHEN k.artist_id IS NULL THEN 0 ELSE a.weight END) / sum(a.weight) AS kept_share
FROM vertices x JOIN ends a ON a.u = x.artist_id LEFT JOIN sub_v k ON k.artist_id = a.v
WHERE len(x.genres) = 0 GROUP BY ALL"""
NETWORK_GROWTH_BY_MONTH = _STAGES + """
, copies AS (SELECT unnest(items) AS i FROM item_pages WHERE playlist_id IN (SELECT id FROM selection)),
added AS (SELECT i.track.id AS track_id, CAST(date_trunc('month', min(CAST(replace(i.added_at, 'Z', '') AS TIMESTAMP))) AS DATE) AS month
          FROM copies GROUP BY 1),
t AS (SELECT f.*, a.month FROM first f JOIN added a USING (track_id) WHERE a.month IS NOT NULL),
c AS (SELECT track_id, month, n_credits, unnest(credits) AS c FROM t),
ar AS (SELECT c.id AS id, min(month) AS month FROM c WHERE c.id <> '' AND c.name <> '' GROUP BY 1),
pr AS (SELECT a.c.id AS x, b.c.id AS y, min(a.month) AS month FROM c a JOIN c b ON a.track_id = b.track_id AND a.c.id < b.c.id
       WHERE a.c.id <> '' AND a.n_credits >= 2 GROUP BY 1, 2),
m AS (SELECT month, count(*) AS new_tracks, (SELECT count(*) FROM ar WHERE ar.month = t.month) AS new_artists,
             (SELECT count(*) FROM pr WHERE pr.month = t.month) AS new_pairs FROM t GROUP BY month)
SELECT *, CAST(sum(new_artists) OVER (ORDER BY month) AS BIGINT) AS total_artists,
       CAST(sum(new_pairs) OVER (ORDER BY month) AS BIGINT) AS total_pairs FROM m"""

_SAVED = """
saved AS (SELECT playlist_id, i.track.id AS track_id, i.track.artists AS artists
          FROM (SELECT playlist_id, unnest(items) AS i FROM item_pages) WHERE i.track.id <> '')"""
PLAYLIST_NEIGHBOURS = f"""
WITH {_SAVED}, t AS (SELECT DISTINCT playlist_id, track_id FROM saved),
n AS (SELECT playlist_id, count(*) AS n FROM t GROUP BY 1),
s AS (SELECT a.playlist_id, b.playlist_id AS neighbour_id, count(*) AS shared_tracks
      FROM t a JOIN t b ON a.track_id = b.track_id AND a.playlist_id <> b.playlist_id GROUP BY 1, 2)
SELECT s.playlist_id, CAST(row_number() OVER (PARTITION BY s.playlist_id ORDER BY shared_tracks / (x.n + y.n - shared_tracks) DESC, neighbour_id) AS INTEGER) AS rank,
       neighbour_id, shared_tracks, shared_tracks / (x.n + y.n - shared_tracks) AS similarity
FROM s JOIN n x ON x.playlist_id = s.playlist_id JOIN n y ON y.playlist_id = s.neighbour_id QUALIFY rank <= 5"""
ARTIST_PLAYLIST_REACH = _STAGES + f"""
, {_SAVED}, ids AS (SELECT playlist_id, list_distinct([a.id FOR a IN artists IF a.id <> '']) AS ids FROM saved),
on_list AS (SELECT a AS artist_id, playlist_id, bool_or(n = 1) AS alone FROM (SELECT playlist_id, unnest(ids) AS a, len(ids) AS n FROM ids) GROUP BY ALL),
f AS (SELECT id AS playlist_id, followers.total AS f FROM playlist_details
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, followers.total DESC NULLS LAST) = 1)
SELECT o.artist_id, coalesce(any_value(d.name), o.artist_id) AS artist_name, count(*) AS n_playlists, CAST(sum(coalesce(f, 0)) AS BIGINT) AS reach,
       count(*) FILTER (NOT alone) AS n_shared_playlists, CAST(coalesce(sum(coalesce(f, 0)) FILTER (NOT alone), 0) AS BIGINT) AS shared_reach
FROM on_list o LEFT JOIN f USING (playlist_id) LEFT JOIN dim d ON d.artist_id = o.artist_id GROUP BY o.artist_id"""
PLAYLIST_GENRE_FIT = _STAGES + f"""
, {_SAVED}, c AS (SELECT DISTINCT playlist_id, track_id, unnest(CASE WHEN len(artists) > 0 THEN [a.id FOR a IN artists] ELSE [NULL] END) AS artist_id FROM saved),
t AS (SELECT playlist_id, track_id, bool_or(coalesce({_kw_match('d.genres')}, false)) AS passes, bool_or(coalesce(len(d.genres) > 0, false)) AS tagged
      FROM c LEFT JOIN dim d ON d.artist_id = c.artist_id AND c.artist_id <> '' GROUP BY 1, 2),
p AS (SELECT DISTINCT playlist_id FROM item_pages)
SELECT p.playlist_id, p.playlist_id IN (SELECT id FROM selection) AS is_selected, count(track_id) AS n_tracks, count(*) FILTER (passes) AS n_matching,
       count(*) FILTER (NOT tagged) AS n_untagged, CASE WHEN count(track_id) > 0 THEN count(*) FILTER (passes) / count(track_id) END AS share
FROM p LEFT JOIN t USING (playlist_id) GROUP BY 1"""
