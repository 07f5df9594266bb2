"""DuckDB reference queries for the part co-order graph reports."""

_RED = """
WITH m AS (
  SELECT DISTINCT l_orderkey AS g, l_partkey AS p FROM lineitem
  WHERE l_partkey IN (SELECT p_partkey FROM part WHERE contains(lower(p_name), 'red'))
), e AS (
  SELECT x.p AS src, y.p AS dst, count(*) AS w FROM m x JOIN m y ON x.g = y.g AND x.p < y.p GROUP BY 1, 2
), a AS (SELECT src AS u, w FROM e UNION ALL SELECT dst, w FROM e),
v AS (SELECT DISTINCT p FROM m),
d AS (SELECT v.p, count(a.u) AS degree, CAST(coalesce(sum(a.w), 0) AS BIGINT) AS wd FROM v LEFT JOIN a ON a.u = v.p GROUP BY v.p)
"""

PART_RED_WEIGHTED_DEGREE_TOP20 = _RED + """
SELECT CAST(row_number() OVER (ORDER BY wd DESC, p) AS INTEGER) AS rank, p AS p_partkey, degree, wd AS weighted_degree
FROM d ORDER BY wd DESC, p LIMIT 20
"""

PART_GRAPH_SIZE = """
WITH m AS (SELECT DISTINCT l_orderkey AS g, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
e AS (SELECT x.p AS src, y.p AS dst, count(*) AS w FROM m x JOIN m y ON x.g = y.g AND x.p < y.p GROUP BY 1, 2)
SELECT (SELECT count(DISTINCT p) FROM m) AS n_vertices, count(*) AS n_edges,
       count(*) FILTER (WHERE w >= 2) AS n_edges_weight_2, max(w) AS max_weight
FROM e
"""
