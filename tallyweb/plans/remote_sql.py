"""DuckDB reference queries for the study-B jobs, over views named after the tables."""

from tallyweb.plans.sql_fragments import chi_square_select, flag, null_tok, num, stress_code


def _cells(by: list[str]) -> str:
    g = ", ".join(by)
    gsel = (g + ", ") if by else ""
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM k.{k}" for k in by) or "true"
    on2 = " AND ".join(f"f.{k} IS NOT DISTINCT FROM g.{k}" for k in by)
    on2 = (on2 + " AND ") if by else ""
    return f"""
WITH enc AS (
  SELECT response_id, Region, Job_Role, Work_Location,
         {stress_code(null_tok('Stress_Level'))} AS lvl,
         {flag(null_tok('Access_to_Mental_Health_Resources'))} AS acc
  FROM remote_survey
), k AS (SELECT * FROM enc WHERE lvl IS NOT NULL),
s AS (
  SELECT {gsel} count(DISTINCT greatest(lvl, 0)) <= 5
         AND coalesce(bool_and(greatest(lvl, 0) IN (0, 1, 2, 3, 4, 5)), true) AS ord
  FROM k {('GROUP BY ' + g) if by else ''}
), f AS (
  SELECT k.*, CAST(CASE WHEN s.ord THEN greatest(lvl, 0) = 1 ELSE greatest(lvl, 0) <= 3 END AS INTEGER) AS low
  FROM k JOIN s ON {on}
), rws AS (SELECT DISTINCT {gsel} acc FROM f WHERE acc IS NOT NULL),
g AS (SELECT rws.*, v.c FROM rws, (VALUES (0), (1)) AS v(c))
SELECT {', '.join('g.' + k for k in by) + (', ' if by else '')} g.acc AS r, g.c AS c, count(f.acc) AS o
FROM g LEFT JOIN f ON {on2} f.acc = g.acc AND f.low = g.c
GROUP BY ALL
"""


CELLS = _cells([])

_GROUP_NAME = "CASE r WHEN 0 THEN 'No Access' WHEN 1 THEN 'Access' END"

REMOTE_SURVEY_ENCODED = f"""
SELECT response_id, lvl AS stress_level, acc AS access_flag, company_support, work_life_balance,
       Region, Job_Role, Work_Location
FROM (
  SELECT *, {stress_code(null_tok('Stress_Level'))} AS lvl,
         {flag(null_tok('Access_to_Mental_Health_Resources'))} AS acc,
         {num(null_tok('Company_Support_for_Remote_Work'))} AS company_support,
         {num(null_tok('Work_Life_Balance_Rating'))} AS work_life_balance
  FROM remote_survey
) WHERE lvl IS NOT NULL
"""

ACCESS_VALUE_AUDIT = f"""
SELECT Access_to_Mental_Health_Resources AS raw_value,
       {flag(null_tok('Access_to_Mental_Health_Resources'))} AS access_flag, count(*) AS n
FROM remote_survey GROUP BY 1
"""

STRESS_SCALE_DETECTION = f"""
SELECT count(DISTINCT lvl) AS n_levels,
       count(DISTINCT lvl) <= 5 AND coalesce(bool_and(lvl IN (0, 1, 2, 3, 4, 5)), true) AS is_ordinal,
       CASE WHEN count(DISTINCT lvl) <= 5 AND coalesce(bool_and(lvl IN (0, 1, 2, 3, 4, 5)), true)
            THEN 'level = 1' ELSE 'level <= 3' END AS low_rule
FROM (SELECT CASE WHEN l < 0 THEN 0 ELSE l END AS lvl
      FROM (SELECT {stress_code(null_tok('Stress_Level'))} AS l FROM remote_survey))
WHERE lvl IS NOT NULL
"""

LOW_STRESS_FLAGS = f"""
WITH k AS (
  SELECT response_id, {stress_code(null_tok('Stress_Level'))} AS stress_level,
         {flag(null_tok('Access_to_Mental_Health_Resources'))} AS access_flag
  FROM remote_survey
), kk AS (SELECT * FROM k WHERE stress_level IS NOT NULL),
s AS (SELECT count(DISTINCT stress_level) <= 5 AND coalesce(bool_and(stress_level IN (0,1,2,3,4,5)), true) AS ord FROM kk)
SELECT response_id, stress_level, access_flag,
       CAST(CASE WHEN s.ord THEN stress_level = 1 ELSE stress_level <= 3 END AS INTEGER) AS low_stress
FROM kk, s
"""

ACCESS_LOW_STRESS_CELLS = f"SELECT r AS access_flag, c AS low_stress, o AS observed FROM ({CELLS})"

LOW_STRESS_RATES_BY_ACCESS = f"""
SELECT {_GROUP_NAME} AS access_group,
       CAST(sum(CASE WHEN c = 0 THEN o ELSE 0 END) AS BIGINT) AS not_low,
       CAST(sum(CASE WHEN c = 1 THEN o ELSE 0 END) AS BIGINT) AS low,
       CAST(sum(o) AS BIGINT) AS total,
       sum(CASE WHEN c = 1 THEN o ELSE 0 END) / nullif(sum(o), 0) AS low_rate
FROM ({CELLS}) GROUP BY r
"""

_EXPECTED = f"""
SELECT r, c, o, sum(o) OVER (PARTITION BY r) AS row_total, sum(o) OVER (PARTITION BY c) AS col_total,
       CAST(sum(o) OVER (PARTITION BY r) AS DOUBLE) * sum(o) OVER (PARTITION BY c) / sum(o) OVER () AS expected
FROM ({CELLS})
"""

ACCESS_EXPECTED_COUNTS = f"""
SELECT {_GROUP_NAME} AS access_group, c AS low_stress, o AS observed, CAST(row_total AS BIGINT) AS row_total,
       CAST(col_total AS BIGINT) AS col_total, expected
FROM ({_EXPECTED})
"""

ACCESS_CELL_RESIDUALS = f"""
SELECT {_GROUP_NAME} AS access_group, c AS low_stress,
       CASE WHEN expected > 0 THEN (o - expected) / sqrt(expected) END AS residual
FROM ({_EXPECTED})
"""

ACCESS_CELL_CONTRIBUTIONS = f"""
SELECT {_GROUP_NAME} AS access_group, c AS low_stress,
       CASE WHEN expected > 0 THEN (o - expected) * (o - expected) / expected END AS contribution
FROM ({_EXPECTED})
"""

ACCESS_CHI_SQUARE_TEST = chi_square_select(f"({CELLS})", [], correction=True)
ACCESS_CHI_SQUARE_PEARSON = chi_square_select(f"({CELLS})", [], correction=False)

_RATES = f"""
SELECT r, CAST(sum(CASE WHEN c = 1 THEN o ELSE 0 END) AS BIGINT) AS k, CAST(sum(o) AS BIGINT) AS n,
       sum(CASE WHEN c = 0 THEN o ELSE 0 END) AS nl
FROM ({CELLS}) GROUP BY r
"""

LOW_STRESS_WILSON_INTERVALS = f"""
WITH d AS (
  SELECT g.name AS access_group, coalesce(x.k, 0) AS k, coalesce(x.n, 0) AS n
  FROM (VALUES (0, 'No Access'), (1, 'Access')) AS g(r, name) LEFT JOIN ({_RATES}) AS x ON x.r = g.r
), w AS (
  SELECT *, CASE WHEN n > 0 THEN k / n END AS p,
         CASE WHEN n > 0 THEN 1 + 1.96 * 1.96 / n END AS den
  FROM d
), b AS (
  SELECT *, (p + 1.96 * 1.96 / (2 * n)) / den AS centre,
         (1.96 / den) * sqrt(p * (1 - p) / n + 1.96 * 1.96 / (4.0 * n * n)) AS half
  FROM w
)
SELECT access_group, CAST(k AS BIGINT) AS k, CAST(n AS BIGINT) AS n, p AS rate, centre - half AS ci_low,
       centre + half AS ci_high, p - (centre - half) AS err_low, (centre + half) - p AS err_high
FROM b
"""

LOW_STRESS_COMPOSITION = f"""
WITH d AS (
  SELECT g.name AS access_group, x.k, x.n, x.nl
  FROM (VALUES (0, 'No Access'), (1, 'Access')) AS g(r, name) LEFT JOIN ({_RATES}) AS x ON x.r = g.r
)
SELECT access_group, 'Not Low Stress' AS outcome, CASE WHEN n > 0 THEN 100.0 * nl / n END AS percent, 0.0 AS "offset" FROM d
UNION ALL
SELECT access_group, 'Low Stress', CASE WHEN n > 0 THEN 100.0 * k / n END, CASE WHEN n > 0 THEN 100.0 * nl / n END FROM d
"""


def _grouped(by: list[str]) -> str:
    cells = f"({_cells(by)})"
    g = ", ".join(by)
    on = " AND ".join(f"t.{k} IS NOT DISTINCT FROM w.{k}" for k in by)
    return f"""
WITH t AS ({chi_square_select(cells, by, correction=True)}),
w AS (
  SELECT {g},
    max(CASE WHEN r = 0 THEN lr END) AS low_rate_no_access, max(CASE WHEN r = 1 THEN lr END) AS low_rate_access
  FROM (SELECT {g}, r, sum(CASE WHEN c = 1 THEN o ELSE 0 END) / nullif(sum(o), 0) AS lr FROM {cells} GROUP BY ALL)
  GROUP BY {g}
)
SELECT {', '.join('t.' + k for k in by)}, t.n, w.low_rate_no_access, w.low_rate_access, t.chi_square, t.p_value,
       t.dof, t.cramers_v
FROM t JOIN w ON {on} WHERE t.n > 0
"""


ASSOCIATION_BY_REGION = _grouped(["Region"])
ASSOCIATION_BY_ROLE_AND_LOCATION = _grouped(["Job_Role", "Work_Location"])
