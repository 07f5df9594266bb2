"""DuckDB reference queries for the association jobs."""

from tallyweb.plans.attrition_sql import ATTRITION_CLEAN_SCORES
from tallyweb.plans.sql_fragments import chi_square_select, flag, null_tok, num, stress_code, trim_ws

_EXITS = f"""(
  WITH c AS (SELECT CAST(lower({trim_ws('ReasonForLeaving')}) = 'resignation' AS INTEGER) AS r, StressLevelScore AS s FROM ({ATTRITION_CLEAN_SCORES})),
  k AS (SELECT count(DISTINCT s) <= 5 AND bool_and(s IN (0, 1, 2, 3, 4, 5)) AS whole FROM c),
  f AS (SELECT r, CASE WHEN whole THEN s = 1 ELSE s <= 3 END AS low FROM c, k)
  SELECT r, x.c, count(*) FILTER (low = (x.c = 1)) AS o FROM f, (VALUES (0), (1)) x(c) GROUP BY 1, 2)"""
EXIT_STRESS_ASSOCIATION = f"""
SELECT g.r AS resigned, g.low, g.total, g.low / g.total AS low_rate,
       (p + z / (2 * total) - 1.96 * sqrt(p * (1 - p) / total + z / (4 * total * total))) / (1 + z / total) AS ci_low,
       (p + z / (2 * total) + 1.96 * sqrt(p * (1 - p) / total + z / (4 * total * total))) / (1 + z / total) AS ci_high,
       t.chi_square, t.p_value, t.dof, t.cramers_v
FROM (SELECT r, CAST(sum(o) FILTER (c = 1) AS BIGINT) AS low, CAST(sum(o) AS BIGINT) AS total, low / total AS p, 1.96 * 1.96 AS z FROM {_EXITS} GROUP BY r) g,
     ({chi_square_select(_EXITS, [])}) t"""

_RATING = "(CASE WHEN {0} IN (1, 2, 3, 4, 5) THEN CAST({0} AS VARCHAR) END)"
_FACTOR_CELLS = f"""(
  WITH e AS (
    SELECT {stress_code(null_tok('Stress_Level'))} AS s, CAST({flag(null_tok('Access_to_Mental_Health_Resources'))} AS VARCHAR) AS access_flag,
           {_RATING.format(num(null_tok('Company_Support_for_Remote_Work')))} AS company_support,
           {_RATING.format(num(null_tok('Work_Life_Balance_Rating')))} AS work_life_balance,
           {null_tok('Region')} AS Region, {null_tok('Job_Role')} AS Job_Role, {null_tok('Work_Location')} AS Work_Location
    FROM remote_survey),
  u AS (UNPIVOT (SELECT * FROM e WHERE s IS NOT NULL) ON access_flag, company_support, work_life_balance, Region, Job_Role, Work_Location
        INTO NAME attribute VALUE r)
  SELECT attribute, r, x.c, count(*) FILTER ((s = 1) = (x.c = 1)) AS o FROM u, (VALUES (0), (1)) x(c) GROUP BY ALL)"""
# For tables in which every attribute has answers; text levels always make a scale of whole levels.
LOW_STRESS_FACTOR_RANKING = f"""
SELECT CAST(row_number() OVER (ORDER BY round(cramers_v, 9) DESC NULLS LAST, attribute) AS INTEGER) AS rank, attribute, n,
       dof + 1 AS n_values, chi_square, dof, p_value, cramers_v
FROM ({chi_square_select(_FACTOR_CELLS, ['attribute'])})"""
