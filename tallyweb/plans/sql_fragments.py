"""Reusable DuckDB SQL fragments for the reference queries that check the Spark jobs.

Each function returns SQL text for one expression; the reference queries in the
``*_sql`` modules are assembled from them at import time as plain string constants.
"""

from __future__ import annotations

from tallyweb.functions.cleaning import MISSING_TOKENS, NO_WORDS, YES_WORDS

# Python's str.strip() white space, written as an RE2 class.
WS_CLASS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(q(v) for v in values) + ")"


def null_tok(x: str) -> str:
    return f"(CASE WHEN {x} IN {in_list(MISSING_TOKENS)} THEN NULL ELSE {x} END)"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def num(x: str) -> str:
    t = trim_ws(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({t}), '[+-]?(inf|infinity)') "
        f"THEN CASE WHEN starts_with({t}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END)"
    )


def clamp(x: str, lo: float | None = 0.0, hi: float | None = 10.0) -> str:
    parts = []
    if lo is not None:
        parts.append(f"WHEN {x} < {lo} THEN {lo}")
    if hi is not None:
        parts.append(f"WHEN {x} > {hi} THEN {hi}")
    return f"(CASE {' '.join(parts)} ELSE {x} END)"


def flag(x: str) -> str:
    t = f"lower({trim_ws(x)})"
    return f"(CASE WHEN {t} IN {in_list(YES_WORDS)} THEN 1 WHEN {t} IN {in_list(NO_WORDS)} THEN 0 END)"


def stress_code(x: str) -> str:
    return f"(CASE {x} WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END)"


def chi_square_select(cells: str, by: list[str], correction: bool = True) -> str:
    """SQL computing n, chi_square, p_value, dof, cramers_v per group from a dense cell
    table ``cells(by..., r, c, o)``; the p-value uses the regularised gamma series."""
    g = ", ".join(by)
    gsel = (g + ", ") if by else ""
    part = f"PARTITION BY {g}" if by else ""
    part_r = f"PARTITION BY {gsel}r"
    part_c = f"PARTITION BY {gsel}c"
    yates = "true" if correction else "false"
    join_on = " AND ".join(f"p.{k} IS NOT DISTINCT FROM t.{k}" for k in by) or "true"
    return f"""
WITH e AS (
  SELECT *, CAST(sum(o) OVER ({part_r}) AS DOUBLE) * CAST(sum(o) OVER ({part_c}) AS DOUBLE)
            / CAST(sum(o) OVER ({part}) AS DOUBLE) AS ex
  FROM {cells}
), s AS (
  SELECT {gsel} CAST(sum(o) AS BIGINT) AS n, count(DISTINCT r) AS nr, count(DISTINCT c) AS nc,
         max(CASE WHEN ex = 0 OR ex IS NULL THEN 1 ELSE 0 END) AS zero,
         sum((o - ex) * (o - ex) / ex) AS pearson,
         sum(greatest(abs(o - ex) - 0.5, 0) * greatest(abs(o - ex) - 0.5, 0) / ex) AS yates
  FROM e {('GROUP BY ' + g) if by else ''}
), t AS (
  SELECT {gsel} n, CAST((nr - 1) * (nc - 1) AS INTEGER) AS dof, nr, nc,
    CASE WHEN zero = 1 THEN NULL WHEN (nr - 1) * (nc - 1) = 0 THEN 0.0
         WHEN {yates} AND (nr - 1) * (nc - 1) = 1 THEN yates ELSE pearson END AS chi_square
  FROM s
), k AS (
  SELECT {gsel} chi_square, dof, unnest(range(0, 3000)) AS kk FROM t WHERE chi_square IS NOT NULL AND dof > 0
), p AS (
  SELECT {gsel} 1.0 - sum(CASE WHEN chi_square = 0 THEN 0.0 ELSE
      exp((dof / 2.0 + kk) * ln(chi_square / 2.0) - chi_square / 2.0 - lgamma(dof / 2.0 + kk + 1)) END)
      AS p_value
  FROM k {('GROUP BY ' + g) if by else ''}
)
SELECT {', '.join('t.' + k for k in by) + (', ' if by else '')}
  t.chi_square,
  CASE WHEN t.chi_square IS NULL THEN NULL WHEN t.dof = 0 THEN 1.0 ELSE greatest(least(p.p_value, 1.0), 0.0) END AS p_value,
  t.dof, t.n,
  CASE WHEN t.n > 0 AND least(t.nr, t.nc) > 1 THEN sqrt(t.chi_square / (t.n * (least(t.nr, t.nc) - 1))) END AS cramers_v
FROM t LEFT JOIN p ON {join_on}
"""
