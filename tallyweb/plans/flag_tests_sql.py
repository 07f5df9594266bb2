"""DuckDB reference queries for the flag and label association tests."""

from tallyweb.plans.sql_fragments import chi_square_select


def _cells(source: str, by: list[str]) -> str:
    g = ", ".join(by)
    gsel = (g + ", ") if by else ""
    on_rr = " AND ".join(f"rr.{k} IS NOT DISTINCT FROM cc.{k}" for k in by) or "true"
    on_o = " AND ".join(f"obs.{k} IS NOT DISTINCT FROM rr.{k}" for k in by)
    on_o = (on_o + " AND ") if by else ""
    return f"""(
WITH obs AS (SELECT {gsel} r, c, count(*) AS o FROM {source} WHERE r IS NOT NULL AND c IS NOT NULL GROUP BY ALL),
rr AS (SELECT DISTINCT {gsel} r FROM obs), cc AS (SELECT DISTINCT {gsel} c FROM obs)
SELECT {', '.join('rr.' + k for k in by) + (', ' if by else '')} rr.r, cc.c, coalesce(obs.o, 0) AS o
FROM rr JOIN cc ON {on_rr} LEFT JOIN obs ON {on_o} obs.r = rr.r AND obs.c = cc.c
)"""


_FLAGS = "(SELECT l_linestatus = 'F' AS r, l_returnflag = 'A' AS c, CAST(year(l_shipdate) AS INTEGER) AS ship_year FROM lineitem)"


def _flag_query(by: list[str]) -> str:
    cells = _cells(_FLAGS, by)
    g = ", ".join(by)
    gsel = (g + ", ") if by else ""
    on = " AND ".join(f"w.{k} IS NOT DISTINCT FROM t.{k}" for k in by) or "true"
    return f"""
WITH t AS ({chi_square_select(cells, by, correction=True)}),
w AS (
  SELECT {gsel}
    CAST(sum(CASE WHEN NOT r AND NOT c THEN o ELSE 0 END) AS BIGINT) AS o_ff,
    CAST(sum(CASE WHEN NOT r AND c THEN o ELSE 0 END) AS BIGINT) AS o_ft,
    CAST(sum(CASE WHEN r AND NOT c THEN o ELSE 0 END) AS BIGINT) AS o_tf,
    CAST(sum(CASE WHEN r AND c THEN o ELSE 0 END) AS BIGINT) AS o_tt
  FROM {cells} {('GROUP BY ' + g) if by else ''}
)
SELECT {', '.join('w.' + k for k in by) + (', ' if by else '')} o_ff, o_ft, o_tf, o_tt, t.n, t.chi_square, t.p_value,
       t.dof, t.cramers_v
FROM w JOIN t ON {on}
"""


LINEITEM_FLAG_ASSOCIATION = _flag_query([])
LINEITEM_FLAG_ASSOCIATION_BY_YEAR = _flag_query(["ship_year"])

_LABEL_CELLS = _cells("(SELECT quality AS r, toxic AS c FROM labels)", [])

LABELS_QUALITY_TOXIC_ASSOCIATION = f"""
WITH t AS ({chi_square_select(_LABEL_CELLS, [], correction=True)}),
e AS (
  SELECT r AS quality, c AS toxic, o AS observed,
         CAST(sum(o) OVER (PARTITION BY r) AS DOUBLE) * sum(o) OVER (PARTITION BY c) / sum(o) OVER () AS expected
  FROM {_LABEL_CELLS}
)
SELECT e.*, t.n, t.chi_square, t.p_value, t.dof, t.cramers_v FROM e, t
"""
