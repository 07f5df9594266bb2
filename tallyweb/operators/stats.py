"""Categorical and bivariate statistics as DataFrame operators.

The raw rows are touched once, by a partial (map-side combined) aggregation down to
one row per cell of a contingency table. Everything after that - margins, expected
counts, test statistics, intervals - runs on the cell table, whose size is the number
of groups times the number of category pairs, independent of the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweb.functions.numeric import chi2_pvalue, round_even

_G = "__group"


def _keys(by: Iterable[str]) -> list[str]:
    return list(by) if by else []


def _with_group(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Ensure at least one grouping column, so windows and joins always have a key."""
    if by:
        return df, list(by)
    return df.withColumn(_G, F.lit(0)), [_G]


def _drop_group(df: DataFrame) -> DataFrame:
    return df.drop(_G) if _G in df.columns else df


# --------------------------------------------------------------------------- summaries

def group_summary(df: DataFrame, keys: Sequence[str], means: dict[str, str], count_col: str = "count") -> DataFrame:
    """Mean of each score and the row count per group, largest group first, then key."""
    aggs = [F.avg(src).alias(out) for out, src in means.items()] + [F.count(F.lit(1)).alias(count_col)]
    return df.groupBy(*keys).agg(*aggs).orderBy(F.desc(count_col), *[F.asc(k) for k in keys])


def value_counts(df: DataFrame, col: str, by: Sequence[str] = (), count_col: str = "Count") -> DataFrame:
    """Frequency of each value present (absent values have no row)."""
    return df.groupBy(*_keys(by), col).agg(F.count(F.lit(1)).alias(count_col))


def share_of_total(counts: DataFrame, count_col: str = "Count", by: Sequence[str] = (),
                   out: str = "Percentage", digits: int = 1) -> DataFrame:
    """Percent of the group total per row, rounded half to even.

    ``counts`` is already aggregated (one row per category), so the window runs over a
    handful of rows per group.
    """
    counts, keys = _with_group(counts, _keys(by))
    total = F.sum(count_col).over(Window.partitionBy(*keys))
    pct = round_even(F.col(count_col).cast("double") * F.lit(100.0) / total, digits)
    return _drop_group(counts.withColumn(out, pct))


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line of y on x per group: n, slope, intercept, x_min, x_max.

    slope and intercept are NULL with fewer than two rows or constant x.
    """
    ok = (F.count(F.lit(1)) >= 2) & (F.min(x) < F.max(x))
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.when(ok, F.regr_slope(F.col(y), F.col(x))).alias("slope"),
        F.when(ok, F.regr_intercept(F.col(y), F.col(x))).alias("intercept"),
        F.min(x).cast("double").alias("x_min"),
        F.max(x).cast("double").alias("x_max"),
    ]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)


def trend_points(fit: DataFrame, n_points: int = 100, by: Sequence[str] = ()) -> DataFrame:
    """The fitted line at ``n_points`` evenly spaced x from x_min to x_max, both included."""
    i = F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))).alias("i")
    pts = fit.filter(F.col("slope").isNotNull()).select(*_keys(by), "slope", "intercept", "x_min", "x_max", i)
    x = F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / F.lit(float(n_points - 1))
    pts = pts.withColumn("x", x)
    return pts.select(*_keys(by), F.col("i").cast("int").alias("i"), "x",
                      (F.col("intercept") + F.col("slope") * F.col("x")).alias("y"))


# --------------------------------------------------------------------------- scales

def detect_scale(df: DataFrame, col: str, by: Sequence[str] = (), max_levels: int = 5,
                 domain: Sequence[int] = (0, 1, 2, 3, 4, 5)) -> DataFrame:
    """Whether the non-null values of ``col`` form an ordinal scale, per group.

    Ordinal means at most ``max_levels`` distinct values, all inside ``domain``; empty
    input counts as ordinal. Feed it pre-aggregated rows (one per value) at scale.
    """
    v = F.col(col)
    in_domain = F.coalesce(F.bool_and(F.when(v.isNotNull(), v.isin(list(domain)))), F.lit(True))
    n_levels = F.count_distinct(v)
    aggs = [n_levels.alias("n_levels"), ((n_levels <= max_levels) & in_domain).alias("is_ordinal")]
    out = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return out.withColumn("low_rule", F.when(F.col("is_ordinal"), F.lit("level = 1")).otherwise(F.lit("level <= 3")))


def low_flag(level: Column, is_ordinal: Column, ordinal_low: int = 1, threshold: float = 3.0) -> Column:
    """1 when the level is low on the detected scale (ordinal: == 1; continuous: <= 3)."""
    low = F.when(is_ordinal, level == F.lit(ordinal_low)).otherwise(level <= F.lit(threshold))
    return F.coalesce(low, F.lit(False)).cast("int")


# --------------------------------------------------------------------------- contingency

def contingency(df: DataFrame, row: str, col: str, by: Sequence[str] = (),
                col_domain: Sequence[object] | None = None, weight: str | None = None) -> DataFrame:
    """Long-form contingency table ``(by..., row, col, observed)``.

    Rows with a NULL in ``row`` or ``col`` are ignored. Each group gets the full grid of
    the row values present times the column values present (or ``col_domain``), with 0
    for empty cells; a row value that never occurs stays absent. ``weight`` names a count
    column when ``df`` is already aggregated.

    The input is aggregated once to its occupied cells; the grid is then filled from
    that small table alone (a window for the column values present, a map per row), so
    the input is scanned a single time.
    """
    keys = _keys(by)
    base = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    counts = base.groupBy(*keys, row, col).agg(measure.cast("long").alias("observed"))
    counts, gkeys = _with_group(counts, keys)
    if col_domain is not None:
        cols = F.array(*[F.lit(v) for v in col_domain])
    else:
        cols = F.array_sort(F.collect_set(col).over(Window.partitionBy(*gkeys)))
    per_row = counts.withColumn("__cols", cols).groupBy(*gkeys, row).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(col), F.col("observed")))).alias("__m"),
        F.first("__cols").alias("__cols"),
    )
    cells = per_row.select(*gkeys, row, F.explode("__cols").alias(col), "__m").select(
        *gkeys, row, col, F.coalesce(F.try_element_at(F.col("__m"), F.col(col)), F.lit(0).cast("long")).alias("observed")
    )
    return _drop_group(cells)


def expected_counts(cells: DataFrame, row: str, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Adds row_total, col_total, n and expected = row_total x col_total / n per cell."""
    cells, keys = _with_group(cells, _keys(by))
    rt = F.sum("observed").over(Window.partitionBy(*keys, row))
    ct = F.sum("observed").over(Window.partitionBy(*keys, col))
    nt = F.sum("observed").over(Window.partitionBy(*keys))
    out = cells.withColumns({"row_total": rt.cast("long"), "col_total": ct.cast("long"), "n": nt.cast("long")})
    out = out.withColumn(
        "expected",
        F.try_divide(F.col("row_total").cast("double") * F.col("col_total").cast("double"), F.col("n").cast("double")),
    )
    return _drop_group(out)


def cell_residuals(expected: DataFrame) -> DataFrame:
    """Pearson residual (O - E) / sqrt(E) and its square; NULL when E is 0."""
    e = F.col("expected")
    resid = F.when(e > 0, (F.col("observed") - e) / F.sqrt(e))
    return expected.withColumn("residual", resid).withColumn("contribution", F.pow(F.col("residual"), 2))


def chi_square(expected: DataFrame, row: str, col: str, by: Sequence[str] = (), correction: bool = True,
               extra: Sequence[Column] = ()) -> DataFrame:
    """Chi-square test per group from a dense cell table with expected counts.

    chi_square uses the Yates correction (|O - E| - 0.5 floored at 0) only when
    ``correction`` is set and dof = 1. Any zero expected count makes chi_square, p_value
    and cramers_v NULL; cramers_v is also NULL when n = 0 or min(r, c) = 1. ``extra``
    aggregate columns are computed in the same pass and returned after the test columns.
    """
    keys = _keys(by)
    o, e = F.col("observed").cast("double"), F.col("expected")
    # A zero expected count nulls the statistic (flag below); try_divide keeps ANSI mode
    # from raising on it while the other cells are summed.
    pearson = F.sum(F.try_divide(F.pow(o - e, 2), e))
    yates = F.sum(F.try_divide(F.pow(F.greatest(F.abs(o - e) - F.lit(0.5), F.lit(0.0)), 2), e))
    aggs = [
        F.coalesce(F.sum("observed"), F.lit(0)).cast("long").alias("n"),
        F.count_distinct(row).alias("_r"),
        F.count_distinct(col).alias("_c"),
        F.max(F.when(F.coalesce(e, F.lit(0.0)) == 0, 1).otherwise(0)).alias("_zero"),
        pearson.alias("_pearson"),
        yates.alias("_yates"),
        *extra,
    ]
    agg = expected.groupBy(*keys).agg(*aggs) if keys else expected.agg(*aggs)
    dof = ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("int")
    stat = (
        F.when(F.col("_zero") == 1, F.lit(None).cast("double"))
        .when(dof == 0, F.lit(0.0))
        .when(F.lit(correction) & (dof == 1), F.col("_yates"))
        .otherwise(F.col("_pearson"))
    )
    out = agg.withColumn("dof", dof).withColumn("chi_square", stat)
    k = F.least(F.col("_r"), F.col("_c")) - 1
    v = F.when((F.col("n") > 0) & (k > 0), F.sqrt(F.try_divide(F.col("chi_square"), F.col("n").cast("double") * k)))
    out = out.withColumn("p_value", chi2_pvalue("chi_square", "dof")).withColumn("cramers_v", v)
    extra_names = [agg.columns[len(keys) + 6 + i] for i in range(len(extra))]
    return out.select(*keys, "chi_square", "p_value", "dof", "n", "cramers_v", *extra_names)


def association_test(df: DataFrame, row: str, col: str, by: Sequence[str] = (),
                     col_domain: Sequence[object] | None = None, correction: bool = True,
                     weight: str | None = None) -> DataFrame:
    """Contingency table and chi-square test of ``row`` by ``col`` per group, one row per group."""
    cells = contingency(df, row, col, by, col_domain, weight)
    return chi_square(expected_counts(cells, row, col, by), row, col, by, correction)


# --------------------------------------------------------------------------- rates

def group_rates(cells: DataFrame, row: str, col: str, by: Sequence[str] = (),
                neg: object = 0, pos: object = 1) -> DataFrame:
    """Per row value: count at ``neg``, count at ``pos``, total and the ``pos`` rate."""
    keys = _keys(by)
    o = F.col("observed")
    out = cells.groupBy(*keys, row).agg(
        F.sum(F.when(F.col(col) == F.lit(neg), o).otherwise(0)).cast("long").alias("not_low"),
        F.sum(F.when(F.col(col) == F.lit(pos), o).otherwise(0)).cast("long").alias("low"),
    )
    out = out.withColumn("total", F.col("not_low") + F.col("low"))
    return out.withColumn("low_rate", F.try_divide(F.col("low").cast("double"), F.col("total").cast("double")))


def wilson_interval(k: Column, n: Column, z: float = 1.96) -> Column:
    """Wilson score interval struct<lo, hi> for k successes in n trials; NULL when n = 0.

    The limits enclose k / n exactly, also where rounding would put one just inside it.
    """
    kd, nd = k.cast("double"), n.cast("double")
    p = kd / nd
    z2 = F.lit(z * z)
    denom = F.lit(1.0) + z2 / nd
    centre = (p + z2 / (F.lit(2.0) * nd)) / denom
    half = (F.lit(z) / denom) * F.sqrt(p * (F.lit(1.0) - p) / nd + z2 / (F.lit(4.0) * nd * nd))
    return F.when(nd > 0, F.struct(F.least(centre - half, p).alias("lo"), F.greatest(centre + half, p).alias("hi")))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max, last bin closed, empty bins included.

    A constant column spans [v - 0.5, v + 0.5] and puts every value in the middle bin.
    Bins are numbered 0..bins-1; no rows gives no bins. A value v falls in bin
    min(bins - 1, floor(bins * (v - lo) / (hi - lo))). The range is a one-row aggregate
    read back as scalar subqueries, so binning stays a narrow map over ``df``.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo_s, hi_s = rng.select("lo").scalar(), rng.select("hi").scalar()
    spread = hi_s > lo_s
    lo = F.when(spread, lo_s).otherwise(lo_s - F.lit(0.5))
    hi = F.when(spread, hi_s).otherwise(hi_s + F.lit(0.5))
    w = (hi - lo) / F.lit(float(bins))
    grid = (
        rng.filter(F.col("lo").isNotNull())
        .select(F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
        .select(
            F.col("bin").cast("int").alias("bin"),
            (lo + F.col("bin") * w).alias("bin_low"),
            F.when(F.col("bin") == bins - 1, hi).otherwise(lo + (F.col("bin") + 1) * w).alias("bin_high"),
        )
    )
    idx = F.when(
        spread, F.least(F.lit(bins - 1), F.floor(F.lit(float(bins)) * (F.col("v") - lo_s) / (hi_s - lo_s)))
    ).otherwise(F.lit(bins // 2))
    counts = vals.select(idx.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, "bin", "left").select(
        "bin", "bin_low", "bin_high", F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count")
    )
