"""Study B: remote-work survey - encoding, low-stress flag, access x low-stress association.

Plan shape: one scan, narrow encoding expressions, then a single partially-aggregated
group-by down to ``(group..., stress_level, access_flag) -> count``. Scale detection,
the low-stress flag, the contingency cells, the chi-square test, Wilson intervals and the
composition table are all computed from that level table, which holds at most a few
rows per group regardless of how many responses there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweb.functions.cleaning import clamp, coerce_numeric, encode_ordinal, normalize_flag, null_missing
from tallyweb.operators.relational import derive_or_null
from tallyweb.operators.stats import (
    cell_residuals,
    chi_square,
    contingency,
    detect_scale,
    expected_counts,
    group_rates,
    low_flag,
    wilson_interval,
)
from tallyweb.sources.tables import read_table

ACCESS_RAW = "Access_to_Mental_Health_Resources"
STRESS_RAW = "Stress_Level"
ANSWERS = (STRESS_RAW, ACCESS_RAW, "Company_Support_for_Remote_Work", "Work_Life_Balance_Rating")
# Display names of the access groups, in report order.
ACCESS_GROUPS: tuple[tuple[int, str], ...] = ((0, "No Access"), (1, "Access"))
# Outcome names of the low-stress flag, in stacking order.
OUTCOMES: tuple[tuple[int, str], ...] = ((0, "Not Low Stress"), (1, "Low Stress"))


def read_remote(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "remote_survey")


def encode_columns(raw: DataFrame) -> DataFrame:
    """All input rows with the answers encoded (no row dropped).

    A column that holds numbers keeps them: stress levels on any scale, and 1 or 0 for access.
    An answer that the survey did not ask for is null in every row.
    """
    text = {name for name, kind in raw.dtypes if kind == "string"}

    def number(c: F.Column) -> F.Column:
        return c.cast("double")

    def zero_or_one(c: F.Column) -> F.Column:
        return F.when(number(c).isin(0.0, 1.0), c.cast("int"))

    stress_type = "double" if STRESS_RAW in raw.columns and STRESS_RAW not in text else "int"
    for source, name, from_text, from_number, kind in (
        (STRESS_RAW, "stress_level", encode_ordinal, number, stress_type),
        (ACCESS_RAW, "access_flag", normalize_flag, zero_or_one, "int"),
        ("Company_Support_for_Remote_Work", "company_support", coerce_numeric, number, "double"),
        ("Work_Life_Balance_Rating", "work_life_balance", coerce_numeric, number, "double"),
    ):
        read = (lambda c, f=from_text: f(null_missing(c))) if source in text else from_number
        raw = derive_or_null(raw, source, name, read, kind)
    return raw


def encode(raw: DataFrame) -> DataFrame:
    """Encoded answers; rows without a stress level (text: exactly Low/Medium/High) are dropped."""
    return encode_columns(raw).filter(F.col("stress_level").isNotNull())


def access_group(flag: F.Column) -> F.Column:
    out = None
    for code, name in ACCESS_GROUPS:
        out = (F.when(flag == code, F.lit(name)) if out is None else out.when(flag == code, F.lit(name)))
    return out


def level_counts(enc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The one shuffle over raw rows: counts per (group..., clamped level, access flag)."""
    lvl = clamp(F.col("stress_level").cast("double"), lo=0.0)
    return enc.groupBy(*by, lvl.alias("stress_level"), "access_flag").agg(F.count(F.lit(1)).alias("w"))


def flag_levels(levels: DataFrame, by: Sequence[str] = (), max_levels: int = 5,
                domain: Sequence[int] = (0, 1, 2, 3, 4, 5)) -> DataFrame:
    """Attach is_ordinal (per group) and low_stress to the level table.

    The scale is decided with window aggregates over the level table itself (a few rows
    per group), so no second pass over the responses is needed.
    """
    lv = levels if by else levels.withColumn("__g", F.lit(0))
    w = Window.partitionBy(*(by or ["__g"]))
    lvl = F.col("stress_level")
    n_levels = F.size(F.collect_set(lvl).over(w))
    all_in = F.coalesce(F.min(F.when(lvl.isNotNull(), lvl.isin(list(domain)).cast("int"))).over(w) == 1, F.lit(True))
    out = lv.withColumn("is_ordinal", (n_levels <= max_levels) & all_in)
    out = out.withColumn("low_stress", low_flag(lvl, F.col("is_ordinal")))
    return out.drop("__g") if not by else out


def cells_from_levels(flagged: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Dense access x low-stress cells (both outcomes for every access value present)."""
    return contingency(flagged, "access_flag", "low_stress", by=by, col_domain=[0, 1], weight="w")


def access_cells(raw: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return cells_from_levels(flag_levels(level_counts(encode(raw), by), by), by)


def rates(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    r = group_rates(cells, "access_flag", "low_stress", by=by)
    return r.withColumn("access_group", access_group(F.col("access_flag")))


def _groups_frame(rates_df: DataFrame) -> DataFrame:
    """Both access groups, left-joined to the rates that exist."""
    spark = rates_df.sparkSession
    dom = spark.createDataFrame([(c, n, i) for i, (c, n) in enumerate(ACCESS_GROUPS)],
                                "access_flag int, access_group string, ord int")
    return dom.join(rates_df.drop("access_group"), "access_flag", "left")


def wilson_table(rates_df: DataFrame, z: float = 1.96) -> DataFrame:
    g = _groups_frame(rates_df)
    k = F.coalesce(F.col("low"), F.lit(0).cast("long"))
    n = F.coalesce(F.col("total"), F.lit(0).cast("long"))
    g = g.select("ord", "access_group", k.alias("k"), n.alias("n"))
    ci = wilson_interval(F.col("k"), F.col("n"), z)
    g = g.withColumn("ci", ci).withColumn("rate", F.when(F.col("n") > 0, F.col("k") / F.col("n")))
    return g.select(
        "ord", "access_group", "k", "n", "rate",
        F.col("ci.lo").alias("ci_low"), F.col("ci.hi").alias("ci_high"),
        (F.col("rate") - F.col("ci.lo")).alias("err_low"), (F.col("ci.hi") - F.col("rate")).alias("err_high"),
    ).orderBy("ord").drop("ord")


def composition_table(rates_df: DataFrame) -> DataFrame:
    g = _groups_frame(rates_df)
    total = F.col("total").cast("double")
    pct_not = F.when(total > 0, F.col("not_low") * 100.0 / total)
    pct_low = F.when(total > 0, F.col("low") * 100.0 / total)
    g = g.select("ord", "access_group", pct_not.alias("p0"), pct_low.alias("p1"))
    (c0, n0), (c1, n1) = OUTCOMES
    rows = F.explode(F.array(
        F.struct(F.lit(c0).alias("o"), F.lit(n0).alias("outcome"), F.col("p0").alias("percent"), F.lit(0.0).alias("offset")),
        F.struct(F.lit(c1).alias("o"), F.lit(n1).alias("outcome"), F.col("p1").alias("percent"), F.col("p0").alias("offset")),
    ))
    return g.select("ord", "access_group", rows.alias("r")).select(
        "ord", "access_group", "r.o", "r.outcome", "r.percent", "r.offset"
    ).orderBy("ord", "o").drop("ord", "o")


def grouped_association(raw: DataFrame, by: Sequence[str], correction: bool = True) -> DataFrame:
    """Per group: n, low-stress rate in each access group and the chi-square test, in one
    aggregate over the group's cells."""
    cells = access_cells(raw, by)
    exp = expected_counts(cells, "access_flag", "low_stress", by)

    def rate(flag: int) -> F.Column:
        here = F.col("access_flag") == flag
        low = F.sum(F.when(here & (F.col("low_stress") == 1), F.col("observed")))
        tot = F.sum(F.when(here, F.col("observed")))
        return F.try_divide(low.cast("double"), tot.cast("double"))

    extra = [rate(0).alias("low_rate_no_access"), rate(1).alias("low_rate_access")]
    test = chi_square(exp, "access_flag", "low_stress", by, correction, extra=extra)
    out = test.select(*by, "n", "low_rate_no_access", "low_rate_access", "chi_square", "p_value", "dof", "cramers_v")
    return out.filter(F.col("n") > 0)


# ---------------------------------------------------------------- named queries

def remote_survey_encoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return encode(read_remote(spark, base_dir)).select(
        "response_id", "stress_level", "access_flag", "company_support", "work_life_balance",
        "Region", "Job_Role", "Work_Location",
    )


def access_value_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_remote(spark, base_dir)
    counts = raw.groupBy(F.col(ACCESS_RAW).alias("raw_value")).agg(F.count(F.lit(1)).alias("n"))
    flag = normalize_flag(null_missing(F.col("raw_value")))
    return counts.select("raw_value", flag.alias("access_flag"), "n").orderBy(F.desc("n"), F.asc_nulls_first("raw_value"))


def stress_scale_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    return detect_scale(level_counts(encode(read_remote(spark, base_dir))), "stress_level")


def low_stress(encoded: DataFrame) -> F.Column:
    """1 where stress is low on the scale that all encoded answers show, else 0."""
    scale = detect_scale(level_counts(encoded), "stress_level")
    return low_flag(clamp(F.col("stress_level").cast("double"), lo=0.0), scale.select("is_ordinal").scalar())


def low_stress_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    enc = encode(read_remote(spark, base_dir))
    return enc.select("response_id", "stress_level", "access_flag", low_stress(enc).alias("low_stress"))


def access_low_stress_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return access_cells(read_remote(spark, base_dir)).select("access_flag", "low_stress", "observed")


def low_stress_rates_by_access(spark: SparkSession, base_dir: str) -> DataFrame:
    r = rates(access_cells(read_remote(spark, base_dir)))
    return r.orderBy("access_flag").select("access_group", "not_low", "low", "total", "low_rate")


def _expected(spark: SparkSession, base_dir: str) -> DataFrame:
    e = expected_counts(access_cells(read_remote(spark, base_dir)), "access_flag", "low_stress")
    return e.withColumn("access_group", access_group(F.col("access_flag")))


def access_expected_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _expected(spark, base_dir).select("access_group", "low_stress", "observed", "row_total", "col_total", "expected")


def access_cell_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return cell_residuals(_expected(spark, base_dir)).select("access_group", "low_stress", "residual")


def access_cell_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return cell_residuals(_expected(spark, base_dir)).select("access_group", "low_stress", "contribution")


def access_chi_square_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return chi_square(_expected(spark, base_dir), "access_flag", "low_stress", correction=True)


def access_chi_square_pearson(spark: SparkSession, base_dir: str) -> DataFrame:
    return chi_square(_expected(spark, base_dir), "access_flag", "low_stress", correction=False)


def low_stress_wilson_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return wilson_table(rates(access_cells(read_remote(spark, base_dir))))


def low_stress_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    return composition_table(rates(access_cells(read_remote(spark, base_dir))))


def association_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return grouped_association(read_remote(spark, base_dir), ("Region",))


def association_by_role_and_location(spark: SparkSession, base_dir: str) -> DataFrame:
    return grouped_association(read_remote(spark, base_dir), ("Job_Role", "Work_Location"))
