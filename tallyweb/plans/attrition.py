"""Study A: exit records - cleaning, summary by reason, resignation quadrants and trend.

The raw extract is read once per job. Cleaning is a narrow projection (regex guard,
``try_cast``, clamp), every summary is a single partially-aggregated group-by, and the
trend line is computed with Spark's ``regr_*`` aggregates, so the work is one scan plus
one small shuffle whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweb.functions.cleaning import MISSING_TOKENS, coerce_numeric, fold_label, null_missing, strip_unicode
from tallyweb.functions.numeric import percent, round_even
from tallyweb.operators.stats import group_summary, linear_fit, share_of_total, trend_points, value_counts
from tallyweb.sources.tables import read_table

SATISFACTION = "JobSatisfactionScore"
STRESS = "StressLevelScore"
REASON = "ReasonForLeaving"
FOCUS_REASON = "resignation"
STRESS_THRESHOLD = 5.0
SATISFACTION_THRESHOLD = 3.0
SCORE_RANGE = (0.0, 10.0)

# Quadrant names; a score equal to its threshold counts as High.
LOW_STRESS, HIGH_STRESS = "Low Stress", "High Stress"
LOW_SATISFACTION, HIGH_SATISFACTION = "Low Satisfaction", "High Satisfaction"


def read_attrition(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "attrition_survey")


def _nulled(raw: DataFrame) -> DataFrame:
    return raw.withColumns({c: null_missing(F.col(c).cast("string"), MISSING_TOKENS)
                            for c in (REASON, SATISFACTION, STRESS)})


def clean(raw: DataFrame, *extra: str) -> DataFrame:
    """Rows with a reason and two valid scores; scores parsed and clamped to [0, 10].

    Keeps employee_id, the raw Department, the raw reason and the two scores as
    doubles, and the ``extra`` columns as they are. Repeated input rows stay. Parsing and clamping are separate projections so
    each score is parsed once per row (clamping refers to the parsed value several times).
    """
    lo, hi = SCORE_RANGE
    parsed = _nulled(raw).select(
        "employee_id", "Department", REASON,
        coerce_numeric(SATISFACTION).alias(SATISFACTION), coerce_numeric(STRESS).alias(STRESS), *extra,
    )
    kept = parsed.filter(F.col(REASON).isNotNull() & F.col(SATISFACTION).isNotNull() & F.col(STRESS).isNotNull())
    return kept.select(
        "employee_id", "Department", REASON,
        F.least(F.greatest(F.col(SATISFACTION), F.lit(lo)), F.lit(hi)).alias(SATISFACTION),
        F.least(F.greatest(F.col(STRESS), F.lit(lo)), F.lit(hi)).alias(STRESS), *extra,
    )


def rejected(raw: DataFrame) -> DataFrame:
    """Rows the cleaning drops, with the first failing rule as ``reject_reason``."""
    reason_n = null_missing(F.col(REASON))
    sat_n, str_n = null_missing(F.col(SATISFACTION)), null_missing(F.col(STRESS))
    reason = (
        F.when(reason_n.isNull(), "missing_reason")
        .when(sat_n.isNull(), "missing_satisfaction")
        .when(coerce_numeric(sat_n).isNull(), "invalid_satisfaction")
        .when(str_n.isNull(), "missing_stress")
        .when(coerce_numeric(str_n).isNull(), "invalid_stress")
    )
    return (
        raw.select("employee_id", REASON, SATISFACTION, STRESS, reason.alias("reject_reason"))
        .filter(F.col("reject_reason").isNotNull())
    )


def quadrant(stress: F.Column, satisfaction: F.Column,
             s_thr: float = STRESS_THRESHOLD, j_thr: float = SATISFACTION_THRESHOLD) -> F.Column:
    """Quadrant label "<stress>, <satisfaction>"; NULL in gives NULL out."""
    s = F.when(stress < s_thr, LOW_STRESS).when(stress >= s_thr, HIGH_STRESS)
    j = F.when(satisfaction < j_thr, LOW_SATISFACTION).when(satisfaction >= j_thr, HIGH_SATISFACTION)
    return F.when(s.isNotNull() & j.isNotNull(), F.concat(s, F.lit(", "), j))


def resignations(cleaned: DataFrame, focus: str = FOCUS_REASON) -> DataFrame:
    """Clean rows whose reason, trimmed of Unicode white space and lower-cased, is ``focus``."""
    return cleaned.filter(fold_label(REASON) == F.lit(focus.lower())).withColumn(REASON, strip_unicode(REASON))


def labelled(resig: DataFrame) -> DataFrame:
    return resig.withColumn("Quadrant", quadrant(F.col(STRESS), F.col(SATISFACTION)))


def summary_by_reason(cleaned: DataFrame) -> DataFrame:
    return group_summary(cleaned, [REASON], {"avg_stress": STRESS, "avg_satisfaction": SATISFACTION})


def quadrant_shares(lab: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    counts = value_counts(lab, "Quadrant", by=by, count_col="Count")
    return share_of_total(counts, "Count", by=by, out="Percentage", digits=1)


def trend_fit(resig: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return linear_fit(resig, x=STRESS, y=SATISFACTION, by=by)


def label_variants(cleaned: DataFrame) -> DataFrame:
    """Raw reason spellings with their folded label and how many spellings share it."""
    per_raw = cleaned.groupBy(REASON).agg(F.count(F.lit(1)).alias("n"))
    per_raw = per_raw.select(fold_label(REASON).alias("normalized_reason"), F.col(REASON).alias("raw_value"), "n")
    variants = per_raw.groupBy("normalized_reason").agg(F.count(F.lit(1)).alias("n_variants"))
    return per_raw.join(variants, "normalized_reason").select("normalized_reason", "raw_value", "n", "n_variants")


# ---------------------------------------------------------------- named queries

def attrition_clean_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean(read_attrition(spark, base_dir)).drop("Department")


def attrition_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejected(read_attrition(spark, base_dir))


def attrition_summary_by_reason(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary_by_reason(clean(read_attrition(spark, base_dir)))


def resignation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    r = resignations(clean(read_attrition(spark, base_dir)))
    return r.select("employee_id", REASON, STRESS, SATISFACTION)


def resignation_quadrant_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = labelled(resignations(clean(read_attrition(spark, base_dir))))
    return lab.select("employee_id", STRESS, SATISFACTION, "Quadrant")


def resignation_quadrant_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = labelled(resignations(clean(read_attrition(spark, base_dir))))
    return quadrant_shares(lab).select("Quadrant", "Count", "Percentage")


def resignation_trend_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_fit(resignations(clean(read_attrition(spark, base_dir))))


def resignation_trend_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return trend_points(resignation_trend_fit(spark, base_dir))


def quadrant_shares_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    lab = labelled(resignations(clean(read_attrition(spark, base_dir))))
    return quadrant_shares(lab, by=("Department",)).select("Department", "Quadrant", "Count", "Percentage")


def trend_fit_by_department(spark: SparkSession, base_dir: str) -> DataFrame:
    fit = trend_fit(resignations(clean(read_attrition(spark, base_dir))), by=("Department",))
    return fit.select("Department", "n", "slope", "intercept")


def reason_label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_variants(clean(read_attrition(spark, base_dir)))


def department_label_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Department spellings that fold to the same label once trimmed and lower-cased.

    Counts every row, repeated ones included; a missing department is no spelling.
    """
    raw = read_attrition(spark, base_dir).select(null_missing(F.col("Department")).alias("raw_value"))
    counts = raw.filter("raw_value is not null").groupBy("raw_value").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(fold_label("raw_value").alias("normalized_department"), "raw_value", "n").withColumn(
        "n_variants", F.count(F.lit(1)).over(Window.partitionBy("normalized_department")))


def exit_reason_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resignations per UTC month of the recorded exit and the share of each quadrant in them."""
    rows = labelled(resignations(clean(read_attrition(spark, base_dir), "exit_recorded_at")))
    days = F.floor(F.unix_seconds("exit_recorded_at") / 86400).cast("int")
    month = F.trunc(F.date_add(F.lit("1970-01-01").cast("date"), days), "month")
    counts = rows.groupBy(month.alias("exit_month"), "Quadrant").agg(F.count(F.lit(1)).alias("Count"))
    total = F.sum("Count").over(Window.partitionBy("exit_month"))
    return counts.select("exit_month", "Quadrant", total.alias("resignations"), "Count", round_even(percent(F.col("Count"), total)).alias("Percentage"))
