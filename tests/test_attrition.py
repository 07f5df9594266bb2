"""Study-A jobs against their DuckDB reference queries, plus fixture cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyweb.plans import attrition as A
from tallyweb.plans import attrition_sql as S
from tallyweb.sources.tables import read_table
from tests.compare import assert_same

CASES = [
    (A.attrition_clean_scores, S.ATTRITION_CLEAN_SCORES),
    (A.attrition_rejected_rows, S.ATTRITION_REJECTED_ROWS),
    (A.attrition_summary_by_reason, S.ATTRITION_SUMMARY_BY_REASON),
    (A.resignation_rows, S.RESIGNATION_ROWS),
    (A.resignation_quadrant_labels, S.RESIGNATION_QUADRANT_LABELS),
    (A.resignation_quadrant_shares, S.RESIGNATION_QUADRANT_SHARES),
    (A.resignation_trend_fit, S.RESIGNATION_TREND_FIT),
    (A.resignation_trend_points, S.RESIGNATION_TREND_POINTS),
    (A.quadrant_shares_by_department, S.QUADRANT_SHARES_BY_DEPARTMENT),
    (A.trend_fit_by_department, S.TREND_FIT_BY_DEPARTMENT),
    (A.reason_label_variants, S.REASON_LABEL_VARIANTS),
    (A.department_label_variants, S.DEPARTMENT_LABEL_VARIANTS),
    (A.exit_reason_monthly_trend, S.EXIT_REASON_MONTHLY_TREND),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf01, duck01, query, sql):
    assert_same(query(spark, sf01), duck01, sql)


def test_clean_plus_rejected_is_everything(spark, sf01):
    raw = A.read_attrition(spark, sf01).count()
    assert A.attrition_clean_scores(spark, sf01).count() + A.attrition_rejected_rows(spark, sf01).count() == raw


def test_fixture_extract(spark):
    # Made-up exit records mirroring the dirty forms the cleaning must handle.
    rows = [
        (1, "Resignation", "2", "7"), (2, "Resignation", "3", "5"), (3, " resignation ", "4", "2"),
        (4, "RESIGNATION", "1", "4.5"), (5, "Resignation", "12", "-1"), (6, "Resignation", "abc", "6"),
        (7, "Retirement", "5", "3"), (8, "Retirement", "4", None), (9, None, "3", "3"), (10, "None", "3", "3"),
    ]
    raw = spark.createDataFrame(rows, "employee_id long, ReasonForLeaving string, JobSatisfactionScore string, StressLevelScore string")
    raw = raw.withColumn("Department", F.lit("X"))
    clean = A.clean(raw)
    assert clean.count() == 6
    summ = {r.ReasonForLeaving: (r.avg_stress, r.avg_satisfaction, r["count"]) for r in A.summary_by_reason(clean).collect()}
    assert summ == {"Resignation": (4.0, 5.0, 3), " resignation ": (2.0, 4.0, 1), "RESIGNATION": (4.5, 1.0, 1), "Retirement": (3.0, 5.0, 1)}
    lab = A.labelled(A.resignations(clean))
    shares = {r.Quadrant: (r.Count, r.Percentage) for r in A.quadrant_shares(lab).collect()}
    assert shares["Low Stress, High Satisfaction"] == (2, 40.0)
    assert sorted(shares.values()) == [(1, 20.0), (1, 20.0), (1, 20.0), (2, 40.0)]
    fit = A.trend_fit(A.resignations(clean)).first()
    assert fit.slope == pytest.approx(-1.090604, abs=1e-6)
    assert fit.intercept == pytest.approx(8.035235, abs=1e-6)
    assert (fit.x_min, fit.x_max) == (0.0, 7.0)


def test_score_parsing(spark):
    from tallyweb.functions.cleaning import clamp, coerce_numeric

    texts = [" 7 ", "1e1", "12", "-1", ".5", "abc", "5,5", "1d", "0x3", "inf", "-Infinity", "\t6", "3.", "+4", " 8 "]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(clamp(coerce_numeric("s"), 0.0, 10.0).alias("v")).collect()]
    assert got == [7.0, 10.0, 10.0, 0.0, 0.5, None, None, None, None, 10.0, 0.0, 6.0, 3.0, 4.0, 8.0]


def test_trend_fit_degenerate(spark):
    one = spark.createDataFrame([(5.0, 1.0)], "StressLevelScore double, JobSatisfactionScore double")
    r = A.trend_fit(one).first()
    assert r.n == 1 and r.slope is None and r.intercept is None and r.x_min == 5.0
    const = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0)], "StressLevelScore double, JobSatisfactionScore double")
    assert A.trend_fit(const).first().slope is None
    empty = one.filter("false")
    r = A.trend_fit(empty).first()
    assert r.n == 0 and r.x_min is None


def test_job_skips_resignation_outputs_when_none(spark, tmp_path):
    import os

    from tallyweb.plans import jobs

    # Made-up extract without any resignation.
    rows = [(1, "Sales", "Retirement", "5", "3", None), (2, "Sales", "Layoff", "4", "6", None)]
    df = spark.createDataFrame(rows, "employee_id long, Department string, ReasonForLeaving string, "
                                     "JobSatisfactionScore string, StressLevelScore string, exit_recorded_at timestamp")
    base = str(tmp_path / "landed")
    df.write.parquet(f"{base}/attrition_survey.parquet")
    out = str(tmp_path / "out")
    shares = jobs.run_attrition(read_table(spark, base, "attrition_survey"), out)
    assert shares.count() == 0
    assert os.path.isdir(f"{out}/summary_by_reason")
    assert not os.path.exists(f"{out}/quadrant_shares") and not os.path.exists(f"{out}/trend_points")
