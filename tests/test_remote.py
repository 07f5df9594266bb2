"""Study-B jobs against their DuckDB reference queries, plus fixture cases."""

from __future__ import annotations

import pytest

from tallyweb.operators import stats
from tallyweb.plans import remote as R
from tallyweb.plans import remote_sql as S
from tests.compare import assert_same

CASES = [
    (R.remote_survey_encoded, S.REMOTE_SURVEY_ENCODED),
    (R.access_value_audit, S.ACCESS_VALUE_AUDIT),
    (R.stress_scale_detection, S.STRESS_SCALE_DETECTION),
    (R.low_stress_flags, S.LOW_STRESS_FLAGS),
    (R.access_low_stress_cells, S.ACCESS_LOW_STRESS_CELLS),
    (R.low_stress_rates_by_access, S.LOW_STRESS_RATES_BY_ACCESS),
    (R.access_expected_counts, S.ACCESS_EXPECTED_COUNTS),
    (R.access_cell_residuals, S.ACCESS_CELL_RESIDUALS),
    (R.access_cell_contributions, S.ACCESS_CELL_CONTRIBUTIONS),
    (R.access_chi_square_test, S.ACCESS_CHI_SQUARE_TEST),
    (R.access_chi_square_pearson, S.ACCESS_CHI_SQUARE_PEARSON),
    (R.low_stress_wilson_intervals, S.LOW_STRESS_WILSON_INTERVALS),
    (R.low_stress_composition, S.LOW_STRESS_COMPOSITION),
    (R.association_by_region, S.ASSOCIATION_BY_REGION),
    (R.association_by_role_and_location, S.ASSOCIATION_BY_ROLE_AND_LOCATION),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf01, duck01, query, sql):
    assert_same(query(spark, sf01), duck01, sql)


def _fixture(spark):
    # Made-up survey answers: 10 + 30 + 20 + 20 usable rows and three that must drop out.
    rows = ([("Low", "No")] * 10 + [("High", "not available")] * 30 + [("Low", " YES ")] * 20
            + [("Medium", "provided")] * 20 + [("low", "Yes"), ("Low", "maybe"), ("Low", "None")])
    data = [(i, s, a, None, None, "R", "J", "W") for i, (s, a) in enumerate(rows)]
    return spark.createDataFrame(
        data,
        "response_id long, Stress_Level string, Access_to_Mental_Health_Resources string, "
        "Company_Support_for_Remote_Work string, Work_Life_Balance_Rating string, Region string, "
        "Job_Role string, Work_Location string",
    )


def test_fixture_association(spark):
    cells = R.access_cells(_fixture(spark))
    obs = {(r.access_flag, r.low_stress): r.observed for r in cells.collect()}
    assert obs == {(0, 0): 30, (0, 1): 10, (1, 0): 20, (1, 1): 20}
    exp = stats.expected_counts(cells, "access_flag", "low_stress")
    yates = stats.chi_square(exp, "access_flag", "low_stress", correction=True).first()
    assert yates.chi_square == pytest.approx(4.32, abs=1e-6)
    assert yates.p_value == pytest.approx(0.037667, abs=1e-6)
    assert yates.cramers_v == pytest.approx(0.232379, abs=1e-6)
    assert yates.dof == 1 and yates.n == 80
    pearson = stats.chi_square(exp, "access_flag", "low_stress", correction=False).first()
    assert pearson.chi_square == pytest.approx(5.333333, abs=1e-6)
    assert pearson.p_value == pytest.approx(0.020921, abs=1e-6)
    res = {(r.access_flag, r.low_stress): r.residual for r in stats.cell_residuals(exp).collect()}
    assert res[(0, 0)] == pytest.approx(1.0) and res[(0, 1)] == pytest.approx(-1.290994, abs=1e-6)
    w = {r.access_group: r for r in R.wilson_table(R.rates(cells)).collect()}
    assert w["No Access"].ci_low == pytest.approx(0.141870, abs=1e-6)
    assert w["Access"].ci_high == pytest.approx(0.648007, abs=1e-6)


def test_wilson_edges(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(0, 10), (10, 10), (0, 0)], "k long, n long")
    got = df.select(stats.wilson_interval(F.col("k"), F.col("n")).alias("ci")).collect()
    assert got[0].ci.lo == pytest.approx(0.0, abs=1e-12) and got[0].ci.hi == pytest.approx(0.277540, abs=1e-6)
    assert got[1].ci.lo == pytest.approx(0.722460, abs=1e-6) and got[1].ci.hi == pytest.approx(1.0)
    assert got[2].ci is None


@pytest.mark.parametrize("values,ordinal,flags", [
    ([1, 2, 3], True, [1, 0, 0]),
    ([0, 1, 2], True, [0, 1, 0]),
    ([-2, 1], True, [0, 1]),
    ([0, 1, 2, 3, 4, 5], False, [1, 1, 1, 1, 0, 0]),
    ([1, 2.5, 7], False, [1, 1, 0]),
])
def test_scale_detection(spark, values, ordinal, flags):
    from pyspark.sql import functions as F

    from tallyweb.functions.cleaning import clamp

    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, v double")
    df = df.withColumn("v", clamp(F.col("v"), lo=0.0))
    sc = stats.detect_scale(df, "v").first()
    assert sc.is_ordinal is ordinal
    got = df.select("i", stats.low_flag(F.col("v"), F.lit(sc.is_ordinal)).alias("f")).orderBy("i").collect()
    assert [r.f for r in got] == flags


def test_chi_square_pvalue_series():
    from tallyweb.functions.numeric import chi2_upper_tail

    assert chi2_upper_tail(4.32, 1) == pytest.approx(0.037667, abs=1e-6)
    assert chi2_upper_tail(0.0, 3) == pytest.approx(1.0)
    assert chi2_upper_tail(5.991464547, 2) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(7.814727903, 3) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(3.0, 0) == 1.0


def test_zero_expected_count_nulls_the_test(spark):
    # Made-up answers where nobody is low stress: the low-stress column is all zeros.
    rows = [(i, "High", "Yes" if i % 2 else "No", None, None, "R", "J", "W") for i in range(10)]
    raw = spark.createDataFrame(
        rows,
        "response_id long, Stress_Level string, Access_to_Mental_Health_Resources string, "
        "Company_Support_for_Remote_Work string, Work_Life_Balance_Rating string, Region string, "
        "Job_Role string, Work_Location string",
    )
    cells = R.access_cells(raw)
    assert cells.count() == 4
    exp = stats.expected_counts(cells, "access_flag", "low_stress")
    t = stats.chi_square(exp, "access_flag", "low_stress").first()
    assert t.chi_square is None and t.p_value is None and t.cramers_v is None and t.dof == 1 and t.n == 10
    by = R.grouped_association(raw, ("Region",)).first()
    assert by.chi_square is None and by.low_rate_access == 0.0
