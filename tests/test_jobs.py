"""Whole jobs: their results and files, from landed tables and from CSV extracts."""

from __future__ import annotations

import csv
import glob

import pytest

from tallyweb.plans import attrition, attrition_sql, jobs, jobs_sql, remote, remote_sql
from tallyweb.plans.collaboration import centrality_report
from tallyweb.plans.network import Network
from tallyweb.sources.sinks import read_csv_folder
from tallyweb.sources.tables import read_csv
from tests.compare import assert_same
from tests.conftest import duck_for


def written_rows(folder):
    rows = []
    for path in glob.glob(f"{folder}/*.csv"):
        with open(path, newline="") as f:
            rows += csv.DictReader(f)
    return rows


def test_attrition_job_from_csv_equals_the_landed_table(spark, sf01, duck01, tmp_path):
    duck01.sql("COPY (SELECT JobSatisfactionScore, StressLevelScore, ReasonForLeaving FROM attrition_survey) "
               f"TO '{tmp_path}/extract.csv' (HEADER)")
    out = jobs.run_attrition(read_csv(spark, f"{tmp_path}/extract.csv", numbers=True), f"{tmp_path}/out")
    assert_same(out, duck01, attrition_sql.RESIGNATION_QUADRANT_SHARES)
    assert_same(read_csv_folder(spark, f"{tmp_path}/out/quadrant_shares", out.schema), duck01,
                attrition_sql.RESIGNATION_QUADRANT_SHARES)
    reasons = attrition.attrition_summary_by_reason(spark, sf01).count()
    assert len(written_rows(f"{tmp_path}/out/summary_by_reason")) == reasons
    assert len(written_rows(f"{tmp_path}/out/trend_fit")) == 1


def test_remote_job_from_csv_equals_the_landed_table(spark, duck01, tmp_path):
    duck01.sql(f"COPY remote_survey TO '{tmp_path}/extract.csv' (HEADER)")
    out = jobs.run_remote(read_csv(spark, f"{tmp_path}/extract.csv", numbers=True), f"{tmp_path}/out")
    assert_same(out, duck01, remote_sql.ACCESS_CHI_SQUARE_TEST)
    want = {r[0]: r[1] for r in duck01.sql(
        f"SELECT access_group, low FROM ({remote_sql.LOW_STRESS_RATES_BY_ACCESS})").fetchall()}
    assert {r["access_group"]: int(r["low"]) for r in written_rows(f"{tmp_path}/out/rates_by_access")} == want
    for name in ("observed", "expected", "residuals", "contributions"):
        assert len(written_rows(f"{tmp_path}/out/{name}")) == 4


def test_numeric_stress_scale_and_absent_columns(spark, tmp_path):
    """Made-up answers on a scale from 0 to 10, where 3 and below is low."""
    answers = [("0.5", "1"), ("3", "1"), ("3.1", "0"), ("7", "0"), ("9", "1"), ("-2", "0"), ("", "1"), ("10", "")]
    (tmp_path / "scale.csv").write_text("Stress_Level,Access_to_Mental_Health_Resources\n"
                                        + "".join(f"{s},{a}\n" for s, a in answers))
    table = read_csv(spark, str(tmp_path / "scale.csv"), numbers=True)
    assert [kind for _, kind in table.dtypes] == ["double", "double"]
    cells = {(r.access_flag, r.low_stress): r.observed for r in remote.access_cells(table).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    assert remote.encode(table).where("company_support is not null").isEmpty()
    only_stress = jobs.run_remote(table.select("Stress_Level"), f"{tmp_path}/out")
    assert only_stress.first().n == 0


def test_network_job_files_and_whole_graph(spark, sf001, tmp_path):
    report = jobs.run_network(Network(spark, sf001), f"{tmp_path}/out").collect()
    assert [r.artist_id for r in report] == [r.artist_id for r in centrality_report(spark, sf001).collect()]
    assert len(written_rows(f"{tmp_path}/out/centrality")) == len(report)
    whole = Network(spark, sf001, keywords=None)
    assert whole.sub_vertices.count() == whole.vertices.count() > len(report)
    assert whole.sub_edges.count() == whole.kept_edges.count()
    assert len(written_rows(f"{tmp_path}/out/edges")) == Network(spark, sf001).sub_edges.count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(jobs.exit_stress_association_analysis, jobs_sql.EXIT_STRESS_ASSOCIATION),
                                       (jobs.low_stress_factor_ranking, jobs_sql.LOW_STRESS_FACTOR_RANKING)])
def test_association_jobs_match_reference(spark, sf01, query, sql, tables):
    folder = sf01.replace("sf0.01", tables)
    assert_same(query(spark, folder), duck_for(folder), sql)


def test_association_of_any_two_columns(spark, tmp_path):
    """Made-up answers on a scale of whole levels, where only 1 is low."""
    rows = [("a", 1)] * 30 + [("a", 2)] * 10 + [("b", 1)] * 12 + [("b", 5)] * 28 + [(None, 1), ("a", None)]
    out = {r.team: r for r in jobs.run_association(spark.createDataFrame(rows, "team string, mood int"), "team", "mood", f"{tmp_path}/out").collect()}
    assert [(out[t].low, out[t].total) for t in "ab"] == [(30, 40), (12, 40)]
    # By hand: 21 and 19 expected in each group, all 9 away from the observed counts.
    assert out["a"].chi_square == pytest.approx(2 * 8.5**2 / 21 + 2 * 8.5**2 / 19)
    assert {(r["team"], r["low"]): r["observed"] for r in written_rows(f"{tmp_path}/out/observed")} == {
        ("a", "0"): "10", ("a", "1"): "30", ("b", "0"): "28", ("b", "1"): "12"}
    never = jobs.run_association(spark.createDataFrame([("a", 4), ("b", 5)], "team string, mood int"), "team", "mood", f"{tmp_path}/never")
    assert [(r.low, r.chi_square, r.ci_low < 1e-9) for r in never.collect()] == [(0, None, True)] * 2


def test_attrition_job_takes_other_columns_and_another_reason(spark, tmp_path):
    # Made-up exit records.
    rows = [("Retired", "9", "2"), (" retired ", "1", "7"), ("Moved", "5", "5")]
    table = spark.createDataFrame(rows, "why string, pleasure string, strain string")
    out = jobs.run_attrition(table, f"{tmp_path}/out", "why", "pleasure", "strain", focus="retired").collect()
    assert {tuple(r) for r in out} == {("Low Stress, High Satisfaction", 1, 50.0), ("High Stress, Low Satisfaction", 1, 50.0)}


def test_factor_without_answers_is_ranked_last(spark, tmp_path):
    # Made-up answers to one of two questions.
    rows = [("x", None, 1)] * 5 + [("y", None, 0)] * 5
    out = jobs.rank_factors(spark.createDataFrame(rows, "a string, b string, low int"), ("b", "a"), "low", f"{tmp_path}/out").orderBy("rank").collect()
    assert [tuple(r)[:4] for r in out] == [(1, "a", 10, 2), (2, "b", 0, 0)]
    assert out[1].chi_square is None and out[1].dof is None
