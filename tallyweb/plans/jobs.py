"""The end-to-end jobs: each reads its raw tables, writes every report table to an
output folder and returns its headline table.

Library forms take the output folder, and for the surveys the table itself, so a CSV extract
read with ``read_csv`` serves as well as a landed table. Query forms read the landed tables and
write into a fresh folder under the cluster's checkpoint root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweb.functions.cleaning import fold_label, null_missing
from tallyweb.operators import graph as G
from tallyweb.operators.relational import select_present
from tallyweb.operators.stats import (
    cell_residuals,
    chi_square,
    contingency,
    expected_counts,
    group_rates,
    trend_points,
    wilson_interval,
)
from tallyweb.plans import attrition as A
from tallyweb.plans import collaboration as C
from tallyweb.plans import remote as R
from tallyweb.plans.exports import export_graph
from tallyweb.plans.network import Network
from tallyweb.session import checkpoint_root, fresh_run_dir
from tallyweb.sources.sinks import read_csv_folder, write_csv
from tallyweb.sources.tables import read_table


def run_attrition(raw: DataFrame, out_dir: str, reason: str = A.REASON, satisfaction: str = A.SATISFACTION,
                  stress: str = A.STRESS, focus: str = A.FOCUS_REASON) -> DataFrame:
    """Summary by reason; quadrant shares and trend of the rows whose reason is ``focus``, if there are any.

    ``reason`` and the two scores name columns of ``raw``. Only the small report tables are stored;
    each is one pass over these columns.
    """
    checkpoint_root(raw.sparkSession)
    answers = select_present(raw, (reason, satisfaction, stress)).withColumnsRenamed({reason: A.REASON, satisfaction: A.SATISFACTION, stress: A.STRESS})
    cleaned = A.clean(answers.withColumns({c: F.lit(None) for c in ("employee_id", "Department")}))
    write_csv(A.summary_by_reason(cleaned), f"{out_dir}/summary_by_reason")
    focused = A.resignations(cleaned, focus)
    shares = A.quadrant_shares(A.labelled(focused)).select("Quadrant", "Count", "Percentage").checkpoint(eager=True)
    if not shares.isEmpty():
        write_csv(shares, f"{out_dir}/quadrant_shares")
        fit = A.trend_fit(focused).checkpoint(eager=True)
        write_csv(fit, f"{out_dir}/trend_fit")
        write_csv(trend_points(fit), f"{out_dir}/trend_points")
    return shares


def attrition_quadrant_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_attrition(read_table(spark, base_dir, "attrition_survey"), fresh_run_dir(spark, "attrition_quadrant_analysis"))


def write_association(cells: DataFrame, exposure: str, outcome: str, out_dir: str) -> DataFrame:
    """Write observed and expected counts, residuals and contributions of a contingency table; return its test."""
    expected = expected_counts(cells, exposure, outcome)
    residuals = cell_residuals(expected)
    label = R.access_group(F.col(exposure)).alias("access_group") if exposure == "access_flag" else F.col(exposure)
    for name, col in (("observed", "observed"), ("expected", "expected"), ("residuals", "residual"), ("contributions", "contribution")):
        write_csv(residuals.select(label, outcome, col), f"{out_dir}/{name}")
    test = chi_square(expected, exposure, outcome, correction=True)
    write_csv(test, f"{out_dir}/chi_square_test")
    return test


def run_association(answers: DataFrame, exposure: str, outcome: str, out_dir: str) -> DataFrame:
    """Is ``outcome`` low as often in every group of ``exposure``?

    Both name columns of ``answers``; rows without a value in either are left out. The outcome holds
    numbers: on a scale of up to five whole levels from 0 to 5 low means 1, otherwise up to 3. The result
    has a row for each group: ``low`` of ``total`` answers, ``low_rate`` with its 95% Wilson interval, and the
    chi-square test of the whole table.
    """
    checkpoint_root(answers.sparkSession)
    levels = answers.where(F.col(outcome).isNotNull()).groupBy(exposure, F.col(outcome).cast("double").alias("stress_level")).agg(F.count(F.lit(1)).alias("w"))
    cells = contingency(R.flag_levels(levels), exposure, "low_stress", col_domain=[0, 1], weight="w").withColumnRenamed("low_stress", "low")
    cells = cells.checkpoint(eager=True)
    test = write_association(cells, exposure, "low", out_dir)
    rates = group_rates(cells, exposure, "low").select(exposure, "low", "total", "low_rate", wilson_interval(F.col("low"), F.col("total")).alias("ci"))
    rates = rates.select(exposure, "low", "total", "low_rate", F.col("ci.lo").alias("ci_low"), F.col("ci.hi").alias("ci_high"))
    write_csv(rates, f"{out_dir}/rates")
    kinds = dict(test.drop("n").dtypes)
    result = test.first()  # one row
    return rates.withColumns({name: F.lit(result[name]).cast(kind) for name, kind in kinds.items()})


def run_remote(raw: DataFrame, out_dir: str) -> DataFrame:
    """Low stress by access to resources: rates, contingency tables, Wilson intervals, composition and test."""
    checkpoint_root(raw.sparkSession)
    cells = R.access_cells(select_present(raw, R.ANSWERS)).checkpoint(eager=True)
    rates = R.rates(cells)
    write_csv(rates.orderBy("access_flag").select("access_group", "not_low", "low", "total", "low_rate"),
              f"{out_dir}/rates_by_access")
    write_csv(R.wilson_table(rates), f"{out_dir}/wilson_intervals")
    write_csv(R.composition_table(rates), f"{out_dir}/composition")
    return write_association(cells, "access_flag", "low_stress", out_dir)


def exit_stress_association_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do employees who resign report low stress as often as others who leave?"""
    cleaned = A.clean(read_table(spark, base_dir, "attrition_survey"))
    resigned = (fold_label(A.REASON) == A.FOCUS_REASON).cast("int").alias("resigned")
    report = run_association(cleaned.select(resigned, A.STRESS), "resigned", A.STRESS, fresh_run_dir(spark, "exit_stress_association_analysis"))
    return report.select("resigned", "low", "total", "low_rate", "ci_low", "ci_high", "chi_square", "p_value", "dof", "cramers_v")


RATINGS = ("company_support", "work_life_balance")
FACTORS = ("access_flag", *RATINGS, "Region", "Job_Role", "Work_Location")


def rank_factors(answers: DataFrame, factors: Sequence[str], outcome: str, out_dir: str) -> DataFrame:
    """How closely each of the columns ``factors`` goes with ``outcome``, which is 0 or 1; closest first.

    All tables come from one pass: answers are counted by factor, value and outcome.
    """
    checkpoint_root(answers.sparkSession)
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("attribute"), F.col(f).cast("string").alias("value")) for f in factors]))
    cells = contingency(answers.select(values.alias("v"), outcome).select("v.*", outcome), "value", outcome, by=("attribute",), col_domain=[0, 1])
    cells = cells.checkpoint(eager=True)
    write_csv(cells, f"{out_dir}/observed")
    tests = chi_square(expected_counts(cells, "value", outcome, ("attribute",)), "value", outcome, ("attribute",))
    counts = cells.groupBy("attribute").agg(F.count_distinct("value").alias("n_values"))
    every = answers.sparkSession.createDataFrame([(f,) for f in factors], "attribute string")
    out = every.join(tests.join(counts, "attribute"), "attribute", "left").fillna(0, ["n", "n_values"])
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last(F.round("cramers_v", 9)), "attribute"))  # a row a factor
    return out.select(rank.alias("rank"), "attribute", "n", "n_values", "chi_square", "dof", "p_value", "cramers_v")


def low_stress_factor_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which answer of the remote-work survey goes most closely with low stress."""
    encoded = R.encode(R.read_remote(spark, base_dir))
    rated = {c: F.when(F.col(c).isin(1.0, 2.0, 3.0, 4.0, 5.0), F.col(c)) for c in RATINGS}
    named = {c: null_missing(c) for c in ("Region", "Job_Role", "Work_Location")}
    answers = encoded.withColumns(rated | named).withColumn("low_stress", R.low_stress(encoded))
    return rank_factors(answers, FACTORS, "low_stress", fresh_run_dir(spark, "low_stress_factor_ranking"))


def run_studies(exits: DataFrame, answers: DataFrame, out_dir: str) -> DataFrame:
    """Both survey studies in one job, from tables or CSV extracts.

    Returns their headline values in long form: study, label, measure and value. Each study also
    writes its own tables.
    """
    shares = run_attrition(exits, f"{out_dir}/exits")
    test = run_remote(answers, f"{out_dir}/answers")
    rates = read_csv_folder(exits.sparkSession, f"{out_dir}/answers/rates_by_access", "label string, not_low long, low long, total long, low_rate double")

    def long_form(df: DataFrame, study: str, label: Column, measures: Sequence[str]) -> DataFrame:
        cells = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
        return df.select(F.lit(study).alias("study"), label.alias("label"), cells.alias("c")).select("study", "label", "c.measure", "c.value")

    return long_form(shares, "A", F.col("Quadrant"), ("Count", "Percentage")).unionByName(
        long_form(rates, "B", F.col("label"), ("not_low", "low", "total", "low_rate"))).unionByName(
        long_form(test, "B", F.lit("test"), ("chi_square", "p_value", "dof", "n", "cramers_v")))


def remote_work_association_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_remote(read_table(spark, base_dir, "remote_survey"), fresh_run_dir(spark, "remote_work_association_analysis"))


def run_network(net: Network, out_dir: str) -> DataFrame:
    """Network: multi-credit tracks, centrality report, edge list, GraphML and summary."""
    write_csv(net.multi, f"{out_dir}/multi_credit_tracks")
    rep = C.report(net).checkpoint(eager=True)
    write_csv(rep.orderBy(F.desc(F.bround("betweenness", 9)), "artist_id"), f"{out_dir}/centrality")
    write_csv(net.sub_edges.select(F.col("src").alias("source"), F.col("dst").alias("target"), "weight"),
              f"{out_dir}/edges")
    export_graph(net, f"{out_dir}/graph.graphml")
    write_csv(G.graph_summary(net.sub_vertices, net.sub_edges), f"{out_dir}/summary")
    return rep.orderBy(F.desc(F.bround("betweenness", 9)), "artist_id")


def collaboration_network_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_network(Network(spark, base_dir), fresh_run_dir(spark, "collaboration_network_analysis"))
