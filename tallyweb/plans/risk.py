"""How closely current employees resemble those who resigned, by stress and satisfaction.

Employees enter the model only through their scores, so they are first counted by them. Each step of
the fit is one aggregate over these counts, which gives the driver nine sums.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyweb.functions.cleaning import clamp, coerce_numeric, fold_label, null_missing
from tallyweb.plans.attrition import FOCUS_REASON, REASON, SATISFACTION, SCORE_RANGE, STRESS
from tallyweb.session import stored
from tallyweb.sources.tables import read_table

STEPS = 50
# A fitted log-odds beyond this anywhere in the data means that the two groups can be told apart
# without error, where no maximum exists.
LARGEST = 30.0


def leavers_and_stayers(exits: DataFrame) -> DataFrame:
    """``employee_id``, both scores and ``left``: 1 for those who resigned, 0 for those still employed.

    Employees who left for another reason or lack a score are left out; a repeated row counts once.
    """
    score = {c: clamp(coerce_numeric(null_missing(c)), *SCORE_RANGE) for c in (STRESS, SATISFACTION)}
    reason = null_missing(REASON)
    left = F.when(fold_label(reason) == FOCUS_REASON, 1).when(reason.isNull() & F.col("exit_recorded_at").isNull(), 0)
    rows = exits.dropDuplicates(["employee_id"]).select("employee_id", score[STRESS].alias("stress"), score[SATISFACTION].alias("satisfaction"), left.alias("left"))
    return rows.where("stress is not null and satisfaction is not null and left is not null")


def fit(cells: DataFrame) -> np.ndarray | None:
    """Intercept and weights of both scores at the maximum of the likelihood; None where there is no single one.

    ``cells`` has both scores and the numbers ``leavers`` and ``stayers`` with them. Newton's method,
    on scores moved to their mean, which keeps the steps well conditioned.
    """
    n = F.col("leavers") + F.col("stayers")
    total, leavers, *mean = cells.agg(F.sum(n), F.sum("leavers"), *(F.sum(n * F.col(c)) / F.sum(n) for c in ("stress", "satisfaction"))).first()
    if not total or leavers in (0, total):
        return None
    x = [F.lit(1.0), F.col("stress") - mean[0], F.col("satisfaction") - mean[1]]
    weights = np.array([np.log(leavers / (total - leavers)), 0.0, 0.0])
    for _ in range(STEPS):
        odds = sum((float(w) * c for w, c in zip(weights, x)), F.lit(0.0))
        p = 1 / (1 + F.exp(-odds))
        slope = [F.sum((F.col("leavers") - n * p) * c) for c in x]
        bend = [F.sum(n * p * (1 - p) * x[i] * x[j]) for i in range(3) for j in range(i, 3)]
        *sums, largest = cells.agg(*slope, *bend, F.max(F.abs(odds))).first()
        hessian = np.zeros((3, 3))
        hessian[np.triu_indices(3)] = sums[3:]
        hessian += np.triu(hessian, 1).T
        if largest > LARGEST or np.linalg.cond(hessian) > 1e12:
            return None
        step = np.linalg.solve(hessian, sums[:3])
        weights = weights + step
        if np.abs(step).max() < 1e-10:
            return np.array([weights[0] - weights[1] * mean[0] - weights[2] * mean[1], *weights[1:]])
    return None


def resignation_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The modelled risk of each current employee, and how well it tells leavers from stayers (AUC)."""
    people = stored(leavers_and_stayers(read_table(spark, base_dir, "attrition_survey")), "resignation-risk")
    cells = people.groupBy("stress", "satisfaction").agg(F.sum("left").alias("leavers"), F.sum(1 - F.col("left")).alias("stayers"))
    cells = stored(cells, "resignation-risk")
    weights = fit(cells)
    stayers = people.where("left = 0")
    if weights is None:
        return stayers.select("employee_id", F.lit(None).cast("double").alias("risk"), F.lit(None).cast("double").alias("auc"))
    risk = 1 / (1 + F.exp(-(float(weights[0]) + float(weights[1]) * F.col("stress") + float(weights[2]) * F.col("satisfaction"))))
    by_risk = cells.groupBy(risk.alias("risk")).agg(F.sum("leavers").alias("leavers"), F.sum("stayers").alias("stayers"))
    # Stayers below each risk; the window runs over the distinct risks, not over people.
    below = F.sum("stayers").over(Window.orderBy("risk")) - F.col("stayers")
    won = by_risk.select("leavers", "stayers", below.alias("below")).agg(
        F.sum(F.col("leavers") * (F.col("below") + F.col("stayers") / 2)) / (F.sum("leavers").cast("double") * F.sum("stayers"))).first()[0]
    return stayers.select("employee_id", risk.alias("risk"), F.lit(won).alias("auc"))
