"""Risk scores against a plain fit over single employees."""

from __future__ import annotations

import numpy as np
import pytest

from tallyweb.plans import risk
from tallyweb.sources.tables import read_table


def plain_fit(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(3)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return 1 / (1 + np.exp(-x @ w))


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_risks_and_auc(spark, sf01, tables):
    folder = sf01.replace("sf0.01", tables)
    people = risk.leavers_and_stayers(read_table(spark, folder, "attrition_survey")).toPandas()
    y = people.left.to_numpy(float)
    p = plain_fit(people[["stress", "satisfaction"]].to_numpy(float), y)
    gap = p[y == 1][:, None] - p[y == 0][None, :]
    auc = ((gap > 1e-12) + 0.5 * (abs(gap) <= 1e-12)).mean()
    got = {r.employee_id: (r.risk, r.auc) for r in risk.resignation_risk_scores(spark, folder).collect()}
    assert set(got) == set(people.employee_id[y == 0]) and p.sum() == pytest.approx(y.sum())
    for employee, want in zip(people.employee_id[y == 0], p[y == 0]):
        assert got[employee] == (pytest.approx(want, rel=1e-6), pytest.approx(auc, rel=1e-9))


@pytest.mark.parametrize("cells", [
    [(1.0, 1.0, 0, 5), (9.0, 2.0, 5, 0), (8.0, 7.0, 3, 0)],  # told apart without error
    [(1.0, 1.0, 2, 5), (2.0, 2.0, 5, 1), (3.0, 3.0, 3, 3)],  # on a line, so the weights are not unique
    [(1.0, 1.0, 0, 5)], []])
def test_no_single_maximum(spark, cells):
    assert risk.fit(spark.createDataFrame(cells, "stress double, satisfaction double, leavers long, stayers long")) is None
