"""Numeric helpers: half-to-even rounding, safe percentages and the chi-square tail."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str, digits: int = 1) -> Column:
    """Round half to even (banker's rounding): 6.25 gives 6.2."""
    return F.bround(_col(c), digits)


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole as a double; NULL when whole is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def chi2_upper_tail(stat: float, dof: int) -> float:
    """Upper-tail probability of the chi-square distribution, Q(dof/2, stat/2).

    Uses the exact recurrence for integer and half-integer shape:
    Q(a+1, x) = Q(a, x) + x^a e^-x / Gamma(a+1), from Q(1/2, x) = erfc(sqrt x) or
    Q(1, x) = e^-x. Terms are formed in log space so large statistics do not overflow.
    """
    if stat is None or dof is None or (isinstance(stat, float) and math.isnan(stat)):
        return float("nan")
    if dof <= 0:
        return 1.0
    x = max(float(stat), 0.0) / 2.0
    if dof % 2 == 1:
        a, q = 0.5, math.erfc(math.sqrt(x))
    else:
        a, q = 1.0, math.exp(-x)
    target = dof / 2.0
    while a < target - 1e-9:
        if x > 0:
            q += math.exp(a * math.log(x) - x - math.lgamma(a + 1.0))
        a += 1.0
    return min(max(q, 0.0), 1.0)


@F.pandas_udf(DoubleType())
def chi2_pvalue_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised batch wrapper of ``chi2_upper_tail`` (runs on aggregated rows only)."""
    out = np.full(len(stat), np.nan)
    for i, (s, d) in enumerate(zip(stat.to_numpy(), dof.to_numpy())):
        if s is not None and d is not None and not (pd.isna(s) or pd.isna(d)):
            out[i] = chi2_upper_tail(float(s), int(d))
    return pd.Series(out)


def chi2_pvalue(stat: Column | str, dof: Column | str) -> Column:
    """Column form of the chi-square upper tail; NULL when the statistic is NULL."""
    stat, dof = _col(stat), _col(dof)
    return F.when(stat.isNotNull() & dof.isNotNull(), chi2_pvalue_udf(stat.cast("double"), dof.cast("int")))
