"""P-values for the equity tests, applied with vectorised pandas UDFs to the few result rows.

The test statistics themselves (correlations, rank sums, tie counts) are Spark
aggregates; only the final tail probabilities run in Python, one value per test.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_TINY = 1e-300


def _beta_cf(a: float, b: float, x: float, max_iter: int = 500, eps: float = 1e-15) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz method)."""
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_cf(b, a, 1.0 - x) / b


def pearson_p_value(r: float, n: int) -> float:
    """Two-sided p-value of a Pearson correlation from Student's t with n - 2 degrees of freedom."""
    if r is None or n is None or n < 3 or not np.isfinite(r):
        return float("nan")
    if abs(r) >= 1.0:
        return 0.0
    df = n - 2.0
    return float(betainc(df / 2.0, 0.5, 1.0 - r * r))


def t_p_value(t: float, df: int) -> float:
    """Two-sided p-value of Student's t; nan for nan, 0 for an infinite t."""
    if not np.isfinite(t):
        return float("nan") if np.isnan(t) else 0.0
    return float(betainc(df / 2.0, 0.5, df / (df + t * t)))


def _u_counts(n1: int, n2: int) -> np.ndarray:
    """Number of arrangements giving each value of U for samples of sizes n1, n2 without ties."""
    small, large = (n1, n2) if n1 <= n2 else (n2, n1)
    prev = [np.ones(1) for _ in range(large + 1)]
    for i in range(1, small + 1):
        cur = [np.ones(1)]
        for j in range(1, large + 1):
            a = np.concatenate([np.zeros(j), prev[j]])
            b = cur[j - 1]
            size = max(len(a), len(b))
            cur.append(np.pad(a, (0, size - len(a))) + np.pad(b, (0, size - len(b))))
        prev = cur
    return prev[large]


def mann_whitney_p_value(u1: float, n1: int, n2: int, tie_term: float, exact_max: int = 8) -> float:
    """Two-sided Mann-Whitney p-value for U of the first sample.

    Exact when one sample has at most ``exact_max`` values and there are no ties;
    otherwise the normal approximation with tie and 0.5 continuity corrections.
    """
    if any(v is None for v in (u1, n1, n2)) or n1 <= 0 or n2 <= 0:
        return float("nan")
    n1, n2 = int(n1), int(n2)
    u_max = max(u1, n1 * n2 - u1)
    if min(n1, n2) <= exact_max and (tie_term or 0.0) == 0.0:
        counts = _u_counts(n1, n2)
        k = int(round(u_max))
        p = 2.0 * counts[k:].sum() / counts.sum()
        return float(min(1.0, p))
    n = n1 + n2
    mu = n1 * n2 / 2.0
    var = n1 * n2 / 12.0 * ((n + 1) - (tie_term or 0.0) / (n * (n - 1)))
    if var <= 0:
        return float("nan")
    z = (u_max - mu - 0.5) / math.sqrt(var)
    return float(min(1.0, math.erfc(z / math.sqrt(2.0))))


@F.pandas_udf(DoubleType())
def _pearson_p_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([
        pearson_p_value(float(a), int(b)) if pd.notna(a) and pd.notna(b) else float("nan") for a, b in zip(r, n)
    ])


@F.pandas_udf(DoubleType())
def _mann_whitney_udf(u1: pd.Series, n1: pd.Series, n2: pd.Series, ties: pd.Series) -> pd.Series:
    out = []
    for u, a, b, t in zip(u1, n1, n2, ties):
        if pd.isna(u) or pd.isna(a) or pd.isna(b):
            out.append(float("nan"))
        else:
            out.append(mann_whitney_p_value(float(u), int(a), int(b), float(t) if pd.notna(t) else 0.0))
    return pd.Series(out)


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def pearson_p(r: Column, n: Column) -> Column:
    """Column of two-sided Pearson p-values (null where undefined)."""
    return F.when(r.isNotNull() & (n >= 3), _nan_to_null(_pearson_p_udf(r, n.cast("long"))))


def mann_whitney_p(u1: Column, n1: Column, n2: Column, tie_term: Column) -> Column:
    """Column of two-sided Mann-Whitney p-values (null where U is null)."""
    return F.when(u1.isNotNull(), _nan_to_null(_mann_whitney_udf(u1, n1.cast("long"), n2.cast("long"), tie_term)))
