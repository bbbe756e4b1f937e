"""Equity operators on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

from transitlens.operators import equity

PROFILE = "service_score double, minority_pct double, median_income double, poverty_rate double"


def _routes(n: int) -> np.ndarray:
    random = np.random.default_rng(5)
    x = np.column_stack([random.random(n), 40_000 + 30_000 * random.random(n), random.random(n)])
    return np.column_stack([60 + 8 * x[:, 0] - 2e-4 * x[:, 1] + random.normal(0, 2, n), x])


def test_regression_equals_least_squares(spark):
    rows = _routes(40)
    table = spark.createDataFrame([*rows.tolist(), [None, 0.1, 1.0, 0.2]], PROFILE)
    found = {r["term"]: r for r in equity.equity_regression(table).collect()}
    design = np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    expected, rest, _, _ = np.linalg.lstsq(design, rows[:, 0], rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rest[0] / 36)
    for term, coefficient, error in zip(["intercept", "minority_pct", "median_income", "poverty_rate"], expected, errors):
        r = found[term]
        assert r["coefficient"] == pytest.approx(coefficient, rel=1e-6) and r["std_error"] == pytest.approx(error, rel=1e-6)
        assert r["n"] == 40 and r["significant"] == (r["p_value"] < 0.05)
    # The 5 % limit of Student's t with 36 degrees of freedom is 2.028.
    assert all(r["significant"] == (abs(r["t_value"]) > 2.028) for r in found.values())


@pytest.mark.parametrize("change", ["few", "constant", "dependent", "none"])
def test_regression_without_an_answer(spark, change):
    rows = _routes({"few": 4, "none": 0}.get(change, 20))
    if change == "constant":
        rows[:, 2] = 50_000
    if change == "dependent":
        rows[:, 3] = 2 * rows[:, 1] + 1
    found = equity.equity_regression(spark.createDataFrame(rows.tolist(), PROFILE)).collect()
    assert len(found) == 4
    assert all(r["coefficient"] is None and r["significant"] is None and r["n"] == len(rows) for r in found)


def test_correlations(spark):
    rows = [(float(i), float(i), float(-i), 1.0) for i in range(6)]
    table = spark.createDataFrame(rows, PROFILE)
    found = {r["demographic"]: r for r in equity.equity_correlations(table, measures=("service_score",)).collect()}
    assert found["minority_pct"]["r"] == 1.0 and found["minority_pct"]["direction"] == "positive"
    assert found["median_income"]["r"] == -1.0 and found["median_income"]["significant"]
    assert found["poverty_rate"]["r"] is None and found["poverty_rate"]["n"] == 6


def test_rank_test_without_overlap(spark):
    values = [("t", True, v) for v in (1.0, 2.0, 3.0)] + [("t", False, v) for v in (4.0, 5.0, 6.0)]
    sizes = spark.createDataFrame([("t", 3), ("absent", 2)], "test string, min_n int")
    found = {r["test"]: r for r in equity.rank_test(spark.createDataFrame(values, "test string, first boolean, value double"), sizes).collect()}
    assert found["t"]["u_statistic"] == 0.0 and found["t"]["p_value"] == pytest.approx(0.1) and not found["t"]["significant"]
    assert found["absent"]["n1"] == 0 and found["absent"]["p_value"] is None
