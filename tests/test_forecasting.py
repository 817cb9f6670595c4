"""Forecasting queries: SQL statements, a brute-force recursive forecast and model laws."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from basketry.operators.forecast import ridge_fit
from basketry.plans import forecasting
from tests.oracle import assert_same, duck

CASES = [
    (forecasting.weekly_history, forecasting.WEEKLY_HISTORY_SQL, ["stock_code", "week_start"]),
    (forecasting.lag_features, forecasting.LAG_FEATURES_SQL, ["stock_code", "week_start"]),
    (forecasting.forecast_backtest_mape, forecasting.FORECAST_BACKTEST_MAPE_SQL, ["stock_code"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, query, sql, key):
    root = request.getfixturevalue(scale)
    assert_same(query(spark, root), duck(root), sql, key)


def _naive(history, horizon=8):
    """Direct re-statement of the recursive seasonal naive rule."""
    weeks = [w for w, _ in history]
    values = [float(u) for _, u in history]
    out = []
    for step in range(1, horizon + 1):
        week = weeks[-1] + timedelta(days=7 * step) if step == 1 else out[-1][0] + timedelta(days=7)
        base = np.mean(values[-8:])
        overall = np.mean(values)
        same = [v for w, v in zip(weeks, values) if w.month == week.month]
        factor = (np.mean(same) / overall) if same and overall > 0 else 1.0
        v = max(0.0, base * factor)
        out.append((week, v))
        weeks.append(week)
        values.append(v)
    return out


def test_seasonal_naive_brute_force(spark, sf001):
    hist = defaultdict(list)
    for r in forecasting.weekly_history(spark, sf001).orderBy("stock_code", "week_start").collect():
        hist[r.stock_code].append((r.week_start, r.units))
    got = defaultdict(dict)
    for r in forecasting.seasonal_naive_forecast(spark, sf001).collect():
        got[r.stock_code][r.step] = (r.forecast_week, r.forecast_units)
    assert set(got) == set(hist)
    for sku, h in hist.items():
        for step, (week, v) in enumerate(_naive(h), start=1):
            gw, gv = got[sku][step]
            assert gw == week
            assert gv == pytest.approx(round(v + 1e-12, 2), abs=0.0051)


def test_ridge_matches_augmented_solve():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(40, 9))
    y = x @ rng.normal(size=9) + 3.0 + rng.normal(size=40)
    beta, b0 = ridge_fit(x, y, 1.0)
    a = np.hstack([x, np.ones((40, 1))])
    penalty = np.diag([1.0] * 9 + [0.0])
    theta = np.linalg.solve(a.T @ a + penalty, a.T @ y)
    assert np.allclose(beta, theta[:9]) and b0 == pytest.approx(theta[9])


def test_demand_forecast_laws(spark, sf001):
    rows = forecasting.demand_forecast(spark, sf001).collect()
    hist_skus = {r.stock_code for r in forecasting.weekly_history(spark, sf001).select("stock_code").distinct().collect()}
    per = defaultdict(list)
    for r in rows:
        per[r.stock_code].append(r)
        assert 0 <= r.lower_bound <= r.forecast_units <= r.upper_bound
        assert r.method_used in ("ridge", "seasonal_naive")
        assert (r.validation_mape is None) == (r.method_used == "seasonal_naive")
    assert set(per) == hist_skus
    assert all(len(v) == 8 for v in per.values())
    assert any(r.method_used == "ridge" for r in rows)


def _ridge_alone(history, horizon=8):
    """One SKU's forecasts by the rule, week by week: (values, validation error)."""
    weeks, units = [w for w, _ in history], [float(u) for _, u in history]

    def features(values, week, ddof):
        angle = 2 * math.pi * week.month / 12
        four = values[-4:]
        return [*(values[-k] for k in (1, 2, 4, 8)), np.mean(four), np.std(four, ddof=ddof), np.mean(values[-12:]), math.sin(angle), math.cos(angle)]

    def solved(x, y):
        a = np.hstack([x, np.ones((len(x), 1))])
        return np.linalg.solve(a.T @ a + np.diag([1.0] * 9 + [0.0]), a.T @ y)

    x = np.array([features(units[:i], weeks[i], 1) for i in range(8, len(units))])
    y = np.array(units[8:])
    theta = solved(x[:-4], y[:-4])
    errors = [abs(a - max(0.0, r @ theta[:9] + theta[9])) / a for r, a in zip(x[-4:], y[-4:]) if a]
    theta = solved(x, y)
    for step in range(1, horizon + 1):
        units.append(max(0.0, features(units, weeks[-1] + timedelta(days=7 * step), 0) @ theta[:9] + theta[9]))
    return units[-horizon:], np.mean(errors) if errors else 0.0


def test_stacked_ridge_matches_single_models(spark, sf0001):
    """Forecasts of all SKUs; the spread of the last four weeks is the population's while stepping forward."""
    hist = defaultdict(list)
    for r in forecasting.weekly_history(spark, sf0001).orderBy("stock_code", "week_start").collect():
        hist[r.stock_code].append((r.week_start, r.units))
    rows, params = forecasting.forecasts(spark, sf0001)
    got = defaultdict(dict)
    for r in rows.where("method_used = 'ridge'").collect():
        got[r.stock_code][(r.forecast_week - hist[r.stock_code][-1][0]).days // 7] = r
    assert set(got) == {sku for sku, h in hist.items() if len(h) >= 24} == {r.stock_code for r in params.collect()}
    for sku, steps in got.items():
        values, mape = _ridge_alone(hist[sku])
        assert [steps[k].forecast_units for k in range(1, 9)] == pytest.approx(values, rel=1e-4, abs=0.02)
        assert steps[1].validation_mape == pytest.approx(mape, rel=1e-6) and steps[1].history_weeks == len(hist[sku]) - 8
