"""Demand queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from basketry.plans import demand
from tests.oracle import assert_same, duck

CASES = [
    (demand.rolling_demand, demand.ROLLING_DEMAND_SQL, ["stock_code", "week_start"]),
    (demand.period_changes, demand.PERIOD_CHANGES_SQL, ["stock_code", "month_start"]),
    (demand.trend_slope, demand.TREND_SLOPE_SQL, ["stock_code", "week_start"]),
    (demand.sparse_demand, demand.SPARSE_DEMAND_SQL, ["stock_code"]),
    (demand.sku_trends, demand.SKU_TRENDS_SQL, ["stock_code"]),
    (demand.category_trends, demand.CATEGORY_TRENDS_SQL, ["category"]),
    (demand.trend_watchlist, demand.TREND_WATCHLIST_SQL, ["watch_rank"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duck(sf001), sql, key)


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, query, sql, key):
    assert_same(query(spark, odd), duck(odd), sql, key)


def test_trend_slope_two_weeks(spark):
    from datetime import date

    from basketry.operators.demand import trend_slope

    weeks = spark.createDataFrame(
        [("a", date(2024, 1, 1), 1), ("a", date(2024, 1, 8), 3), ("a", date(2024, 1, 15), 5)],
        "stock_code string, week_start date, weekly_units bigint",
    )
    rows = {r.week_start: r for r in trend_slope(weeks).collect()}
    assert rows[date(2024, 1, 8)].slope is None
    assert rows[date(2024, 1, 15)].slope == pytest.approx(2.0)
    assert rows[date(2024, 1, 15)].relative_slope == pytest.approx(2.0 / 3.0)
