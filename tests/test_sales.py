"""Sales queries against their DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from basketry.plans import sales
from tests.oracle import assert_same, duck

CASES = [
    (sales.line_economics, sales.LINE_ECONOMICS_SQL, ["invoice_no", "line_no"]),
    (sales.executive_kpis, sales.EXECUTIVE_KPIS_SQL, None),
    (sales.weekly_revenue, sales.WEEKLY_REVENUE_SQL, ["week_start"]),
    (sales.channel_mix, sales.CHANNEL_MIX_SQL, ["channel"]),
    (sales.category_mix, sales.CATEGORY_MIX_SQL, ["category"]),
    (sales.seasonality_matrix, sales.SEASONALITY_MATRIX_SQL, ["category", "month"]),
    (sales.seasonality_index, sales.SEASONALITY_INDEX_SQL, ["period_value"]),
    (sales.holiday_lift, sales.HOLIDAY_LIFT_SQL, ["holiday_date"]),
    (sales.calendar_features, sales.CALENDAR_FEATURES_SQL, ["date"]),
    (sales.period_kpis, sales.PERIOD_KPIS_SQL, None),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duck(sf001), sql, key)


@pytest.mark.parametrize("query,sql,key", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_odd_rows(spark, odd, query, sql, key):
    assert_same(query(spark, odd), duck(odd), sql, key)
