"""Plan checks: pruned scans and no Python evaluation in the relational queries."""

from __future__ import annotations

import re

import pytest

from basketry.plans import customers, demand, products, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().treeString()


def test_kpi_scan_is_pruned(spark, sf001):
    plan = _plan(sales.executive_kpis(spark, sf001))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans, plan
    read = {re.sub(r"#\d+L?$", "", c) for c in ",".join(scans).split(",")}
    assert read == {"invoice_no", "line_no", "quantity", "unit_price_gbp", "discount_pct", "gross_margin_pct"}, read


@pytest.mark.parametrize("query", [sales.weekly_revenue, demand.rolling_demand, demand.sku_trends, products.price_elasticity,
                                   products.abc_xyz_classes])
def test_relational_queries_stay_in_the_jvm(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_line_order_windows_are_chunked(spark, sf001):
    plan = _plan(products.price_elasticity(spark, sf001))
    windows = [line for line in plan.splitlines() if "Window [" in line and "stock_code" in line]
    assert windows and all("_chunk" in w for w in windows if "lag(" in w), windows



@pytest.mark.parametrize("query", [sales.period_kpis, products.product_features, customers.customer_behaviour])
def test_lines_are_prepared_once(spark, sf0001, query):
    # What is left to run reads the prepared lines, not the landed ones.
    assert any("retail_lines" in f for f in sales.category_mix(spark, sf0001).inputFiles())
    assert not any("retail_lines" in f for f in query(spark, sf0001).inputFiles())
