"""Run-log, market, weather and star-schema queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from basketry.plans import market, runs, warehouse
from tests.oracle import assert_same, duck

CASES = [
    (runs.run_history, runs.RUN_HISTORY_SQL, ["run_id"]),
    (runs.job_health, runs.JOB_HEALTH_SQL, ["pipeline_name"]),
    (runs.stale_jobs, runs.STALE_JOBS_SQL, ["pipeline_name"]),
    (market.index_changes, market.INDEX_CHANGES_SQL, ["source", "dimension", "period"]),
    (market.trend_observations, market.TREND_OBSERVATIONS_SQL, ["date", "keyword"]),
    (market.normalise_interest, market.NORMALISE_INTEREST_SQL, ["date", "keyword"]),
    (market.fact_market_signal, market.FACT_MARKET_SIGNAL_SQL, ["signal_date", "signal_type", "dimension_value"]),
    (market.weather_incremental_load, market.WEATHER_INCREMENTAL_LOAD_SQL, ["location", "date"]),
    (market.fact_weather, market.FACT_WEATHER_SQL, ["location", "weather_date"]),
    (market.flatten_holidays, market.FLATTEN_HOLIDAYS_SQL, ["region", "date", "name"]),
    (market.flatten_variants, market.FLATTEN_VARIANTS_SQL, ["product_id", "variant_id"]),
    (warehouse.dim_calendar, warehouse.DIM_CALENDAR_SQL, ["full_date"]),
    (warehouse.dim_customer, warehouse.DIM_CUSTOMER_SQL, ["customer_id"]),
    (warehouse.dim_product, warehouse.DIM_PRODUCT_SQL, ["product_id"]),
    (warehouse.fact_transaction, warehouse.FACT_TRANSACTION_SQL, ["invoice_no", "line_no"]),
    (warehouse.fact_inventory_position, warehouse.FACT_INVENTORY_POSITION_SQL, ["snapshot_date", "product_id", "warehouse_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, query, sql, key):
    root = request.getfixturevalue(scale)
    assert_same(query(spark, root), duck(root), sql, key)
