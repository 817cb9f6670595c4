"""Hand-computed edge cases on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from basketry.operators import churn, customers, market, products, quality, sales
from basketry.operators.inventory import stockout_probability


def test_monetary_rank_quintiles(spark):
    rows = [(f"c{i}", 10, 1, float(i), float(i)) for i in range(1, 8)]
    rfm = spark.createDataFrame(rows, "customer_id string, recency_days int, frequency bigint, monetary double, avg_order_value double")
    got = {r.customer_id: r.m_score for r in customers.rfm_scores(rfm).collect()}
    assert [got[f"c{i}"] for i in range(1, 8)] == [1, 1, 2, 3, 4, 5, 5]


def test_dominant_sku_is_class_c(spark):
    lines = spark.createDataFrame(
        [("a", 1, datetime(2024, 1, 1), 60.0), ("b", 1, datetime(2024, 1, 1), 30.0), ("c", 1, datetime(2024, 1, 1), 10.0)],
        "stock_code string, quantity bigint, invoice_date timestamp_ntz, unit_price_gbp double",
    )
    assert {r.stock_code: r.abc_class for r in products.abc_xyz_classes(lines).collect()} == {"a": "C", "b": "C", "c": "C"}


def test_calendar_edges(spark):
    dates = spark.createDataFrame([(date(2021, 1, 1),), (date(2024, 10, 31),), (date(2024, 12, 24),), (date(2024, 12, 26),)], "date date")
    got = {r.date: r for r in sales.calendar_features(dates).collect()}
    first = got[date(2021, 1, 1)]
    assert (first.week, first.fiscal_year, first.fiscal_quarter) == (53, 2020, 4)
    assert [got[d].days_to_christmas for d in (date(2024, 10, 31), date(2024, 12, 24), date(2024, 12, 26))] == [-1, 1, 0]


def test_risk_bands_regions_and_weather(spark):
    df = spark.createDataFrame([(0.39, "LS1", 85), (0.4, "L1", 0), (0.7, None, None)], "p double, pc string, code bigint")
    rows = df.select(churn.risk_band(F.col("p")).alias("b"), customers.geo_region(F.col("pc")).alias("g"),
                     market.weather_description(F.col("code")).alias("w")).collect()
    assert [r.b for r in rows] == ["Low", "Medium", "High"]
    assert [r.g for r in rows] == ["Yorkshire", "North West", "Other UK"]
    assert [r.w for r in rows] == ["Overcast", "Clear sky", "Overcast"]


@pytest.mark.parametrize("n,status", [(100, "FAIL"), (101, "WARN")])
def test_price_check_tiers(spark, n, status):
    prices = [(10.0,)] * (n - 1) + [(0.0,)]
    df = spark.createDataFrame(prices, "unit_price_gbp double")
    assert quality.price_check(df, "t", "unit_price_gbp").first().status == status


def test_stockout_step_at_lead_time_demand(spark):
    df = spark.createDataFrame([(20.0, 2.0, 1.0, 10.0), (20.0, 2.0, 0.0, 10.0)], "s double, m double, sd double, lead double")
    got = [r.p for r in df.select(stockout_probability(F.col("s"), F.col("m"), F.col("sd"), F.col("lead")).alias("p")).collect()]
    assert got[0] == pytest.approx(0.5, abs=1e-7) and got[1] == 0.0
