"""Trading and history queries against their DuckDB statements, and merges of histories in batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.plans import histories, trading
from basketry.plans.inputs import table
from tests.oracle import assert_same, duck

CASES = [
    (trading.basket_affinity, trading.BASKET_AFFINITY_SQL, ["category_a", "category_b"]),
    (trading.sku_price_changes, trading.SKU_PRICE_CHANGES_SQL, ["stock_code", "spell_no"]),
    (trading.customer_cohorts, trading.CUSTOMER_COHORTS_SQL, ["cohort_month", "month_offset"]),
    (trading.campaign_uplift, trading.CAMPAIGN_UPLIFT_SQL, ["campaign_id"]),
    (trading.weather_sales, trading.WEATHER_SALES_SQL, ["category", "is_warm", "is_rainy"]),
    (histories.customer_history, histories.CUSTOMER_HISTORY_SQL, ["customer_id", "valid_from"]),
    (histories.product_history, histories.PRODUCT_HISTORY_SQL, ["product_id", "variant_id", "valid_from"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duck(sf001), sql, key)


@pytest.mark.parametrize("query,sql,key", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_odd_rows(spark, odd, query, sql, key):
    assert_same(query(spark, odd), duck(odd), sql, key)


@pytest.mark.parametrize(
    "merge,source,key",
    [
        (histories.merge_customer_history, "crm_customers", "customer_id"),
        (histories.merge_product_history, "catalogue_products", "product_id"),
    ],
)
def test_batches_in_any_order_give_the_same_history(spark, odd, tmp_path, merge, source, key):
    changes = table(spark, odd, source)
    whole = merge(spark, changes, f"{tmp_path}/whole")
    late = F.pmod(F.xxhash64(key, "updated_at"), F.lit(3)) == 0
    merge(spark, changes.where(late), f"{tmp_path}/one")
    merge(spark, changes.where(~late), f"{tmp_path}/two", f"{tmp_path}/one")
    again = merge(spark, changes.where(late), f"{tmp_path}/three", f"{tmp_path}/two")
    assert whole.count() > 0
    assert whole.exceptAll(again).count() == again.exceptAll(whole).count() == 0
