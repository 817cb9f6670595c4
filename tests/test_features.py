"""Product, inventory and customer queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from basketry.plans import customers, inventory, products
from tests.oracle import assert_same, duck

CASES = [
    (products.product_features, products.PRODUCT_FEATURES_SQL, ["stock_code"]),
    (products.basket_position, products.BASKET_POSITION_SQL, ["stock_code"]),
    (products.product_seasonality, products.PRODUCT_SEASONALITY_SQL, ["stock_code"]),
    (products.price_features, products.PRICE_FEATURES_SQL, ["stock_code"]),
    (products.price_elasticity, products.PRICE_ELASTICITY_SQL, ["stock_code"]),
    (products.abc_xyz_classes, products.ABC_XYZ_CLASSES_SQL, ["stock_code"]),
    (inventory.landed_cost, inventory.LANDED_COST_SQL, ["sku_id"]),
    (inventory.replenishment_policy, inventory.REPLENISHMENT_POLICY_SQL, ["sku_id"]),
    (inventory.inventory_features, inventory.INVENTORY_FEATURES_SQL, ["sku_id"]),
    (customers.rfm_scores, customers.RFM_SCORES_SQL, ["customer_id"]),
    (customers.customer_behaviour, customers.CUSTOMER_BEHAVIOUR_SQL, ["customer_id"]),
    (customers.frequency_trend, customers.FREQUENCY_TREND_SQL, ["customer_id"]),
    (customers.customer_status, customers.CUSTOMER_STATUS_SQL, ["customer_id"]),
    (customers.campaign_engagement, customers.CAMPAIGN_ENGAGEMENT_SQL, ["customer_id"]),
    (customers.customer_matrix, customers.CUSTOMER_MATRIX_SQL, ["customer_id"]),
    (customers.churn_labels, customers.CHURN_LABELS_SQL, ["customer_id"]),
    (customers.segment_profiles, customers.SEGMENT_PROFILES_SQL, ["cluster_id"]),
    (customers.classifier_metrics, customers.CLASSIFIER_METRICS_SQL, None),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql, key):
    assert_same(query(spark, sf001), duck(sf001), sql, key)


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows(spark, odd, query, sql, key):
    assert_same(query(spark, odd), duck(odd), sql, key)
