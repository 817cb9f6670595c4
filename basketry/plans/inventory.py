"""Inventory queries: landed cost, replenishment policy and stock features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import inventory as ops
from basketry.operators.products import abc_xyz_classes
from basketry.plans.inputs import LINES_SQL, lines, table
from basketry.plans.products import ABC_XYZ_CLASSES_SQL


def landed_cost(spark: SparkSession, root: str) -> DataFrame:
    return ops.landed_cost(table(spark, root, "sku_costs"))


LANDED_COST_SQL = """
WITH c AS (SELECT *, CAST(unit_cost_gbp AS DECIMAL(20,6)) AS cost, CAST(unit_price_gbp AS DECIMAL(20,6)) AS price,
                  CASE WHEN hs_code IN ('3303', '3304', '3305', '3307') THEN 0.067
                       WHEN hs_code IN ('2106', '3401') THEN 0.050 ELSE 0.0 END AS rate FROM sku_costs),
d AS (SELECT *, ROUND(cost * CAST(rate AS DECIMAL(20,6)), 4) AS duty,
             CASE WHEN weight_grams IS NOT NULL THEN ROUND(LEAST(3.0, 0.50 + 0.004 * CAST(weight_grams AS DECIMAL(20,6))), 4) END AS freight,
             ROUND(0.1545 * price, 4) AS amazon, ROUND(0.128 * price, 4) AS ebay,
             ROUND(0.029 * price + 0.30, 4) AS shopify FROM c),
e AS (SELECT *, ROUND(cost + duty + freight, 4) AS landed FROM d),
f AS (SELECT *, ROUND(landed + amazon + CAST(fulfilment_cost_gbp AS DECIMAL(20,6)) + CAST(packaging_cost_gbp AS DECIMAL(20,6))
                      + CAST(markdown_cost_gbp AS DECIMAL(20,6)), 4) AS total FROM e),
g AS (SELECT *, ROUND(price - total, 4) AS margin FROM f)
SELECT sku_id, hs_code, CAST(rate AS DOUBLE) AS import_duty_pct, CAST(duty AS DOUBLE) AS import_duty_gbp,
       CAST(freight AS DOUBLE) AS freight_cost_gbp, CAST(landed AS DOUBLE) AS landed_cost_gbp,
       CAST(amazon AS DOUBLE) AS amazon_fee_gbp, CAST(ebay AS DOUBLE) AS ebay_fee_gbp,
       CAST(shopify AS DOUBLE) AS shopify_fee_gbp, CAST(total AS DOUBLE) AS total_cost_gbp,
       CAST(margin AS DOUBLE) AS gross_margin_gbp,
       CASE WHEN price <= 0 THEN 0.0 ELSE CAST(ROUND(CAST(margin AS DECIMAL(24,4)) / CAST(unit_price_gbp AS DECIMAL(18,6)), 4) AS DOUBLE) END AS gross_margin_pct
FROM g
"""


def replenishment_policy(spark: SparkSession, root: str) -> DataFrame:
    return ops.replenishment_policy(table(spark, root, "stock_positions"))


REPLENISHMENT_POLICY_SQL = """
WITH s AS (SELECT sku_id, COALESCE(avg_daily_demand, 0.0) AS d, CAST(lead_time_days AS DOUBLE) AS lt, stock_on_hand AS s
           FROM stock_positions),
a AS (SELECT *, 0.3 * d AS demand_std, CAST(ceil(1.6448536269514722 * (0.3 * d) * sqrt(lt)) AS BIGINT) AS safety_stock FROM s),
b AS (SELECT *, CAST(ceil(safety_stock + d * lt) AS BIGINT) AS reorder_point,
             ROUND(s / GREATEST(d, 0.01), 1) AS days_cover FROM a)
SELECT sku_id, demand_std, safety_stock, reorder_point, days_cover, s = 0 AS is_stockout,
       days_cover > 90 AS is_overstock, s <= reorder_point AND NOT (s = 0) AS is_below_reorder
FROM b
"""


def inventory_features(spark: SparkSession, root: str) -> DataFrame:
    ls = lines(spark, root)
    return ops.inventory_features(table(spark, root, "stock_positions"), ls, abc_xyz_classes(ls))


# DuckDB: standard normal distribution function by the same polynomial approximation.
def _phi_sql(x: str) -> str:
    t = f"(1.0 / (1.0 + 0.2316419 * abs({x})))"
    poly = (f"({t} * (0.319381530 + {t} * (-0.356563782 + {t} * (1.781477937 + {t} * (-1.821255978 + {t} * 1.330274429)))))")
    upper = f"(exp(-({x}) * ({x}) / 2) / sqrt(2 * pi()) * {poly})"
    return f"(CASE WHEN ({x}) >= 0 THEN 1.0 - {upper} ELSE {upper} END)"


INVENTORY_FEATURES_SQL = f"""
WITH {LINES_SQL},
cls AS ({ABC_XYZ_CLASSES_SQL}),
dem AS (SELECT stock_code, AVG(quantity) AS m, STDDEV_SAMP(quantity) AS sd, COUNT(*) AS n
        FROM l WHERE stock_code IS NOT NULL AND quantity > 0 GROUP BY 1),
j AS (SELECT sp.*, CASE WHEN dem.n IS NOT NULL THEN dem.m ELSE COALESCE(sp.avg_daily_demand, 0.0) END AS dm,
             CASE WHEN dem.n IS NOT NULL THEN COALESCE(dem.sd, 0.0) ELSE 0.0 END AS ds,
             cls.abc_class AS c_abc, cls.xyz_class AS c_xyz
      FROM stock_positions sp LEFT JOIN dem ON dem.stock_code = sp.sku_id LEFT JOIN cls ON cls.stock_code = sp.sku_id),
k AS (SELECT *, dm * lead_time_days AS mm, ds * sqrt(lead_time_days) AS sdd FROM j)
SELECT sku_id, stock_on_hand, lead_time_days, reorder_point, dm AS demand_mean, ds AS demand_std,
       CASE WHEN dm = 0 THEN 0.0 ELSE GREATEST(stock_on_hand / dm, 0.0) END AS days_cover,
       CASE WHEN sdd > 0 THEN 1.0 - {_phi_sql("(stock_on_hand - mm) / sdd")}
            WHEN stock_on_hand < mm THEN 1.0 ELSE 0.0 END AS stockout_probability,
       COALESCE(c_abc, abc_class, 'C') AS abc_class, COALESCE(c_xyz, 'Z') AS xyz_class
FROM k
"""
