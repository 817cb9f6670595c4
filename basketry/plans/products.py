"""Product queries: twelve-month features, prices, elasticity, classes and approximate reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import products as ops
from basketry.plans.inputs import LINES_SQL, PRODUCT_COLUMNS, lines, lines_with_amounts, table
from basketry.sources.lake import cut_lineage


def product_features(spark: SparkSession, root: str) -> DataFrame:
    window = ops.twelve_month_window(lines_with_amounts(spark, root).select(*PRODUCT_COLUMNS))
    return ops.product_features(cut_lineage(window), table(spark, root, "sku_costs"))


# DuckDB: the twelve-month window of lines.
WINDOW_SQL = f"""{LINES_SQL},
win AS (SELECT * FROM amt WHERE invoice_date >= (SELECT MAX(invoice_date) FROM amt) - INTERVAL 12 MONTH),
pos_ AS (SELECT *, row_number() OVER (PARTITION BY invoice_no ORDER BY line_no) AS pos FROM win),
bp AS (SELECT stock_code, AVG(pos) AS avg_basket_position FROM pos_ WHERE stock_code IS NOT NULL GROUP BY 1),
mo AS (SELECT stock_code, month(invoice_date) AS m, SUM(quantity) AS u FROM win
       WHERE stock_code IS NOT NULL AND quantity > 0 GROUP BY 1, 2),
ps AS (SELECT stock_code, STDDEV_SAMP(u) / AVG(u) AS month_cv,
              COALESCE(STDDEV_SAMP(u) / AVG(u) > 0.3, false) AS is_seasonal,
              CAST(arg_max(m, u * 100 - m) AS INTEGER) AS peak_month FROM mo GROUP BY 1)
"""

PRODUCT_FEATURES_SQL = f"""
WITH {WINDOW_SQL},
modes AS (SELECT stock_code,
                 (SELECT category FROM win w2 WHERE w2.stock_code = w.stock_code GROUP BY category ORDER BY COUNT(*) DESC, category LIMIT 1) AS category,
                 (SELECT brand FROM win w2 WHERE w2.stock_code = w.stock_code GROUP BY brand ORDER BY COUNT(*) DESC, brand LIMIT 1) AS brand
          FROM (SELECT DISTINCT stock_code FROM win WHERE stock_code IS NOT NULL) w),
a AS (SELECT stock_code,
             CAST(COALESCE(SUM(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS units_sold_12m,
             CAST(COALESCE(SUM(_net) FILTER (WHERE quantity > 0), 0) AS DOUBLE) AS revenue_12m,
             AVG(unit_price_gbp) FILTER (WHERE quantity > 0) AS avg_price,
             STDDEV_SAMP(unit_price_gbp) FILTER (WHERE quantity > 0) AS price_std,
             COUNT(DISTINCT CAST(invoice_date AS DATE)) FILTER (WHERE quantity > 0) AS n_orders_12m,
             COUNT(DISTINCT customer_id) FILTER (WHERE quantity > 0) AS n_customers_12m,
             AVG(CAST(is_return AS INTEGER)) AS return_rate
      FROM win WHERE stock_code IS NOT NULL GROUP BY 1)
SELECT a.stock_code, units_sold_12m, revenue_12m, avg_price, price_std,
       CASE WHEN avg_price <> 0 THEN price_std / avg_price END AS price_cv,
       n_orders_12m, n_customers_12m, return_rate, modes.category, modes.brand,
       CASE WHEN avg_price <> 0 THEN 100 * (avg_price - c.unit_cost_gbp) / avg_price END AS unit_margin_pct,
       bp.avg_basket_position, ps.is_seasonal, ps.peak_month
FROM a JOIN modes USING (stock_code) LEFT JOIN sku_costs c ON c.sku_id = a.stock_code
LEFT JOIN bp USING (stock_code) LEFT JOIN ps USING (stock_code)
"""


def basket_position(spark: SparkSession, root: str) -> DataFrame:
    return ops.basket_position(ops.twelve_month_window(lines(spark, root)))


BASKET_POSITION_SQL = f"""
WITH {WINDOW_SQL}
SELECT stock_code, avg_basket_position FROM bp
"""


def product_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_seasonality(ops.twelve_month_window(lines(spark, root)))


PRODUCT_SEASONALITY_SQL = f"""
WITH {WINDOW_SQL}
SELECT stock_code, month_cv, is_seasonal, peak_month FROM ps
"""


def price_features(spark: SparkSession, root: str) -> DataFrame:
    return ops.price_features(lines(spark, root))


PRICE_FEATURES_SQL = f"""
WITH {LINES_SQL},
p AS (SELECT * FROM l WHERE stock_code IS NOT NULL AND unit_price_gbp IS NOT NULL),
s AS (SELECT stock_code, AVG(unit_price_gbp) AS avg_price, MEDIAN(unit_price_gbp) AS median_price FROM p GROUP BY 1),
f AS (SELECT p.stock_code, p.unit_price_gbp < 0.9 * s.median_price AS promo, p.discount_pct FROM p JOIN s USING (stock_code)),
g AS (SELECT stock_code, AVG(CAST(promo AS INTEGER)) AS promo_share, AVG(discount_pct) FILTER (WHERE promo) AS d FROM f GROUP BY 1)
SELECT stock_code, avg_price, median_price,
       CASE WHEN avg_price < 5 THEN 'Budget' WHEN avg_price < 20 THEN 'Mid' WHEN avg_price < 50 THEN 'Premium' ELSE 'Luxury' END AS price_band,
       promo_share, COALESCE(d, 0.0) AS avg_promo_discount
FROM s JOIN g USING (stock_code)
"""


def price_elasticity(spark: SparkSession, root: str) -> DataFrame:
    return ops.price_elasticity(lines(spark, root))


PRICE_ELASTICITY_SQL = f"""
WITH {LINES_SQL},
p AS (SELECT stock_code, quantity, unit_price_gbp,
             lag(quantity) OVER w AS pq, lag(unit_price_gbp) OVER w AS pp
      FROM l WHERE stock_code IS NOT NULL AND unit_price_gbp IS NOT NULL AND quantity IS NOT NULL
      WINDOW w AS (PARTITION BY stock_code ORDER BY invoice_date, invoice_no, line_no)),
c AS (SELECT stock_code, unit_price_gbp,
             CASE WHEN pq <> 0 THEN quantity / pq - 1 END AS dq,
             CASE WHEN pp <> 0 THEN unit_price_gbp / pp - 1 END AS dp FROM p),
g AS (SELECT stock_code, COUNT(*) AS n, MIN(unit_price_gbp) AS lo, MAX(unit_price_gbp) AS hi,
             COUNT(*) FILTER (WHERE dq IS NOT NULL AND dp IS NOT NULL) AS kept,
             regr_slope(dq, dp) FILTER (WHERE dq IS NOT NULL AND dp IS NOT NULL) AS s,
             VAR_POP(dp) FILTER (WHERE dq IS NOT NULL AND dp IS NOT NULL) AS vx
      FROM c GROUP BY 1)
SELECT stock_code, CASE WHEN n - 1 > 2 AND lo <> hi AND kept >= 2 AND vx > 0 THEN s END AS elasticity FROM g
"""


def abc_xyz_classes(spark: SparkSession, root: str) -> DataFrame:
    return ops.abc_xyz_classes(lines(spark, root))


ABC_XYZ_CLASSES_SQL = f"""
WITH {LINES_SQL},
p AS (SELECT * FROM l WHERE stock_code IS NOT NULL AND quantity > 0),
r AS (SELECT stock_code, COALESCE(SUM(CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price_gbp AS DECIMAL(18,4))), 0) AS rev FROM p GROUP BY 1),
c AS (SELECT stock_code, rev,
             CAST(SUM(rev) OVER (ORDER BY rev DESC, stock_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
               / NULLIF(CAST(SUM(rev) OVER () AS DOUBLE), 0) AS share FROM r),
wk AS (SELECT stock_code, date_trunc('week', invoice_date) AS w, SUM(quantity) AS u FROM p GROUP BY 1, 2),
nw AS (SELECT COUNT(DISTINCT w) AS n FROM wk),
m AS (SELECT stock_code, SUM(u) AS sx, SUM(u * u) AS sxx FROM wk GROUP BY 1),
x AS (SELECT stock_code,
             CASE WHEN n > 1 AND sx <> 0
                  THEN sqrt(GREATEST((n * CAST(sxx AS DOUBLE) - CAST(sx AS DOUBLE) * sx) / (n * (n - 1.0)), 0)) / (sx / n) END AS cv
      FROM m, nw)
SELECT stock_code, CAST(rev AS DOUBLE) AS revenue, share AS cumulative_share,
       CASE WHEN share <= 0.20 THEN 'A' WHEN share <= 0.50 THEN 'B' ELSE 'C' END AS abc_class,
       cv AS weekly_cv, CASE WHEN cv < 0.5 THEN 'X' WHEN cv < 1 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM c JOIN x USING (stock_code)
"""


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_price_quantiles(lines(spark, root))


def approx_customer_reach(spark: SparkSession, root: str) -> DataFrame:
    return ops.approx_customer_reach(lines(spark, root))
