"""Demand queries: rolling weekly demand, monthly changes, slopes and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import demand as ops
from basketry.plans.inputs import lines


def rolling_demand(spark: SparkSession, root: str) -> DataFrame:
    return ops.rolling_demand(lines(spark, root))


# DuckDB: one row per line, and weekly signed units per SKU.
WEEKS_SQL = """
l AS (SELECT invoice_no, line_no, max(stock_code) AS stock_code, max(description) AS description, max(quantity) AS quantity, max(invoice_date) AS invoice_date, max(unit_price_gbp) AS unit_price_gbp, max(customer_id) AS customer_id, max(country) AS country, max(channel) AS channel, max(category) AS category, max(brand) AS brand, max(is_promotional) AS is_promotional, max(discount_pct) AS discount_pct, max(gross_margin_pct) AS gross_margin_pct, max(is_return) AS is_return,
       min(ingested_at) AS ingested_at FROM retail_lines GROUP BY invoice_no, line_no),
wk AS (SELECT stock_code, CAST(date_trunc('week', invoice_date) AS DATE) AS week_start,
              SUM(quantity) AS weekly_units
       FROM l WHERE stock_code IS NOT NULL GROUP BY 1, 2)
"""

ROLLING_DEMAND_SQL = f"""
WITH {WEEKS_SQL},
r AS (SELECT stock_code, week_start, weekly_units,
             SUM(weekly_units) OVER (PARTITION BY stock_code ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS r28,
             SUM(weekly_units) OVER (PARTITION BY stock_code ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS r90,
             AVG(weekly_units) OVER (PARTITION BY stock_code ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS m4,
             COALESCE(STDDEV_SAMP(weekly_units) OVER (PARTITION BY stock_code ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW), 0) AS s4
      FROM wk)
SELECT stock_code, week_start, CAST(weekly_units AS BIGINT) AS weekly_units, CAST(weekly_units AS BIGINT) AS rolling_7d_units,
       CAST(r28 AS BIGINT) AS rolling_28d_units, CAST(r90 AS BIGINT) AS rolling_90d_units,
       m4 AS rolling_mean_4w, s4 AS rolling_std_4w, CASE WHEN m4 <> 0 THEN s4 / m4 END AS demand_cv
FROM r
"""


def period_changes(spark: SparkSession, root: str) -> DataFrame:
    return ops.period_changes(lines(spark, root))


PERIOD_CHANGES_SQL = """
WITH l AS (SELECT invoice_no, line_no, max(stock_code) AS stock_code, max(description) AS description, max(quantity) AS quantity, max(invoice_date) AS invoice_date, max(unit_price_gbp) AS unit_price_gbp, max(customer_id) AS customer_id, max(country) AS country, max(channel) AS channel, max(category) AS category, max(brand) AS brand, max(is_promotional) AS is_promotional, max(discount_pct) AS discount_pct, max(gross_margin_pct) AS gross_margin_pct, max(is_return) AS is_return,
       min(ingested_at) AS ingested_at FROM retail_lines GROUP BY invoice_no, line_no),
m AS (SELECT stock_code, CAST(date_trunc('month', invoice_date) AS DATE) AS month_start, SUM(quantity) AS u
      FROM l WHERE stock_code IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(u) OVER (PARTITION BY stock_code ORDER BY month_start) AS prev FROM m)
SELECT p.stock_code, p.month_start, CAST(p.u AS BIGINT) AS monthly_units,
       CASE WHEN p.prev <> 0 THEN (p.u - p.prev) / p.prev END AS mom_change,
       CASE WHEN y.u <> 0 THEN (p.u - y.u) / y.u END AS yoy_change
FROM p LEFT JOIN m y ON y.stock_code = p.stock_code AND y.month_start = p.month_start - INTERVAL 1 YEAR
"""


def trend_slope(spark: SparkSession, root: str) -> DataFrame:
    weeks = ops.weekly_units(lines(spark, root))
    return ops.trend_slope(weeks)


TREND_SLOPE_SQL = f"""
WITH {WEEKS_SQL},
x AS (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY week_start) AS xi FROM wk),
f AS (SELECT stock_code, week_start,
             COUNT(*) OVER w AS n, regr_slope(weekly_units, xi) OVER w AS s, AVG(weekly_units) OVER w AS m,
             SUM(weekly_units) OVER w AS sy
      FROM x WINDOW w AS (PARTITION BY stock_code ORDER BY week_start ROWS BETWEEN 12 PRECEDING AND CURRENT ROW))
SELECT stock_code, week_start, CASE WHEN n >= 3 THEN s END AS slope,
       CASE WHEN n < 3 THEN NULL WHEN sy = 0 THEN 0.0 ELSE s / m END AS relative_slope
FROM f
"""


def sparse_demand(spark: SparkSession, root: str) -> DataFrame:
    weeks = ops.weekly_units(lines(spark, root))
    return ops.sparse_demand(weeks, weeks)


SPARSE_DEMAND_SQL = f"""
WITH {WEEKS_SQL},
t AS (SELECT COUNT(DISTINCT week_start) AS w FROM wk),
s AS (SELECT stock_code, COUNT(*) AS obs, COUNT(*) FILTER (WHERE weekly_units = 0) AS z FROM wk GROUP BY 1)
SELECT stock_code, (z + w - obs) / w AS zero_share, (z + w - obs) / w >= 0.6 AS is_sparse FROM s, t
"""


def sku_trends(spark: SparkSession, root: str) -> DataFrame:
    return ops.sku_trends(lines(spark, root))


SKU_TRENDS_SQL = f"""
WITH {WEEKS_SQL},
roll AS (SELECT stock_code, week_start,
                SUM(weekly_units) OVER w4 AS r28,
                CASE WHEN AVG(weekly_units) OVER w4 <> 0
                     THEN COALESCE(STDDEV_SAMP(weekly_units) OVER w4, 0) / AVG(weekly_units) OVER w4 END AS cv,
                row_number() OVER (PARTITION BY stock_code ORDER BY week_start) AS xi
         FROM wk WINDOW w4 AS (PARTITION BY stock_code ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)),
sl AS (SELECT r.stock_code, r.week_start, r.r28, r.cv,
              COUNT(*) OVER w AS n, regr_slope(k.weekly_units, r.xi) OVER w AS s,
              AVG(k.weekly_units) OVER w AS m, SUM(k.weekly_units) OVER w AS sy
       FROM roll r JOIN wk k USING (stock_code, week_start)
       WINDOW w AS (PARTITION BY r.stock_code ORDER BY r.week_start ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)),
last AS (SELECT DISTINCT ON (stock_code) stock_code, week_start, r28, cv,
                CASE WHEN n >= 3 THEN s END AS slope,
                CASE WHEN n < 3 THEN NULL WHEN sy = 0 THEN 0.0 ELSE s / m END AS rs
         FROM sl ORDER BY stock_code, week_start DESC),
pw AS (SELECT stock_code, CAST(date_trunc('week', invoice_date) AS DATE) AS week_start, SUM(quantity) AS u
       FROM l WHERE stock_code IS NOT NULL AND quantity > 0 GROUP BY 1, 2),
ps AS (SELECT stock_code, AVG(u) FILTER (WHERE rn <= 4) AS recent, AVG(u) AS mu, STDDEV_SAMP(u) AS sd
       FROM (SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY week_start DESC) AS rn FROM pw) GROUP BY 1),
cat AS (SELECT stock_code, category FROM (
          SELECT stock_code, category, row_number() OVER (PARTITION BY stock_code ORDER BY COUNT(*) DESC, category) AS rn
          FROM l WHERE stock_code IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
j AS (SELECT last.*, ps.recent, cat.category,
             CASE WHEN sd IS NOT NULL AND sd <> 0 AND recent IS NOT NULL AND mu IS NOT NULL
                  THEN (recent - mu) / sd ELSE 0.0 END AS z
      FROM last LEFT JOIN ps USING (stock_code) LEFT JOIN cat USING (stock_code))
SELECT stock_code, category, week_start, slope, rs AS relative_slope, CAST(r28 AS BIGINT) AS rolling_28d_units,
       cv AS demand_cv, recent AS recent_4w_avg, z AS z_score,
       CASE WHEN rs >= 0.02 AND z >= 1.5 THEN 'accelerating' WHEN rs >= 0.01 THEN 'growing'
            WHEN rs <= -0.01 THEN 'declining' ELSE 'stable' END AS trend_label
FROM j
"""


def category_trends(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_trends(ops.sku_trends(lines(spark, root)))


CATEGORY_TRENDS_SQL = f"""
WITH t AS ({SKU_TRENDS_SQL}),
a AS (SELECT category, COUNT(*) AS sku_count, AVG(relative_slope) AS s, AVG(z_score) AS z FROM t GROUP BY 1)
SELECT category, sku_count, s AS avg_relative_slope, z AS avg_z_score,
       CASE WHEN s >= 0.02 THEN 'hot' WHEN s <= -0.01 THEN 'cooling' ELSE 'steady' END AS category_label
FROM a
"""


def trend_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return ops.trend_watchlist(ops.sku_trends(lines(spark, root)))


TREND_WATCHLIST_SQL = f"""
WITH t AS ({SKU_TRENDS_SQL})
SELECT CAST(row_number() OVER (ORDER BY relative_slope DESC, z_score DESC, stock_code) AS INTEGER) AS watch_rank,
       stock_code, category, relative_slope, z_score, trend_label
FROM t WHERE relative_slope IS NOT NULL
ORDER BY relative_slope DESC, z_score DESC, stock_code LIMIT 50
"""
