"""Trading queries: category affinity, price spells, cohorts, campaign uplift and sales by weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import trading as ops
from basketry.plans.inputs import LINES_SQL, lines, lines_with_amounts, table
from basketry.plans.market import WEATHER_SQL
from basketry.sources.payloads import flatten_weather, latest_weather_fetch


def basket_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Which categories are bought together more often than chance."""
    return ops.basket_affinity(lines(spark, root))


BASKET_AFFINITY_SQL = f"""
WITH {LINES_SQL},
kept AS (SELECT DISTINCT invoice_no, category FROM l WHERE quantity > 0),
total AS (SELECT COUNT(DISTINCT invoice_no) AS n FROM kept),
one AS (SELECT category, COUNT(*) AS n FROM kept WHERE category IS NOT NULL GROUP BY 1),
two AS (SELECT a.category AS category_a, b.category AS category_b, COUNT(*) AS baskets
        FROM kept a JOIN kept b ON a.invoice_no = b.invoice_no AND a.category < b.category GROUP BY 1, 2)
SELECT category_a, category_b, baskets, baskets / total.n AS support,
       (baskets / total.n) / ((a.n / total.n) * (b.n / total.n)) AS lift
FROM two JOIN one a ON a.category = category_a JOIN one b ON b.category = category_b, total
"""


def sku_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every price spell of each SKU with its dates, units and revenue."""
    return ops.sku_price_changes(lines_with_amounts(spark, root))


SKU_PRICE_CHANGES_SQL = f"""
WITH {LINES_SQL},
kept AS (SELECT *, lag(unit_price_gbp) OVER w AS p FROM amt
         WHERE quantity > 0 AND stock_code IS NOT NULL AND unit_price_gbp IS NOT NULL
         WINDOW w AS (PARTITION BY stock_code ORDER BY invoice_date, invoice_no, line_no)),
runs AS (SELECT *, SUM(CASE WHEN p = unit_price_gbp THEN 0 ELSE 1 END)
                     OVER (PARTITION BY stock_code ORDER BY invoice_date, invoice_no, line_no) AS spell_no FROM kept)
SELECT stock_code, spell_no, MIN(unit_price_gbp) AS unit_price_gbp, CAST(MIN(invoice_date) AS DATE) AS start_date,
       CAST(MAX(invoice_date) AS DATE) AS end_date, SUM(quantity) AS units_sold, CAST(SUM(_net) AS DOUBLE) AS net_revenue_gbp
FROM runs GROUP BY 1, 2
"""


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-purchase month come back, and what they spend."""
    return ops.customer_cohorts(lines_with_amounts(spark, root))


CUSTOMER_COHORTS_SQL = f"""
WITH {LINES_SQL},
kept AS (SELECT customer_id, date_trunc('month', invoice_date)::DATE AS m, _net FROM amt
         WHERE quantity > 0 AND customer_id IS NOT NULL AND NOT is_return),
c AS (SELECT customer_id, MIN(m) AS cohort_month FROM kept GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT cohort_month, cohort_size, unnest(range(0, 1 + date_diff('month', cohort_month, (SELECT MAX(m) FROM kept)))) AS month_offset FROM sizes),
act AS (SELECT cohort_month, date_diff('month', cohort_month, m) AS month_offset, COUNT(DISTINCT customer_id) AS n, SUM(_net) AS r
        FROM kept JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, month_offset, cohort_size, COALESCE(n, 0) AS active_customers,
       100 * COALESCE(n, 0) / cohort_size AS retention_pct, CAST(COALESCE(r, 0) AS DOUBLE) AS net_revenue_gbp
FROM grid LEFT JOIN act USING (cohort_month, month_offset)
"""


def campaign_uplift(spark: SparkSession, root: str) -> DataFrame:
    """What each campaign's recipients spent after the send, against before."""
    return ops.campaign_uplift(table(spark, root, "campaign_sends"), lines_with_amounts(spark, root))


CAMPAIGN_UPLIFT_SQL = f"""
WITH {LINES_SQL},
kept AS (SELECT customer_id, CAST(invoice_date AS DATE) AS day, COALESCE(_net, 0) AS r FROM amt WHERE quantity > 0),
s AS (SELECT campaign_id, customer_id, CAST(MAX(sent_date) AS DATE) AS d, MAX(revenue_attributed_gbp) AS a
      FROM campaign_sends GROUP BY 1, 2),
w AS (SELECT campaign_id, SUM(r) FILTER (WHERE day < d) AS b, SUM(r) FILTER (WHERE day >= d) AS f
      FROM s JOIN kept USING (customer_id) WHERE day BETWEEN d - 28 AND d + 27 GROUP BY 1),
c AS (SELECT campaign_id, COUNT(customer_id) AS recipients, SUM(a) AS a, MIN(d) - 28 AS lo, MAX(d) + 27 AS hi FROM s GROUP BY 1)
SELECT campaign_id, recipients, CAST(COALESCE(b, 0) AS DOUBLE) AS revenue_before_gbp, CAST(COALESCE(f, 0) AS DOUBLE) AS revenue_after_gbp,
       CASE WHEN COALESCE(b, 0) <> 0 AND lo >= (SELECT MIN(day) FROM kept) AND hi <= (SELECT MAX(day) FROM kept)
            THEN 100 * CAST(COALESCE(f, 0) - b AS DOUBLE) / CAST(b AS DOUBLE) END AS uplift_pct,
       a AS attributed_gbp
FROM c LEFT JOIN w USING (campaign_id)
"""


def weather_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per day and category under warm, cool, rainy and dry weather."""
    weather = flatten_weather(latest_weather_fetch(table(spark, root, "weather_payloads")))
    return ops.weather_sales(weather, lines(spark, root))


WEATHER_SALES_SQL = f"""
WITH {LINES_SQL}, {WEATHER_SQL},
kept AS (SELECT category, CAST(invoice_date AS DATE) AS date, quantity FROM l
         WHERE quantity > 0 AND lower(trim(country)) = 'united kingdom'),
k AS (SELECT date, ROUND(AVG(temp_max_c), 6) >= 20 AS is_warm, ROUND(AVG(precipitation_mm), 6) > 5 AS is_rainy
      FROM wd WHERE date BETWEEN (SELECT MIN(date) FROM kept) AND (SELECT MAX(date) FROM kept) GROUP BY 1
      HAVING AVG(temp_max_c) IS NOT NULL AND AVG(precipitation_mm) IS NOT NULL),
n AS (SELECT is_warm, is_rainy, COUNT(*) AS days FROM k GROUP BY 1, 2),
u AS (SELECT category, is_warm, is_rainy, SUM(quantity) AS units FROM kept JOIN k USING (date) GROUP BY 1, 2, 3)
SELECT c.category, n.is_warm, n.is_rainy, days, COALESCE(units, 0) AS units_sold, COALESCE(units, 0) / days AS units_per_day
FROM (SELECT DISTINCT category FROM kept) c CROSS JOIN n
LEFT JOIN u ON u.category IS NOT DISTINCT FROM c.category AND u.is_warm = n.is_warm AND u.is_rainy = n.is_rainy
"""
