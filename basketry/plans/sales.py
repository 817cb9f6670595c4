"""Sales queries: line economics, headline KPIs and revenue mixes.

Each function reads the landed tables under ``root`` and returns a lazy
DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over
views named like the landed tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import lines as line_ops
from basketry.operators import sales as ops
from basketry.plans.inputs import LINES_SQL, lines, lines_with_amounts, table
from basketry.sources.payloads import flatten_holidays


def line_economics(spark: SparkSession, root: str) -> DataFrame:
    return line_ops.line_economics(lines(spark, root))


LINE_ECONOMICS_SQL = f"""
WITH {LINES_SQL}
SELECT invoice_no, line_no, CAST(_gross AS DOUBLE) AS gross_sales_gbp,
       CAST(_discount AS DOUBLE) AS discount_amount_gbp, CAST(_net AS DOUBLE) AS net_revenue_gbp,
       CAST(_margin_rate AS DOUBLE) AS gross_margin_pct, CAST(_margin AS DOUBLE) AS gross_margin_gbp
FROM amt
"""


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    return ops.executive_kpis(lines_with_amounts(spark, root))


EXECUTIVE_KPIS_SQL = f"""
WITH {LINES_SQL}
SELECT CAST(ROUND(COALESCE(SUM(_net), 0), 2) AS DOUBLE) AS net_revenue_gbp,
       CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units_sold,
       COALESCE(ROUND(SUM(_net) / NULLIF(COUNT(DISTINCT invoice_no), 0), 2), 0) AS revenue_per_invoice,
       COALESCE(ROUND(100 * SUM(_margin) / NULLIF(SUM(_net), 0), 2), 0) AS gross_margin_pct
FROM amt WHERE quantity > 0
"""


def weekly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return ops.weekly_revenue(lines_with_amounts(spark, root))


WEEKLY_REVENUE_SQL = f"""
WITH {LINES_SQL},
w AS (SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start,
             COALESCE(SUM(_net), 0) AS rev
      FROM amt WHERE quantity > 0 GROUP BY 1),
s AS (SELECT (SELECT week_start FROM w ORDER BY rev DESC, week_start LIMIT 1) AS peak,
             (SELECT week_start FROM w ORDER BY rev ASC, week_start LIMIT 1) AS trough,
             (SELECT rev FROM w ORDER BY week_start LIMIT 1) AS first_rev,
             (SELECT rev FROM w ORDER BY week_start DESC LIMIT 1) AS last_rev)
SELECT week_start, CAST(rev AS DOUBLE) AS net_revenue_gbp, week_start = peak AS is_peak,
       week_start = trough AS is_trough,
       CASE WHEN first_rev <> 0 THEN CAST(100 * (last_rev - first_rev) AS DOUBLE) / CAST(first_rev AS DOUBLE) END
         AS overall_change_pct
FROM w, s
"""


def channel_mix(spark: SparkSession, root: str) -> DataFrame:
    return ops.channel_mix(lines_with_amounts(spark, root))


CHANNEL_MIX_SQL = f"""
WITH {LINES_SQL},
c AS (SELECT channel, COALESCE(SUM(_net), 0) AS rev FROM amt WHERE quantity > 0 GROUP BY 1)
SELECT channel, CAST(rev AS DOUBLE) AS net_revenue_gbp,
       CAST(rev AS DOUBLE) * 100 / SUM(CAST(rev AS DOUBLE)) OVER () AS share_pct,
       CAST(row_number() OVER (ORDER BY rev DESC, channel ASC NULLS LAST) AS INTEGER) AS revenue_rank
FROM c
"""


def category_mix(spark: SparkSession, root: str) -> DataFrame:
    return ops.category_mix(lines_with_amounts(spark, root))


CATEGORY_MIX_SQL = f"""
WITH {LINES_SQL},
c AS (SELECT category, COALESCE(SUM(_net), 0) AS rev FROM amt WHERE quantity > 0 GROUP BY 1),
r AS (SELECT category, rev, CAST(rev AS DOUBLE) * 100 / SUM(CAST(rev AS DOUBLE)) OVER () AS share_pct,
             CAST(row_number() OVER (ORDER BY rev DESC, category ASC NULLS LAST) AS INTEGER) AS revenue_rank
      FROM c)
SELECT category, CAST(rev AS DOUBLE) AS net_revenue_gbp, share_pct, revenue_rank,
       share_pct - lead(share_pct) OVER (ORDER BY revenue_rank) AS lead_over_next_pct
FROM r
"""


def seasonality_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ops.seasonality_matrix(lines_with_amounts(spark, root))


SEASONALITY_MATRIX_SQL = f"""
WITH {LINES_SQL},
p AS (SELECT * FROM amt WHERE quantity > 0),
cells AS (SELECT category, month(invoice_date) AS month, COALESCE(SUM(_net), 0) AS rev FROM p GROUP BY 1, 2),
spine AS (SELECT DISTINCT category, m AS month FROM p, range(1, 13) t(m)),
best AS (SELECT month FROM cells GROUP BY month ORDER BY SUM(rev) DESC, month LIMIT 1)
SELECT s.category, CAST(s.month AS INTEGER) AS month, CAST(COALESCE(c.rev, 0) AS DOUBLE) AS net_revenue_gbp,
       s.month = (SELECT month FROM best) AS is_strongest_month
FROM spine s LEFT JOIN cells c USING (category, month)
"""


def seasonality_index(spark: SparkSession, root: str, period: str = "month") -> DataFrame:
    return ops.seasonality_index(lines_with_amounts(spark, root), period)


SEASONALITY_INDEX_SQL = f"""
WITH {LINES_SQL},
v AS (SELECT month(invoice_date) AS pv, _net FROM amt WHERE _net IS NOT NULL),
o AS (SELECT AVG(CAST(_net AS DOUBLE)) AS m, SUM(_net) AS s FROM v)
SELECT CAST(pv AS INTEGER) AS period_value,
       CASE WHEN (SELECT s FROM o) = 0 THEN 1.0
            ELSE AVG(CAST(_net AS DOUBLE)) / (SELECT m FROM o) END AS seasonality_index
FROM v GROUP BY pv
"""


def holiday_lift(spark: SparkSession, root: str) -> DataFrame:
    holidays = flatten_holidays(table(spark, root, "holiday_payloads")).filter(
        F.col("region") == "england-and-wales"
    )
    return ops.holiday_lift(lines_with_amounts(spark, root), holidays)


HOLIDAY_LIFT_SQL = f"""
WITH {LINES_SQL},
h0 AS (SELECT DISTINCT CAST(e.date AS DATE) AS d, e.title AS name
       FROM (SELECT division, unnest(events) AS e FROM holiday_payloads)
       WHERE division = 'england-and-wales'),
h AS (SELECT d, MIN(name) AS name FROM h0 GROUP BY d),
v AS (SELECT CAST(invoice_date AS DATE) AS day, _net FROM amt WHERE _net IS NOT NULL),
j AS (SELECT h.d, h.name,
             SUM(CASE WHEN v.day BETWEEN h.d - 3 AND h.d + 3 THEN _net END) AS ws,
             COUNT(CASE WHEN v.day BETWEEN h.d - 3 AND h.d + 3 THEN 1 END) AS wn,
             SUM(CASE WHEN v.day BETWEEN h.d - 31 AND h.d - 4 THEN _net END) AS bs,
             COUNT(CASE WHEN v.day BETWEEN h.d - 31 AND h.d - 4 THEN 1 END) AS bn
      FROM h JOIN v ON v.day BETWEEN h.d - 31 AND h.d + 3 GROUP BY 1, 2)
SELECT d AS holiday_date, name AS holiday_name,
       CASE WHEN bs <> 0 THEN CAST(ROUND(CAST(ws AS DECIMAL(38,10)) / wn / (CAST(bs AS DECIMAL(38,10)) / bn), 4) AS DOUBLE) END AS lift
FROM j WHERE wn > 0 AND bn > 0
"""


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    dates = table(spark, root, "retail_lines").select(F.to_date("invoice_date").alias("date")).distinct()
    return ops.calendar_features(dates)


CALENDAR_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT CAST(invoice_date AS DATE) AS date FROM retail_lines)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(quarter(date) AS INTEGER) AS quarter, CAST(weekofyear(date) AS INTEGER) AS week,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday,
       CAST(CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(CASE WHEN month(date) = 12 THEN 1 ELSE 0 END AS INTEGER) AS is_december,
       CAST(CASE WHEN month(date) = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_january,
       CASE WHEN month(date) IN (3, 4, 5) THEN 'Spring' WHEN month(date) IN (6, 7, 8) THEN 'Summer'
            WHEN month(date) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season,
       CAST(CASE WHEN month(date) >= 11 THEN GREATEST(make_date(year(date), 12, 25) - date, 0) ELSE -1 END AS INTEGER)
         AS days_to_christmas,
       CAST(CASE WHEN month(date) >= 4 THEN year(date) ELSE year(date) - 1 END AS INTEGER) AS fiscal_year,
       CAST(((month(date) + 8) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
       sin(2 * pi() * weekofyear(date) / 52) AS week_sin, cos(2 * pi() * weekofyear(date) / 52) AS week_cos
FROM d
"""


def period_kpis(spark: SparkSession, root: str, period: str = "week") -> DataFrame:
    return ops.period_kpis(lines_with_amounts(spark, root), period)


PERIOD_KPIS_SQL = f"""
WITH {LINES_SQL},
p AS (SELECT *, CAST(date_trunc('week', invoice_date) AS DATE) AS ps FROM amt WHERE quantity > 0),
b AS (SELECT CAST(date_trunc('week', MAX(invoice_date)) AS DATE) AS cur FROM p),
c AS (SELECT p.* FROM p, b WHERE ps = cur),
prev AS (SELECT SUM(_net) AS r FROM p, b WHERE ps = cur - 7),
ya AS (SELECT SUM(_net) AS r FROM p, b WHERE ps = cur - 364),
k AS (SELECT COALESCE(SUM(_net), 0) AS net, COALESCE(SUM(quantity), 0) AS units,
             COUNT(DISTINCT invoice_no) AS inv, SUM(_margin) AS margin FROM c),
cats AS (SELECT list(category ORDER BY r DESC, category)[1:5] AS top_categories
         FROM (SELECT category, COALESCE(SUM(_net), 0) AS r FROM c WHERE category IS NOT NULL GROUP BY 1)),
chans AS (SELECT list(channel ORDER BY r DESC, channel) AS channels_ranked
          FROM (SELECT channel, COALESCE(SUM(_net), 0) AS r FROM c WHERE channel IS NOT NULL GROUP BY 1))
SELECT 'week' AS period, (SELECT cur FROM b) AS period_start,
       CAST(ROUND(net, 2) AS DOUBLE) AS net_revenue_gbp, CAST(units AS BIGINT) AS units_sold,
       COALESCE(ROUND(net / NULLIF(inv, 0), 2), 0) AS revenue_per_invoice,
       COALESCE(ROUND(100 * margin / NULLIF(net, 0), 2), 0) AS gross_margin_pct,
       CASE WHEN (SELECT r FROM prev) <> 0 THEN CAST(net - (SELECT r FROM prev) AS DOUBLE) * 100 / CAST((SELECT r FROM prev) AS DOUBLE) END
         AS change_vs_previous_pct,
       CASE WHEN (SELECT r FROM ya) <> 0 THEN CAST(net - (SELECT r FROM ya) AS DOUBLE) * 100 / CAST((SELECT r FROM ya) AS DOUBLE) END
         AS change_vs_last_year_pct,
       COALESCE((SELECT top_categories FROM cats), []) AS top_categories,
       COALESCE((SELECT channels_ranked FROM chans), []) AS channels_ranked
FROM k
"""
