"""Loyalty queries: moves between customer segments, and training data for campaign response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import loyalty as ops
from basketry.plans.inputs import LINES_SQL, lines_with_amounts, table


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    """How customers move between loyalty tiers from one month to the next, newcomers and lapsing customers included."""
    return ops.segment_migration(lines_with_amounts(spark, root))


SEGMENT_MIGRATION_SQL = f"""
WITH {LINES_SQL},
k AS (SELECT customer_id AS c, CAST(invoice_date AS DATE) AS d, COALESCE(_net, 0) AS r FROM amt
      WHERE customer_id IS NOT NULL AND quantity > 0 AND NOT is_return),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', MIN(d)), date_trunc('month', MAX(d)), INTERVAL 1 MONTH)) AS DATE) AS month FROM k),
g AS (SELECT month, last_day(month) AS e, c FROM m CROSS JOIN (SELECT DISTINCT c FROM k)),
s AS (SELECT month, g.c, MAX(d) AS latest, SUM(r) FILTER (WHERE d >= e - 365) AS spent, any_value(e) AS e
      FROM g LEFT JOIN k ON k.c = g.c AND d <= e GROUP BY 1, 2),
t AS (SELECT month, c, CASE WHEN latest IS NULL THEN 'New' WHEN date_diff('day', latest, e) > 180 THEN 'Inactive'
                            WHEN spent < 50 THEN 'Bronze' WHEN spent < 150 THEN 'Silver' WHEN spent < 350 THEN 'Gold' ELSE 'Platinum' END AS seg FROM s),
u AS (SELECT month, lag(seg) OVER (PARTITION BY c ORDER BY month) AS from_segment, seg AS to_segment FROM t)
SELECT month, from_segment, to_segment, COUNT(*) AS customers FROM u
WHERE from_segment IS NOT NULL AND NOT (from_segment = 'New' AND to_segment = 'New') GROUP BY 1, 2, 3
"""


def campaign_training_set(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each recipient when a campaign was sent, with the outcome as label."""
    return ops.campaign_training_set(
        table(spark, root, "campaign_sends"), table(spark, root, "crm_customers"), lines_with_amounts(spark, root)
    )


CAMPAIGN_TRAINING_SET_SQL = f"""
WITH {LINES_SQL},
s AS (SELECT campaign_id, customer_id, MAX(sent_date) AS t, MAX(open_flag) AS o, MAX(conversion_flag) AS v FROM campaign_sends GROUP BY 1, 2),
k AS (SELECT customer_id, CAST(invoice_date AS DATE) AS d, invoice_date, ingested_at, COALESCE(_net, 0) AS r FROM amt WHERE quantity > 0 AND NOT is_return),
b AS (SELECT campaign_id, s.customer_id, MAX(d) AS latest, COUNT(DISTINCT d) FILTER (WHERE d >= CAST(t AS DATE) - 365) AS f,
             SUM(r) FILTER (WHERE d >= CAST(t AS DATE) - 365) AS m
      FROM s JOIN k ON k.customer_id = s.customer_id AND invoice_date < t AND ingested_at < t GROUP BY 1, 2),
p AS (SELECT s.campaign_id, s.customer_id, COUNT(*) AS n, AVG(CAST(e.o AS INTEGER)) AS opened
      FROM s JOIN s e ON e.customer_id = s.customer_id AND e.t < s.t GROUP BY 1, 2),
c AS (SELECT campaign_id, s.customer_id, age_band, acquisition_channel, preferred_category FROM s JOIN crm_customers c ON c.customer_id = s.customer_id AND updated_at < t
      QUALIFY row_number() OVER (PARTITION BY campaign_id, s.customer_id ORDER BY updated_at DESC) = 1)
SELECT s.campaign_id, s.customer_id, t AS sent_date, date_diff('day', latest, CAST(t AS DATE)) AS recency_days, COALESCE(f, 0) AS frequency_365d,
       CAST(COALESCE(m, 0) AS DOUBLE) AS monetary_365d, COALESCE(n, 0) AS prior_sends, opened AS prior_open_rate,
       age_band, acquisition_channel, preferred_category, v AS converted
FROM s LEFT JOIN b USING (campaign_id, customer_id) LEFT JOIN p USING (campaign_id, customer_id) LEFT JOIN c USING (campaign_id, customer_id)
"""
