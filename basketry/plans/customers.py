"""Customer queries: RFM, behaviour, CRM status, engagement, matrix and churn labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.frames import attach_scalars
from basketry.operators import churn
from basketry.operators import customers as ops
from basketry.plans.inputs import CUSTOMER_COLUMNS, LINES_SQL, lines, lines_with_amounts, prepared_lines, table
from basketry.sources.lake import cut_lineage


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return ops.rfm_scores(ops.rfm(lines_with_amounts(spark, root)))


RFM_SQL = f"""{LINES_SQL},
ref AS (SELECT CAST(MAX(invoice_date) AS DATE) AS d FROM amt),
s AS (SELECT customer_id, CAST(invoice_date AS DATE) AS day, _net FROM amt, ref
      WHERE customer_id IS NOT NULL AND quantity > 0 AND NOT is_return
        AND CAST(invoice_date AS DATE) BETWEEN ref.d - 365 AND ref.d),
r AS (SELECT customer_id, CAST((SELECT d FROM ref) - MAX(day) AS INTEGER) AS recency_days,
             CAST(COUNT(DISTINCT day) AS BIGINT) AS frequency, CAST(COALESCE(SUM(_net), 0) AS DOUBLE) AS monetary
      FROM s GROUP BY 1),
q AS (SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS e, COUNT(*) AS n FROM r),
sc AS (SELECT r.*, monetary / frequency AS avg_order_value,
              CAST(5 - (CASE WHEN e[1] < recency_days THEN 1 ELSE 0 END + CASE WHEN e[2] < recency_days THEN 1 ELSE 0 END
                        + CASE WHEN e[3] < recency_days THEN 1 ELSE 0 END + CASE WHEN e[4] < recency_days THEN 1 ELSE 0 END) AS INTEGER) AS r_score,
              row_number() OVER (ORDER BY frequency, customer_id) AS fr,
              row_number() OVER (ORDER BY monetary, customer_id) AS mr, n
       FROM r, q),
scores AS (SELECT customer_id, recency_days, frequency, monetary, avg_order_value, r_score,
                  CAST(CASE WHEN n <= 1 THEN 1 ELSE GREATEST(1, ceil(5.0 * (fr - 1) / (n - 1))) END AS INTEGER) AS f_score,
                  CAST(CASE WHEN n <= 1 THEN 1 ELSE GREATEST(1, ceil(5.0 * (mr - 1) / (n - 1))) END AS INTEGER) AS m_score
           FROM sc),
rfm AS (SELECT *, CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm_score,
               CAST(100 * r_score + 10 * f_score + m_score AS VARCHAR) AS rfm_segment FROM scores)
"""

RFM_SCORES_SQL = f"""
WITH {RFM_SQL}
SELECT * FROM rfm
"""


def customer_behaviour(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_behaviour(cut_lineage(lines_with_amounts(spark, root).select(*CUSTOMER_COLUMNS)))


BEHAVIOUR_SQL = """
k AS (SELECT * FROM amt WHERE customer_id IS NOT NULL),
bs AS (SELECT customer_id, AVG(u) AS avg_basket_size FROM (
         SELECT customer_id, invoice_no, SUM(quantity) AS u FROM k GROUP BY 1, 2) GROUP BY 1),
br AS (SELECT customer_id, CAST(COUNT(DISTINCT category) AS BIGINT) AS category_breadth FROM k GROUP BY 1),
ch AS (SELECT customer_id, channel AS preferred_channel FROM (
         SELECT customer_id, channel, row_number() OVER (PARTITION BY customer_id ORDER BY COUNT(*) DESC, channel) AS rn
         FROM k WHERE channel IS NOT NULL GROUP BY 1, 2) WHERE rn = 1),
gp AS (SELECT customer_id, AVG(floor(epoch(invoice_date - pd) / 86400)) AS avg_days_between_orders FROM (
         SELECT customer_id, invoice_date, lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS pd
         FROM (SELECT DISTINCT customer_id, invoice_date FROM k)) WHERE pd IS NOT NULL GROUP BY 1),
se AS (SELECT customer_id, season AS preferred_season FROM (
         SELECT customer_id, season, row_number() OVER (PARTITION BY customer_id ORDER BY SUM(_net) DESC NULLS LAST, season) AS rn
         FROM (SELECT *, CASE WHEN month(invoice_date) IN (3, 4, 5) THEN 'Spring' WHEN month(invoice_date) IN (6, 7, 8) THEN 'Summer'
                              WHEN month(invoice_date) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season FROM k)
         GROUP BY 1, 2) WHERE rn = 1),
beh AS (SELECT bs.customer_id, avg_basket_size, category_breadth, preferred_channel, avg_days_between_orders, preferred_season
        FROM bs JOIN br USING (customer_id) LEFT JOIN ch USING (customer_id) LEFT JOIN gp USING (customer_id)
        LEFT JOIN se USING (customer_id))
"""

CUSTOMER_BEHAVIOUR_SQL = f"""
WITH {LINES_SQL}, {BEHAVIOUR_SQL}
SELECT * FROM beh
"""


def frequency_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.frequency_trend(lines(spark, root))


TREND_SQL = """
ft0 AS (SELECT customer_id,
               COUNT(DISTINCT invoice_no) FILTER (WHERE CAST(invoice_date AS DATE) BETWEEN (SELECT CAST(MAX(invoice_date) AS DATE) FROM l) - 90
                                                   AND (SELECT CAST(MAX(invoice_date) AS DATE) FROM l)) AS r,
               COUNT(DISTINCT invoice_no) FILTER (WHERE CAST(invoice_date AS DATE) BETWEEN (SELECT CAST(MAX(invoice_date) AS DATE) FROM l) - 180
                                                   AND (SELECT CAST(MAX(invoice_date) AS DATE) FROM l) - 91) AS p
        FROM l WHERE customer_id IS NOT NULL GROUP BY 1),
ft AS (SELECT customer_id, CAST(r AS BIGINT) AS recent_invoices, CAST(p AS BIGINT) AS prior_invoices,
              CASE WHEN r > 1.1 * p THEN 'increasing' WHEN r < 0.9 * p THEN 'declining' ELSE 'stable' END AS frequency_trend
       FROM ft0)
"""

FREQUENCY_TREND_SQL = f"""
WITH {LINES_SQL}, {TREND_SQL}
SELECT * FROM ft
"""


def customer_status(spark: SparkSession, root: str) -> DataFrame:
    return ops.customer_status(ops.current_customers(table(spark, root, "crm_customers")))


CURRENT_CRM_SQL = """
cur AS (SELECT * FROM crm_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
"""

CUSTOMER_STATUS_SQL = f"""
WITH {CURRENT_CRM_SQL}
SELECT customer_id,
       CASE WHEN customer_lifetime_value_gbp IS NULL THEN NULL WHEN customer_lifetime_value_gbp < 50 THEN 'Bronze'
            WHEN customer_lifetime_value_gbp < 150 THEN 'Silver' WHEN customer_lifetime_value_gbp < 350 THEN 'Gold'
            ELSE 'Platinum' END AS loyalty_tier,
       DATE '2024-08-31' - CAST(last_purchase_date AS DATE) <= 180 AS is_active_by_recency,
       sha256(lower(trim(email))) AS email_hash
FROM cur
"""


def campaign_engagement(spark: SparkSession, root: str) -> DataFrame:
    return ops.campaign_engagement(table(spark, root, "campaign_sends"))


ENGAGEMENT_SQL = """
eng AS (SELECT customer_id, COUNT(*) AS campaigns, AVG(CAST(open_flag AS INTEGER)) AS open_rate,
               AVG(CAST(click_flag AS INTEGER)) AS click_rate, AVG(CAST(conversion_flag AS INTEGER)) AS conversion_rate
        FROM (SELECT DISTINCT ON (campaign_id, customer_id) * FROM campaign_sends) GROUP BY 1)
"""

CAMPAIGN_ENGAGEMENT_SQL = f"""
WITH {ENGAGEMENT_SQL}
SELECT * FROM eng
"""


def customer_matrix_frame(spark: SparkSession, root: str, lines: DataFrame | None = None) -> DataFrame:
    """The customer matrix, materialised once so that models iterating over it do not rebuild it."""
    if lines is None:
        with prepared_lines(spark, root, *CUSTOMER_COLUMNS) as prepared:
            return customer_matrix_frame(spark, root, prepared)
    scores = ops.rfm_scores(ops.rfm(lines))
    current = ops.current_customers(table(spark, root, "crm_customers"))
    return cut_lineage(ops.customer_matrix(scores, ops.customer_behaviour(lines), ops.frequency_trend(lines), current))


def customer_matrix(spark: SparkSession, root: str) -> DataFrame:
    return customer_matrix_frame(spark, root)


MATRIX_SQL = f"""{RFM_SQL}, {BEHAVIOUR_SQL}, {TREND_SQL}, {CURRENT_CRM_SQL},
mx AS (SELECT rfm.*, beh.avg_basket_size, beh.category_breadth, beh.preferred_channel, beh.avg_days_between_orders,
              beh.preferred_season, ft.frequency_trend, cur.postcode_area, cur.age_band, cur.gender, cur.acquisition_channel,
              cur.first_purchase_date, cur.last_purchase_date, cur.customer_lifetime_value_gbp, cur.total_orders, cur.is_active,
              cur.preferred_category,
              CASE WHEN customer_lifetime_value_gbp IS NULL THEN NULL WHEN customer_lifetime_value_gbp < 50 THEN 'Bronze'
                   WHEN customer_lifetime_value_gbp < 150 THEN 'Silver' WHEN customer_lifetime_value_gbp < 350 THEN 'Gold'
                   ELSE 'Platinum' END AS loyalty_tier,
              CASE WHEN cur.customer_id IS NULL THEN NULL
                   WHEN postcode_area IN ('EC', 'WC', 'W1', 'SW1', 'SE1', 'E1') THEN 'Central London'
                   WHEN postcode_area LIKE 'LS%' THEN 'Yorkshire' WHEN postcode_area LIKE 'L%' THEN 'North West'
                   WHEN postcode_area LIKE 'M%' THEN 'Greater Manchester' WHEN postcode_area LIKE 'B%' THEN 'West Midlands'
                   ELSE 'Other UK' END AS geo_region
       FROM rfm LEFT JOIN beh USING (customer_id) LEFT JOIN ft USING (customer_id) LEFT JOIN cur USING (customer_id))
"""

CUSTOMER_MATRIX_SQL = f"""
WITH {MATRIX_SQL}
SELECT * FROM mx
"""


def churn_labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.churn_labels(customer_matrix_frame(spark, root))


LABELS_SQL = """
st AS (SELECT COUNT(*) FILTER (WHERE NOT COALESCE(is_active, false)) AS p1, COUNT(*) AS n,
              quantile_cont(recency_days, 0.75) AS p75, quantile_cont(recency_days, 0.5) AS p50 FROM mx),
c2 AS (SELECT COUNT(*) FILTER (WHERE COALESCE(recency_days >= p75 OR frequency_trend = 'declining', false)) AS p2 FROM mx, st),
rule AS (SELECT CASE WHEN LEAST(p1, n - p1) >= 10 THEN 'crm_flag'
                     WHEN p2 > 0 AND p2 < n THEN 'recency_or_trend' ELSE 'recency_median' END AS r FROM st, c2),
lab AS (SELECT customer_id,
               CASE WHEN r = 'crm_flag' THEN NOT COALESCE(is_active, false)
                    WHEN r = 'recency_or_trend' THEN COALESCE(recency_days >= p75 OR frequency_trend = 'declining', false)
                    ELSE COALESCE(recency_days > p50, false) END AS churned, r AS label_rule
        FROM mx, st, rule)
"""

CHURN_LABELS_SQL = f"""
WITH {MATRIX_SQL}, {LABELS_SQL}
SELECT * FROM lab
"""


def segment_profiles(spark: SparkSession, root: str) -> DataFrame:
    scores = ops.rfm_scores(ops.rfm(lines_with_amounts(spark, root)))
    return ops.segment_profiles(scores.withColumn("cluster_id", F.col("r_score")))


SEGMENT_PROFILES_SQL = f"""
WITH {RFM_SQL},
p AS (SELECT r_score AS cluster_id, COUNT(*) AS size, AVG(recency_days) AS mean_recency, AVG(frequency) AS mean_frequency,
             AVG(monetary) AS mean_monetary FROM rfm GROUP BY 1),
k AS (SELECT *, CAST(row_number() OVER (ORDER BY mean_monetary DESC, mean_frequency DESC, mean_recency ASC, cluster_id) AS INTEGER) AS segment_rank FROM p)
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, segment_rank,
       CASE segment_rank WHEN 1 THEN 'Champions' WHEN 2 THEN 'Loyal' WHEN 3 THEN 'Growth' WHEN 4 THEN 'At Risk'
            WHEN 5 THEN 'Dormant' WHEN 6 THEN 'Reactivation' ELSE 'Segment ' || segment_rank END AS segment_name,
       CAST(size AS BIGINT) AS size, mean_recency, mean_frequency, mean_monetary
FROM k
"""


def classifier_metrics(spark: SparkSession, root: str) -> DataFrame:
    matrix = customer_matrix_frame(spark, root)
    labels = ops.churn_labels(matrix)
    scored = labels.join(matrix.select("customer_id", "recency_days"), "customer_id")
    top = scored.agg(F.max("recency_days").alias("_max"))
    scored = attach_scalars(scored, top).withColumn(
        "score", F.col("recency_days") / (F.lit(1.0) + F.col("_max"))
    )
    return churn.classifier_metrics(scored, "churned", "score")


CLASSIFIER_METRICS_SQL = f"""
WITH {MATRIX_SQL}, {LABELS_SQL},
sco AS (SELECT lab.churned, mx.recency_days / (1.0 + (SELECT MAX(recency_days) FROM mx)) AS score
      FROM lab JOIN mx USING (customer_id)),
pairs AS (SELECT SUM(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS w
          FROM sco a JOIN sco b ON a.churned AND NOT b.churned),
cnt AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE churned) AS p,
               AVG(CASE WHEN (score >= 0.5) = churned THEN 1.0 ELSE 0.0 END) AS acc FROM sco)
SELECT CAST(n AS BIGINT) AS customers, CAST(p AS BIGINT) AS positives,
       CASE WHEN p = 0 OR p = n THEN 0.5 ELSE (SELECT w FROM pairs) / (p * (n - p)) END AS roc_auc,
       acc AS accuracy
FROM cnt
"""
