"""Merchandising queries: channel profit, stock-outs, competitors' prices, recommendations and unusual sales days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import merchandising as ops
from basketry.plans.inputs import LINES_SQL, lines, lines_with_amounts, table
from basketry.plans.inventory import LANDED_COST_SQL
from basketry.plans.market import FLATTEN_VARIANTS_SQL
from basketry.sources.lake import cut_lineage, run_dir
from basketry.sources.models import record_model


def channel_profit(spark: SparkSession, root: str) -> DataFrame:
    """Profit per sales channel and month after landed cost, handling and channel fees."""
    return ops.channel_profit(lines_with_amounts(spark, root), table(spark, root, "sku_costs"))


CHANNEL_PROFIT_SQL = f"""
WITH {LINES_SQL},
k AS (SELECT lc.*, s.fulfilment_cost_gbp + s.packaging_cost_gbp + s.markdown_cost_gbp AS extra
      FROM ({LANDED_COST_SQL}) lc JOIN sku_costs s USING (sku_id) WHERE lc.landed_cost_gbp IS NOT NULL),
j AS (SELECT date_trunc('month', invoice_date)::DATE AS month, channel, quantity, CAST(_net AS DOUBLE) AS net, k.*,
             CASE channel WHEN 'amazon' THEN amazon_fee_gbp WHEN 'ebay' THEN ebay_fee_gbp WHEN 'web' THEN shopify_fee_gbp ELSE 0 END AS fee
      FROM amt LEFT JOIN k ON stock_code = sku_id WHERE _net IS NOT NULL),
s AS (SELECT month, channel, COALESCE(SUM(net) FILTER (WHERE sku_id IS NOT NULL), 0) AS net_revenue_gbp,
             COALESCE(SUM(quantity * (landed_cost_gbp + extra)), 0) AS product_cost_gbp,
             COALESCE(SUM(quantity * fee) FILTER (WHERE sku_id IS NOT NULL), 0) AS channel_fees_gbp,
             COALESCE(SUM(net) FILTER (WHERE sku_id IS NULL), 0) AS uncosted_revenue_gbp FROM j GROUP BY 1, 2)
SELECT month, channel, net_revenue_gbp, product_cost_gbp, channel_fees_gbp,
       net_revenue_gbp - product_cost_gbp - channel_fees_gbp AS profit_gbp, uncosted_revenue_gbp FROM s
"""


def stockout_losses(spark: SparkSession, root: str) -> DataFrame:
    """Every out-of-stock spell per SKU and warehouse, with the sales it probably cost."""
    return ops.stockout_losses(table(spark, root, "stock_snapshots"), table(spark, root, "sku_costs"))


STOCKOUT_LOSSES_SQL = """
WITH d AS (SELECT snapshot_date, product_id, warehouse_id, MAX(stock_on_hand) AS stock, MAX(avg_daily_units_sold_30d) AS rate
           FROM stock_snapshots GROUP BY 1, 2, 3),
n AS (SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY product_id, warehouse_id, COALESCE(stock <= 0, false) ORDER BY snapshot_date) AS island,
             lead(snapshot_date) OVER w IS NULL AS newest FROM d WINDOW w AS (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date)),
s AS (SELECT product_id, warehouse_id, MIN(snapshot_date) AS start_date, MAX(snapshot_date) AS end_date, AVG(rate) AS rate, bool_or(newest) AS is_open
      FROM n WHERE stock <= 0 GROUP BY product_id, warehouse_id, island)
SELECT product_id, warehouse_id, start_date, end_date, date_diff('day', start_date, end_date) + 1 AS days, is_open,
       (date_diff('day', start_date, end_date) + 1) * rate AS lost_units,
       (date_diff('day', start_date, end_date) + 1) * rate * unit_price_gbp AS lost_revenue_gbp
FROM s LEFT JOIN sku_costs ON sku_id = product_id
"""


def competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    """The shop's prices against what other sellers ask for the same products on the marketplace."""
    return ops.competitor_prices(table(spark, root, "catalogue_products"), table(spark, root, "listing_pages"))


COMPETITOR_PRICES_SQL = rf"""
WITH own AS (SELECT product_id, MIN(price_gbp) AS own_price_gbp,
                    any_value(list_distinct(regexp_extract_all(lower(title), '[\p{{L}}\p{{Nd}}]+'))) AS words
             FROM ({FLATTEN_VARIANTS_SQL}) WHERE price_gbp > 0 GROUP BY 1),
i AS (SELECT page_id, unnest(item_summaries) AS i, generate_subscripts(item_summaries, 1) AS place FROM listing_pages),
o AS (SELECT i.itemId AS id, TRY_CAST(i.price.value AS DOUBLE) AS price, i.price.currency AS currency, i.condition AS condition,
             regexp_extract_all(lower(i.title), '[\p{{L}}\p{{Nd}}]+') AS words
      FROM i WHERE i.itemId IS NOT NULL QUALIFY row_number() OVER (PARTITION BY i.itemId ORDER BY page_id DESC, place DESC) = 1),
m AS (SELECT product_id, own_price_gbp, price FROM own JOIN o ON len(own.words) > 0 AND list_has_all(o.words, own.words)
      WHERE currency = 'GBP' AND price > 0 AND lower(trim(condition)) = 'new')
SELECT product_id, any_value(own_price_gbp) AS own_price_gbp, COUNT(*) AS offers, MIN(price) AS lowest_offer_gbp,
       quantile_cont(price, 0.5) AS median_offer_gbp,
       100 * (any_value(own_price_gbp) - quantile_cont(price, 0.5)) / quantile_cont(price, 0.5) AS price_gap_pct
FROM m GROUP BY 1
"""


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Five products to offer each customer next, from what customers with similar purchases bought."""
    return ops.product_recommendations(lines(spark, root))


PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {LINES_SQL},
h AS (SELECT DISTINCT customer_id AS c, stock_code AS s FROM l
      WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND quantity > 0 AND NOT is_return),
n AS (SELECT s, COUNT(*) AS n FROM h GROUP BY 1),
p AS (SELECT a.s AS x, b.s AS y, COUNT(*) AS owners FROM h a JOIN h b ON a.c = b.c AND a.s <> b.s GROUP BY 1, 2),
k AS (SELECT x, y, CAST(ROUND(1000000 * owners / sqrt(nx.n * ny.n)) AS BIGINT) AS likeness
      FROM p JOIN n nx ON nx.s = x JOIN n ny ON ny.s = y),
near AS (SELECT * FROM k WHERE likeness > 0 QUALIFY row_number() OVER (PARTITION BY x ORDER BY likeness DESC, y) <= 20),
v AS (SELECT h.c, near.x AS s, CAST(SUM(likeness) AS BIGINT) AS score FROM h JOIN near ON near.y = h.s GROUP BY 1, 2)
SELECT c AS customer_id, row_number() OVER (PARTITION BY c ORDER BY score DESC, s) AS rank, s AS stock_code, score / 1000000 AS score
FROM v ANTI JOIN h USING (c, s) QUALIFY rank <= 5
"""


def sales_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a SKU's sales break with its usual pattern; the usual ranges are saved with the run."""
    features = cut_lineage(ops.sales_day_features(lines(spark, root)))
    out = run_dir(spark, "sales_anomalies")
    ops.fit_usual_ranges(features).write.parquet(out)
    record_model(spark, "sales_anomalies", out)
    return ops.sales_anomalies(features, spark.read.parquet(out))
