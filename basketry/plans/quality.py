"""Data-quality queries over the landed tables.

The standard suite runs before every refresh: row counts, required columns
and duplicate keys on the three core tables, plus order-line price sanity.
The lake suite runs a generic row count and date-continuity check on every
landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.calendar import ntz
from basketry.operators import quality as dq
from basketry.plans.inputs import table
from basketry.plans.matrices import both_matrix_frames
from basketry.sources.landed import LANDED_TABLES
from basketry.sources.lake import run_dir
from basketry.sources.payloads import flatten_variants

# Expected inclusive row ranges of the core tables.
ROW_RANGES = {"retail_lines": (1_000, 5_000_000), "stock_positions": (50, 50_000), "crm_customers": (100, 2_000_000)}
# Required columns of the core tables.
REQUIRED = {
    "retail_lines": ["stock_code", "invoice_date", "quantity"],
    "stock_positions": ["sku_id", "stock_on_hand", "reorder_point"],
    "crm_customers": ["customer_id", "loyalty_tier", "customer_lifetime_value_gbp"],
}
# Duplicate keys of the core tables.
KEYS = {
    "retail_lines": ["invoice_no", "stock_code", "invoice_date", "quantity", "unit_price_gbp"],
    "stock_positions": ["sku_id"],
    "crm_customers": ["customer_id"],
}
# Numeric range checks: (table, column, low, high), inclusive.
RANGES = [
    ("retail_lines", "discount_pct", 0.0, 1.0),
    ("retail_lines", "quantity", -10_000, 10_000),
    ("stock_positions", "stock_on_hand", 0, 1_000_000_000),
    ("crm_customers", "customer_lifetime_value_gbp", 0, 1_000_000),
]
# Foreign keys: (fact table, fact column, master table, master column).
REFERENCES = [
    ("retail_lines", "stock_code", "sku_costs", "sku_id"),
    ("retail_lines", "customer_id", "crm_customers", "customer_id"),
    ("campaign_sends", "customer_id", "crm_customers", "customer_id"),
    ("stock_snapshots", "product_id", "sku_costs", "sku_id"),
]
# Continuity checks: (table, timestamp column).
CONTINUITY = [("retail_lines", "invoice_date"), ("stock_snapshots", "snapshot_date"), ("run_log", "started_at")]
# The column whose newest value tells when each landed table was last refreshed.
FRESHNESS_COLUMNS = {
    "retail_lines": "ingested_at", "catalogue_products": "updated_at", "sku_costs": "updated_at",
    "stock_positions": "as_of", "stock_snapshots": "snapshot_date", "crm_customers": "updated_at",
    "campaign_sends": "sent_date", "weather_payloads": "fetched_at", "holiday_payloads": "fetched_at",
    "market_observations": "published_at", "search_interest": "week_start", "run_log": "started_at",
}
AS_OF = "2024-09-01 00:00:00"


def dq_row_count(spark: SparkSession, root: str) -> DataFrame:
    return dq.union_all([dq.row_count_check(table(spark, root, t), t, *r) for t, r in ROW_RANGES.items()])


def dq_nulls(spark: SparkSession, root: str) -> DataFrame:
    return dq.union_all([dq.nulls_check(table(spark, root, t), t, c) for t, c in REQUIRED.items()])


def dq_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return dq.union_all([dq.duplicates_check(table(spark, root, t), t, k) for t, k in KEYS.items()])


def dq_price(spark: SparkSession, root: str) -> DataFrame:
    return dq.price_check(table(spark, root, "retail_lines"), "retail_lines", "unit_price_gbp")


def standard_checks(spark: SparkSession, root: str) -> DataFrame:
    """The ten standard checks; counts, nulls and price share one pass per table."""
    frames = []
    for t in ROW_RANGES:
        df = table(spark, root, t)
        parts = [dq.row_count_parts(t, *ROW_RANGES[t]), dq.nulls_parts(df, t, REQUIRED[t])]
        frames.append(dq.run_parts(df, parts))
        frames.append(dq.duplicates_check(df, t, KEYS[t]))
    lines = table(spark, root, "retail_lines")
    frames.append(dq.price_check(lines, "retail_lines", "unit_price_gbp"))
    return dq.union_all(frames)


def dq_standard(spark: SparkSession, root: str) -> DataFrame:
    """Run the standard suite, write it as a report table and return the written rows."""
    path = run_dir(spark, "quality_reports") + "/dq_standard"
    standard_checks(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def dq_range(spark: SparkSession, root: str) -> DataFrame:
    return dq.union_all([dq.range_check(table(spark, root, t), t, c, lo, hi) for t, c, lo, hi in RANGES])


def dq_referential(spark: SparkSession, root: str) -> DataFrame:
    return dq.union_all([
        dq.referential_check(table(spark, root, f), f, fc, table(spark, root, m), m, mc) for f, fc, m, mc in REFERENCES
    ])


def dq_continuity(spark: SparkSession, root: str) -> DataFrame:
    return dq.union_all([dq.continuity_check(table(spark, root, t), t, c) for t, c in CONTINUITY])


def dq_gtin(spark: SparkSession, root: str) -> DataFrame:
    variants = flatten_variants(table(spark, root, "catalogue_products"))
    return dq.gtin_check(variants, "catalogue_products", "barcode")


def dq_freshness(spark: SparkSession, root: str) -> DataFrame:
    frames = []
    for t, c in FRESHNESS_COLUMNS.items():
        df = table(spark, root, t)
        frames.append(df.agg(F.max(F.col(c).cast("timestamp_ntz")).alias("last_updated")).select(
            F.lit(t).alias("table_name"), "last_updated"))
    return dq.freshness(dq.union_all(frames), ntz(AS_OF))


def _date_like(df: DataFrame) -> str | None:
    for name in df.columns:
        if "date" in name.lower() or "dt" in name.lower():
            return name
    return None


def lake_checks(spark: SparkSession, root: str, tables=LANDED_TABLES) -> DataFrame:
    frames = []
    for t in tables:
        df = table(spark, root, t)
        counts, col = dq.row_count_parts(t, 1, 10_000_000), _date_like(df)
        frames.append(dq.run_parts(df, [counts]) if col is None else dq.continuity_check(df, t, col, also=counts[1]))
    if not frames:
        empty = spark.range(1).select(F.count(F.lit(1)).alias("_rows"))
        return empty.select(F.inline(F.array(dq.result_row(
            "no_data", "*", F.lit(None).cast("string"), F.lit("WARN"), F.lit(0), F.lit(0), F.lit("no table found")))))
    return dq.union_all(frames)


def dq_lake(spark: SparkSession, root: str) -> DataFrame:
    return lake_checks(spark, root)


def dq_rollup(spark: SparkSession, root: str) -> DataFrame:
    return dq.rollup(lake_checks(spark, root))


PRODUCT_MATRIX_COLUMNS = [
    "stock_code", "units_sold_12m", "revenue_12m", "avg_price", "price_std", "price_cv", "n_orders_12m",
    "n_customers_12m", "return_rate", "category", "brand", "unit_margin_pct", "avg_basket_position", "is_seasonal",
    "peak_month", "price_band", "median_price", "promo_share", "avg_promo_discount", "is_sparse", "days_cover",
    "stockout_probability", "abc_class", "xyz_class",
]
CUSTOMER_MATRIX_COLUMNS = [
    "customer_id", "recency_days", "frequency", "monetary", "avg_order_value", "r_score", "f_score", "m_score",
    "rfm_score", "rfm_segment", "avg_basket_size", "category_breadth", "preferred_channel", "avg_days_between_orders",
    "preferred_season", "frequency_trend", "postcode_area", "age_band", "gender", "acquisition_channel",
    "first_purchase_date", "last_purchase_date", "customer_lifetime_value_gbp", "total_orders", "is_active",
    "preferred_category", "loyalty_tier", "geo_region",
]


def dq_output_contract(spark: SparkSession, root: str) -> DataFrame:
    products, customers = both_matrix_frames(spark, root)
    return dq.union_all([
        dq.output_contract(products, "product_matrix", PRODUCT_MATRIX_COLUMNS),
        dq.output_contract(customers, "customer_matrix", CUSTOMER_MATRIX_COLUMNS),
    ])


# DuckDB statements of the checks' deterministic columns (message and check time are free).
DQ_ROW_COUNT_SQL = """
SELECT 'row_count' AS check_name, t AS table_name, CAST(NULL AS VARCHAR) AS target,
       CASE WHEN n < lo OR n > hi THEN 'FAIL' ELSE 'PASS' END AS status, n AS rows_checked,
       CASE WHEN n < lo OR n > hi THEN 1 ELSE 0 END AS rows_failed
FROM (SELECT 'retail_lines' AS t, COUNT(*) AS n, 1000 AS lo, 5000000 AS hi FROM retail_lines
      UNION ALL SELECT 'stock_positions', COUNT(*), 50, 50000 FROM stock_positions
      UNION ALL SELECT 'crm_customers', COUNT(*), 100, 2000000 FROM crm_customers)
"""

DQ_NULLS_SQL = """
SELECT 'nulls' AS check_name, t AS table_name, target, CASE WHEN f > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       n AS rows_checked, f AS rows_failed
FROM (SELECT 'retail_lines' AS t, 'stock_code,invoice_date,quantity' AS target, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE stock_code IS NULL) + COUNT(*) FILTER (WHERE invoice_date IS NULL)
             + COUNT(*) FILTER (WHERE quantity IS NULL) AS f FROM retail_lines
      UNION ALL SELECT 'stock_positions', 'sku_id,stock_on_hand,reorder_point', COUNT(*),
             COUNT(*) FILTER (WHERE sku_id IS NULL) + COUNT(*) FILTER (WHERE stock_on_hand IS NULL)
             + COUNT(*) FILTER (WHERE reorder_point IS NULL) FROM stock_positions
      UNION ALL SELECT 'crm_customers', 'customer_id,loyalty_tier,customer_lifetime_value_gbp', COUNT(*),
             COUNT(*) FILTER (WHERE customer_id IS NULL) + 1
             + COUNT(*) FILTER (WHERE customer_lifetime_value_gbp IS NULL) FROM crm_customers)
"""

DQ_DUPLICATES_SQL = """
SELECT 'duplicates' AS check_name, t AS table_name, target, CASE WHEN n - k > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       n AS rows_checked, n - k AS rows_failed
FROM (SELECT 'retail_lines' AS t, 'invoice_no,stock_code,invoice_date,quantity,unit_price_gbp' AS target,
             (SELECT COUNT(*) FROM retail_lines) AS n,
             (SELECT COUNT(*) FROM (SELECT DISTINCT invoice_no, stock_code, invoice_date, quantity, unit_price_gbp FROM retail_lines)) AS k
      UNION ALL SELECT 'stock_positions', 'sku_id', (SELECT COUNT(*) FROM stock_positions),
             (SELECT COUNT(*) FROM (SELECT DISTINCT sku_id FROM stock_positions))
      UNION ALL SELECT 'crm_customers', 'customer_id', (SELECT COUNT(*) FROM crm_customers),
             (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id FROM crm_customers)))
"""

DQ_PRICE_SQL = """
SELECT 'price_sanity' AS check_name, 'retail_lines' AS table_name, 'unit_price_gbp' AS target,
       CASE WHEN f = 0 THEN 'PASS' WHEN f < 0.01 * n THEN 'WARN' ELSE 'FAIL' END AS status, n AS rows_checked, f AS rows_failed
FROM (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE unit_price_gbp IS NULL OR isnan(unit_price_gbp)
             OR unit_price_gbp < 0.01 OR unit_price_gbp > 500) AS f FROM retail_lines)
"""

DQ_REFERENTIAL_SQL = """
SELECT 'referential_integrity' AS check_name, t AS table_name, target, CASE WHEN f > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       n AS rows_checked, f AS rows_failed
FROM (SELECT 'retail_lines' AS t, 'stock_code->sku_costs.sku_id' AS target, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE stock_code IS NULL OR stock_code NOT IN (SELECT sku_id FROM sku_costs WHERE sku_id IS NOT NULL)) AS f
      FROM retail_lines
      UNION ALL SELECT 'retail_lines', 'customer_id->crm_customers.customer_id', COUNT(*),
             COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL))
      FROM retail_lines
      UNION ALL SELECT 'campaign_sends', 'customer_id->crm_customers.customer_id', COUNT(*),
             COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM crm_customers WHERE customer_id IS NOT NULL))
      FROM campaign_sends
      UNION ALL SELECT 'stock_snapshots', 'product_id->sku_costs.sku_id', COUNT(*),
             COUNT(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN (SELECT sku_id FROM sku_costs WHERE sku_id IS NOT NULL))
      FROM stock_snapshots)
"""

DQ_RANGE_SQL = """
SELECT 'value_range' AS check_name, t AS table_name, c AS target, CASE WHEN f > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       n AS rows_checked, f AS rows_failed
FROM (SELECT 'retail_lines' AS t, 'discount_pct' AS c, COUNT(*) AS n,
             COUNT(*) FILTER (WHERE discount_pct IS NULL OR isnan(discount_pct) OR discount_pct < 0 OR discount_pct > 1) AS f FROM retail_lines
      UNION ALL SELECT 'retail_lines', 'quantity', COUNT(*),
             COUNT(*) FILTER (WHERE quantity IS NULL OR quantity < -10000 OR quantity > 10000) FROM retail_lines
      UNION ALL SELECT 'stock_positions', 'stock_on_hand', COUNT(*),
             COUNT(*) FILTER (WHERE stock_on_hand IS NULL OR stock_on_hand < 0 OR stock_on_hand > 1000000000) FROM stock_positions
      UNION ALL SELECT 'crm_customers', 'customer_lifetime_value_gbp', COUNT(*),
             COUNT(*) FILTER (WHERE customer_lifetime_value_gbp IS NULL OR isnan(customer_lifetime_value_gbp)
                              OR customer_lifetime_value_gbp < 0 OR customer_lifetime_value_gbp > 1000000) FROM crm_customers)
"""


def _continuity_sql(t: str, c: str) -> str:
    return f"""SELECT 'date_continuity' AS check_name, '{t}' AS table_name, '{c}' AS target,
       CASE WHEN g > 0 OR d < 2 THEN 'WARN' ELSE 'PASS' END AS status, (SELECT COUNT(*) FROM {t}) AS rows_checked, g AS rows_failed
FROM (SELECT COUNT(*) FILTER (WHERE floor(epoch(CAST(v AS TIMESTAMP) - CAST(pv AS TIMESTAMP)) / 86400) > 7) AS g, COUNT(*) AS d
      FROM (SELECT v, lag(v) OVER (ORDER BY v) AS pv FROM (SELECT DISTINCT {c} AS v FROM {t} WHERE {c} IS NOT NULL)))"""


DQ_CONTINUITY_SQL = "\nUNION ALL\n".join(_continuity_sql(t, c) for t, c in CONTINUITY)

DQ_GTIN_SQL = """
WITH cur AS (SELECT * FROM catalogue_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1),
v AS (SELECT unnest(variants) AS v FROM cur),
c AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE NOT COALESCE(regexp_full_match(v.barcode, '([0-9]{8}|[0-9]{12}|[0-9]{13})'), false)) AS f FROM v)
SELECT 'gtin_format' AS check_name, 'catalogue_products' AS table_name, 'barcode' AS target,
       CASE WHEN f = 0 THEN 'PASS' WHEN f < 0.05 * n THEN 'WARN' ELSE 'FAIL' END AS status, n AS rows_checked, f AS rows_failed
FROM c
"""

DQ_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, lu AS last_updated, epoch(TIMESTAMP '{AS_OF}' - lu) / 3600.0 AS age_hours,
       CASE WHEN lu IS NULL THEN 'FAIL' WHEN epoch(TIMESTAMP '{AS_OF}' - lu) / 3600.0 <= 48 THEN 'PASS'
            WHEN epoch(TIMESTAMP '{AS_OF}' - lu) / 3600.0 <= 72 THEN 'WARN' ELSE 'FAIL' END AS status
FROM (SELECT CAST(MAX({c}) AS TIMESTAMP) AS lu FROM {t})"""
    for t, c in FRESHNESS_COLUMNS.items()
)
