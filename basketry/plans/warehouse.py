"""Star-schema queries: dimensions, facts and the full silver build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import customers as cust
from basketry.operators import market
from basketry.operators import warehouse as ops
from basketry.plans.inputs import lines, table
from basketry.sources import payloads
from basketry.sources.landing import load_weather, read_weather
from basketry.sources.lake import run_dir

CUSTOMER_COMPARE = [
    "age_band", "gender", "acquisition_channel", "first_purchase_date", "registration_date", "email_domain", "geo_region",
]


def _england_holidays(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_holidays(table(spark, root, "holiday_payloads")).filter(
        F.col("region") == "england-and-wales"
    )


def dim_calendar(spark: SparkSession, root: str) -> DataFrame:
    return ops.dim_calendar(spark, _england_holidays(spark, root))


DIM_CALENDAR_SQL = """
WITH h AS (SELECT CAST(e.date AS DATE) AS d, MIN(e.title) AS name
           FROM (SELECT division, unnest(events) AS e FROM holiday_payloads) WHERE division = 'england-and-wales' GROUP BY 1),
c AS (SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(g)),
k AS (SELECT d, dayofweek(d) + 1 AS dow, CAST(floor((dayofyear(d) + 7 - (dayofweek(d) + 1)) / 7) AS INTEGER) AS wk FROM c)
SELECT strftime(k.d, '%Y%m%d') AS date_key, k.d AS full_date, CAST(year(k.d) AS INTEGER) AS year,
       CAST(quarter(k.d) AS INTEGER) AS quarter, CAST(month(k.d) AS INTEGER) AS month_num, monthname(k.d) AS month_name,
       CAST(day(k.d) AS INTEGER) AS day_of_month, wk AS week_of_year, CAST(date_trunc('week', k.d) AS DATE) AS week_start_date,
       CAST(dow AS INTEGER) AS day_of_week, dayname(k.d) AS day_name, dow IN (1, 7) AS is_weekend,
       h.name IS NOT NULL AS is_uk_bank_holiday, h.name AS uk_bank_holiday_name,
       CASE WHEN month(k.d) IN (12, 1, 2) THEN 'Winter' WHEN month(k.d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(k.d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS uk_season,
       (month(k.d) = 11 AND day(k.d) BETWEEN 23 AND 30) OR (month(k.d) = 12 AND day(k.d) BETWEEN 20 AND 31) AS is_peak_trading,
       CAST(year(k.d) AS VARCHAR) || '-W' || lpad(CAST(wk AS VARCHAR), 2, '0') AS iso_year_week,
       CAST(year(k.d) AS VARCHAR) || '-Q' || CAST(quarter(k.d) AS VARCHAR) AS year_quarter
FROM k LEFT JOIN h USING (d)
"""


def customer_rows(spark: SparkSession, root: str) -> DataFrame:
    return cust.customer_dimension(cust.current_customers(table(spark, root, "crm_customers")))


def merge_customers(spark: SparkSession, incoming: DataFrame, target: str, existing: str | None = None) -> DataFrame:
    """Merge current customer rows into the dimension stored at ``existing`` (if any).

    The merged dimension is written as a new table at ``target`` and returned;
    the previous version is left untouched, so a failed merge never damages it.
    """
    current = spark.read.parquet(existing) if existing else None
    merged = ops.merge_dimension(current, incoming, "customer_id", CUSTOMER_COMPARE)
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dim_customer(spark: SparkSession, root: str, existing: str | None = None) -> DataFrame:
    """Merge the CRM's current rows into the customer dimension stored at ``existing`` and return the new version."""
    path = run_dir(spark, "silver") + "/dim_customer"
    return merge_customers(spark, customer_rows(spark, root), path, existing)


DIM_CUSTOMER_SQL = """
WITH cur AS (SELECT * FROM crm_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
SELECT md5(customer_id) AS customer_key, customer_id, age_band, gender, acquisition_channel,
       CAST(first_purchase_date AS DATE) AS first_purchase_date, CAST(registration_date AS DATE) AS registration_date,
       CASE WHEN email IS NOT NULL THEN lower(trim(split_part(email, '@', -1))) END AS email_domain,
       CASE WHEN postcode_area IN ('EC', 'WC', 'W1', 'SW1', 'SE1', 'E1') THEN 'Central London'
            WHEN postcode_area LIKE 'LS%' THEN 'Yorkshire' WHEN postcode_area LIKE 'L%' THEN 'North West'
            WHEN postcode_area LIKE 'M%' THEN 'Greater Manchester' WHEN postcode_area LIKE 'B%' THEN 'West Midlands'
            ELSE 'Other UK' END AS geo_region,
       current_date AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM cur
"""


def dim_product(spark: SparkSession, root: str, existing: str | None = None) -> DataFrame:
    """Merge the catalogue's current products into the dimension stored at ``existing`` and return the new version."""
    incoming = ops.dim_product(table(spark, root, "catalogue_products"), table(spark, root, "retail_lines"))
    current = spark.read.parquet(existing) if existing else None
    compare = [c for c in incoming.columns if c != "product_id"]
    path = run_dir(spark, "silver") + "/dim_product"
    ops.merge_dimension(current, incoming, "product_id", compare).write.parquet(path)
    return spark.read.parquet(path)


DIM_PRODUCT_SQL = """
WITH cur AS (SELECT * FROM catalogue_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1),
v AS (SELECT title, vendor, product_type, unnest(variants) AS v FROM cur),
w AS (SELECT *, v.sku AS sku, v.barcode AS barcode, upper(trim(regexp_replace(title, '\\s+', ' ', 'g'))) AS title_clean FROM v WHERE v.sku IS NOT NULL),
one AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY sku ORDER BY title_clean ASC NULLS LAST, barcode ASC NULLS LAST) = 1),
fs AS (SELECT stock_code, CAST(MIN(ingested_at) AS DATE) AS first_seen_date FROM retail_lines WHERE stock_code IS NOT NULL GROUP BY 1),
t AS (SELECT *, upper(product_type) AS u FROM one)
SELECT md5(sku) AS product_key, sku AS product_id, title_clean, COALESCE(upper(trim(vendor)), 'UNKNOWN') AS brand_normalised,
       split_part(COALESCE(product_type, 'Uncategorised'), ',', 1) AS category_l1_raw,
       CASE WHEN regexp_matches(u, 'SKIN|MOISTUR|SERUM|TONER|CLEANSER') THEN 'Skincare'
            WHEN regexp_matches(u, 'HAIR|SHAMPOO|CONDITIONER|DYE') THEN 'Haircare'
            WHEN regexp_matches(u, 'BATH|SHOWER|SOAP|BODY WASH') THEN 'Bath & Body'
            WHEN regexp_matches(u, 'FRAGRANCE|PERFUME|EAU DE') THEN 'Fragrance'
            WHEN regexp_matches(u, 'VITAMIN|SUPPLEMENT|MINERAL') THEN 'Vitamins & Supplements'
            WHEN regexp_matches(u, 'ORAL|TOOTH|DENTAL|MOUTHWASH') THEN 'Oral Care'
            WHEN regexp_matches(u, 'SUN|SPF|SUNSCREEN') THEN 'Sun Care'
            WHEN regexp_matches(u, 'MAKEUP|MASCARA|LIPSTICK|FOUNDATION') THEN 'Colour Cosmetics'
            ELSE 'General Health & Beauty' END AS category_l1,
       barcode AS gtin, fs.first_seen_date, true AS is_current
FROM t LEFT JOIN fs ON fs.stock_code = t.sku
"""


def fact_transaction(spark: SparkSession, root: str) -> DataFrame:
    products = ops.dim_product(table(spark, root, "catalogue_products"), table(spark, root, "retail_lines"))
    return ops.fact_transaction(lines(spark, root), products, customer_rows(spark, root))


def fact_inventory_position(spark: SparkSession, root: str) -> DataFrame:
    products = ops.dim_product(table(spark, root, "catalogue_products"), table(spark, root, "retail_lines"))
    return ops.fact_inventory_position(table(spark, root, "stock_snapshots"), products)


def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the silver star schema; return one row per written table with its row count."""
    silver = run_dir(spark, "silver")
    ls = lines(spark, root)
    raw_lines = table(spark, root, "retail_lines")
    products = ops.dim_product(table(spark, root, "catalogue_products"), raw_lines)
    built = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{silver}/{name}"
        df.write.mode("overwrite").parquet(path)
        built[name] = spark.read.parquet(path)
        return built[name]

    write("dim_calendar", ops.dim_calendar(spark, _england_holidays(spark, root)))
    write("dim_channel", ops.dim_channel(spark))
    customers = merge_customers(spark, customer_rows(spark, root), f"{silver}/dim_customer")
    built["dim_customer"] = customers
    products = write("dim_product", products)
    write("fact_transaction", ops.fact_transaction(ls, products, customers))
    write("fact_inventory_position", ops.fact_inventory_position(table(spark, root, "stock_snapshots"), products))
    search = payloads.trend_observations(table(spark, root, "search_interest"))
    write("fact_market_signal", market.fact_market_signal(table(spark, root, "market_observations"), search))
    weather_path = f"{silver}/_weather_daily"
    load_weather(spark, table(spark, root, "weather_payloads"), weather_path)
    write("fact_weather", market.fact_weather(read_weather(spark, weather_path)))
    counts = [(name, df.count()) for name, df in built.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


FACT_TRANSACTION_SQL = """
WITH l AS (SELECT invoice_no, line_no, max(stock_code) AS stock_code, max(quantity) AS quantity, max(invoice_date) AS invoice_date,
                  max(unit_price_gbp) AS unit_price_gbp, max(customer_id) AS customer_id, max(country) AS country
           FROM retail_lines GROUP BY invoice_no, line_no),
cur AS (SELECT DISTINCT customer_id FROM crm_customers),
cp AS (SELECT * FROM catalogue_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1),
skus AS (SELECT DISTINCT v.sku AS sku FROM (SELECT unnest(variants) AS v FROM cp) WHERE v.sku IS NOT NULL),
s AS (SELECT * FROM l WHERE quantity > 0 AND unit_price_gbp > 0 AND stock_code IS NOT NULL),
g AS (SELECT *, ROUND(CAST(quantity AS DECIMAL(18,0)) * CAST(unit_price_gbp AS DECIMAL(18,4)), 2) AS gross FROM s)
SELECT invoice_no, line_no, strftime(invoice_date, '%Y%m%d') AS date_key, invoice_date,
       CASE WHEN stock_code IN (SELECT sku FROM skus) THEN md5(stock_code) ELSE 'UNKNOWN' END AS product_key,
       CASE WHEN customer_id IN (SELECT customer_id FROM cur) THEN md5(customer_id) ELSE 'UNKNOWN' END AS customer_key,
       CASE WHEN lower(trim(country)) = 'united kingdom' THEN 1 ELSE 2 END AS channel_key,
       quantity, unit_price_gbp, CAST(gross AS DOUBLE) AS gross_revenue_gbp,
       CAST(ROUND(gross * 0.45, 2) AS DOUBLE) AS gross_margin_est_gbp
FROM g
"""

FACT_INVENTORY_POSITION_SQL = """
WITH s AS (SELECT DISTINCT ON (snapshot_date, product_id, warehouse_id) * FROM stock_snapshots),
cp AS (SELECT * FROM catalogue_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1),
skus AS (SELECT DISTINCT v.sku AS sku FROM (SELECT unnest(variants) AS v FROM cp) WHERE v.sku IS NOT NULL)
SELECT snapshot_date, strftime(snapshot_date, '%Y%m%d') AS date_key, product_id,
       CASE WHEN product_id IN (SELECT sku FROM skus) THEN md5(product_id) ELSE 'UNKNOWN' END AS product_key,
       warehouse_id, stock_on_hand, safety_stock, reorder_point, lead_time_days, avg_daily_units_sold_30d,
       CASE WHEN avg_daily_units_sold_30d <> 0 THEN ROUND(stock_on_hand / avg_daily_units_sold_30d, 1) END AS days_cover,
       stock_on_hand <= 0 AS is_stockout, stock_on_hand < reorder_point AS is_below_reorder_point,
       stock_on_hand > 3 * reorder_point AS is_overstock
FROM s
"""
