"""History queries: customer and product dimensions with the period each row was valid in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import history as ops
from basketry.plans.inputs import table
from basketry.sources.lake import run_dir


def _merged(spark: SparkSession, changes: DataFrame, key: str, values: list[str], build, target: str, existing: str | None) -> DataFrame:
    """Write versions and history to a new folder, starting from those in ``existing``, which stays as it is."""
    earlier = spark.read.parquet(f"{existing}/versions") if existing else None
    ops.merge_versions(earlier, changes, key, values).write.parquet(f"{target}/versions")
    build(spark.read.parquet(f"{target}/versions")).write.parquet(f"{target}/history")
    return spark.read.parquet(f"{target}/history")


def merge_customer_history(spark: SparkSession, changes: DataFrame, target: str, existing: str | None = None) -> DataFrame:
    """Merge CRM changes into the customer history in ``existing``; the new one goes to ``target`` and is returned."""
    return _merged(spark, changes, "customer_id", ops.CUSTOMER_TRACKED, ops.customer_history, target, existing)


def merge_product_history(spark: SparkSession, changes: DataFrame, target: str, existing: str | None = None) -> DataFrame:
    """Merge catalogue versions into the product history in ``existing``; the new one goes to ``target`` and is returned."""
    return _merged(spark, changes, "product_id", ["title", "vendor", "variants"], ops.product_history, target, existing)


def customer_history(spark: SparkSession, root: str, existing: str | None = None) -> DataFrame:
    """Which attributes each customer had on any day, from the CRM change log."""
    return merge_customer_history(spark, table(spark, root, "crm_customers"), run_dir(spark, "customer_history"), existing)


CUSTOMER_HISTORY_SQL = """
WITH v AS (SELECT *, CAST(updated_at AS DATE) AS d,
                  (postcode_area, age_band, gender, acquisition_channel, preferred_category, is_active) AS s
           FROM crm_customers
           QUALIFY row_number() OVER (PARTITION BY customer_id, CAST(updated_at AS DATE) ORDER BY updated_at DESC) = 1),
n AS (SELECT * FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY d)
      QUALIFY row_number() OVER w = 1 OR s IS DISTINCT FROM lag(s) OVER w)
SELECT customer_id, postcode_area, age_band, gender, acquisition_channel, preferred_category, is_active, d AS valid_from,
       COALESCE(lead(d) OVER w, DATE '9999-12-31') AS valid_to, lead(d) OVER w IS NULL AS is_current
FROM n WINDOW w AS (PARTITION BY customer_id ORDER BY d)
"""


def product_history(spark: SparkSession, root: str, existing: str | None = None) -> DataFrame:
    """Title, brand, SKU and price of each variant on any day, from the catalogue feed."""
    return merge_product_history(spark, table(spark, root, "catalogue_products"), run_dir(spark, "product_history"), existing)


PRODUCT_HISTORY_SQL = r"""
WITH p AS (SELECT *, CAST(updated_at AS DATE) AS d FROM catalogue_products
           QUALIFY row_number() OVER (PARTITION BY product_id, CAST(updated_at AS DATE) ORDER BY updated_at DESC) = 1),
q AS (SELECT *, row_number() OVER w AS nth, COALESCE(lead(d) OVER w, DATE '9999-12-31') AS until
      FROM p WINDOW w AS (PARTITION BY product_id ORDER BY d)),
u AS (SELECT product_id, d, nth, until, title, vendor, unnest(variants) AS v FROM q),
x AS (SELECT product_id, v.variant_id AS variant_id, d, nth, until, v.sku AS sku,
             upper(trim(regexp_replace(title, '\s+', ' ', 'g'))) AS title_clean, COALESCE(upper(trim(vendor)), 'UNKNOWN') AS brand_normalised,
             CASE WHEN v.price IS NULL THEN 0.0 ELSE TRY_CAST(v.price AS DOUBLE) END AS price_gbp
      FROM u WHERE v.variant_id IS NOT NULL),
y AS (SELECT *, CASE WHEN nth - 1 IS NOT DISTINCT FROM lag(nth) OVER w
                      AND (sku, title_clean, brand_normalised, price_gbp) IS NOT DISTINCT FROM lag((sku, title_clean, brand_normalised, price_gbp)) OVER w
                     THEN 0 ELSE 1 END AS fresh
      FROM x WINDOW w AS (PARTITION BY product_id, variant_id ORDER BY d)),
z AS (SELECT *, SUM(fresh) OVER (PARTITION BY product_id, variant_id ORDER BY d) AS run FROM y)
SELECT product_id, variant_id, any_value(sku) AS sku, any_value(title_clean) AS title_clean, any_value(brand_normalised) AS brand_normalised,
       any_value(price_gbp) AS price_gbp, MIN(d) AS valid_from, MAX(until) AS valid_to, MAX(until) = DATE '9999-12-31' AS is_current
FROM z GROUP BY product_id, variant_id, run
"""
