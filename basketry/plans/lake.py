"""Lake jobs: bronze copies, validated order-line landing, the source catalogue, freshness,
campaign audiences and the feature store."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import customers as cust
from basketry.operators.audience import sample_audiences
from basketry.plans.inputs import table
from basketry.plans.matrices import both_matrix_frames
from basketry.sources import landing
from basketry.sources.landed import LANDED_TABLES, read_lines, schema_of
from basketry.sources.lake import path_exists, run_dir


def bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Copy every landed table into bronze with lineage columns and report rows per source."""
    return landing.bronze_load(spark, root, run_dir(spark, "bronze"))


def retail_lines_landing(spark: SparkSession, root: str) -> DataFrame:
    """Validate landed order lines, quarantine rejects, write accepted lines by invoice year; return them."""
    out = run_dir(spark, "landing")
    landing.land_order_lines(read_lines(spark, root), f"{out}/accepted", f"{out}/quarantine")
    columns = [f.name for f in schema_of("retail_lines").fields]
    return spark.read.parquet(f"{out}/accepted").select(*columns)


def _file_listing(spark: SparkSession, root: str, tables=LANDED_TABLES) -> DataFrame:
    """Size and modification time of every landed file, from a listing that never reads content."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    name = F.regexp_extract("path", r"([^/]+?)\.parquet(/.*)?$", 1)
    return listing.withColumn("table_name", name).filter(F.col("table_name").isin(*tables))


def source_inventory(spark: SparkSession, root: str, tables=LANDED_TABLES) -> DataFrame:
    """Rows, columns, stored size, newest file time and availability per landed table."""
    files = _file_listing(spark, root, tables).groupBy("table_name").agg(
        F.sum("length").cast("long").alias("size_bytes"), F.max("modificationTime").alias("last_modified")
    )
    rows = []
    for name in tables:
        try:
            df = table(spark, root, name)
            rows.append((name, df.count(), len(df.columns), True))
        except Exception:
            rows.append((name, 0, 0, False))
    counts = spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int, available boolean")
    return counts.join(files, "table_name", "left").select(
        "table_name", "row_count", "column_count", "size_bytes", "last_modified", "available"
    )


# Maximum age in hours before a landing source counts as stale.
SOURCE_LIMITS = {
    "retail_lines": 26, "catalogue_products": 170, "sku_costs": 170, "stock_positions": 26, "stock_snapshots": 26,
    "crm_customers": 26, "campaign_sends": 170, "weather_payloads": 26, "holiday_payloads": 24 * 31,
    "market_observations": 24 * 31, "search_interest": 170, "run_log": 26,
}


def source_freshness(spark: SparkSession, root: str, limits: dict[str, int] | None = None) -> DataFrame:
    """Newest file time per landing source against its limit: FRESH, STALE or MISSING, with age in hours."""
    limits = limits or SOURCE_LIMITS
    expected = spark.createDataFrame(list(limits.items()), "table_name string, max_age_hours int")
    newest = _file_listing(spark, root, list(limits)).groupBy("table_name").agg(F.max("modificationTime").alias("newest_file"))
    age = (F.unix_micros(F.current_timestamp()) - F.unix_micros("newest_file")) / F.lit(3_600_000_000.0)
    j = expected.join(newest, "table_name", "left")
    status = F.when(F.col("newest_file").isNull(), "MISSING").when(age <= F.col("max_age_hours"), "FRESH").otherwise("STALE")
    return j.select("table_name", "max_age_hours", "newest_file", age.alias("age_hours"), status.alias("status"))


def campaign_audience(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Each campaign's audience by target segment, sampled to a fraction, at least one customer.

    Customers are expanded to the segments they belong to ('all', 'active',
    'Gold+' and their preferred category); a campaign whose segment is empty falls
    back to everyone. Only sampled customers are ever paired with a campaign.
    """
    current = cust.current_customers(table(spark, root, "crm_customers"))
    tier = cust.loyalty_tier(F.col("customer_lifetime_value_gbp"))
    members = current.select(
        "customer_id",
        F.explode(F.array_compact(F.array(
            F.lit("all"),
            F.when(F.col("is_active"), F.lit("active")),
            F.when(tier.isin("Gold", "Platinum"), F.lit("Gold+")),
            F.col("preferred_category"),
        ))).alias("segment"),
    ).distinct()
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("audience_size"))
    campaigns = table(spark, root, "campaign_sends").select("campaign_id", "target_segment").distinct()
    resolved = campaigns.join(sizes, campaigns["target_segment"] == sizes["segment"], "left").select(
        "campaign_id", "target_segment",
        F.when(F.col("audience_size").isNull(), F.lit("all")).otherwise(F.col("target_segment")).alias("segment"),
    )
    chosen = sample_audiences(members, resolved.select("campaign_id", "segment"), fraction, seed)
    return chosen.join(resolved.select("campaign_id", "target_segment"), "campaign_id")


# One-line description of every feature-matrix column, carried as column metadata.
FEATURE_DESCRIPTIONS = {
    "units_sold_12m": "Units sold on positive lines in the last twelve months",
    "revenue_12m": "Net revenue of positive lines in the last twelve months",
    "avg_price": "Mean unit price of positive lines",
    "price_std": "Sample standard deviation of unit price",
    "price_cv": "Price coefficient of variation",
    "n_orders_12m": "Distinct invoice dates with a positive line",
    "n_customers_12m": "Distinct known customers",
    "return_rate": "Share of lines that are returns",
    "category": "Modal category of the SKU's lines",
    "brand": "Modal brand of the SKU's lines",
    "unit_margin_pct": "Percent margin of mean price over unit cost",
    "avg_basket_position": "Mean position of the SKU within its invoices",
    "is_seasonal": "Monthly units vary by more than 30 percent",
    "peak_month": "Month of year with the most units",
    "price_band": "Budget, Mid, Premium or Luxury by mean price",
    "median_price": "Exact median unit price over all history",
    "promo_share": "Share of lines priced below 90 percent of the median",
    "avg_promo_discount": "Mean discount on promotional lines",
    "is_sparse": "Weekly demand mostly zero or missing",
    "days_cover": "Stock on hand over mean line demand",
    "stockout_probability": "Probability that lead-time demand exceeds stock",
    "abc_class": "ABC class by cumulative revenue share",
    "xyz_class": "XYZ class by weekly demand variability",
    "recency_days": "Days since the last purchase in the RFM window",
    "frequency": "Distinct purchase dates in the RFM window",
    "monetary": "Net revenue in the RFM window",
    "avg_order_value": "Monetary value per purchase date",
    "r_score": "Recency quintile score, 5 most recent",
    "f_score": "Frequency rank quintile score",
    "m_score": "Monetary rank quintile score",
    "rfm_score": "100 r + 10 f + m",
    "rfm_segment": "RFM score as text",
    "avg_basket_size": "Mean signed units per invoice",
    "category_breadth": "Distinct categories bought",
    "preferred_channel": "Modal sales channel",
    "avg_days_between_orders": "Mean whole days between purchases",
    "preferred_season": "Season with the largest net revenue",
    "frequency_trend": "Invoice count trend over the last 90 days",
    "postcode_area": "CRM postcode area",
    "age_band": "CRM age band",
    "gender": "CRM gender",
    "acquisition_channel": "CRM acquisition channel",
    "first_purchase_date": "CRM first purchase time",
    "last_purchase_date": "CRM last purchase time",
    "customer_lifetime_value_gbp": "CRM lifetime value",
    "total_orders": "CRM order count",
    "is_active": "CRM activity flag",
    "preferred_category": "CRM preferred category",
    "loyalty_tier": "Tier by lifetime value",
    "geo_region": "UK region derived from the postcode area",
}


def _with_descriptions(df: DataFrame) -> DataFrame:
    return df.select(*[
        F.col(c).alias(c, metadata={"description": FEATURE_DESCRIPTIONS[c]}) if c in FEATURE_DESCRIPTIONS else F.col(c)
        for c in df.columns
    ])


def save_feature_matrix(spark: SparkSession, df: DataFrame, store: str, name: str) -> DataFrame:
    """Persist a matrix with described columns and a one-row manifest (shape, columns, types, time)."""
    path = f"{store}/{name}"
    _with_descriptions(df).write.mode("overwrite").parquet(f"{path}/data")
    saved = spark.read.parquet(f"{path}/data")
    manifest = spark.createDataFrame(
        [(name, saved.count(), len(saved.columns), saved.columns, [f.dataType.simpleString() for f in saved.schema.fields],
          datetime.now(timezone.utc).replace(tzinfo=None),
          json.dumps({c: FEATURE_DESCRIPTIONS.get(c) for c in saved.columns}))],
        "matrix_name string, row_count bigint, column_count bigint, columns array<string>, types array<string>, "
        "created_at timestamp_ntz, descriptions string",
    )
    manifest.write.mode("overwrite").parquet(f"{path}/manifest")
    return spark.read.parquet(f"{path}/manifest")


def load_feature_matrix(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Load a saved matrix; a name that was never saved raises instead of returning nothing."""
    if not path_exists(spark, f"{store}/{name}/manifest"):
        raise KeyError(f"no feature matrix named {name!r} in {store}")
    return spark.read.parquet(f"{store}/{name}/data")


def feature_store_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build and persist both feature matrices with manifests; one row per matrix."""
    store = run_dir(spark, "feature_store")
    products, customers = both_matrix_frames(spark, root)
    m1 = save_feature_matrix(spark, products, store, "product_features")
    m2 = save_feature_matrix(spark, customers, store, "customer_features")
    return m1.unionByName(m2).select("matrix_name", "row_count", "column_count")

