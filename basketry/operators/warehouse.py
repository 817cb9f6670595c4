"""Silver star schema: calendar, channel, customer and product dimensions and the facts.

Dimension keys are deterministic digests of the natural keys, so a fact row
can be keyed without a sequence generator and reloads give the same keys.
Facts take a dimension's key only when the natural key exists there, and
'UNKNOWN' otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import date_key, monday_week, sunday_week
from basketry.functions.keys import surrogate_key
from basketry.sources.payloads import current_catalogue

UNKNOWN = "UNKNOWN"


def dim_calendar(spark: SparkSession, holidays: DataFrame, start: str = "2010-01-01", end: str = "2030-12-31") -> DataFrame:
    """One row per day with calendar attributes, peak trading days and holidays."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    names = holidays.groupBy(F.col("date").alias("full_date")).agg(F.min("name").alias("uk_bank_holiday_name"))
    d = F.col("full_date")
    month = F.month(d)
    dom = F.dayofmonth(d)
    dow = F.dayofweek(d)
    week = sunday_week(d)
    season = (
        F.when(month.isin(12, 1, 2), "Winter").when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer").otherwise("Autumn")
    )
    peak = ((month == 11) & dom.between(23, 30)) | ((month == 12) & dom.between(20, 31))
    out = days.join(F.broadcast(names), "full_date", "left")
    return out.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        month.cast("int").alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        dom.cast("int").alias("day_of_month"),
        week.alias("week_of_year"),
        monday_week(d).alias("week_start_date"),
        dow.cast("int").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
        F.col("uk_bank_holiday_name").isNotNull().alias("is_uk_bank_holiday"),
        "uk_bank_holiday_name",
        season.alias("uk_season"),
        peak.alias("is_peak_trading"),
        F.concat(F.year(d).cast("string"), F.lit("-W"), F.lpad(week.cast("string"), 2, "0")).alias("iso_year_week"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
    )


# Sales channels: id, name, type, direct flag, active flag and fee percent.
CHANNELS = [
    (1, "web", "online", True, True, 2.90),
    (2, "amazon", "marketplace", False, True, 15.45),
    (3, "ebay", "marketplace", False, True, 12.80),
    (4, "physical", "store", True, True, 0.0),
    (5, "wholesale", "trade", True, False, 0.0),
]


def dim_channel(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        CHANNELS,
        "channel_key int, channel_name string, channel_type string, is_direct boolean, is_active boolean, fee_pct double",
    )


# Rule-based top-level category: the first pattern found in the upper-cased product type wins.
CATEGORY_RULES = [
    ("SKIN|MOISTUR|SERUM|TONER|CLEANSER", "Skincare"),
    ("HAIR|SHAMPOO|CONDITIONER|DYE", "Haircare"),
    ("BATH|SHOWER|SOAP|BODY WASH", "Bath & Body"),
    ("FRAGRANCE|PERFUME|EAU DE", "Fragrance"),
    ("VITAMIN|SUPPLEMENT|MINERAL", "Vitamins & Supplements"),
    ("ORAL|TOOTH|DENTAL|MOUTHWASH", "Oral Care"),
    ("SUN|SPF|SUNSCREEN", "Sun Care"),
    ("MAKEUP|MASCARA|LIPSTICK|FOUNDATION", "Colour Cosmetics"),
]
DEFAULT_CATEGORY = "General Health & Beauty"


def category_l1(product_type: Column) -> Column:
    t = F.upper(product_type)
    expr = None
    for pattern, name in CATEGORY_RULES:
        cond = F.coalesce(t.rlike(pattern), F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_CATEGORY))


def dim_product(catalogue: DataFrame, lines: DataFrame) -> DataFrame:
    """Current product dimension per SKU from the catalogue feed."""
    current = current_catalogue(catalogue)
    variants = current.select(
        "title", "vendor", "product_type", F.explode("variants").alias("v")
    ).select("title", "vendor", "product_type", F.col("v.sku").alias("sku"), F.col("v.barcode").alias("barcode"))
    variants = variants.filter(F.col("sku").isNotNull()).withColumn(
        "title_clean", F.upper(F.trim(F.regexp_replace(F.col("title"), r"\s+", " ")))
    )
    # A SKU is carried by very few products: the tie-break window is bounded.
    w = Window.partitionBy("sku").orderBy(F.col("title_clean").asc_nulls_last(), F.col("barcode").asc_nulls_last())
    one = variants.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    first_seen = (
        lines.filter(F.col("stock_code").isNotNull())
        .groupBy(F.col("stock_code").alias("sku"))
        .agg(F.to_date(F.min("ingested_at")).alias("first_seen_date"))
    )
    ptype = F.coalesce(F.col("product_type"), F.lit("Uncategorised"))
    return one.join(first_seen, "sku", "left").select(
        surrogate_key("sku").alias("product_key"),
        F.col("sku").alias("product_id"),
        "title_clean",
        F.coalesce(F.upper(F.trim(F.col("vendor"))), F.lit(UNKNOWN)).alias("brand_normalised"),
        F.split(ptype, ",", 2)[0].alias("category_l1_raw"),
        category_l1(F.col("product_type")).alias("category_l1"),
        F.col("barcode").alias("gtin"),
        "first_seen_date",
        F.lit(True).alias("is_current"),
    )


def _key_lookup(facts: DataFrame, fact_col: str, dim: DataFrame, dim_col: str, key_col: str, out: str) -> DataFrame:
    """Attach a dimension key, 'UNKNOWN' where the natural key is NULL or unmatched.

    Rows with a NULL natural key never enter the join, so a large share of
    NULLs (guest orders) does not pile into one join task.
    """
    keys = dim.select(F.col(dim_col).alias("_nk"), F.col(key_col).alias(out))
    known = facts.filter(F.col(fact_col).isNotNull())
    unknown = facts.filter(F.col(fact_col).isNull()).withColumn(out, F.lit(UNKNOWN))
    joined = known.join(keys, known[fact_col] == keys["_nk"], "left").drop("_nk").withColumn(
        out, F.coalesce(F.col(out), F.lit(UNKNOWN))
    )
    return joined.unionByName(unknown)


def fact_transaction(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid sale lines keyed to product, customer, channel and date."""
    sales = lines.filter(
        (F.col("quantity") > 0) & (F.col("unit_price_gbp") > 0) & F.col("stock_code").isNotNull()
    )
    keyed = _key_lookup(sales, "stock_code", products, "product_id", "product_key", "product_key")
    keyed = _key_lookup(keyed, "customer_id", customers, "customer_id", "customer_key", "customer_key")
    gross = F.round(F.col("quantity").cast("decimal(18,0)") * F.col("unit_price_gbp").cast("decimal(18,4)"), 2)
    uk = F.lower(F.trim(F.col("country"))) == "united kingdom"
    return keyed.select(
        "invoice_no",
        "line_no",
        date_key("invoice_date").alias("date_key"),
        "invoice_date",
        "product_key",
        "customer_key",
        F.when(F.coalesce(uk, F.lit(False)), 1).otherwise(2).cast("int").alias("channel_key"),
        "quantity",
        "unit_price_gbp",
        gross.cast("double").alias("gross_revenue_gbp"),
        F.round(gross * F.lit(0.45).cast("decimal(4,2)"), 2).cast("double").alias("gross_margin_est_gbp"),
    )


def fact_inventory_position(snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Daily stock per SKU and warehouse with cover days and stock flags."""
    unique = snapshots.dropDuplicates(["snapshot_date", "product_id", "warehouse_id"])
    keyed = _key_lookup(unique, "product_id", products, "product_id", "product_key", "product_key")
    demand = F.col("avg_daily_units_sold_30d")
    stock = F.col("stock_on_hand")
    return keyed.select(
        "snapshot_date",
        date_key("snapshot_date").alias("date_key"),
        "product_id",
        "product_key",
        "warehouse_id",
        "stock_on_hand",
        "safety_stock",
        "reorder_point",
        "lead_time_days",
        "avg_daily_units_sold_30d",
        F.when(demand.isNotNull() & (demand != 0), F.round(stock / demand, 1)).alias("days_cover"),
        (stock <= 0).alias("is_stockout"),
        (stock < F.col("reorder_point")).alias("is_below_reorder_point"),
        (stock > 3 * F.col("reorder_point")).alias("is_overstock"),
    )


def merge_dimension(existing: DataFrame | None, incoming: DataFrame, key: str, compare: list[str],
                    since: str = "valid_from") -> DataFrame:
    """Merge current rows into a dimension: insert new keys, update changed rows, keep the rest.

    A row whose compared columns are unchanged keeps its stored version
    (including ``valid_from``), so re-merging the same input changes nothing.
    """
    if existing is None:
        return incoming
    cols = incoming.columns
    old = existing.select(*[F.col(c).alias(f"_old_{c}") for c in cols])
    j = incoming.join(old, incoming[key] == old[f"_old_{key}"], "full")
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    keep_old = F.col(key).isNull() | (F.col(f"_old_{key}").isNotNull() & same)
    return j.select(*[F.when(keep_old, F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c) for c in cols])
