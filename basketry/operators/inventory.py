"""Inventory operators: costs, replenishment policy, stock features and scores.

All of these are per-SKU projections or left joins of per-SKU aggregates, so
they scale with the number of SKUs; line-level demand is reduced by SKU with
map-side partial aggregation before it meets the stock table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.frames import attach_scalars
from basketry.functions.stats import Z_95, normal_cdf

# Import duty rates by tariff heading; any other or missing heading is 0.
DUTY_RATES = {"3303": 0.067, "3304": 0.067, "3305": 0.067, "3307": 0.067, "2106": 0.050, "3401": 0.050}
# Channel fees: marketplace share of price, and the web shop's share plus a fixed fee.
AMAZON_FEE = 0.1545
EBAY_FEE = 0.128
SHOPIFY_FEE = 0.029
SHOPIFY_FIXED = 0.30
# Freight: a base charge plus a rate per gram, capped.
FREIGHT_BASE = 0.50
FREIGHT_PER_GRAM = 0.004
FREIGHT_CAP = 3.0

_D = "decimal(20,6)"


def _r4(c: Column) -> Column:
    return F.round(c, 4).cast("decimal(24,4)")


def _duty_rate(hs_code: Column) -> Column:
    expr = F.lit(0.0)
    for code, rate in reversed(list(DUTY_RATES.items())):
        expr = F.when(hs_code == code, F.lit(rate)).otherwise(expr)
    return expr


def landed_cost(costs: DataFrame) -> DataFrame:
    """Duty, freight, landed cost, channel fees, total cost and margin per SKU, 4 places."""
    cost = F.col("unit_cost_gbp").cast(_D)
    price = F.col("unit_price_gbp").cast(_D)
    rate = _duty_rate(F.col("hs_code"))
    out = (
        costs.withColumn("import_duty_pct", rate)
        .withColumn("_duty", _r4(cost * rate.cast(_D)))
        .withColumn(
            "_freight",
            # least() would take the cap for a missing weight.
            F.when(
                F.col("weight_grams").isNotNull(),
                _r4(F.least(F.lit(FREIGHT_CAP).cast(_D), F.lit(FREIGHT_BASE).cast(_D) + F.lit(FREIGHT_PER_GRAM).cast(_D) * F.col("weight_grams").cast(_D))),
            ),
        )
        .withColumn("_landed", _r4(cost + F.col("_duty") + F.col("_freight")))
        .withColumn("_amazon", _r4(F.lit(AMAZON_FEE).cast(_D) * price))
        .withColumn("_ebay", _r4(F.lit(EBAY_FEE).cast(_D) * price))
        .withColumn("_shopify", _r4(F.lit(SHOPIFY_FEE).cast(_D) * price + F.lit(SHOPIFY_FIXED).cast(_D)))
        .withColumn(
            "_total",
            _r4(
                F.col("_landed")
                + F.col("_amazon")
                + F.col("fulfilment_cost_gbp").cast(_D)
                + F.col("packaging_cost_gbp").cast(_D)
                + F.col("markdown_cost_gbp").cast(_D)
            ),
        )
        .withColumn("_margin", _r4(price - F.col("_total")))
        .withColumn(
            "_margin_pct",
            F.when(price <= 0, F.lit(0).cast("decimal(24,4)")).otherwise(
                _r4(F.col("_margin") / F.col("unit_price_gbp").cast("decimal(18,6)"))
            ),
        )
    )
    return out.select(
        "sku_id",
        "hs_code",
        "import_duty_pct",
        *[
            F.col(src).cast("double").alias(dst)
            for src, dst in [
                ("_duty", "import_duty_gbp"),
                ("_freight", "freight_cost_gbp"),
                ("_landed", "landed_cost_gbp"),
                ("_amazon", "amazon_fee_gbp"),
                ("_ebay", "ebay_fee_gbp"),
                ("_shopify", "shopify_fee_gbp"),
                ("_total", "total_cost_gbp"),
                ("_margin", "gross_margin_gbp"),
                ("_margin_pct", "gross_margin_pct"),
            ]
        ],
    )


def replenishment_policy(stock: DataFrame, z: float = Z_95, demand_cv: float = 0.3,
                         overstock_days: float = 90.0) -> DataFrame:
    """Safety stock, reorder point, cover and stock flags from planner demand and lead time."""
    d = F.coalesce(F.col("avg_daily_demand"), F.lit(0.0))
    lead = F.col("lead_time_days").cast("double")
    s = F.col("stock_on_hand")
    std = F.lit(demand_cv) * d
    safety = F.ceil(F.lit(z) * std * F.sqrt(lead)).cast("long")
    out = stock.withColumn("demand_std", std).withColumn("safety_stock", safety)
    reorder = F.ceil(F.col("safety_stock") + d * lead).cast("long")
    cover = F.round(s / F.greatest(d, F.lit(0.01)), 1)
    out = out.withColumn("reorder_point", reorder).withColumn("days_cover", cover)
    stockout = s == 0
    return out.select(
        "sku_id",
        "demand_std",
        "safety_stock",
        "reorder_point",
        "days_cover",
        stockout.alias("is_stockout"),
        (F.col("days_cover") > overstock_days).alias("is_overstock"),
        ((s <= F.col("reorder_point")) & ~stockout).alias("is_below_reorder"),
    )


def line_demand(lines: DataFrame) -> DataFrame:
    """Mean and sample std of positive line quantities per SKU (per line, not per day)."""
    return (
        lines.filter(F.col("stock_code").isNotNull() & (F.col("quantity") > 0))
        .groupBy(F.col("stock_code").alias("sku_id"))
        .agg(F.avg("quantity").alias("_line_mean"), F.stddev_samp("quantity").alias("_line_std"),
             F.count(F.lit(1)).alias("_line_n"))
    )


def stockout_probability(stock: Column, mean: Column, std: Column, lead: Column) -> Column:
    """P(lead-time demand exceeds stock) under a normal model; a step when sigma is 0."""
    m = mean * lead
    sd = std * F.sqrt(lead)
    return F.when(sd > 0, F.lit(1.0) - normal_cdf((stock - m) / sd)).otherwise(
        F.when(stock < m, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def inventory_features(stock: DataFrame, lines: DataFrame, classes: DataFrame) -> DataFrame:
    """Line demand, days of cover, stockout probability and ABC/XYZ classes per stocked SKU."""
    demand = line_demand(lines)
    cls = classes.select(F.col("stock_code").alias("sku_id"), F.col("abc_class").alias("_abc"),
                         F.col("xyz_class").alias("_xyz"))
    joined = stock.join(demand, "sku_id", "left").join(cls, "sku_id", "left")
    has_lines = F.col("_line_n").isNotNull()
    mean = F.when(has_lines, F.col("_line_mean")).otherwise(F.coalesce(F.col("avg_daily_demand"), F.lit(0.0)))
    std = F.when(has_lines, F.coalesce(F.col("_line_std"), F.lit(0.0))).otherwise(F.lit(0.0))
    out = joined.withColumn("demand_mean", mean).withColumn("demand_std", std)
    s = F.col("stock_on_hand").cast("double")
    cover = F.when(F.col("demand_mean") == 0, F.lit(0.0)).otherwise(
        F.greatest(s / F.col("demand_mean"), F.lit(0.0))
    )
    lead = F.col("lead_time_days").cast("double")
    return out.select(
        "sku_id",
        "stock_on_hand",
        "lead_time_days",
        "reorder_point",
        "demand_mean",
        "demand_std",
        cover.alias("days_cover"),
        stockout_probability(s, F.col("demand_mean"), F.col("demand_std"), lead).alias("stockout_probability"),
        F.coalesce(F.col("_abc"), F.col("abc_class"), F.lit("C")).alias("abc_class"),
        F.coalesce(F.col("_xyz"), F.lit("Z")).alias("xyz_class"),
    )


def inventory_scores(features: DataFrame, anomaly: DataFrame) -> DataFrame:
    """Stockout and dead-stock risk, order quantity and reorder advice per SKU."""
    j = features.join(anomaly, "sku_id", "left")
    a = F.coalesce(F.col("anomaly_score"), F.lit(0.0))
    p = F.col("stockout_probability")
    c = F.col("days_cover")
    d = F.col("demand_mean")
    risk = F.round(F.lit(100.0) * (0.55 * p + 0.25 / F.greatest(c, F.lit(1.0)) + 0.20 * a), 2)
    dead = F.round(
        F.lit(100.0) * (0.60 * (c > 90).cast("double") + 0.25 * a + 0.15 * (d < 1).cast("double")), 2
    )
    qty = F.greatest(F.lit(0), F.col("reorder_point") - F.col("stock_on_hand") + F.rint(7 * d).cast("long"))
    out = j.select(
        "sku_id",
        "days_cover",
        "stockout_probability",
        a.alias("anomaly_score"),
        risk.alias("stockout_risk"),
        dead.alias("dead_stock_risk"),
        qty.cast("long").alias("order_quantity"),
    )
    return out.withColumn(
        "reorder_flag",
        (F.col("stockout_risk") >= 60) | (F.col("days_cover") < 14) | (F.col("order_quantity") > 0),
    )


def inventory_watchlist(scores: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` SKUs with the highest stockout risk, with fleet-wide stock figures on every row."""
    order = [F.col("stockout_risk").desc(), F.col("sku_id").asc()]
    top = scores.orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one task is bounded.
    ranked = top.withColumn("watch_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    totals = scores.agg(
        F.count_if(F.col("reorder_flag")).alias("reorder_count"),
        F.avg("days_cover").alias("mean_days_cover"),
        F.count_if(F.col("days_cover") < 14).alias("skus_under_14_days"),
    )
    return attach_scalars(ranked, totals).select(
        "watch_rank", "sku_id", "days_cover", "stockout_risk", "order_quantity", "reorder_flag",
        "reorder_count", "mean_days_cover", "skus_under_14_days",
    )


def abc_xyz_matrix(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Mean stockout risk per ABC x XYZ cell (nine cells, zero-filled), worst cell marked."""
    j = scores.select("sku_id", "stockout_risk").join(features.select("sku_id", "abc_class", "xyz_class"), "sku_id")
    cells = j.groupBy("abc_class", "xyz_class").agg(
        F.count(F.lit(1)).alias("sku_count"), F.avg("stockout_risk").alias("_mean")
    )
    spark = scores.sparkSession
    grid = spark.createDataFrame(
        [(a, x) for a in "ABC" for x in "XYZ"], "abc_class string, xyz_class string"
    )
    filled = grid.join(cells, ["abc_class", "xyz_class"], "left").select(
        "abc_class",
        "xyz_class",
        F.coalesce(F.col("sku_count"), F.lit(0)).cast("long").alias("sku_count"),
        F.coalesce(F.col("_mean"), F.lit(0.0)).alias("mean_stockout_risk"),
    )
    # Nine rows: a global ordering is trivially bounded.
    best = Window.orderBy(F.col("mean_stockout_risk").desc(), "abc_class", "xyz_class")
    return filled.withColumn("is_worst", F.row_number().over(best) == 1)
