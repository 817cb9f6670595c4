"""Product features per SKU.

Everything is a grouped aggregate by SKU with partial aggregation, so a SKU
holding a large share of lines is summed map-side before its shuffle.  The
two order-dependent features use skew-safe helpers: price elasticity finds a
line's predecessor with chunked windows, and the ABC share uses a global
running sum over range partitions instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import monday_week
from basketry.functions.frames import attach_scalars, most_frequent
from basketry.functions.money import SUM
from basketry.functions.ordering import with_global_running_sum, with_previous_in_order
from basketry.sources.lake import cut_lineage


def twelve_month_window(lines: DataFrame) -> DataFrame:
    """Lines dated on or after the table's latest invoice_date minus 12 months."""
    latest = lines.agg(F.max("invoice_date").alias("_latest"))
    cut = latest.select((F.col("_latest") - F.expr("INTERVAL 12 MONTHS")).alias("_cut"))
    return attach_scalars(lines, cut).filter(F.col("invoice_date") >= F.col("_cut")).drop("_cut")


def basket_position(window_lines: DataFrame) -> DataFrame:
    """Mean 1-based position (by line_no) of each SKU's lines within their invoices."""
    w = Window.partitionBy("invoice_no").orderBy("line_no")
    ranked = window_lines.withColumn("_pos", F.row_number().over(w))
    return (
        ranked.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.avg("_pos").alias("avg_basket_position"))
    )


def product_seasonality(window_lines: DataFrame, cv_threshold: float = 0.3) -> DataFrame:
    """Variation of positive units across months of year and the peak month."""
    months = (
        window_lines.filter(F.col("stock_code").isNotNull() & (F.col("quantity") > 0))
        .groupBy("stock_code", F.month("invoice_date").alias("_month"))
        .agg(F.sum("quantity").alias("_units"))
    )
    per = months.groupBy("stock_code").agg(
        (F.stddev_samp("_units") / F.avg("_units")).alias("month_cv"),
        F.max_by("_month", F.struct(F.col("_units"), -F.col("_month"))).alias("peak_month"),
    )
    return per.select(
        "stock_code",
        "month_cv",
        F.coalesce(F.col("month_cv") > cv_threshold, F.lit(False)).alias("is_seasonal"),
        F.col("peak_month").cast("int").alias("peak_month"),
    )


def product_features(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Twelve-month units, revenue, price variation, orders, customers, returns and margin per SKU.

    Reads ``lines`` several times, so they should be materialised.
    """
    all_window = twelve_month_window(lines)
    window = all_window.filter(F.col("stock_code").isNotNull())
    pos = F.col("quantity") > 0
    pos_price = F.when(pos, F.col("unit_price_gbp"))
    agg = window.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(pos, F.col("quantity"))), F.lit(0)).cast("long").alias("units_sold_12m"),
        F.coalesce(F.sum(F.when(pos, F.col("_net"))), F.lit(0)).cast(SUM).alias("_rev"),
        F.avg(pos_price).alias("avg_price"),
        F.stddev_samp(pos_price).alias("price_std"),
        F.countDistinct(F.when(pos, F.to_date("invoice_date"))).alias("n_orders_12m"),
        F.countDistinct(F.when(pos, F.col("customer_id"))).alias("n_customers_12m"),
        F.avg(F.col("is_return").cast("int")).alias("return_rate"),
    )
    cost = costs.select(F.col("sku_id").alias("stock_code"), "unit_cost_gbp")
    out = (
        agg.join(most_frequent(window, "stock_code", ["category", "brand"]), "stock_code", "left")
        .join(cost, "stock_code", "left")
        .join(basket_position(all_window), "stock_code", "left")
        .join(product_seasonality(all_window).drop("month_cv"), "stock_code", "left")
    )
    avg_price = F.col("avg_price")
    return out.select(
        "stock_code",
        "units_sold_12m",
        F.col("_rev").cast("double").alias("revenue_12m"),
        "avg_price",
        "price_std",
        F.when(avg_price != 0, F.col("price_std") / avg_price).alias("price_cv"),
        "n_orders_12m",
        "n_customers_12m",
        "return_rate",
        "category",
        "brand",
        F.when(avg_price != 0, 100 * (avg_price - F.col("unit_cost_gbp")) / avg_price).alias("unit_margin_pct"),
        "avg_basket_position",
        "is_seasonal",
        "peak_month",
    )


def price_features(lines: DataFrame, promo_ratio: float = 0.9) -> DataFrame:
    """Price band and promotional activity per SKU over all history."""
    priced = lines.filter(F.col("stock_code").isNotNull() & F.col("unit_price_gbp").isNotNull())
    # One row per SKU and price: however many lines a SKU has, its prices are few. They are read twice.
    prices = cut_lineage(priced.groupBy("stock_code", "unit_price_gbp").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("discount_pct").alias("_discount"), F.count("discount_pct").alias("_discounted")
    ))
    stats = prices.groupBy("stock_code").agg(
        (F.sum(F.col("unit_price_gbp") * F.col("_lines")) / F.sum("_lines")).alias("avg_price"),
        F.percentile("unit_price_gbp", 0.5, F.col("_lines")).alias("median_price"),
    )
    promo = F.col("unit_price_gbp") < promo_ratio * F.col("median_price")
    promo = prices.join(stats.select("stock_code", "median_price"), "stock_code").groupBy("stock_code").agg(
        (F.coalesce(F.sum(F.when(promo, F.col("_lines"))), F.lit(0)) / F.sum("_lines")).alias("promo_share"),
        (F.sum(F.when(promo, F.col("_discount"))) / F.nullif(F.sum(F.when(promo, F.col("_discounted"))), F.lit(0))).alias("_disc"),
    )
    p = F.col("avg_price")
    band = F.when(p < 5, "Budget").when(p < 20, "Mid").when(p < 50, "Premium").otherwise("Luxury")
    return stats.join(promo, "stock_code").select(
        "stock_code",
        "avg_price",
        "median_price",
        band.alias("price_band"),
        "promo_share",
        F.coalesce(F.col("_disc"), F.lit(0.0)).alias("avg_promo_discount"),
    )


def price_elasticity(lines: DataFrame) -> DataFrame:
    """OLS slope of line-to-line relative quantity change on relative price change per SKU.

    Lines are ordered by (invoice_date, invoice_no, line_no); each line's
    predecessor is found with hour-sized chunks so a hot SKU is spread over
    many tasks, and the regression is an aggregate with partial merge.
    """
    rows = lines.filter(
        F.col("stock_code").isNotNull() & F.col("unit_price_gbp").isNotNull() & F.col("quantity").isNotNull()
    ).select("stock_code", "invoice_date", "invoice_no", "line_no", "quantity", "unit_price_gbp")
    paired = with_previous_in_order(
        rows,
        keys=["stock_code"],
        order=["invoice_date", "invoice_no", "line_no"],
        chunk=F.date_trunc("hour", F.col("invoice_date")),
        values=["quantity", "unit_price_gbp"],
    )
    dq = F.try_divide(F.col("quantity").cast("double"), F.col("prev_quantity").cast("double")) - 1
    dp = F.try_divide(F.col("unit_price_gbp"), F.col("prev_unit_price_gbp")) - 1
    with_changes = paired.withColumn("_dq", dq).withColumn("_dp", dp)
    kept = F.col("_dq").isNotNull() & F.col("_dp").isNotNull() & ~F.isnan("_dq") & ~F.isnan("_dp")
    agg = with_changes.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("unit_price_gbp").alias("_pmin"),
        F.max("unit_price_gbp").alias("_pmax"),
        F.count_if(kept).alias("_kept"),
        F.regr_slope(F.when(kept, F.col("_dq")), F.when(kept, F.col("_dp"))).alias("_slope"),
    )
    ok = (F.col("_lines") - 1 > 2) & (F.col("_pmin") != F.col("_pmax")) & (F.col("_kept") >= 2)
    return agg.select("stock_code", F.when(ok, F.col("_slope")).alias("elasticity"))


def abc_xyz_classes(lines: DataFrame) -> DataFrame:
    """ABC class by cumulative revenue share and XYZ class by weekly variability per SKU."""
    pos = lines.filter(F.col("stock_code").isNotNull() & (F.col("quantity") > 0))
    revenue = F.round(F.col("quantity").cast("decimal(18,0)") * F.col("unit_price_gbp").cast("decimal(18,4)"), 4)
    # Revenue, variability and the number of weeks all follow from the weeks, so the lines are read once.
    weeks = cut_lineage(pos.groupBy("stock_code", monday_week("invoice_date").alias("week_start")).agg(
        F.sum("quantity").alias("_u"), F.sum(revenue).alias("_r")
    ))
    per_sku = weeks.groupBy("stock_code").agg(F.coalesce(F.sum("_r"), F.lit(0)).cast(SUM).alias("_rev"))
    n_weeks = weeks.agg(F.countDistinct("week_start").alias("_w"))
    moments = weeks.groupBy("stock_code").agg(
        F.sum("_u").alias("_sx"), F.sum(F.col("_u") * F.col("_u")).alias("_sxx")
    )
    total = per_sku.agg(F.sum("_rev").alias("_total"))
    ranked = with_global_running_sum(
        per_sku, [F.col("_rev").desc(), F.col("stock_code").asc()], "_rev", "_cum"
    )
    share = F.try_divide(F.col("_cum").cast("double"), F.col("_total").cast("double"))
    w = F.col("_w").cast("decimal(38,0)")
    sx = F.col("_sx").cast("decimal(38,0)")
    sxx = F.col("_sxx").cast("decimal(38,0)")
    mean = F.col("_sx").cast("double") / F.col("_w")
    var = ((w * sxx - sx * sx).cast("double")) / (F.col("_w").cast("double") * (F.col("_w") - 1))
    cv = F.when((F.col("_w") > 1) & (mean != 0), F.sqrt(F.greatest(var, F.lit(0.0))) / mean)
    out = attach_scalars(attach_scalars(ranked, total), n_weeks).join(moments, "stock_code", "left")
    out = out.withColumn("cumulative_share", share).withColumn("weekly_cv", cv)
    c = F.col("cumulative_share")
    x = F.col("weekly_cv")
    return out.select(
        "stock_code",
        F.col("_rev").cast("double").alias("revenue"),
        "cumulative_share",
        F.when(c <= 0.20, "A").when(c <= 0.50, "B").otherwise("C").alias("abc_class"),
        "weekly_cv",
        F.when(x < 0.5, "X").when(x < 1.0, "Y").otherwise("Z").alias("xyz_class"),
    )


def approx_price_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile price per SKU (rank error below 1/accuracy)."""
    priced = lines.filter(F.col("stock_code").isNotNull() & F.col("unit_price_gbp").isNotNull())
    q = F.percentile_approx("unit_price_gbp", [0.1, 0.5, 0.9], accuracy)
    agg = priced.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("stock_code", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p90"))


def approx_customer_reach(
    lines: DataFrame, relative_sd: float = 0.01, exact_below: int = 200, sketch_from: int = 16_384
) -> DataFrame:
    """Approximate distinct customers per SKU and month.

    A HyperLogLog++ sketch takes about 13 KB, however few customers it counts,
    and every task holds one for each group that it meets. So only groups of at
    least ``sketch_from`` lines are sketched: all sketches together stay smaller
    than the lines. Other groups, and those whose estimate is below
    ``exact_below``, are counted exactly.
    """
    rows = cut_lineage(
        lines.filter(
            F.col("stock_code").isNotNull() & F.col("customer_id").isNotNull() & (F.col("quantity") > 0)
        ).select("stock_code", F.trunc(F.to_date("invoice_date"), "month").alias("month_start"), "customer_id")
    )
    keys = ["stock_code", "month_start"]
    busy = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= sketch_from).select(*keys)
    sketched = cut_lineage(
        rows.join(busy, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("approx_customers"))
        .filter(F.col("approx_customers") >= exact_below)
    )
    exact = (
        rows.join(sketched, keys, "left_anti")
        .distinct()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("double").alias("approx_customers"))
    )
    return exact.unionByName(sketched)
