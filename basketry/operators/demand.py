"""Demand operators over weekly and monthly SKU aggregates.

Lines are first summed per SKU and Monday week (or month) with map-side
partial aggregation; every window afterwards is partitioned by SKU and runs
over at most one row per week of history, so a SKU with a third of all lines
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import month_start, monday_week
from basketry.functions.frames import attach_scalars, most_frequent
from basketry.sources.lake import cut_lineage


def weekly_units(lines: DataFrame) -> DataFrame:
    """Signed quantity per (stock_code, Monday week) for lines with a SKU, and the sum of the positive ones (NULL if none)."""
    rows = lines.filter(F.col("stock_code").isNotNull())
    return rows.groupBy("stock_code", monday_week("invoice_date").alias("week_start")).agg(
        F.sum("quantity").cast("long").alias("weekly_units"),
        F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))).cast("long").alias("units_sold"),
    )


def rolling_demand(lines: DataFrame) -> DataFrame:
    """Trailing sums, mean, sample std and CV over each SKU's observed weeks."""
    return rolling_weeks(weekly_units(lines))


def rolling_weeks(weeks: DataFrame) -> DataFrame:
    """Rolling demand from the units per SKU and week."""
    w = Window.partitionBy("stock_code").orderBy("week_start")
    last4 = w.rowsBetween(-3, 0)
    last13 = w.rowsBetween(-12, 0)
    mean4 = F.avg("weekly_units").over(last4)
    std4 = F.coalesce(F.stddev_samp("weekly_units").over(last4), F.lit(0.0))
    return weeks.select(
        "stock_code",
        "week_start",
        "weekly_units",
        F.col("weekly_units").alias("rolling_7d_units"),
        F.sum("weekly_units").over(last4).cast("long").alias("rolling_28d_units"),
        F.sum("weekly_units").over(last13).cast("long").alias("rolling_90d_units"),
        mean4.alias("rolling_mean_4w"),
        std4.alias("rolling_std_4w"),
        F.when(mean4 != 0, std4 / mean4).alias("demand_cv"),
    )


def period_changes(lines: DataFrame) -> DataFrame:
    """Monthly signed units per SKU with change against the previous observed month and a year before."""
    months = (
        lines.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", month_start("invoice_date").alias("month_start"))
        .agg(F.sum("quantity").cast("long").alias("monthly_units"))
        .withColumn("_m", F.year("month_start") * 12 + F.month("month_start"))
    )
    w = Window.partitionBy("stock_code").orderBy("_m")
    prev = F.lag("monthly_units").over(w)
    year_ago = F.first("monthly_units").over(w.rangeBetween(-12, -12))

    def change(ref: Column) -> Column:
        return F.when(ref.isNotNull() & (ref != 0), (F.col("monthly_units") - ref) / ref)

    return months.select(
        "stock_code",
        "month_start",
        "monthly_units",
        change(prev).alias("mom_change"),
        change(year_ago).alias("yoy_change"),
    )


def trend_slope(weeks: DataFrame, window_weeks: int = 13, min_points: int = 3) -> DataFrame:
    """Trailing least-squares slope of weekly units on position, absolute and relative.

    The slope is computed from exact integer sums over the frame, so it does
    not depend on floating-point accumulation order.
    """
    w = Window.partitionBy("stock_code").orderBy("week_start")
    frame = w.rowsBetween(-(window_weeks - 1), 0)
    x = F.col("_x")
    y = F.col("weekly_units")
    base = weeks.withColumn("_x", F.row_number().over(w).cast("long"))
    n = F.count(F.lit(1)).over(frame)
    sx = F.sum(x).over(frame)
    sy = F.sum(y).over(frame)
    sxx = F.sum(x * x).over(frame)
    sxy = F.sum(x * y).over(frame)
    sums = base.select("stock_code", "week_start", n.alias("_n"), sx.alias("_sx"), sy.alias("_sy"),
                       sxx.alias("_sxx"), sxy.alias("_sxy"))
    num = (F.col("_n") * F.col("_sxy") - F.col("_sx") * F.col("_sy")).cast("double")
    den = (F.col("_n") * F.col("_sxx") - F.col("_sx") * F.col("_sx")).cast("double")
    slope = F.when(F.col("_n") >= min_points, num / den)
    mean = F.col("_sy") / F.col("_n")
    return sums.select(
        "stock_code",
        "week_start",
        slope.alias("slope"),
        F.when(slope.isNull(), None).when(F.col("_sy") == 0, F.lit(0.0)).otherwise(slope / mean).alias(
            "relative_slope"
        ),
    )


def sparse_demand(weeks: DataFrame, all_weeks: DataFrame, zero_threshold: float = 0.6) -> DataFrame:
    """Share of zero or missing weeks per SKU over all weeks with any line."""
    total = all_weeks.agg(F.countDistinct("week_start").alias("_w"))
    per = weeks.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("_obs"),
        F.count_if(F.col("weekly_units") == 0).alias("_zero"),
    )
    out = attach_scalars(per, total)
    share = (F.col("_zero") + F.col("_w") - F.col("_obs")) / F.col("_w")
    return out.select("stock_code", share.alias("zero_share"), (share >= zero_threshold).alias("is_sparse"))


def sku_trends(lines: DataFrame) -> DataFrame:
    """Latest slope, recent-sales z-score and a trend label per SKU."""
    with_sku = lines.filter(F.col("stock_code").isNotNull())
    # The rolling demand, the slopes and the recent sales all read the weeks.
    weeks = cut_lineage(weekly_units(with_sku))
    rolling = rolling_weeks(weeks)
    slopes = trend_slope(weeks)
    latest = (
        rolling.join(slopes, ["stock_code", "week_start"])
        .groupBy("stock_code")
        .agg(
            F.max_by(
                F.struct("week_start", "slope", "relative_slope", "rolling_28d_units", "demand_cv"),
                "week_start",
            ).alias("_l")
        )
        .select("stock_code", "_l.*")
    )
    positive = weeks.where("units_sold IS NOT NULL").select("stock_code", "week_start", F.col("units_sold").alias("weekly_units"))
    recent = Window.partitionBy("stock_code").orderBy(F.col("week_start").desc())
    stats = (
        positive.withColumn("_rn", F.row_number().over(recent))
        .groupBy("stock_code")
        .agg(
            F.avg(F.when(F.col("_rn") <= 4, F.col("weekly_units"))).alias("recent_4w_avg"),
            F.avg("weekly_units").alias("_mean"),
            F.stddev_samp("weekly_units").alias("_std"),
        )
    )
    category = most_frequent(with_sku, "stock_code", ["category"])
    z = F.when(
        F.col("_std").isNotNull() & (F.col("_std") != 0) & F.col("recent_4w_avg").isNotNull() & F.col("_mean").isNotNull(),
        (F.col("recent_4w_avg") - F.col("_mean")) / F.col("_std"),
    ).otherwise(F.lit(0.0))
    rs = F.col("relative_slope")
    joined = latest.join(stats, "stock_code", "left").join(category, "stock_code", "left").withColumn("z_score", z)
    label = (
        F.when((rs >= 0.02) & (F.col("z_score") >= 1.5), "accelerating")
        .when(rs >= 0.01, "growing")
        .when(rs <= -0.01, "declining")
        .otherwise("stable")
    )
    return joined.select(
        "stock_code",
        "category",
        "week_start",
        "slope",
        "relative_slope",
        "rolling_28d_units",
        "demand_cv",
        "recent_4w_avg",
        "z_score",
        label.alias("trend_label"),
    )


def category_trends(trends: DataFrame) -> DataFrame:
    """SKU count, mean relative slope, mean z-score and a label per category."""
    agg = trends.groupBy("category").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.avg("relative_slope").alias("avg_relative_slope"),
        F.avg("z_score").alias("avg_z_score"),
    )
    s = F.col("avg_relative_slope")
    return agg.withColumn(
        "category_label", F.when(s >= 0.02, "hot").when(s <= -0.01, "cooling").otherwise("steady")
    )


def trend_watchlist(trends: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` SKUs with the steepest relative growth (a distributed top-k)."""
    order = [F.col("relative_slope").desc(), F.col("z_score").desc(), F.col("stock_code").asc()]
    top = trends.filter(F.col("relative_slope").isNotNull()).orderBy(*order).limit(k)
    # At most k rows remain, so ranking them in one task is bounded.
    ranked = top.withColumn("watch_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("watch_rank", "stock_code", "category", "relative_slope", "z_score", "trend_label")
