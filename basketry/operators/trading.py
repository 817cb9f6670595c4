"""Trading questions across lines: baskets, price spells, cohorts, campaign uplift and weather.

Lines are reduced to one row per basket, customer and day, or category and day
before anything is joined, so a fast-moving SKU, a busy customer or a large
category costs each later step a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import day
from basketry.functions.frames import attach_scalars
from basketry.functions.money import AMOUNT, SUM
from basketry.functions.ordering import with_previous_in_order
from basketry.operators.lines import positive
from basketry.sources.lake import cut_lineage

#: Days before and after a send that its uplift compares.
UPLIFT_DAYS = 28


def _revenue(condition: Column | None = None) -> Column:
    """Sum of net revenue, 0 where there is none."""
    net = F.col("_net") if condition is None else F.when(condition, F.col("_net"))
    return F.coalesce(F.sum(net), F.lit(0)).cast(SUM)


def basket_affinity(lines: DataFrame) -> DataFrame:
    """Support and lift of each pair of categories that share a basket.

    Baskets with the same set of categories are counted together first, so
    pairs are formed per distinct set and not per basket.
    """
    baskets = positive(lines).groupBy("invoice_no").agg(F.array_sort(F.collect_set("category")).alias("held"))
    sets = cut_lineage(baskets.groupBy("held").agg(F.count(F.lit(1)).alias("n")))
    total = sets.agg(F.sum("n").alias("total"))
    single = sets.select(F.explode("held").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("n"))
    pairs = sets.select(
        "n",
        F.inline(
            F.expr(
                "flatten(transform(held, (a, i) -> transform(slice(held, i + 2, size(held)),"
                " b -> named_struct('category_a', a, 'category_b', b))))"
            )
        ),
    ).groupBy("category_a", "category_b").agg(F.sum("n").alias("baskets"))
    joined = pairs.join(single.select(F.col("category").alias("category_a"), F.col("n").alias("_a")), "category_a").join(
        single.select(F.col("category").alias("category_b"), F.col("n").alias("_b")), "category_b"
    )
    support = F.col("baskets") / F.col("total")
    return attach_scalars(joined, total).select(
        "category_a",
        "category_b",
        "baskets",
        support.alias("support"),
        (support / ((F.col("_a") / F.col("total")) * (F.col("_b") / F.col("total")))).alias("lift"),
    )


def sku_price_changes(lines: DataFrame) -> DataFrame:
    """Every run of consecutive lines of a SKU at one price, numbered in time order.

    Lines are numbered within hours, and hours within a SKU, so the lines of a
    fast mover never meet in one task. Takes lines with amounts.
    """
    kept = positive(lines).where("stock_code IS NOT NULL AND unit_price_gbp IS NOT NULL").select(
        "stock_code", "invoice_date", "invoice_no", "line_no", "unit_price_gbp", "quantity", "_net"
    )
    order = ["invoice_date", "invoice_no", "line_no"]
    hour = F.date_format("invoice_date", "yyyyMMddHH")
    before = with_previous_in_order(kept, ["stock_code"], order, hour, ["unit_price_gbp"])
    starts = F.when(F.col("prev_unit_price_gbp") == F.col("unit_price_gbp"), 0).otherwise(1)
    marked = cut_lineage(before.select("*", starts.alias("_starts"), hour.alias("_hour")))
    hours = marked.groupBy("stock_code", "_hour").agg(F.sum("_starts").alias("_n"))
    earlier = Window.partitionBy("stock_code").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hours.select("stock_code", "_hour", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("stock_code", "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    numbered = marked.withColumn("_within", F.sum("_starts").over(within)).join(offsets, ["stock_code", "_hour"])
    return (
        numbered.groupBy("stock_code", (F.col("_before") + F.col("_within")).alias("spell_no"))
        .agg(
            F.max("unit_price_gbp").alias("unit_price_gbp"),
            F.min(day("invoice_date")).alias("start_date"),
            F.max(day("invoice_date")).alias("end_date"),
            F.sum("quantity").alias("units_sold"),
            _revenue().cast("double").alias("net_revenue_gbp"),
        )
    )


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Retention and revenue by first-purchase month, for every month up to the latest. Takes lines with amounts."""
    bought = positive(lines).where("customer_id IS NOT NULL AND NOT is_return")
    # Months as one number, so that offsets are differences.
    month = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    months = bought.groupBy("customer_id", month.alias("_month")).agg(_revenue().alias("_net"))
    first = F.min("_month").over(Window.partitionBy("customer_id"))
    active = cut_lineage(
        months.withColumn("_cohort", first)
        .groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_customers"), _revenue().alias("_revenue"))
    )
    latest = active.agg(F.max(F.col("_cohort") + F.col("month_offset")).alias("_latest"))
    cohorts = attach_scalars(active.where("month_offset = 0"), latest).select(
        "_cohort",
        F.col("active_customers").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), F.col("_latest") - F.col("_cohort"))).alias("month_offset"),
    )
    return cohorts.join(active, ["_cohort", "month_offset"], "left").select(
        F.make_date(F.floor(F.col("_cohort") / 12).cast("int"), F.col("_cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        "month_offset",
        "cohort_size",
        F.coalesce("active_customers", F.lit(0)).alias("active_customers"),
        (100 * F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention_pct"),
        F.coalesce(F.col("_revenue").cast("double"), F.lit(0.0)).alias("net_revenue_gbp"),
    )


def campaign_uplift(sends: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue of each campaign's recipients in the four weeks from the send against the four weeks before.

    The uplift is NULL where there was no revenue before, or where a window
    reaches beyond the dates that the lines cover. Takes lines with amounts.
    """
    kept = positive(lines)
    days = cut_lineage(kept.groupBy("customer_id", day("invoice_date").alias("_day")).agg(_revenue().alias("_net")))
    covered = days.agg(F.min("_day").alias("_first"), F.max("_day").alias("_last"))
    received = cut_lineage(
        sends.groupBy("campaign_id", "customer_id").agg(
            F.to_date(F.max("sent_date")).alias("_sent"), F.max("revenue_attributed_gbp").cast(AMOUNT).alias("_attributed")
        )
    )
    since = F.date_diff("_day", "_sent")
    revenue = (
        received.join(days.where("customer_id IS NOT NULL"), "customer_id")
        .where(since.between(-UPLIFT_DAYS, UPLIFT_DAYS - 1))
        .groupBy("campaign_id")
        .agg(_revenue(since < 0).cast("double").alias("_before"), _revenue(since >= 0).cast("double").alias("_after"))
    )
    campaigns = received.groupBy("campaign_id").agg(
        F.count("customer_id").alias("recipients"),
        F.sum("_attributed").cast("double").alias("attributed_gbp"),
        F.date_sub(F.min("_sent"), UPLIFT_DAYS).alias("_from"),
        F.date_add(F.max("_sent"), UPLIFT_DAYS - 1).alias("_to"),
    )
    before, after = (F.coalesce(c, F.lit(0.0)) for c in ("_before", "_after"))
    whole = (F.col("_from") >= F.col("_first")) & (F.col("_to") <= F.col("_last")) & (before != 0)
    return attach_scalars(campaigns.join(revenue, "campaign_id", "left"), covered).select(
        "campaign_id",
        "recipients",
        before.alias("revenue_before_gbp"),
        after.alias("revenue_after_gbp"),
        F.when(whole, 100 * (after - before) / before).alias("uplift_pct"),
        "attributed_gbp",
    )


def weather_sales(weather: DataFrame, lines: DataFrame, warm_c: float = 20.0, rainy_mm: float = 5.0) -> DataFrame:
    """Units per day and category on warm or cool, rainy or dry days in the United Kingdom.

    ``weather`` has one row per location and day. Days without sales count.
    """
    british = positive(lines).where(F.lower(F.trim("country")) == "united kingdom")
    sold = cut_lineage(british.groupBy("category", day("invoice_date").alias("date")).agg(F.sum("quantity").alias("units")))
    covered = sold.agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    averages = weather.groupBy("date").agg(
        F.round(F.avg("temp_max_c"), 6).alias("_warmth"), F.round(F.avg("precipitation_mm"), 6).alias("_rain")
    )
    kinds = cut_lineage(
        attach_scalars(averages.where("_warmth IS NOT NULL AND _rain IS NOT NULL"), covered)
        .where("date BETWEEN _first AND _last")
        .select("date", (F.col("_warmth") >= warm_c).alias("is_warm"), (F.col("_rain") > rainy_mm).alias("is_rainy"))
    )
    # At most four kinds of weather: every category gets a row for each.
    days = kinds.groupBy("is_warm", "is_rainy").agg(F.count(F.lit(1)).alias("days"))
    every = attach_scalars(sold.select("category").distinct(), days.agg(F.collect_list(F.struct("*")).alias("_kinds")))
    units = sold.join(kinds, "date").groupBy("category", "is_warm", "is_rainy").agg(F.sum("units").alias("units_sold"))
    return (
        every.select("category", F.inline("_kinds"))
        .join(units, ["category", "is_warm", "is_rainy"], "left")
        .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
        .select("category", "is_warm", "is_rainy", "days", "units_sold", (F.col("units_sold") / F.col("days")).alias("units_per_day"))
    )
