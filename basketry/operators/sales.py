"""Sales reporting operators over order lines with amounts.

Every function here takes order lines that already carry the decimal amounts
of :func:`basketry.operators.lines.with_amounts`.  Aggregations run as grouped
aggregates with map-side partial sums; the small grouped results (weeks,
channels, categories, months) are ranked afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import iso_week, monday_week, season
from basketry.functions.frames import attach_scalars, attach_scalars_left
from basketry.functions.money import SUM
from basketry.sources.lake import cut_lineage


def _kpi_aggs(prefix: str = "") -> list:
    return [
        F.sum("_net").cast(SUM).alias(prefix + "net"),
        F.sum("quantity").alias(prefix + "units"),
        F.countDistinct("invoice_no").alias(prefix + "invoices"),
        F.sum("_margin").cast(SUM).alias(prefix + "margin"),
    ]


def _kpi_columns(net: str, units: str, invoices: str, margin: str) -> list:
    n = F.coalesce(F.col(net), F.lit(0).cast(SUM))
    return [
        F.round(n, 2).cast("double").alias("net_revenue_gbp"),
        F.coalesce(F.col(units), F.lit(0)).cast("long").alias("units_sold"),
        F.coalesce(F.round(F.try_divide(n, F.col(invoices)), 2).cast("double"), F.lit(0.0)).alias(
            "revenue_per_invoice"
        ),
        F.coalesce(
            F.round(F.try_divide(F.col(margin) * 100, n), 2).cast("double"), F.lit(0.0)
        ).alias("gross_margin_pct"),
    ]


def executive_kpis(lines: DataFrame) -> DataFrame:
    """Net revenue, units, revenue per distinct invoice and margin percent of positive lines."""
    agg = lines.filter(F.col("quantity") > 0).agg(*_kpi_aggs())
    return agg.select(*_kpi_columns("net", "units", "invoices", "margin"))


def weekly_revenue(lines: DataFrame) -> DataFrame:
    """Net revenue per Monday week with peak, trough and first-to-last change."""
    weeks = (
        lines.filter(F.col("quantity") > 0)
        .groupBy(monday_week("invoice_date").alias("week_start"))
        .agg(F.coalesce(F.sum("_net"), F.lit(0)).cast(SUM).alias("_rev"))
    )
    day = F.unix_date("week_start")
    scalars = weeks.agg(
        F.max_by("week_start", F.struct(F.col("_rev"), -day)).alias("_peak"),
        F.min_by("week_start", F.struct(F.col("_rev"), day)).alias("_trough"),
        F.min_by("_rev", "week_start").alias("_first"),
        F.max_by("_rev", "week_start").alias("_last"),
    )
    out = attach_scalars(weeks, scalars)
    change = F.when(
        F.col("_first") != 0,
        ((F.col("_last") - F.col("_first")) * 100).cast("double") / F.col("_first").cast("double"),
    )
    return out.select(
        "week_start",
        F.col("_rev").cast("double").alias("net_revenue_gbp"),
        (F.col("week_start") == F.col("_peak")).alias("is_peak"),
        (F.col("week_start") == F.col("_trough")).alias("is_trough"),
        change.alias("overall_change_pct"),
    )


def _revenue_by(lines: DataFrame, key: str) -> DataFrame:
    return (
        lines.filter(F.col("quantity") > 0)
        .groupBy(key)
        .agg(F.coalesce(F.sum("_net"), F.lit(0)).cast(SUM).alias("_rev"))
    )


def channel_mix(lines: DataFrame) -> DataFrame:
    """Net revenue and share per channel as landed (NULL is its own group), ranked."""
    by = _revenue_by(lines, "channel")
    # One row per channel value: the ranking window is over a handful of rows.
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("_rev").desc(), F.col("channel").asc_nulls_last())
    return by.select(
        "channel",
        F.col("_rev").cast("double").alias("net_revenue_gbp"),
        (F.col("_rev").cast("double") * 100 / F.sum(F.col("_rev").cast("double")).over(everything)).alias(
            "share_pct"
        ),
        F.row_number().over(ranked).cast("int").alias("revenue_rank"),
    )


def category_mix(lines: DataFrame) -> DataFrame:
    """Net revenue ranking of categories with share and lead over the next rank."""
    by = _revenue_by(lines, "category")
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("_rev").desc(), F.col("category").asc_nulls_last())
    shares = by.select(
        "category",
        "_rev",
        (F.col("_rev").cast("double") * 100 / F.sum(F.col("_rev").cast("double")).over(everything)).alias(
            "share_pct"
        ),
        F.row_number().over(ranked).cast("int").alias("revenue_rank"),
    )
    by_rank = Window.orderBy("revenue_rank")
    return shares.select(
        "category",
        F.col("_rev").cast("double").alias("net_revenue_gbp"),
        "share_pct",
        "revenue_rank",
        (F.col("share_pct") - F.lead("share_pct").over(by_rank)).alias("lead_over_next_pct"),
    )


def seasonality_matrix(lines: DataFrame) -> DataFrame:
    """Net revenue per category and month of year, all twelve months, strongest month marked."""
    pos = lines.filter(F.col("quantity") > 0)
    cells = pos.groupBy("category", F.month("invoice_date").alias("month")).agg(
        F.coalesce(F.sum("_net"), F.lit(0)).cast(SUM).alias("_rev")
    )
    spine = (
        pos.select("category")
        .distinct()
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    )
    filled = spine.join(cells, ["category", "month"], "left").withColumn(
        "_rev", F.coalesce(F.col("_rev"), F.lit(0).cast(SUM))
    )
    months = cells.groupBy("month").agg(F.sum("_rev").alias("_total"))
    strongest = months.agg(
        F.max_by("month", F.struct(F.col("_total"), -F.col("month"))).alias("_strongest")
    )
    out = attach_scalars(filled, strongest)
    return out.select(
        "category",
        F.col("month").cast("int").alias("month"),
        F.col("_rev").cast("double").alias("net_revenue_gbp"),
        (F.col("month") == F.col("_strongest")).alias("is_strongest_month"),
    )


_PERIOD_VALUE = {
    "month": lambda d: F.month(d),
    "week": lambda d: iso_week(d),
    "quarter": lambda d: F.quarter(d),
}


def seasonality_index(lines: DataFrame, period: str = "month") -> DataFrame:
    """Mean line net revenue per period value over the overall mean (1 when that is 0)."""
    if period not in _PERIOD_VALUE:
        raise ValueError(f"period must be one of {sorted(_PERIOD_VALUE)}, got {period!r}")
    valued = lines.filter(F.col("_net").isNotNull())
    per = valued.groupBy(_PERIOD_VALUE[period](F.col("invoice_date")).alias("period_value")).agg(
        F.sum("_net").cast(SUM).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    overall = per.agg(F.sum("_s").alias("_all_s"), F.sum("_n").alias("_all_n"))
    out = attach_scalars(per, overall)
    period_mean = F.col("_s").cast("double") / F.col("_n")
    overall_mean = F.col("_all_s").cast("double") / F.col("_all_n")
    return out.select(
        F.col("period_value").cast("int").alias("period_value"),
        F.when(F.col("_all_s") == 0, F.lit(1.0)).otherwise(period_mean / overall_mean).alias(
            "seasonality_index"
        ),
    )


def holiday_lift(lines: DataFrame, holidays: DataFrame, window_days: int = 3, baseline_days: int = 31) -> DataFrame:
    """Mean line net revenue in [h-3, h+3] over the mean in [h-31, h-4] per holiday date.

    Lines are pre-aggregated per day, and every holiday is expanded to the
    days it looks at, so the range condition becomes an equi-join on the day.
    """
    daily = (
        lines.filter(F.col("_net").isNotNull())
        .groupBy(F.to_date("invoice_date").alias("day"))
        .agg(F.sum("_net").cast(SUM).alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    named = holidays.groupBy(F.col("date").alias("holiday_date")).agg(F.min("name").alias("holiday_name"))
    offsets = named.withColumn(
        "_offset", F.explode(F.sequence(F.lit(-baseline_days), F.lit(window_days)))
    ).withColumn("day", F.date_add("holiday_date", F.col("_offset")))
    joined = offsets.join(daily, "day")
    in_window = F.col("_offset") >= -window_days
    sums = joined.groupBy("holiday_date", "holiday_name").agg(
        F.sum(F.when(in_window, F.col("_s"))).alias("_ws"),
        F.sum(F.when(in_window, F.col("_n"))).alias("_wn"),
        F.sum(F.when(~in_window, F.col("_s"))).alias("_bs"),
        F.sum(F.when(~in_window, F.col("_n"))).alias("_bn"),
    )
    kept = sums.filter((F.col("_wn") > 0) & (F.col("_bn") > 0))
    w_mean = F.col("_ws").cast("double") / F.col("_wn")
    b_mean = F.col("_bs").cast("double") / F.col("_bn")
    lift = F.when(F.col("_bs") != 0, F.round(w_mean / b_mean, 4))
    return kept.select("holiday_date", "holiday_name", lift.cast("double").alias("lift"))


def calendar_features(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Calendar, fiscal and cyclic features of distinct dates."""
    d = F.col(date_col)
    month = F.month(d)
    week = iso_week(d)
    christmas = F.make_date(F.year(d), F.lit(12), F.lit(25))
    two_pi = 2 * math.pi
    return dates.select(
        d.alias("date"),
        F.year(d).cast("int").alias("year"),
        month.cast("int").alias("month"),
        F.quarter(d).cast("int").alias("quarter"),
        week.cast("int").alias("week"),
        F.weekday(d).cast("int").alias("weekday"),
        F.when(F.weekday(d) >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
        F.when(month == 12, 1).otherwise(0).cast("int").alias("is_december"),
        F.when(month == 1, 1).otherwise(0).cast("int").alias("is_january"),
        season(month).alias("season"),
        F.when(month >= 11, F.greatest(F.datediff(christmas, d), F.lit(0)))
        .otherwise(F.lit(-1))
        .cast("int")
        .alias("days_to_christmas"),
        F.when(month >= 4, F.year(d)).otherwise(F.year(d) - 1).cast("int").alias("fiscal_year"),
        (F.floor(F.pmod(month - 4, F.lit(12)) / 3) + 1).cast("int").alias("fiscal_quarter"),
        F.sin(F.lit(two_pi) * month / 12).alias("month_sin"),
        F.cos(F.lit(two_pi) * month / 12).alias("month_cos"),
        F.sin(F.lit(two_pi) * week / 52).alias("week_sin"),
        F.cos(F.lit(two_pi) * week / 52).alias("week_cos"),
    )


_PERIOD_UNITS = ("day", "week", "month")


def period_kpis(lines: DataFrame, period: str = "week") -> DataFrame:
    """Headline figures of the latest day, week or month with changes and rankings."""
    if period not in _PERIOD_UNITS:
        raise ValueError(f"period must be one of {_PERIOD_UNITS}, got {period!r}")
    pos = lines.filter(F.col("quantity") > 0)
    d = F.to_date("invoice_date")
    start = F.trunc(d, period) if period != "day" else d
    latest = pos.agg(F.max("invoice_date").alias("_latest"))
    cur = F.to_date("_latest")
    cur_start = F.trunc(cur, period) if period != "day" else cur
    if period == "day":
        prev, year_ago = F.date_sub(cur_start, 1), F.add_months(cur_start, -12)
    elif period == "week":
        prev, year_ago = F.date_sub(cur_start, 7), F.date_sub(cur_start, 364)
    else:
        prev, year_ago = F.add_months(cur_start, -1), F.add_months(cur_start, -12)
    bounds = cut_lineage(latest.select(cur_start.alias("_cur"), prev.alias("_prev"), year_ago.alias("_year_ago")))
    # Every figure comes from these three periods, so the lines are read for them once.
    tagged = cut_lineage(
        attach_scalars(
            pos.select("invoice_no", "category", "channel", "quantity", "_net", "_margin", start.alias("_start")), bounds
        ).filter(F.col("_start").isin(F.col("_cur"), F.col("_prev"), F.col("_year_ago")))
    )
    cur_lines = tagged.filter(F.col("_start") == F.col("_cur"))
    kpis = cur_lines.agg(*_kpi_aggs())
    revs = tagged.groupBy("_start").agg(F.sum("_net").cast(SUM).alias("_rev"))
    prev_rev = revs.join(bounds, revs["_start"] == bounds["_prev"]).select(F.col("_rev").alias("_prev_rev"))
    year_rev = revs.join(bounds, revs["_start"] == bounds["_year_ago"]).select(
        F.col("_rev").alias("_year_rev")
    )

    def ranked_names(key: str, limit: int | None, alias: str) -> DataFrame:
        by = cur_lines.filter(F.col(key).isNotNull()).groupBy(key).agg(
            F.coalesce(F.sum("_net"), F.lit(0)).cast(SUM).alias("_r")
        )
        packed = F.array_sort(F.collect_list(F.struct((-F.col("_r")).alias("k"), F.col(key).alias("v"))))
        names = F.transform(packed, lambda s: s["v"])
        if limit is not None:
            names = F.slice(names, 1, limit)
        return by.agg(names.alias(alias))

    cats = ranked_names("category", 5, "top_categories")
    chans = ranked_names("channel", None, "channels_ranked")
    one = attach_scalars(attach_scalars(attach_scalars(kpis, bounds), cats), chans)
    one = attach_scalars_left(attach_scalars_left(one, prev_rev), year_rev)
    net = F.coalesce(F.col("net"), F.lit(0).cast(SUM))

    def change(other: str):
        return F.when(
            F.col(other).isNotNull() & (F.col(other) != 0),
            (net - F.col(other)).cast("double") * 100 / F.col(other).cast("double"),
        )

    return one.select(
        F.lit(period).alias("period"),
        F.col("_cur").alias("period_start"),
        *_kpi_columns("net", "units", "invoices", "margin"),
        change("_prev_rev").alias("change_vs_previous_pct"),
        change("_year_rev").alias("change_vs_last_year_pct"),
        F.coalesce(F.col("top_categories"), F.array().cast("array<string>")).alias("top_categories"),
        F.coalesce(F.col("channels_ranked"), F.array().cast("array<string>")).alias("channels_ranked"),
    )

