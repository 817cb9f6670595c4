"""Market-signal operators: sales indices, search interest and weather facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import date_key
from basketry.functions.frames import first_per_key
from basketry.functions.keys import surrogate_key


def latest_observations(obs: DataFrame) -> DataFrame:
    """The latest published figure per (source, period, dimension), NULL indices dropped."""
    valued = obs.filter(F.col("sales_index").isNotNull())
    return first_per_key(valued, ["source", "period", "dimension"], "published_at")


def _month_index(period: Column) -> Column:
    d = F.to_date(F.concat(period, F.lit("-01")))
    return F.year(d) * 12 + F.month(d)


def _pct_change(v: Column, ref: Column) -> Column:
    return F.when(ref.isNotNull() & (ref != 0), F.round((v - ref) / ref * 100, 4))


def index_changes(obs: DataFrame) -> DataFrame:
    """Month-on-month and year-on-year percent change of each monthly index series."""
    latest = latest_observations(obs).withColumn("_m", _month_index(F.col("period")))
    w = Window.partitionBy("source", "dimension").orderBy("_m")
    prev = F.first("sales_index").over(w.rangeBetween(-1, -1))
    year = F.first("sales_index").over(w.rangeBetween(-12, -12))
    v = F.col("sales_index")
    return latest.select(
        "source", "dimension", "period", "sales_index",
        _pct_change(v, prev).alias("mom_change_pct"),
        _pct_change(v, year).alias("yoy_change_pct"),
    )


def normalise_interest(series: DataFrame) -> DataFrame:
    """Min-max rescaling of each keyword's series to 0-100; a constant series is 50."""
    bounds = series.groupBy("keyword").agg(F.min("relative_interest").alias("_lo"), F.max("relative_interest").alias("_hi"))
    j = series.join(bounds, "keyword")
    span = F.col("_hi") - F.col("_lo")
    value = F.when(span == 0, F.lit(50.0)).otherwise((F.col("relative_interest") - F.col("_lo")) / span * 100)
    return j.select("date", "keyword", value.alias("normalised_interest"))


def fact_market_signal(obs: DataFrame, search: DataFrame) -> DataFrame:
    """Monthly indices and weekly search interest stacked as one long signal table."""
    latest = latest_observations(obs).withColumn("_m", _month_index(F.col("period")))
    w = Window.partitionBy("source", "dimension").orderBy("_m")
    year = F.first("sales_index").over(w.rangeBetween(-12, -12))
    v = F.col("sales_index")
    indices = latest.select(
        F.to_date(F.concat(F.col("period"), F.lit("-01"))).alias("signal_date"),
        F.col("source").alias("signal_type"),
        F.col("dimension").alias("dimension_value"),
        F.round(v, 4).alias("signal_value"),
        _pct_change(v, year).alias("yoy_change"),
    )
    trends = search.select(
        F.col("date").alias("signal_date"),
        F.lit("search_interest").alias("signal_type"),
        F.col("keyword").alias("dimension_value"),
        F.round("relative_interest", 4).alias("signal_value"),
        F.lit(None).cast("double").alias("yoy_change"),
    )
    return indices.unionByName(trends)


# Weather descriptions by WMO weather code.
WEATHER_CODES = [
    ((0, 0), "Clear sky"),
    ((1, 3), "Partly cloudy"),
    ((51, 67), "Rainy"),
    ((71, 77), "Snow"),
    ((80, 82), "Rain showers"),
    ((95, 99), "Thunderstorm"),
]


def weather_description(code: Column) -> Column:
    expr = None
    for (lo, hi), name in WEATHER_CODES:
        cond = code.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Overcast"))


def fact_weather(days: DataFrame, warm_c: float = 20.0, rainy_mm: float = 5.0,
                 heating_base: float = 18.0, cooling_base: float = 22.0) -> DataFrame:
    """Weather fact per location and day with derived flags and degree days."""
    tmax, tmin, rain = F.col("temp_max_c"), F.col("temp_min_c"), F.col("precipitation_mm")
    avg = (tmax + tmin) / 2
    exact = "decimal(12,6)"

    def half_up(x: Column, places: int) -> Column:
        return F.round(x, places).cast("double")

    avg_exact = (tmax.cast(exact) + tmin.cast(exact)) / 2

    def floor0(x: Column) -> Column:
        return F.when(x.isNotNull(), F.greatest(F.lit(0.0), x))

    return days.select(
        surrogate_key("location", "date").alias("weather_key"),
        F.col("date").alias("weather_date"),
        date_key("date").alias("date_key"),
        "location",
        half_up(tmax.cast(exact), 1).alias("temp_max_c"),
        half_up(tmin.cast(exact), 1).alias("temp_min_c"),
        half_up(avg_exact, 1).alias("temp_avg_c"),
        half_up(rain.cast(exact), 2).alias("precipitation_mm"),
        F.col("weather_code").cast("long").alias("weather_code"),
        weather_description(F.col("weather_code")).alias("weather_description"),
        (tmax >= warm_c).alias("is_warm_day"),
        (rain > rainy_mm).alias("is_rainy_day"),
        floor0(F.lit(heating_base) - avg).alias("heating_degree_days"),
        floor0(avg - F.lit(cooling_base)).alias("cooling_degree_days"),
    )
