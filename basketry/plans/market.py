"""Market queries: sales indices, search interest, weather and holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import market as ops
from basketry.plans.inputs import table
from basketry.sources import payloads
from basketry.sources.landing import load_weather, read_weather
from basketry.sources.lake import run_dir


def index_changes(spark: SparkSession, root: str) -> DataFrame:
    return ops.index_changes(table(spark, root, "market_observations"))


LATEST_OBS_SQL = """
lo AS (SELECT * FROM market_observations WHERE sales_index IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY source, period, dimension ORDER BY published_at DESC) = 1),
lm AS (SELECT *, CAST(period || '-01' AS DATE) AS d FROM lo)
"""

INDEX_CHANGES_SQL = f"""
WITH {LATEST_OBS_SQL}
SELECT a.source, a.dimension, a.period, a.sales_index,
       CASE WHEN p.sales_index <> 0 THEN ROUND((a.sales_index - p.sales_index) / p.sales_index * 100, 4) END AS mom_change_pct,
       CASE WHEN y.sales_index <> 0 THEN ROUND((a.sales_index - y.sales_index) / y.sales_index * 100, 4) END AS yoy_change_pct
FROM lm a
LEFT JOIN lm p ON p.source = a.source AND p.dimension = a.dimension AND p.d = a.d - INTERVAL 1 MONTH
LEFT JOIN lm y ON y.source = a.source AND y.dimension = a.dimension AND y.d = a.d - INTERVAL 1 YEAR
"""


def trend_observations(spark: SparkSession, root: str) -> DataFrame:
    return payloads.trend_observations(table(spark, root, "search_interest"))


TRENDS_SQL = """
tr AS (SELECT week_start AS date, keyword, ROUND(arg_min(interest, batch), 1) AS relative_interest
       FROM search_interest WHERE interest IS NOT NULL GROUP BY 1, 2)
"""

TREND_OBSERVATIONS_SQL = f"""
WITH {TRENDS_SQL}
SELECT * FROM tr
"""


def normalise_interest(spark: SparkSession, root: str) -> DataFrame:
    return ops.normalise_interest(payloads.trend_observations(table(spark, root, "search_interest")))


NORMALISE_INTEREST_SQL = f"""
WITH {TRENDS_SQL},
b AS (SELECT keyword, MIN(relative_interest) AS lo, MAX(relative_interest) AS hi FROM tr GROUP BY 1)
SELECT date, keyword, CASE WHEN hi = lo THEN 50.0 ELSE (relative_interest - lo) / (hi - lo) * 100 END AS normalised_interest
FROM tr JOIN b USING (keyword)
"""


def fact_market_signal(spark: SparkSession, root: str) -> DataFrame:
    search = payloads.trend_observations(table(spark, root, "search_interest"))
    return ops.fact_market_signal(table(spark, root, "market_observations"), search)


FACT_MARKET_SIGNAL_SQL = f"""
WITH {LATEST_OBS_SQL}, {TRENDS_SQL}
SELECT a.d AS signal_date, a.source AS signal_type, a.dimension AS dimension_value, ROUND(a.sales_index, 4) AS signal_value,
       CASE WHEN y.sales_index <> 0 THEN ROUND((a.sales_index - y.sales_index) / y.sales_index * 100, 4) END AS yoy_change
FROM lm a LEFT JOIN lm y ON y.source = a.source AND y.dimension = a.dimension AND y.d = a.d - INTERVAL 1 YEAR
UNION ALL
SELECT date, 'search_interest', keyword, ROUND(relative_interest, 4), CAST(NULL AS DOUBLE) FROM tr
"""


def weather_incremental_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the weather months not yet landed into the table at ``target``, by default a new one, and return its rows."""
    target = target or run_dir(spark, "weather") + "/weather_daily"
    load_weather(spark, table(spark, root, "weather_payloads"), target)
    return read_weather(spark, target)


WEATHER_SQL = """
wl AS (SELECT * FROM weather_payloads QUALIFY row_number() OVER (PARTITION BY location, month ORDER BY fetched_at DESC) = 1),
wd AS (SELECT location, CAST(daily.time[i] AS DATE) AS date, daily.temperature_2m_max[i] AS temp_max_c,
              daily.temperature_2m_min[i] AS temp_min_c, daily.precipitation_sum[i] AS precipitation_mm,
              daily.weathercode[i] AS weather_code
       FROM wl, range(1, len(daily.time) + 1) t(i))
"""

WEATHER_INCREMENTAL_LOAD_SQL = f"""
WITH {WEATHER_SQL}
SELECT date, location, temp_max_c, temp_min_c, precipitation_mm, weather_code,
       CASE WHEN month(date) IN (3, 4, 5) THEN 'Spring' WHEN month(date) IN (6, 7, 8) THEN 'Summer'
            WHEN month(date) IN (9, 10, 11) THEN 'Autumn' ELSE 'Winter' END AS season
FROM wd
"""


def fact_weather(spark: SparkSession, root: str) -> DataFrame:
    return ops.fact_weather(weather_incremental_load(spark, root))


FACT_WEATHER_SQL = f"""
WITH {WEATHER_SQL}
SELECT md5(location || '-' || CAST(date AS VARCHAR)) AS weather_key, date AS weather_date, strftime(date, '%Y%m%d') AS date_key,
       location, CAST(ROUND(CAST(temp_max_c AS DECIMAL(12,6)), 1) AS DOUBLE) AS temp_max_c,
       CAST(ROUND(CAST(temp_min_c AS DECIMAL(12,6)), 1) AS DOUBLE) AS temp_min_c,
       CAST(ROUND((CAST(temp_max_c AS DECIMAL(12,6)) + CAST(temp_min_c AS DECIMAL(12,6))) / 2, 1) AS DOUBLE) AS temp_avg_c,
       CAST(ROUND(CAST(precipitation_mm AS DECIMAL(12,6)), 2) AS DOUBLE) AS precipitation_mm,
       weather_code,
       CASE WHEN weather_code = 0 THEN 'Clear sky' WHEN weather_code BETWEEN 1 AND 3 THEN 'Partly cloudy'
            WHEN weather_code BETWEEN 51 AND 67 THEN 'Rainy' WHEN weather_code BETWEEN 71 AND 77 THEN 'Snow'
            WHEN weather_code BETWEEN 80 AND 82 THEN 'Rain showers' WHEN weather_code BETWEEN 95 AND 99 THEN 'Thunderstorm'
            ELSE 'Overcast' END AS weather_description,
       temp_max_c >= 20 AS is_warm_day, precipitation_mm > 5 AS is_rainy_day,
       CASE WHEN temp_max_c + temp_min_c IS NOT NULL THEN GREATEST(0, 18 - (temp_max_c + temp_min_c) / 2) END AS heating_degree_days,
       CASE WHEN temp_max_c + temp_min_c IS NOT NULL THEN GREATEST(0, (temp_max_c + temp_min_c) / 2 - 22) END AS cooling_degree_days
FROM wd
"""


def flatten_holidays(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_holidays(table(spark, root, "holiday_payloads"))


FLATTEN_HOLIDAYS_SQL = """
SELECT DISTINCT CAST(e.date AS DATE) AS date, e.title AS name, division AS region,
       CAST(year(CAST(e.date AS DATE)) AS INTEGER) AS year, CAST(month(CAST(e.date AS DATE)) AS INTEGER) AS month
FROM (SELECT division, unnest(events) AS e FROM holiday_payloads)
"""


def flatten_variants(spark: SparkSession, root: str) -> DataFrame:
    return payloads.flatten_variants(table(spark, root, "catalogue_products"))


FLATTEN_VARIANTS_SQL = """
WITH cur AS (SELECT * FROM catalogue_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) = 1),
v AS (SELECT product_id, title, vendor, product_type, tags, created_at, updated_at, unnest(variants) AS v FROM cur)
SELECT product_id, v.variant_id AS variant_id, title, vendor, product_type, tags, created_at, updated_at, v.sku AS sku,
       CASE WHEN v.price IS NULL THEN 0.0 ELSE TRY_CAST(v.price AS DOUBLE) END AS price_gbp,
       TRY_CAST(NULLIF(v.compare_at_price, '') AS DOUBLE) AS compare_at_price_gbp,
       v.inventory_quantity AS inventory_quantity, v.grams AS weight_g, v.barcode AS barcode
FROM v
"""
